"""Check that the files written by export queries match the rows they return."""

import json

import pytest

from placelink.plans import deliveries, links
from placelink.sources.store import Store
from tests.helpers import row_multiset, read_csv, rows

META_HEADER = "#DNB ID|DNB Pref Name|Gaz GND ID|Gaz Pref Name|Threshold"
NAMES_HEADER = (
    "#DNB ID|DNB Pref Name|DNB Name|Gaz GND ID|Gaz Pref Title|Gaz Title|Threshold"
)


@pytest.mark.parametrize(
    "query, folder, header",
    [
        (
            links.export_identifier_links,
            "",
            "dnb_id|dnb_owl_gnd|dnb_name|gaz_gnd_id|gaz_name",
        ),
    ],
)
def test_csv_exports(spark, hostile_dir, tmp_path, query, folder, header):
    returned = rows(query(spark, hostile_dir, str(tmp_path)))
    written_header, written = read_csv(tmp_path / folder)
    assert "|".join(written_header) == header
    assert sorted(written) == sorted(
        ["" if v is None else str(v) for v in row] for row in returned
    )


def test_concordance_rerun_overwrites_previous_output(spark, hostile_dir, tmp_path):
    first_df, second_df = (
        links.tiered_concordance(spark, hostile_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        row_multiset(Store(spark, tmp_path).snapshot()["concordance"])
        == row_multiset(first_df)
        == row_multiset(second_df)
    )


def test_enriched_places_are_written_with_gazetteer_schema(spark, sample_dir, tmp_path):
    returned = rows(links.export_enriched_places(spark, sample_dir, str(tmp_path)))
    lines = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    written = {place["gazId"]: place for place in map(json.loads, lines)}
    assert len(lines) == len(returned) > 0
    for gaz_id, *ids, new_names in returned:
        assert written[str(gaz_id)]["names"] == [{"title": name} for name in new_names]
        assert written[str(gaz_id)]["identifiers"] == [
            {"value": value, "context": context}
            for value, context in zip(ids, ("GND-ID", "loc", "viaf", "wikidata"))
            if value is not None
        ]


def test_validation_quarantines_rejected_records(spark, hostile_dir, tmp_path):
    validated_df = deliveries.validate_dumps(spark, hostile_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path))
    rejected_df = validated_df.filter("outcome IN ('malformed', 'no_id', 'bad_id')")
    assert row_multiset(quarantine_df, "source", "seq", "outcome") == row_multiset(
        rejected_df, "source", "seq", "outcome"
    )
    assert ("bad_id", '{"gazId": -4}') in rows(quarantine_df, "outcome", "raw")
