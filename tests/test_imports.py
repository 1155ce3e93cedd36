import json

import pytest

from placelink.plans import maintenance, merges, reviews
from placelink.schemas import get_column_names
from placelink.sources.store import open_working_store
from tests import made_up
from tests.helpers import row_multiset, rows


@pytest.fixture
def store(spark, tmp_path, hostile_dir):
    return open_working_store(spark, str(tmp_path / "store"), hostile_dir)


def table_contents(snapshot, tables, first_column=0):
    return {
        table: row_multiset(snapshot[table], *get_column_names(table)[first_column:])
        for table in tables
    }


def test_deduplication_is_idempotent(store):
    before = store.snapshot()
    maintenance.deduplicate_store(store)
    after_first_run = store.snapshot()
    deduplicated = maintenance.deduplicate_store(store)
    assert table_contents(store.snapshot(), deduplicated) == table_contents(
        after_first_run, deduplicated
    )
    assert all(set(rows(df, "n_copies")) == {(1,)} for df in deduplicated.values())
    assert row_multiset(after_first_run["dnb_meta"]) < row_multiset(before["dnb_meta"])


def test_upsert_does_not_attach_orphan_rows_to_new_record(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path / "tables",
        dnb_meta=[(1, "1-1", "Old")],
        dnb_name=[(1, 2, "Orphan")],
        dnb_dump=[(1, 1, None, json.dumps(made_up.node("2-2", "New", ["Own"])))],
    )
    for _ in range(2):
        merged_df = merges.upsert_authority_records(
            spark, data_dir, str(tmp_path / "store")
        )
        assert sorted(rows(merged_df, "id", "n_variants")) == [(1, 0), (2, 1)]


def test_applying_verdicts_is_idempotent_and_only_changes_citations(
    spark, store, hostile_dir
):
    before = store.snapshot()
    columns = get_column_names("gaz_ident_gnd")
    first_df = reviews.apply_review_verdicts(spark, hostile_dir, store.root)
    second_df = reviews.apply_review_verdicts(spark, hostile_dir, store.root)
    assert set(rows(first_df, "action")) >= {("kept",), ("added",)}
    assert set(rows(second_df, "action")) == {("kept",)}
    remaining = row_multiset(first_df.filter("action != 'removed'"), *columns)
    assert (
        row_multiset(store.snapshot()["gaz_ident_gnd"])
        == row_multiset(second_df, *columns)
        == remaining
    )
    new_segments = store.snapshot().added_since(before).segments
    assert [table for table, segments in new_segments.items() if segments] == [
        "gaz_ident_gnd"
    ]
