from placelink.plans.citations import repair_cited_identifiers
from tests import made_up
from tests.helpers import rows

# Synthetic citations of record "12345-X", mapped to the expected repair type (None: no repair).
MALFORMED_CITATIONS = {
    " 12345-X\t": "format",
    "12345-x": "format",
    "https://authority.example/gnd/12345-X/": "format",
    "12945-X": "typo",
    "1245-X": "typo",
    "123455-X": "typo",
    "13245-X": "typo",
    "19945-X": None,
    "12345-X": None,
    " ": None,
    None: None,
}


def test_id_typos_are_repaired_only_when_names_match(spark, tmp_path):
    citations = [
        (gaz_id, gnd_id) for gaz_id in (1, 2) for gnd_id in MALFORMED_CITATIONS
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        dnb_meta=[(1, "12345-X", "Köln"), (2, "12745-X", "Rom")],
        gaz_meta=[(1, 1, "Koeln"), (2, 2, "Athen")],
        gaz_ident_gnd=[(n, *citation) for n, citation in enumerate(citations)],
    )
    repairs = rows(
        repair_cited_identifiers(spark, data_dir),
        "gaz_id",
        "gnd_id",
        "repair",
        "dnb_id",
    )
    assert sorted(repairs) == sorted(
        (gaz_id, gnd_id, MALFORMED_CITATIONS[gnd_id], "12345-X")
        for gaz_id, gnd_id in citations
        if MALFORMED_CITATIONS[gnd_id] == "format"
        or (MALFORMED_CITATIONS[gnd_id] and gaz_id == 1)
    )
