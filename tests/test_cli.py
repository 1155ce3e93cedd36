"""End-to-end CLI tests, from two JSON dumps to the reports, with hand-computed expected results."""

import json

import pytest

from placelink.cli import main
from placelink.sources.store import Store
from placelink.sources.vocabulary import PUBLISHED_VOCABULARY
from tests.helpers import read_csv, rows
from tests.made_up import node, make_place, write_tables

PREFIXES = PUBLISHED_VOCABULARY.same_as_prefixes

# Both dumps are synthetic; the IDs do not refer to real records.
PLACES = [
    make_place(
        "10",
        "Koeln",
        ["Cologne", None],
        [("GND-ID", "40-1"), ("geonames", "111"), ("zenon-systemnr", "0012")],
    ),
    make_place(9, "Roma", ["Rome"], [("GND-ID", "5-2"), ("GND-ID", "5-9")]),
    make_place("11", "Rom", identifiers=[("gnd-id", "5-2")]),
    make_place("12", "Athens <Attica>", ["Athina"]),
    {"gazId": "0"},
    {"gazId": 0},
    {"prefName": {"title": "Nowhere"}},
]
SAME_AS = [
    PREFIXES["owl_geonames"] + "110",
    PREFIXES["owl_geonames"] + "111/",
    PREFIXES["owl_gnd"] + "39-0",
    PREFIXES["owl_viaf"] + "1234567890123456789012",
]
NODES = [
    [
        node(
            "40-1",
            "Köln",
            ["Cologne", "Colonia", ""],
            SAME_AS,
            ["(X)39-0", "()x", ""],
            PUBLISHED_VOCABULARY,
        ),
        node("40-1/about", vocabulary=PUBLISHED_VOCABULARY),
        {},
    ],
    [
        node("5-2", "Rom", ["Roma"], vocabulary=PUBLISHED_VOCABULARY),
        node("7-4", vocabulary=PUBLISHED_VOCABULARY),
    ],
    [],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cli")
    (folder / "gaz.json").write_text(json.dumps(PLACES, indent=2))
    (folder / "dnb.json").write_text(json.dumps(NODES))
    run(
        "import",
        folder / "store",
        "--gaz",
        folder / "gaz.json",
        "--dnb",
        folder / "dnb.json",
        "--old-numbers",
    )
    run("match", folder / "store", "--meta", "--distances")
    run("match", folder / "store", "--names", "--parts", 2)
    return folder


def run(command, store_path, *args):
    main([command, "--store", str(store_path), *map(str, args)])


def test_imported_tables(spark, folder):
    snapshot = Store(spark, folder / "store").snapshot()
    assert sorted(rows(snapshot["gaz_meta"], "id", "gaz_id")) == [
        (1, 10),
        (2, 9),
        (3, 11),
        (4, 12),
        (5, 0),
    ]
    assert sorted(rows(snapshot["gaz_name"], "id", "title")) == [
        (1, "Cologne"),
        (2, None),
        (3, "Rome"),
        (4, "Athina"),
    ]
    assert sorted(rows(snapshot["gaz_ident_gnd"])) == [
        (1, 10, "40-1"),
        (2, 9, "5-2"),
        (3, 9, "5-9"),
    ]
    assert rows(snapshot["gaz_ident_zenon_systemnr"]) == [(1, 10, "0012")]
    assert min(rows(snapshot["dnb_meta"])) == (
        1,
        "40-1",
        "Köln",
        111,
        "39-0",
        None,
        "1234567890123456789012",
        None,
    )
    assert sorted(rows(snapshot["dnb_name"])) == [
        (1, 1, "Cologne"),
        (2, 1, "Colonia"),
        (3, 2, "Roma"),
    ]
    assert sorted(rows(snapshot["dnb_old_auth"])) == [
        (1, 1, "(X)39-0", "X", "39-0"),
        (2, 1, "()x", None, None),
    ]


def test_reports(folder, tmp_path):
    def export_report(*args):
        run("export", folder / "store", "--output", tmp_path, *args)
        return ["|".join(row) for row in read_csv(tmp_path)[1]]

    assert export_report("--meta") == [
        "40-1|Köln|40-1|Koeln|1.0",
        "5-2|Rom|5-2|Roma|0.941666667",
    ]
    assert export_report("--names") == [
        "40-1|Köln|Cologne|40-1|Koeln|Cologne|1.0",
        "5-2|Rom|Roma|5-2|Roma|Rome|0.883333333",
    ]
    assert (
        export_report("--meta", "--threshold", 1)
        == export_report("--meta", "--limit", 1)
        == ["40-1|Köln|40-1|Koeln|1.0"]
    )
    assert export_report("--names", "--threshold", 1) == []


def test_sql(folder, tmp_path):
    query = (
        "SELECT dnb_id, gaz_id FROM dnb_meta JOIN gaz_meta ON pref_name = pref_title"
    )
    run("sql", folder / "store", query, "--output", tmp_path)
    assert read_csv(tmp_path) == (["dnb_id", "gaz_id"], [["5-2", "11"]])


def test_page(folder, tmp_path):
    run("page", folder / "store", "--gaz", "--output", tmp_path / "pages")
    table_rows = (
        (tmp_path / "pages/gaz-00001.html")
        .read_text(encoding="utf-8")
        .split("<tr>")[2:]
    )
    assert [row.split("</td>")[0] for row in table_rows] == [
        f"<td>{n}" for n in (0, 9, 10, 11, 12)
    ]
    assert "<td>Athens &lt;Attica&gt;</td><td>None</td>" in table_rows[-1]


def test_analysis(spark, folder, tmp_path):
    run("analyze", folder / "store", "unlinked", "--output", tmp_path)
    assert rows(spark.read.parquet(str(tmp_path))) == [("7-4", None, 0)]


def test_compaction_removes_duplicates_from_repeated_import(
    spark, folder, tmp_path, capsys
):
    main(
        [
            "convert",
            "--dnb",
            str(folder / "dnb.json"),
            "--output",
            str(tmp_path / "lines"),
        ]
    )
    run("import", tmp_path / "store", "--dnb", folder / "dnb.json")
    run("import", tmp_path / "store", "--dnb", tmp_path / "lines", "--json-lines")
    counts = json.loads(capsys.readouterr().out.splitlines()[-1])["dnb"]
    assert (counts["imported"], counts["ignored"], counts["no_id"]) == (3, 1, 1)

    store = Store(spark, tmp_path / "store")
    run("compact", store.root)
    duplicated, compacted = (
        sorted(rows(store.snapshot(n)["dnb_name"])) for n in (2, 3)
    )
    assert [parent_id for _, parent_id, _ in duplicated] == [1, 1, 2, 1, 1, 2]
    assert compacted == duplicated[:3]


def test_merge_keeps_latest_version(spark, tmp_path):
    versions = [
        (seq, None, json.dumps(make_place(7, title)))
        for seq, title in enumerate(["Rom", "Roma"])
    ]
    write_tables(tmp_path, gaz_dump=versions)
    run("merge", tmp_path / "store", "--gaz", tmp_path / "gaz_dump.parquet")
    assert rows(Store(spark, tmp_path / "store").snapshot()["gaz_meta"]) == [
        (1, 7, "Roma", None)
    ]


def test_invalid_arguments_are_rejected(folder, tmp_path):
    with pytest.raises(SystemExit):
        run("export", folder / "store", "--output", tmp_path, "--meta", "--names")
    with pytest.raises(SystemExit, match="no store"):
        run("match", tmp_path)
