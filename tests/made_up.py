"""Test data builders. All names, IDs and malformed texts here are synthetic."""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placelink.schemas import SCHEMAS
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY, Vocabulary

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

HOT_NAME = "Neustadt"
HOT_RECORD = "1-1"
HOT_PLACE = 5
HOT_GEONAMES = 700
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "a",
        "ъ",
        "Rom",
        "rom",
        "Roma",
        " Rom ",
        "ROM",
        "(Rom)",
        "Rom, Stadt",
    ),
    *(
        "Köln",
        "Koeln",
        unicodedata.normalize("NFD", "Köln"),
        "Köln (Rhein)",
        "Köln <Rhein>",
    ),
    *(
        "Αθήνα",
        "Athina",
        "Щёлково",
        "Shchelkovo",
        "القاهرة",
        "القاهره",
        "北京市",
        "北京",
        "𠀀𠀁𠀂",
    ),
    *(
        "Neustadt a",
        "Neustadt b",
        "Neustedt",
        "Heustadt",
        "Anmentque",
        "Aioumente",
        "#Au",
    ),
    *(
        'Pi|pe "Tal"',
        'Pi|pe "Tel"',
        "Back\\slash",
        "Two\nLines",
        "Two\rLines",
        "Tab\tTown",
    ),
    *("Lang" + "enau und " * 40, "Lang" + "enau und " * 39 + "so"),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table's rows to a Parquet file in `folder`, using its declared schema."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        fields = [field.split() for field in SCHEMAS[table_name].split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def make_place(gaz_id, title=None, names=(), identifiers=(), language=None) -> dict:
    return {
        "gazId": gaz_id,
        "prefName": {"title": title, "language": language},
        "names": [{"title": name, "language": language} for name in names],
        "identifiers": [
            {"context": context, "value": value} for context, value in identifiers
        ],
    }


def node(
    dnb_id,
    name=None,
    variants=(),
    same_as=(),
    old_numbers=(),
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
) -> dict:
    return {
        "@id": vocabulary.record_prefix + dnb_id,
        vocabulary.preferred_names: [{"@value": name}],
        vocabulary.variant_names: [{"@value": value} for value in variants],
        vocabulary.old_numbers: [{"@value": value} for value in old_numbers],
        vocabulary.same_as: [{"@id": uri} for uri in same_as],
    }


def similar_words(seed: int, count: int, alphabet: str = "abenrst Kö北") -> list[str]:
    """Generate words of varying length, most within a few edits of an earlier word."""
    rng, words = random.Random(seed), []
    while len(words) < count:
        if not words or rng.random() < 0.3:
            letters = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 8, 12, 20, 70]))
        else:
            letters = list(rng.choice(words))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randint(0, len(letters))
                replaced = letters[pos : pos + rng.randint(0, 2)]
                replacement = rng.choice([replaced[::-1], [], rng.choices(alphabet)])
                letters[pos : pos + len(replaced)] = replacement
        words.append("".join(letters))
    return words


def adversarial_tables() -> dict[str, list[tuple]]:
    """Generate all input tables with skew: a third of rows share one name, record, place and external ID."""
    rng = random.Random(7)
    record_ids = [f"{n}-{n % 7}" for n in range(2, 60)] + [""]
    place_ids = [*range(6, 60), 0, 2**40]

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_name():
        return skewed_choice(HOT_NAME, EDGE_CASE_NAMES)

    def random_record_id():
        return skewed_choice(HOT_RECORD, record_ids)

    def random_gnd_ref():
        return skewed_choice(
            HOT_RECORD, [*record_ids, None, " 2-2", *[f"old-{n}" for n in range(12)]]
        )

    def random_geonames_id():
        return skewed_choice(HOT_GEONAMES, [None] * 30 + list(range(701, 730)))

    def random_language():
        return rng.choice(["deu", "deu", "ita", "DEU", "de", "", None])

    def random_timestamp():
        return rng.choice(
            [
                None,
                datetime(2024, 1, 1, tzinfo=UTC)
                + timedelta(hours=13 * rng.randrange(6)),
            ]
        )

    def random_list(factory):
        return [factory() for _ in range(rng.randrange(4))]

    def make_rows(count, factory):
        rows = [(2 * n + 1, *factory()) for n in range(count)]
        return rng.sample(rows, count)

    def make_dump(count, factory, edge_cases):
        texts = [
            json.dumps(
                factory(), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
            )
            for _ in range(count)
        ]
        texts += [
            None,
            "",
            "[]",
            "null",
            "{}",
            texts[0][:-9],
            texts[1] + "x",
            f"[{texts[2]}]",
            *edge_cases,
        ]
        positions = [*rng.sample(range(-2000, 9000), len(texts) - 1), 2**21]
        return zip(positions, rng.sample(texts, len(texts)))

    def random_place():
        identifiers = [
            *random_list(lambda: ("GND-ID", random_gnd_ref())),
            *random_list(
                lambda: (
                    "geonames",
                    rng.choice([random_geonames_id(), "007/", "7//", "x", "9" * 20]),
                )
            ),
            *random_list(
                lambda: (
                    rng.choice(["zenon-systemnr", "zenon-thesaurus", "gnd-id", None]),
                    "01",
                )
            ),
        ]
        gaz_id = skewed_choice(
            HOT_PLACE,
            [*place_ids, *map(str, range(50, 90)), "0", "", "007", "1.5", None, 2**63],
        )
        return make_place(
            gaz_id,
            random_name(),
            random_list(random_name),
            identifiers,
            random_language(),
        )

    def random_node():
        prefixes = [
            *EXAMPLE_VOCABULARY.same_as_prefixes.values(),
            "http://geonames.example/",
        ]
        same_as = random_list(
            lambda: rng.choice(prefixes)
            + rng.choice(["12", "0012/", "", "2-2", "9" * 22])
        )
        old_numbers = random_list(
            lambda: rng.choice(
                ["(X)old-1", "(a)(b)c", "()x", "x(a)b", "(a)", "(\n)\n", "", None]
            )
        )
        dnb_id = skewed_choice(
            HOT_RECORD, [*record_ids, *[f"{n}-0" for n in range(90, 130)], "2-2/about"]
        )
        return node(
            dnb_id, random_name(), random_list(random_name), same_as, old_numbers
        )

    def random_old_auth_row():
        gnd_id = rng.choice([None, "", "3-3", *[f"old-{n}" for n in range(20)]])
        return rng.randrange(200), f"(X){gnd_id}", gnd_id and "X", gnd_id

    def random_dnb_meta_row():
        ref_id = rng.choice([None] * 40 + record_ids + ["old-3"])
        return (
            random_record_id(),
            random_name(),
            random_geonames_id(),
            ref_id,
            rng.choice([None, "n1"]),
            "1" * 22,
            None,
        )

    def random_candidate_pair():
        verdict = rng.choice([None, True, False])
        return (
            random_record_id(),
            skewed_choice(HOT_PLACE, place_ids),
            random_name(),
            random_name(),
            random_timestamp(),
            verdict,
        )

    candidate_pairs = make_rows(200, random_candidate_pair)
    edge_case_places = [
        '{"gazId": 0.0}',
        '{"gazId": -4}',
        '{"gazId": true}',
        '{"gazId": 77, "names": [null, {}]}',
    ]
    edge_case_nodes = [
        '{"@id": ""}',
        '{"@id": null}',
        '{"@id": "_:b0"}',
        '{"@id": "http://authority.example/gnd/1"}',
    ]
    return {
        "gaz_dump": [
            (seq, random_timestamp(), raw)
            for seq, raw in make_dump(70, random_place, edge_case_places)
        ],
        "dnb_dump": [
            (seq, seq // 300, random_timestamp(), raw)
            for seq, raw in make_dump(70, random_node, edge_case_nodes)
        ],
        "gaz_meta": make_rows(
            90,
            lambda: (
                skewed_choice(HOT_PLACE, place_ids),
                random_name(),
                random_language(),
            ),
        ),
        "gaz_name": make_rows(
            80,
            lambda: (
                skewed_choice(HOT_PLACE, place_ids),
                random_name(),
                random_language(),
            ),
        ),
        "gaz_ident_gnd": make_rows(
            45, lambda: (skewed_choice(HOT_PLACE, place_ids), random_gnd_ref())
        ),
        "gaz_ident_geonames": make_rows(
            45, lambda: (skewed_choice(HOT_PLACE, place_ids), random_geonames_id())
        ),
        "dnb_meta": make_rows(100, random_dnb_meta_row),
        "dnb_name": make_rows(
            90, lambda: (skewed_choice(1, range(200)), random_name() or "Au")
        ),
        "dnb_old_auth": make_rows(50, random_old_auth_row),
        "candidate_pairs": candidate_pairs
        + candidate_pairs[:20]
        + candidate_pairs[:1] * 100,
    }
