import gzip
import json
import random

import pytest
from placelink.sources import dumps
from placelink.sources.vocabulary import EXAMPLE_VOCABULARY
from tests import made_up
from tests.helpers import rows

# Synthetic (raw JSON, expected outcome, expected gaz_id) cases, many deliberately invalid.
PLACE_OUTCOMES = [
    ('{"gazId": "0"}', "accepted", 0),
    (' {"gaz\\u0049d": "007"}\n', "accepted", 7),
    ('{"gazId": 9223372036854775807}', "accepted", 2**63 - 1),
    ('{"gazId": 1, "gazId": 2}', "accepted", 2),
    ('{"names": "no array", "prefName": [], "gazId": 3}', "accepted", 3),
    *(
        (f'{{"gazId": {value}}}', "no_id", None)
        for value in ("0", "0.0", "-0", '""', "null")
    ),
    ('{"gazid": 1, "nested": {"gazId": 1}}', "no_id", None),
    *(
        (f'{{"gazId": {value}}}', "bad_id", None)
        for value in (
            "9223372036854775808",
            "-1",
            "1.0",
            "1e2",
            '" 1"',
            '"1\\n"',
            '"١"',
            "false",
            "[1]",
        )
    ),
    *(
        (raw, "malformed", None)
        for raw in (
            None,
            "",
            "null",
            "7",
            "[]",
            '[{"gazId": 1}]',
            "{'gazId': 1}",
            '{"gazId": 01}',
        )
    ),
    *(
        ('{"gazId": 1}' + suffix, "malformed", None)
        for suffix in ("x", "}", "]}", "{}", ",{}", ",")
    ),
    *(
        ('{"gazId": 1' + suffix, "malformed", None)
        for suffix in ("", ",}", ',"a":NaN}', ',"a":"\t"}')
    ),
    ('{"gazId": 1, "names": [{"title": tru}, {}]}', "malformed", None),
    ('{"gazId":"1"},{"placelink_end":true}]} junk', "malformed", None),
    ('{"gazId":"1"}],"placelink_items":[{"gazId":"2"}', "malformed", None),
]


def make_dump_df(spark, raw_texts):
    return spark.createDataFrame(list(enumerate(raw_texts)), "seq BIGINT, raw STRING")


def collect_raw_texts(dump_df) -> list[str]:
    return [raw for _, raw in sorted(rows(dump_df))]


@pytest.fixture
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 257)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


@pytest.fixture(scope="module")
def tricky_elements():
    """Return serialized objects whose strings contain many JSON structural characters."""
    rng = random.Random(4)

    def random_string(length):
        return "".join(rng.choices('{{{}[],"\\ö北 \n', k=length))

    objects = [
        {random_string(3): [random_string(rng.choice([2, 30, 400])), {"n": [[n]]}]}
        for n in range(25)
    ]
    json_texts = [
        json.dumps(obj, ensure_ascii=False, indent=rng.choice([None, 1]))
        for obj in objects
    ]
    return [
        *json_texts,
        "{}",
        '{"exact": 1.10000000000000000000001e400, "\\u0041": 1234567890123456789012}',
    ]


def test_parse_places_assigns_expected_outcomes(spark):
    parsed_df = dumps.parse_places(
        make_dump_df(spark, [raw for raw, _, _ in PLACE_OUTCOMES])
    )
    assert rows(parsed_df, "raw", "outcome", "gaz_id") == PLACE_OUTCOMES


def test_invalid_array_elements_do_not_affect_valid_elements(spark):
    def inject_invalid_elements(record: dict) -> list[str]:
        invalid_elements = [
            "x",
            7,
            [{"title": "C", "@value": "C"}],
            '{"title": "D", "@value": "D"}',
        ]
        array_fields = {
            key: [v[0], *invalid_elements, *v[1:]]
            for key, v in record.items()
            if isinstance(v, list)
        }
        return [json.dumps(record | array_fields)]

    contexts = [context for context, _ in dumps.IDENTIFIER_TABLES.values()]
    place = made_up.make_place(
        1, "P", ["A", "B"], [(context, 12) for context in contexts]
    )
    (parsed,) = dumps.parse_places(
        make_dump_df(spark, inject_invalid_elements(place))
    ).collect()
    assert [name.title for name in parsed.gaz_name] == [
        "A",
        None,
        None,
        None,
        None,
        "B",
    ]
    assert [
        str(row[0]) for table in dumps.IDENTIFIER_TABLES for row in parsed[table]
    ] == ["12"] * 4

    same_as = ["unknown", EXAMPLE_VOCABULARY.same_as_prefixes["owl_viaf"] + "5"]
    node = made_up.node("1-1", "R", ["A", "B"], same_as, ["(X)1", "2"])
    (parsed,) = dumps.parse_records(
        make_dump_df(spark, inject_invalid_elements(node))
    ).collect()
    assert (parsed.pref_name, parsed.owl_viaf) == ("R", "5")
    assert [row[0] for row in parsed.dnb_name + parsed.dnb_old_auth] == [
        "A",
        "B",
        "(X)1",
        "2",
    ]
