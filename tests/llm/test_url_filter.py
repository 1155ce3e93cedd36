import random

import pytest
from pyspark.sql.functions import col

from placelink.llm import bloom, queries
from placelink.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tests.helpers import executed_plan, rows


def test_bloom_cascade_is_exact_on_universe_despite_undersized_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "BITS_PER_KEY", 4)
    universe = spark.range(6000).selectExpr("id % 3000 AS key")
    cascade = bloom.BloomCascade.of(universe.filter("key % 7 = 0").distinct(), universe)
    assert len(cascade.levels) > 3
    matched_rows = rows(universe.filter(cascade.holds(col("key"))))
    assert sorted(key for (key,) in matched_rows) == sorted([*range(0, 3000, 7)] * 2)


@pytest.mark.parametrize("max_words", [bloom.MAX_WORDS, 1], ids=["cascades", "join"])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rng = random.Random(1)

    def random_host_and_path(max_labels: int, max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            ["/", *rng.choices("x/é", k=max_length)][: rng.randint(0, max_length)]
        )

    rules = [
        (*random_host_and_path(3, 4), rng.choice([ALLOW, BLOCK])) for _ in range(60)
    ]
    pages = [random_host_and_path(4, 6) for _ in range(600)]

    def expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, BLOCK))[2:]

    urls = [
        (n, f"http://{host.upper()}{path}?x") for n, (host, path) in enumerate(pages)
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(urls, "page_id long, url string"),
        create_rules_df(spark, rules),
        BLOCK,
    )
    assert [row[1:] for row in sorted(rows(result_df))] == [
        expected_row(*page) for page in pages
    ]


def test_handles_null_conflicting_and_invalid_rules(spark):
    pages = spark.sql("SELECT 1 AS page_id, 'http://a.org' AS url")

    def evaluate(*rules):
        return rows(
            apply_url_rules(pages, create_rules_df(spark, rules)), "rule", "verdict"
        )

    assert (
        evaluate() == evaluate((None, "", BLOCK), ("org", "", None)) == [(None, ALLOW)]
    )
    assert evaluate(("ORG", None, ALLOW), ("org", "", BLOCK)) == [("org", BLOCK)]
    with pytest.raises(ValueError, match="orgde"):
        evaluate(("org", "de", BLOCK))


def test_url_verdicts_plan_has_no_join_shuffle_or_python_udf(spark, sample_dir):
    plan = executed_plan(queries.url_verdicts(spark, sample_dir))
    assert not any(node in plan for node in ("Join", "Exchange", "Python", "Arrow"))
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan
