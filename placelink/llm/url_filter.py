"""URL allowlists and blocklists, evaluated per row with Bloom filter cascades."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from placelink.llm import bloom
from placelink.operators.skew import lookup_join
from placelink.workspace import materialize_with

ALLOW, BLOCK = "allow", "block"

# These bound the number of rule shapes (host label count, path length) sent to every task.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Convert a short list of (host, path, verdict) to a DataFrame for ``apply_url_rules``."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<host: string, path: string, verdict: string>>"
    return spark.range(1, numPartitions=1).select(inline(rows.cast(schema)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule wins, with ties broken by the longer host; a rule
    listed with both verdicts blocks. If none matches, the rule is null and the verdict is
    ``default_verdict``.

    A URL's lookup keys are the host suffixes and path prefixes that could equal some rule. One
    cascade, whose universe is the keys of all pages, tests exactly which keys are rules, and a
    second tests which of those allow. Pages are therefore scanned twice and never shuffled. If the
    rule count exceeds ``bloom.capacity()``, a join is used instead, with the same result.

    A null URL, or one without ``://``, has an empty host and path. Null and duplicate ids are
    preserved. A rule with a null host or verdict is ignored and a null path matches every path; any
    other malformed rule raises ``ValueError``. Other columns are ignored, and empty input returns
    no rows.
    """
    valid_rules, n_rules, shapes_json = _validate_rules(rules)
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    match_rules = (
        _match_with_bloom_cascades if n_rules <= bloom.capacity() else _match_with_join
    )
    matched = match_rules(parsed_urls, _build_lookup_keys(shapes_json), valid_rules)
    verdict = (
        when(isnull("rule"), default_verdict)
        .when(col("allows"), ALLOW)
        .otherwise(BLOCK)
    )
    return matched.select(*parsed_urls.columns, "rule", verdict.alias("verdict"))


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int, str]:
    """Return the deduplicated rules (``key``, ``allows``), their count and their shapes as JSON."""
    normalized = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    n_labels = size(split("host", r"\."))
    path_length = length("path")
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("path").rlike(r"^(/|\z)")
    is_valid &= ~col("host").contains("/") & (n_labels <= MAX_HOST_LABELS)
    is_valid &= path_length <= MAX_PATH_LENGTH
    shape = struct(n_labels.alias("labels"), path_length.alias("length"))
    deduplicated = normalized.groupBy(
        concat("host", "path").alias("key"), shape.alias("shape")
    ).agg(
        bool_and(col("verdict") == ALLOW).alias("allows"),
        bool_and(is_valid).alias("sound"),
    )
    materialized, metrics = materialize_with(
        deduplicated,
        rules=count("*"),
        malformed=expr("min(IF(sound, NULL, key))"),
        shapes=expr("to_json(sort_array(collect_set(IF(sound, shape, NULL))))"),
    )
    if metrics["malformed"] is not None:
        raise ValueError(f"malformed URL rule: {metrics['malformed']!r}")
    return materialized.select("key", "allows"), metrics["rules"], metrics["shapes"]


def _build_lookup_keys(shapes_json: str) -> Column:
    """Build the array of keys that a rule of each shape would need to match the row's URL."""
    shapes = from_json(lit(shapes_json), "array<struct<labels: int, length: int>>")

    def build_key(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(suffix, left("path", shape["length"]))

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["length"] <= length("path")
    )
    return array_distinct(transform(applicable_shapes, build_key))


def _precedence(key: Column) -> Column:
    host_length = length(substring_index(key, "/", 1))
    return struct(
        length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _match_with_bloom_cascades(
    parsed_urls: DataFrame, keys: Column, rules: DataFrame
) -> DataFrame:
    rule_cascade = bloom.BloomCascade.of(
        rules, parsed_urls.select(explode(keys).alias("key"))
    )
    allow_cascade = bloom.BloomCascade.of(rules.filter("allows"), rules)
    best_match = array_max(transform(F.filter(keys, rule_cascade.holds), _precedence))
    with_rule = parsed_urls.withColumn("rule", best_match["key"])
    return with_rule.withColumn("allows", allow_cascade.holds(col("rule")))


def _match_with_join(
    parsed_urls: DataFrame, keys: Column, rules: DataFrame
) -> DataFrame:
    url_cols = ["host", "path"]
    url_keys = parsed_urls.select(*url_cols).distinct().withColumn("key", explode(keys))
    rank = _precedence(col("key"))
    matches = lookup_join(url_keys, rules, "key").groupBy(*url_cols)
    best_matches = matches.agg(
        F.max(rank)["key"].alias("rule"), max_by("allows", rank).alias("allows")
    )
    return lookup_join(parsed_urls, best_matches, url_cols, "left")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
