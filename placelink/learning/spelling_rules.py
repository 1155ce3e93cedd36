"""Learn letter substitution rules from the names of linked records and places.

Names are normalized to keys first, so the rules only cover what transliteration still misses.
Two names count as evidence if their entries are directly linked and they share a *context* (the
``frame`` column): all but one substring or, across scripts, the letter repetition pattern. Using
the context as a join key avoids a cross join of the names on each link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    least,
    log2,
    struct,
)

from placelink.functions.transliteration import core_key
from placelink.operators.skew import (
    lookup_join,
    join_shared_values,
    choose_partition_count,
)
from placelink.plans import entries
from placelink.sources.tables import ParquetFolder, Tables
from placelink.workspace import materialize, scratch_scope, stored

MAX_LETTERS = 4
MIN_SUPPORT = 2

# A context scores one bit per letter it retains or, across scripts, repeats. Matching lengths
# across scripts add this many bits.
_LENGTH_BITS = 4

# Minimum agreement between a cross-script pair's letter mappings and those of other names.
_MIN_AGREEMENT = 1 / 3

_LINK_KEYS = ["dnb_id", "gaz_id"]
_PAIR_KEYS = [*_LINK_KEYS, "record_example", "place_example"]


def spelling_rules(
    tables: Tables, min_support: int = MIN_SUPPORT, max_letters: int = MAX_LETTERS
) -> DataFrame:
    """Return substitution rules from ``letters`` to ``stands_for``.

    ``kind`` is ``spelling`` for names that differ in one substring of up to ``max_letters`` (``ph``
    and ``f``), and ``script`` for an untransliterated letter and its Latin counterpart. A rule must
    occur in at least ``min_support`` places and as many records. ``share`` is its fraction of all
    evidence for its ``letters``, and the example columns hold a supporting name pair. Names of any
    length count, but links with more name pairs need more informative contexts to rule out chance
    matches.
    """
    with scratch_scope() as keep:
        pairs = materialize(_join_names_on_context(tables, max_letters))
        evidence = _select_minimal_differences(pairs).unionByName(
            _align_cross_script_letters(pairs)
        )
        rules = evidence.groupBy("kind", "letters", "stands_for").agg(
            count_distinct("gaz_id").alias("n_places"),
            count_distinct("dnb_id").alias("n_records"),
            F.min(struct("record_example", "place_example")).alias("examples"),
        )
        rules = materialize(rules)
        totals = rules.groupBy("kind", "letters").agg(F.sum("n_places").alias("total"))
        supported = rules.filter(least("n_places", "n_records") >= min_support)
        shares = lookup_join(supported, totals, ["kind", "letters"]).selectExpr(
            "kind",
            "letters",
            "stands_for",
            "n_places",
            "n_places / total AS share",
            "examples.*",
        )
        return keep(shares)


def _join_names_on_context(tables: Tables, max_letters: int) -> DataFrame:
    """Join the names of linked entries on shared contexts, with each side's variable substring."""
    links = materialize(entries.known_links(tables))
    linked_names = (
        lookup_join(names, links.select(id_col).distinct(), id_col, "left_semi")
        .select(id_col, core_key("name").alias("key"))
        .filter("key != ''")
        .distinct()
        for id_col, names in zip(
            _LINK_KEYS, (entries.record_names(tables), entries.place_names(tables))
        )
    )
    names = stored(*linked_names)
    contexts = stored(*(_explode_contexts(keys, max_letters) for keys in names))
    pairs = join_shared_values(
        links,
        *(
            df.select(id_col, "frame", "bits").distinct()
            for id_col, df in zip(_LINK_KEYS, contexts)
        ),
    )
    for id_col, keys in zip(_LINK_KEYS, names):
        pairs = lookup_join(
            pairs,
            keys.groupBy(id_col).agg(log2(count("*")).alias(f"{id_col}_bits")),
            id_col,
        )
    pairs = pairs.filter("bits >= dnb_id_bits + gaz_id_bits").select(
        *_LINK_KEYS, "frame"
    )
    for id_col, df, side in zip(_LINK_KEYS, contexts, ("record", "place")):
        side_exprs = [
            f"filling AS {side}",
            f"after AS after_{side}",
            f"key AS {side}_example",
        ]
        substrings = df.selectExpr(id_col, "frame", "kind", *side_exprs)
        pairs = lookup_join(pairs.drop("kind"), substrings, [id_col, "frame"])
    return pairs


def _explode_contexts(names: DataFrame, max_letters: int) -> DataFrame:
    """Return a row per name and context, with its substring (``filling``) and the letter ``after``."""
    names = names.repartition(
        choose_partition_count(names.sparkSession), *names.columns
    )
    spelling_contexts = (
        names.selectExpr("*", f"explode(sequence(1, {max_letters})) AS size")
        .filter("size < length(key)")
        .selectExpr("*", "explode(sequence(1, length(key) - size + 1)) AS start")
        .selectExpr(
            *names.columns,
            "'spelling' AS kind",
            "xxhash64(left(key, start - 1), start, substr(key, start + size)) AS frame",
            "length(key) - size AS bits",
            "substr(key, start, size) AS filling",
            "substr(key, start + size, 1) AS after",
        )
        .filter(col("filling").rlike(r"\A\p{L}+\z"))
    )
    # Encode letters by their first position, and other characters by their negated code point.
    pattern_expr = r"transform(split(key, ''), c -> if(c RLIKE r'\p{L}', instr(key, c), -ascii(c)))"
    script_contexts = (
        names.filter(col("key").rlike(r"\A(\p{ASCII}+|[^a-z]+)\z"))
        .withColumn("pattern", expr(pattern_expr))
        .selectExpr(
            *names.columns,
            "'script'",
            "xxhash64(pattern)",
            f"{_LENGTH_BITS} + size(pattern) - size(array_distinct(pattern))",
            "key",
            "''",
        )
    )
    return spelling_contexts.union(script_contexts)


def _select_minimal_differences(pairs: DataFrame) -> DataFrame:
    """Keep the narrowest form of each difference, since it appears in many contexts. For insertions,
    keep the form that starts with the preceding letter, as in "nn" for "n" and "th" for "t".
    """
    record_is_longer = "struct(length(record), record) > struct(length(place), place)"
    ordered = pairs.filter("kind = 'spelling' AND record != place").selectExpr(
        "*",
        f"if({record_is_longer}, record, place) AS letters",
        f"if({record_is_longer}, place, record) AS stands_for",
    )
    is_similar = "length(stands_for) <= length(record_example) - length(record)"
    is_substitution = """left(letters, 1) != left(stands_for, 1)
        AND right(letters, 1) != right(stands_for, 1)"""
    is_insertion = (
        "left(letters, 1) = stands_for AND substr(letters, 2, 1) != after_record"
    )
    minimal = ordered.filter(
        f"{is_similar} AND (({is_substitution}) OR ({is_insertion}))"
    )
    return minimal.select("kind", "letters", "stands_for", *_PAIR_KEYS)


def _align_cross_script_letters(pairs: DataFrame) -> DataFrame:
    """Align the letters of non-Latin and Latin names that have the same repetition pattern."""
    cross_script = pairs.filter(
        "kind = 'script' AND (record RLIKE '[a-z]') != (place RLIKE '[a-z]')"
    )
    zip_expr = "arrays_zip(split(record, ''), split(place, ''))"
    letter_pairs = materialize(
        cross_script.selectExpr("kind", *_PAIR_KEYS, f"inline({zip_expr}) AS (a, b)")
        .filter("a != b")
        .selectExpr(
            "kind",
            "greatest(a, b) AS letters",
            "least(a, b) AS stands_for",
            *_PAIR_KEYS,
        )
        .distinct()
    )
    votes = letter_pairs
    for count_col, group_cols in (
        ("agreeing", ["letters", "stands_for"]),
        ("all", ["letters"]),
    ):
        counts = letter_pairs.groupBy(*group_cols).agg(
            count_distinct("gaz_id").alias(count_col)
        )
        votes = lookup_join(votes, counts, group_cols)
    agreement = votes.groupBy(*_PAIR_KEYS).agg(
        avg(col("agreeing") / col("all")).alias("share")
    )
    return letter_pairs.join(
        agreement.filter(col("share") >= _MIN_AGREEMENT), _PAIR_KEYS, "left_semi"
    )


def learn_spelling_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn letter substitution rules as candidates for the transliteration table."""
    return spelling_rules(ParquetFolder(spark, data_dir))
