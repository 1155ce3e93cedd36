"""Apply reviewers' verdicts on proposed pairs to the gazetteer's citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from placelink.operators.numbering import add_row_numbers
from placelink.operators.skew import lookup_join
from placelink.plans import entries
from placelink.schemas import get_column_names
from placelink.sources.store import Store, open_working_store
from placelink.sources.tables import ParquetFolder
from placelink.workspace import materialize, scratch_scope

_CITATIONS_TABLE = "gaz_ident_gnd"
_LINK_KEY_COLUMNS = ["gaz_id", "gnd_id"]


def count_link_votes(proposals: DataFrame) -> DataFrame:
    """Count ``n_true`` and ``n_false`` per place and record (``gnd_id``), one vote per proposal."""
    votes = proposals.filter("verdict IS NOT NULL").select(
        "pair_id", "gaz_id", "dnb_id", "verdict"
    )
    return (
        votes.distinct()
        .groupBy("gaz_id", col("dnb_id").alias("gnd_id"))
        .agg(
            expr("count_if(verdict) AS n_true"),
            expr("count_if(NOT verdict) AS n_false"),
        )
    )


def apply_verdicts(store: Store, proposals: DataFrame) -> DataFrame:
    """Remove rejected citations and add confirmed links, by majority vote.

    A tie changes nothing, and a link is added only if both its place and its record are stored.
    Returns every existing and new citation with its vote counts and its ``action``: ``kept``,
    ``removed`` or ``added``. Applying the same verdicts again is idempotent.
    """
    base = store.snapshot()
    with scratch_scope() as materialize_result:
        votes = materialize(count_link_votes(proposals))
        existing = lookup_join(
            base.with_source(_CITATIONS_TABLE), votes, _LINK_KEY_COLUMNS, "left"
        )
        existing = existing.fillna(0, ["n_true", "n_false"])
        existing = existing.withColumn(
            "action", expr("if(n_true < n_false, 'removed', 'kept')")
        )

        confirmed = entries.filter_known_places(base, votes.filter("n_true > n_false"))
        record_ids = entries.record_ids(base).toDF("gnd_id")
        confirmed = lookup_join(confirmed, record_ids, "gnd_id", "left_semi")
        missing = confirmed.join(
            base[_CITATIONS_TABLE].select(*_LINK_KEY_COLUMNS).distinct(),
            _LINK_KEY_COLUMNS,
            "left_anti",
        )
        new_id = col("position") + base.last_ids([_CITATIONS_TABLE])[_CITATIONS_TABLE]
        added = add_row_numbers(missing, _LINK_KEY_COLUMNS).withColumns(
            {"id": new_id, "action": lit("added")}
        )
        result = materialize_result(entries.union_all([existing, added]))
    remaining = result.filter("action != 'removed'").select(
        *get_column_names(_CITATIONS_TABLE), "source_seq"
    )
    store.commit(base, overwrite={_CITATIONS_TABLE: remaining})
    return result.select(
        *get_column_names(_CITATIONS_TABLE), "action", "n_true", "n_false"
    )


def apply_review_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the verdicts in ``candidate_pairs`` and return the action taken on each citation."""
    proposals = ParquetFolder(spark, data_dir).read("candidate_pairs")
    return apply_verdicts(open_working_store(spark, output, data_dir), proposals)
