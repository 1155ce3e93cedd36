"""Name similarity scoring and helpers for comparing scores with thresholds."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, ceil, col, floor
from pyspark.sql.types import DoubleType

from placelink.functions.jaro_winkler import SCORE_DECIMALS, score_columns
from placelink.functions.transliteration import keys_of

DEFAULT_THRESHOLD = 0.8


def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute ``jaro_winkler(name_key(left), name_key(right))`` in one Python worker round trip."""

    def score_batch(left_names: pa.Array, right_names: pa.Array) -> pa.Array:
        return score_columns(keys_of(left_names), keys_of(right_names))

    return arrow_udf(score_batch, DoubleType()).asNondeterministic()(left, right)


def floor_percent(score_col: str, strictly: bool = False) -> Column:
    """Return the largest integer percentage at or below the score (below it, if ``strictly``).

    Uses decimal arithmetic because 0.58 * 100 is slightly less than 58 in floating point.
    """
    percent = (
        col(score_col).cast(f"decimal({SCORE_DECIMALS + 1}, {SCORE_DECIMALS})") * 100
    )
    return (ceil(percent) - 1 if strictly else floor(percent)).cast("int")
