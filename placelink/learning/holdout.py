"""Train/test split of labelled rows by place, so that models are evaluated on unseen places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HOLDOUT_MODULUS = 5


def split(is_labelled: Column) -> Column:
    """Assign ``open`` if unlabelled, ``test`` if ``gaz_id`` is a multiple of 5, else ``train``."""
    is_holdout = col("gaz_id") % HOLDOUT_MODULUS == 0
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("open")
    )
