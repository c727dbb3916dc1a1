"""Deduplicate rows by key, or select the top N rows per key.

Every function reduces each input partition before the shuffle, so a hot key costs no more than any other. Null is
treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str] = ("event_id",), order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the minimum `order` for each key."""
    return _pick(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str] = ("event_id",), order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the maximum `order` for each key."""
    return _pick(df, keys, order, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, with their 1-based rank in `place`.

    For limits below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark plans a filtered `row_number` as a window
    group limit on both sides of the shuffle, so each task shuffles at most `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), order).alias("_picked")
    )
    return deduped_df.select(*keys, "_picked.*")
