"""Detect heavy (skewed) keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, lit, rand, xxhash64

# One in this many rows is sampled, so heavy keys are split into chunks of roughly this size or larger.
SAMPLE_STRIDE_SETTING = "spark.cupel.skew.sampleStride"
_DEFAULT_STRIDE = 10_000

# Cap on sampled rows across all heavy keys. This bounds the size of everything derived from the sample.
MAX_SAMPLES = 50_000

# Keys with fewer sampled rows are not split.
_MIN_HEAVY_KEY_SAMPLES = 4

# Splitting into smaller chunks is not worth the overhead.
_MIN_STRIDE = 16


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a fixed-size value. A collision only causes a non-skewed key to be treated as heavy."""
    return xxhash64(lit(0), *keys)


def compute_sample_stride(df: DataFrame) -> int:
    """Count the rows and return the stride at which a key is considered heavy once it would fill an average task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_MIN_STRIDE, df.count() // (num_partitions * _MIN_HEAVY_KEY_SAMPLES))


def sample_heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | None = None,
    stride: int | None = None,
) -> dict[int, list]:
    """Randomly sample rows and map each heavy key's `key_hash` to the `value` of each of its sampled rows.

    Heavy keys are identified by estimated row count, regardless of their share of the input. A `stride` below the
    session setting also detects keys with fewer rows, which is useful for wide rows. The sample only affects how
    work is partitioned, never the results.
    """
    max_stride = int(
        df.sparkSession.conf.get(SAMPLE_STRIDE_SETTING, str(_DEFAULT_STRIDE))
    )
    stride = min(stride or max_stride, max_stride)
    hashed = df.select(
        key_hash(keys).alias("key"),
        (lit(0) if value is None else value).alias("detail"),
    )
    sample = hashed.sample(1 / stride, seed=1).withColumn(
        "rows", count("*").over(Window.partitionBy("key"))
    )
    heavy_samples = (
        sample.filter(col("rows") >= _MIN_HEAVY_KEY_SAMPLES)
        .orderBy(rand(seed=2**40))
        .limit(MAX_SAMPLES)
    )
    return dict(heavy_samples.groupBy("key").agg(collect_list("detail")).collect())


def is_heavy_key(keys: Sequence[str], heavy_key_hashes: Iterable[int]) -> Column:
    """Return whether a row's key is one of the heavy keys detected by `sample_heavy_keys`."""
    return key_hash(keys).isin(*heavy_key_hashes)
