"""Approximate analytics in bounded memory: sketches and a stratified sample of the gold table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from cupel.analytics.operations import LAG_PERCENTILES
from cupel.functions import times
from cupel.operators.dedup import top_per_key
from cupel.operators.joins import join_null_safe

# 2^15 registers: a standard error of 0.6% in at most 32 KB.
_HLL_PRECISION = 15

# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2_000

# The frequent-items sketch overcounts by at most 3.5 times the row count divided by this value.
_MAX_TRACKED_KEYS = 10_000

# Per-task frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def daily_reach_sketches(gold: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of companies and users per event type and day."""

    def hll_sketch(name: str) -> Column:
        # Hash first: the sketch would skip empty strings, which are valid ids here.
        return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _HLL_PRECISION)

    return gold.groupBy(
        "event_type", times.utc_day("created_at").alias("event_day")
    ).agg(
        count("*").alias("event_count"),
        hll_sketch("company_id").alias("companies"),
        hll_sketch("user_id").alias("users"),
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per event type and week. All-time rows have a null week."""
    weekly = sketches.withColumn("week_start", trunc("event_day", "week"))
    return weekly.groupingSets(
        [("event_type", "week_start"), ("event_type",)], "event_type", "week_start"
    ).agg(
        F.sum("event_count").alias("event_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("companies", "users")
        ),
    )


def processing_lags(gold: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag between event time and processing time, per event type and week."""
    event_ms = col("timestamp_ms")
    processed_ms = col("processed_at")
    lag = processed_ms - event_ms
    quantiles = [percent / 100 for percent in LAG_PERCENTILES.values()]
    lag_stats = (
        gold.filter(
            times.is_valid_epoch_ms(event_ms) & times.is_valid_epoch_ms(processed_ms)
        )
        .groupBy("event_type", times.utc_week("created_at").alias("week_start"))
        .agg(
            count("*").alias("event_count"),
            percentile_approx(lag, quantiles, _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
            F.max(lag).alias("max_lag_ms"),
        )
    )
    percentiles = (
        get("percentiles", index).alias(name)
        for index, name in enumerate(LAG_PERCENTILES)
    )
    return lag_stats.select(
        "event_type", "week_start", "event_count", *percentiles, "max_lag_ms"
    )


def heavy_partition_keys(gold: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find hot partition keys with roughly `min_share` of the rows or more, using a frequent-items sketch.

    The sketch's error bound, under 0.04% of the rows, holds regardless of input order and partitioning.
    """
    keyed = gold.filter(isnotnull("partition_key")).withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    )
    max_tracked = lit(_MAX_TRACKED_KEYS)
    partial_sketches = keyed.groupBy("group").agg(
        call_function(
            "approx_top_k_accumulate", col("partition_key"), max_tracked
        ).alias("sketch"),
        count("*").alias("events"),
    )
    # Group by a constant so an empty table yields no rows rather than an untyped sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("events").alias("total_events"),
    )
    # Upper bound on the number of keys that can reach `min_share`, allowing for sketch error.
    top_k = lit(math.ceil(2 / min_share))
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    candidates = merged.select("total_events", inline(frequent_items))
    return candidates.filter(col("count") >= col("total_events") * min_share).select(
        col("item").alias("partition_key"),
        col("count").alias("approx_count"),
        "total_events",
    )


def stratified_sample(
    gold: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample events stratified by event type and quality score, with weights that scale back to the stratum size.

    Rows with the lowest event id hashes are selected, so the sample does not depend on the table's physical layout.
    """
    strata_cols = ["event_type", "data_quality_score"]
    hashed = gold.select(
        "event_id",
        *strata_cols,
        "company_id",
        xxhash64(lit(seed), "event_id").alias("lot"),
    )
    sampled = top_per_key(hashed, strata_cols, ["lot", "event_id"], per_stratum)
    sizes = gold.groupBy(*strata_cols).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return (
        join_null_safe(sampled, sizes, strata_cols, "inner")
        .drop("lot", "place")
        .withColumn("weight", weight)
    )
