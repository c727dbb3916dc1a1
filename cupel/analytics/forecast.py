"""Seasonal forecast of hourly event volume: each event type's weekly volume is distributed by hour of week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from cupel.functions.times import HOUR_SECONDS
from cupel.session import materialize

HOURS_PER_WEEK = 168

# Weekly exponential decay factors, applied over the full history. Volume drifts faster than seasonality.
_VOLUME_DECAY = 0.6
_SEASONALITY_DECAY = 0.95

# With at least this many weeks, trim the highest and lowest to exclude outliers such as a bulk import or an outage.
_MIN_WEEKS_TO_TRIM = 4

# Expected hourly event count at which a type's own seasonality and the pooled seasonality get equal weight.
_PRIOR_EVENTS = 50


def forecast_week(gold: DataFrame, start: datetime) -> DataFrame:
    """Return predicted and actual hourly counts per event type for the 168 hours from `start`.

    Only rows created before `start` are used for training.
    """
    start_seconds = int(start.timestamp())
    hour = floor((unix_seconds("created_at") - start_seconds) / HOUR_SECONDS)
    counts = materialize(
        gold.filter(col("created_at") < start + timedelta(weeks=1))
        .groupBy(
            "event_type",
            floor(hour / HOURS_PER_WEEK).alias("week"),
            pmod(hour, HOURS_PER_WEEK).alias("slot"),
        )
        .agg(count("*").alias("events"))
    )
    predicted = _predict(counts.filter(col("week") < 0))
    return predicted.join(
        counts.filter(col("week") == 0), ["event_type", "slot"], "left"
    ).select(
        "event_type",
        timestamp_seconds(
            col("slot").cast("bigint") * HOUR_SECONDS + start_seconds
        ).alias("date_hour"),
        zeroifnull("events").alias("actual_events"),
        "predicted_events",
    )


def _predict(history: DataFrame) -> DataFrame:
    """Compute `predicted_events` per event type and `slot` (hour of week) from their `events` in each past `week`."""
    weeks = history.agg(-F.min("week")).first()[0] or 1
    weekly = history.groupBy("event_type", "week").agg(F.sum("events").alias("events"))
    slots = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    grid = (
        history.select("event_type")
        .distinct()
        .join(
            _weighted_trimmed_mean(
                weekly, ["event_type"], weeks, _VOLUME_DECAY, "volume"
            ),
            "event_type",
            "left",
        )
        .withColumn("slot", slots)
        .join(
            _weighted_trimmed_mean(
                history, ["event_type", "slot"], weeks, _SEASONALITY_DECAY, "own"
            ),
            ["event_type", "slot"],
            "left",
        )
        .fillna(0)
        .withColumn("shared", F.sum("own").over(Window.partitionBy("slot")))
    )

    type_window = Window.partitionBy("event_type")
    volume = col("volume")
    pooled = volume * coalesce(
        try_divide("shared", F.sum("shared").over(type_window)), lit(1 / HOURS_PER_WEEK)
    )
    per_type = coalesce(
        volume * try_divide("own", F.sum("own").over(type_window)), pooled
    )
    weight = pooled / (pooled + _PRIOR_EVENTS)
    return grid.select(
        "event_type",
        "slot",
        (weight * per_type + (1 - weight) * pooled).alias("predicted_events"),
    )


def _weighted_trimmed_mean(
    counts: DataFrame, keys: Sequence[str], weeks: int, decay: float, alias: str
) -> DataFrame:
    """Compute the recency-weighted trimmed mean of `events` per key over all past weeks. Missing weeks count as 0."""

    def to_observation(week: Column) -> Column:
        return struct(
            zeroifnull(col("by_week")[week]).alias("events"),
            F.pow(decay, -week).alias("weight"),
        )

    ordered = sort_array(
        transform(sequence(lit(-weeks).cast("bigint"), lit(-1)), to_observation)
    )
    trimmed = F.slice(ordered, 2, weeks - 2) if weeks >= _MIN_WEEKS_TO_TRIM else ordered
    weighted_sum = aggregate(
        trimmed, lit(0.0), lambda acc, week: acc + week["weight"] * week["events"]
    )
    total_weight = aggregate(trimmed, lit(0.0), lambda acc, week: acc + week["weight"])
    by_week = map_from_entries(collect_list(struct("week", "events"))).alias("by_week")
    # Round to multiples of 2^-16, which sum exactly, so downstream summation order cannot change the forecast.
    mean = F.round(try_divide(weighted_sum, total_weight) * 2**16) / 2**16
    return counts.groupBy(*keys).agg(by_week).select(*keys, mean.alias(alias))
