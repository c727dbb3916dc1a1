"""Engagement and retention metrics for companies and users.

Events are pre-aggregated to one row per company or user per day or week. The size of a company's or user's window
partition is then bounded by the date range, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    nullif,
    sequence,
    struct,
)

from cupel.functions import times
from cupel.functions.aggregates import sum_if
from cupel.functions.text import first_matching_label, non_empty
from cupel.operators.ordered import OrderedGroups, exact_percentiles


def rolling_activity(
    gold: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact active user and company counts over trailing windows ending on each active day.

    Each activity row covers the days until that id's next active day. An id is therefore counted at most once per
    day, so distinct counts become sums and ids can be aggregated away before rows are exploded across the windows.
    """
    ids = create_map(
        lit("users"), nullif("user_id", lit("")), lit("companies"), "company_id"
    )
    events = gold.select(
        times.utc_day("created_at").alias("day"), explode(ids).alias("kind", "id")
    )
    activity = events.filter(isnotnull("id")).distinct()
    next_day = lead("day").over(Window.partitionBy("kind", "id").orderBy("day"))
    span_days = least(datediff(next_day, "day"), lit(max(window_days)))
    spans = (
        activity.withColumn("days", span_days)
        .groupBy("kind", "day", "days")
        .agg(F.count("*").alias("ids"))
    )
    exploded = spans.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    counts = (
        sum_if((col("kind") == kind) & (col("age") < days), "ids").alias(
            f"{kind}_{days}d"
        )
        for kind in ("users", "companies")
        for days in window_days
    )
    daily = exploded.groupBy(date_add("day", "age").alias("event_day")).agg(
        F.min("age").alias("age"), *counts
    )
    return daily.filter(col("age") == 0).drop("age")


def cohort_retention(gold: DataFrame) -> DataFrame:
    """Compute weekly company retention, with cohorts defined by first active week."""
    active_weeks = gold.select(
        "company_id", times.utc_week("created_at").alias("week")
    ).distinct()
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("company_id"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    active_counts = with_cohort.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_companies")
    )
    cohort_size = F.max("active_companies").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_companies",
        (col("active_companies") / cohort_size).alias("retention_rate"),
    )


def volume_anomalies(
    gold: DataFrame, weeks: int = 4, factor: int = 3, min_difference: int = 10
) -> DataFrame:
    """Return days when a company's event count is above `baseline * factor` or below `baseline / factor`.

    The baseline is the mean count for the same weekday over the preceding `weeks`. Each active day is exploded to the
    later days whose baseline includes it, which also covers days with no events without a per-company date spine.
    """
    day = times.utc_day("created_at")
    company_window = Window.partitionBy("company_id")
    daily = (
        gold.groupBy("company_id", day.alias("day"))
        .agg(F.count("*").alias("events"))
        .withColumns(
            {
                "first_day": F.min("day").over(company_window),
                "peak": F.max("events").over(company_window),
            }
        )
    )
    exploded = (
        daily.filter(col("peak") >= min_difference)
        .withColumn("weeks_ahead", explode(sequence(lit(0), lit(weeks))))
        .withColumn("event_day", date_add("day", col("weeks_ahead") * 7))
        .filter(
            col("event_day").between(
                date_add("first_day", weeks * 7), gold.agg(F.max(day)).scalar()
            )
        )
    )
    is_current = col("weeks_ahead") == 0
    with_baseline = exploded.groupBy("company_id", "event_day").agg(
        sum_if(is_current, "events").alias("event_count"),
        (sum_if(~is_current, "events") / weeks).alias("baseline_mean"),
    )
    count = col("event_count")
    baseline = col("baseline_mean")
    direction = first_matching_label(
        [("spike", count > baseline * factor), ("drop", count * factor < baseline)]
    )
    flagged = with_baseline.filter(
        F.abs(count - baseline) >= min_difference
    ).withColumn("direction", direction)
    return flagged.filter(isnotnull("direction"))


def type_transitions(gold: DataFrame) -> DataFrame:
    """Return the count, share and median time gap of each event type transition within sessions."""
    events = gold.filter(
        non_empty("session_id") & times.is_valid_epoch_ms(col("timestamp_ms"))
    ).select("company_id", "session_id", "timestamp_ms", "event_id", "event_type")
    sessions = OrderedGroups.of(
        events, ["company_id", "session_id"], ["timestamp_ms", "event_id"]
    )
    with_previous = sessions.previous(
        "before", struct("event_type", "timestamp_ms")
    ).rows()
    transitions = with_previous.filter(isnotnull("before")).select(
        col("before.event_type").alias("from_type"),
        col("event_type").alias("to_type"),
        (col("timestamp_ms") - col("before.timestamp_ms")).alias("gap_ms"),
    )
    transition_stats = exact_percentiles(
        transitions, ["from_type", "to_type"], "gap_ms", {"median_gap_ms": 50}
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("from_type"))
    return transition_stats.select(
        "from_type",
        "to_type",
        col("row_count").alias("step_count"),
        share.alias("share"),
        "median_gap_ms",
    )
