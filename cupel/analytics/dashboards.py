"""Summary metrics, rankings and drill-downs over the stored event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from cupel.functions import scores, times
from cupel.functions.text import non_empty
from cupel.operators.dedup import top_per_key
from cupel.operators.ordered import OrderedGroups
from cupel.session import materialize


def overview(gold: DataFrame) -> DataFrame:
    """Return one row with the event count, distinct companies and types, and mean score (zeros for an empty table)."""
    partial_totals = gold.groupBy("company_id", "event_type").agg(
        count("*").alias("events"),
        count("data_quality_score").alias("scored"),
        scores.score_sum().alias("scores"),
    )
    return partial_totals.agg(
        zeroifnull(F.sum("events")).alias("total_events"),
        count_distinct("company_id").alias("companies"),
        count_distinct("event_type").alias("event_types"),
        zeroifnull(try_divide(F.sum("scores").cast("double"), F.sum("scored"))).alias(
            "avg_quality"
        ),
    )


def growth(gold: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """Return the number of rows created in each non-empty interval and the running total."""
    start = times.interval_start("created_at", interval_seconds).alias("interval_start")
    intervals = materialize(gold.groupBy(start).agg(count("*").alias("new_events")))
    return (
        OrderedGroups.of(intervals, (), ["interval_start"])
        .running_sum("total_events", col("new_events"))
        .rows()
    )


def newest_events(gold: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest events by event time, breaking ties by lowest event id."""
    newest_first = (desc("timestamp_ms"), "event_id")
    return (
        gold.orderBy(*newest_first)
        .limit(limit)
        .select(
            "event_id",
            row_number().over(Window.orderBy(*newest_first)).alias("place"),
            "event_type",
            "company_id",
            times.epoch_ms_to_timestamp(col("timestamp_ms")).alias("event_time"),
            "data_quality_score",
        )
    )


def first_page(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first rows by event id, so the page does not depend on the table's physical layout."""
    return events.orderBy("event_id").limit(limit)


def company_feed(
    gold: DataFrame, business_events: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each company's latest events across both tables. If an id is in both, only the gold row is used."""
    feed_cols = ("event_type", "timestamp_ms", "data_quality_score")

    def tag_source(events: DataFrame, source: str) -> DataFrame:
        return events.select(
            "company_id", "event_id", lit(source).alias("source_table"), *feed_cols
        )

    business_only = business_events.join(gold, "event_id", "left_anti")
    combined = tag_source(gold, "gold_events").unionByName(
        tag_source(business_only, "business_events")
    )
    latest = top_per_key(
        combined, ["company_id"], [desc("timestamp_ms"), "event_id"], limit
    )
    return latest.select("company_id", "place", "event_id", "source_table", *feed_cols)


def busiest_companies(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top companies by event count per week and business context, with their share of the total."""
    keys = ["week_start", "business_context"]
    counts = gold.groupBy(
        times.utc_week("created_at").alias("week_start"),
        scores.context_or_other(),
        "company_id",
    ).agg(count("*").alias("event_count"))
    totals = counts.groupBy(*keys).agg(F.sum("event_count").alias("all_events"))
    ranked = top_per_key(counts, keys, [desc("event_count"), "company_id"], limit)
    share = (col("event_count") / col("all_events")).alias("share")
    return ranked.join(totals, keys).select(
        *keys, "place", "company_id", "event_count", share
    )


def drill_down(gold: DataFrame) -> DataFrame:
    """Roll up event count, distinct users and mean score by company, business context and day."""
    per_user = gold.groupBy(
        "company_id",
        scores.context_or_other(),
        times.utc_day("created_at").alias("event_day"),
        when(non_empty("user_id"), col("user_id")).alias("user_id"),
    ).agg(count("*").alias("events"), scores.score_sum().alias("scores"))
    keys = ("company_id", "business_context", "event_day")
    level = get(lit(["day", "context", "company", "total"]), bit_count(grouping_id()))
    rollup = per_user.rollup(*keys).agg(
        level.alias("summary_level"),
        F.sum("events").alias("event_count"),
        count_distinct("user_id").alias("users"),
        scores.mean_score(scores.score_sum("scores"), F.sum("events")).alias(
            "avg_data_quality_score"
        ),
    )
    return rollup.select(
        "summary_level", *keys, "event_count", "users", "avg_data_quality_score"
    )


def monthly_company_totals(gold_by_month: DataFrame) -> DataFrame:
    """Aggregate event count, distinct users, event time range and score sum per `created_month` and company."""
    return gold_by_month.groupBy("created_month", "company_id").agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("users"),
        F.min("timestamp_ms").alias("min_timestamp_ms"),
        F.max("timestamp_ms").alias("max_timestamp_ms"),
        scores.score_sum().cast("decimal(18,2)").alias("score_sum"),
    )
