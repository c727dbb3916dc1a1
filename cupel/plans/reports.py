"""Batch plans for business reports: dashboards, engagement, billing and approximate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import billing, dashboards, engagement, estimates, linkage
from cupel.locations import Location
from cupel.session import new_scratch_path
from cupel.sinks.versions import VersionedTable
from cupel.sources.tables import read_table


def gold_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's event, company and event type counts, and its average quality score."""
    return dashboards.overview(read_table(spark, data_dir, "gold_events"))


def growth_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new gold events per two-second interval, with a running total."""
    return dashboards.growth(read_table(spark, data_dir, "gold_events"))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest events in the gold table."""
    return dashboards.newest_events(read_table(spark, data_dir, "gold_events"))


def business_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic first page of the business events table."""
    return dashboards.first_page(read_table(spark, data_dir, "business_events"))


def company_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest events per company across the gold and business events tables."""
    return dashboards.company_feed(
        read_table(spark, data_dir, "gold_events"),
        read_table(spark, data_dir, "business_events"),
    )


def top_companies_per_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most active companies per business context and week."""
    return dashboards.busiest_companies(read_table(spark, data_dir, "gold_events"))


def summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, user counts and average quality by company, context and day, with a grand total."""
    return dashboards.drill_down(read_table(spark, data_dir, "gold_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and companies per day and over trailing 7-day and 30-day windows."""
    return engagement.rolling_activity(read_table(spark, data_dir, "gold_events"))


def company_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for cohorts of companies first seen in the same week."""
    return engagement.cohort_retention(read_table(spark, data_dir, "gold_events"))


def company_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a company's event volume is far above or below its baseline for that weekday."""
    return engagement.volume_anomalies(read_table(spark, data_dir, "gold_events"))


def session_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event type transitions within sessions, including the time between events."""
    return engagement.type_transitions(read_table(spark, data_dir, "gold_events"))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared IP addresses, across companies."""
    return linkage.users_by_shared_address(read_table(spark, data_dir, "gold_events"))


def invoice_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each invoice's amount, payments and status from its events."""
    return billing.invoice_states(read_table(spark, data_dir, "gold_events"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity intervals."""
    return billing.price_history(read_table(spark, data_dir, "gold_events"))


def transaction_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in financial envelopes per company and month, deduplicated by message."""
    return billing.transaction_totals(read_table(spark, data_dir, "envelope_lines"))


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Write daily company and user sketches per type, then estimate weekly and all-time distinct counts from them."""
    sketches_df = estimates.daily_reach_sketches(
        read_table(spark, data_dir, "gold_events")
    )
    table = VersionedTable(
        Location(spark, model_dir or new_scratch_path(spark, "reach"))
    )
    return estimates.weekly_reach(table.replace(sketches_df))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate processing lag percentiles per event type and week."""
    return estimates.processing_lags(read_table(spark, data_dir, "gold_events"))


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys that could overload a consumer, using fixed memory."""
    return estimates.heavy_partition_keys(read_table(spark, data_dir, "gold_events"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of gold events, stratified by event type and quality score."""
    return estimates.stratified_sample(read_table(spark, data_dir, "gold_events"))
