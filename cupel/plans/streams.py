"""Plans that stream a topic through one stateful stage and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.wiring import stream_table
from cupel.session import new_scratch_path
from cupel.sources.tables import read_table
from cupel.streaming import rollups
from cupel.streaming.alerts import ErrorRateAlerts
from cupel.streaming.horizon import HorizonDedupStage
from cupel.streaming.sessions import LoginMatchStage, UserSessionStage


def stream_company_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid raw events per company and type, with first-seen and last-seen times."""
    stage = rollups.CompanyTypeActivityStage(spark, new_scratch_path(spark, "activity"))
    stream_table(data_dir, "raw_log", stage.drain, stage.root)
    return stage.table.read()


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate silver events into the gold table's hourly summary, counting each event once."""
    stage = rollups.HourlySummaryStage(spark, new_scratch_path(spark, "hourly-summary"))
    stage.seed(read_table(spark, data_dir, "gold_events"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root)
    return stage.table.read()


def stream_company_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-company rollup of business events as raw events are inserted."""
    stage = rollups.CompanyAnalyticsStage(
        spark, new_scratch_path(spark, "company-analytics")
    )
    stage.seed(read_table(spark, data_dir, "business_events"))
    stream_table(data_dir, "raw_log", stage.drain, stage.root)
    return stage.table.read()


def stream_event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-type rollup of business events as raw events are inserted."""
    stage = rollups.EventTypeSummaryStage(
        spark, new_scratch_path(spark, "event-type-summary")
    )
    stage.seed(read_table(spark, data_dir, "business_events"))
    stream_table(data_dir, "raw_log", stage.drain, stage.root)
    return stage.table.read()


def stream_analytics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running counts per type and event-time hour, and return the last value published for each."""
    stage = rollups.AnalyticsFeed(spark, new_scratch_path(spark, "analytics-feed"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root)
    return stage.last_published()


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows with a high rejection rate for raw records."""
    monitor = ErrorRateAlerts(spark, new_scratch_path(spark, "alerts"))
    stream_table(data_dir, "raw_log", monitor.drain, monitor.root)
    return monitor.alerts.read()


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events by ID with one week of state retention, and return the emitted records."""
    stage = HorizonDedupStage(spark, new_scratch_path(spark, "horizon"))
    stream_table(data_dir, "raw_log", stage.drain, stage.root, order="appended_at")
    return stage.topic.read().select(
        "seq", "event_id", "event_type", "company_id", "appended_at"
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize silver events per user, merging sessions when a late event closes the gap between them."""
    stage = UserSessionStage(spark, new_scratch_path(spark, "sessions"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root)
    return stage.sessions.read()


def stream_login_logout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each login in the silver topic to its logout, if any."""
    stage = LoginMatchStage(spark, new_scratch_path(spark, "logins"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root)
    return stage.matches.read()
