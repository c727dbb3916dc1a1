"""Alerts on the rejection rate of raw records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from cupel.locations import Location
from cupel.operators.validation import validate_events
from cupel.session import cached
from cupel.sinks.keyed import KeyedTable
from cupel.streaming.stage import start_query


@dataclass(frozen=True)
class AlertRule:
    """Alert when a sliding window has at least `min_records` and more than `max_percent` of them are rejected.

    The streaming state holds two counters per window. `forget_after` sets a watermark: older windows are evicted from
    the state, and late records that belong to them are dropped.
    """

    length: str = "1 hour"
    slide: str = "15 minutes"
    min_records: int = 5
    max_percent: int = 30
    forget_after: str | None = None


class ErrorRateAlerts:
    """Maintains a table with one row per alerting window.

    Windows are evaluated on every update, not when they close. An alert is deleted if later valid records bring the
    error rate back within the threshold.
    """

    def __init__(
        self, spark: SparkSession, root: str, rule: AlertRule | None = None
    ) -> None:
        self.root = Location(spark, root)
        self._rule = rule or AlertRule()
        self.alerts = KeyedTable(self.root / "error_rate_alerts", ["window_start"])

    def start(
        self, raw_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming the raw topic from the last checkpoint."""
        writer = (
            self._window_counts(raw_stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._update_alerts)
        )
        return start_query(
            writer, (self.root / "_checkpoints/input").path, trigger_interval
        )

    def drain(self, raw_stream: DataFrame) -> None:
        """Process all records currently available in the raw topic, then return."""
        self.start(raw_stream).awaitTermination()

    def _window_counts(self, raw_stream: DataFrame) -> DataFrame:
        validated_df = validate_events(raw_stream)
        if self._rule.forget_after:
            validated_df = validated_df.withWatermark(
                "appended_at", self._rule.forget_after
            )
        return validated_df.groupBy(
            window("appended_at", self._rule.length, self._rule.slide)
        ).agg(
            count("*").alias("records"), count("error_type").alias("rejected_records")
        )

    def _update_alerts(self, changed_windows: DataFrame, batch_id: int) -> None:
        total = col("records")
        rejected = col("rejected_records")
        is_alert = (total >= self._rule.min_records) & (
            rejected * 100 > total * self._rule.max_percent
        )
        # Populating the cache commits the streaming state, even when a retried batch has nothing left to write.
        with cached(changed_windows):
            evaluated_windows = changed_windows.select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                total,
                rejected,
                (rejected / total).alias("error_rate"),
                (~is_alert).alias("is_calm"),
            )
            self.alerts.upsert(
                evaluated_windows.hint("rebalance"), batch_id, delete_if="is_calm"
            )
