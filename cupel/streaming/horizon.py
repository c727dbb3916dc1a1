"""Streaming deduplication with time-bounded state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, unix_micros

from cupel.operators.validation import filter_accepted, validate_events
from cupel.rules import RETENTION_DAYS
from cupel.session import cached
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.topics import FolderTopic
from cupel.streaming.stage import Stage

RAW_RETENTION = timedelta(days=RETENTION_DAYS["raw_log"])

_OUTPUT_COLUMNS = (
    "seq",
    "appended_at",
    "record_key",
    "payload",
    "event_id",
    "event_type",
    "company_id",
)


class HorizonDedupStage(Stage):
    """Emits each valid raw record unless its event ID already arrived within the preceding `horizon`.

    Deduplication uses arrival time only, so late events are never lost and results do not depend on batch boundaries.
    Each ID's last arrival is kept in state and evicted at snapshot time once it is at least one horizon older than
    the earliest record in the current batch.
    `dropDuplicatesWithinWatermark` is not used because it may keep any duplicate in a batch rather than the first.
    """

    def __init__(
        self, spark: SparkSession, root: str, horizon: timedelta = RAW_RETENTION
    ) -> None:
        super().__init__(spark, root)
        self._horizon = horizon // timedelta(microseconds=1)
        self.topic = FolderTopic(self.root / "deduplicated_topic")
        self.last_arrivals = KeyedTable(self.root / "last_arrivals", ["event_id"])

    def apply(self, df: DataFrame, batch_id: int) -> None:
        # Bucket arrival times into slots one horizon long. Only an ID's first record in a slot can be emitted, so
        # even a hot key reduces to one row per slot.
        arrival_micros = unix_micros("appended_at")
        slots_df = (
            filter_accepted(validate_events(df, ["company_id"]))
            .groupBy(
                "event_id",
                (arrival_micros - pmod(arrival_micros, lit(self._horizon))).alias(
                    "slot"
                ),
            )
            .agg(
                min_by(struct(*_OUTPUT_COLUMNS), struct("appended_at", "seq")).alias(
                    "first"
                ),
                F.max(arrival_micros).alias("last_arrival"),
            )
        )
        with cached(slots_df):
            latest_df = slots_df.groupBy("event_id").agg(
                F.max("last_arrival").alias("last_arrival")
            )
            combined_df = slots_df.unionByName(
                self._remembered(slots_df, batch_id), allowMissingColumns=True
            )
            preceding_window = (
                Window.partitionBy("event_id")
                .orderBy("slot")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            gap_micros = unix_micros("first.appended_at") - F.max("last_arrival").over(
                preceding_window
            )
            flagged_df = combined_df.withColumn(
                "is_repeat", (gap_micros < self._horizon).eqNullSafe(True)
            )
            self.topic.append(
                flagged_df.filter("first IS NOT NULL AND NOT is_repeat").select(
                    "first.*"
                ),
                batch_id,
            )
            self.last_arrivals.upsert(latest_df, batch_id)

    def _remembered(self, slots_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the last-arrival state from earlier batches. These rows have no slot, so they sort first."""
        if not self.last_arrivals.is_written(before=batch_id):
            return slots_df.limit(0)
        min_arrival = slots_df.agg(F.min(unix_micros("first.appended_at"))).first()[0]
        is_within_horizon = (
            None
            if min_arrival is None
            else col("last_arrival") > min_arrival - self._horizon
        )
        return self.last_arrivals.read_near(slots_df, batch_id, keep=is_within_horizon)
