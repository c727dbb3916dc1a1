"""The end-to-end medallion pipeline and a drill that verifies failure recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.locations import Location
from cupel.operators.rollups import Rollup
from cupel.rules import RETENTION_DAYS, SILVER_RULES, SilverRules
from cupel.session import run_concurrently
from cupel.sinks.rollups import RollupTable
from cupel.sinks.tables import ExpiringTable
from cupel.streaming.gold import GoldStage
from cupel.streaming.ingestion import RequestIngestion, TopicMirror
from cupel.streaming.rollups import AnalyticsFeed
from cupel.streaming.silver import SilverStage


class MedallionPipeline:
    """Runs the bronze, silver and gold stages. Each stage reads its upstream layer and has its own checkpoint.

    The `intake` stage populates bronze from requests or another topic. If `analytics` is set, silver also feeds the
    analytics topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: SilverRules = SILVER_RULES,
        intake: type[RequestIngestion | TopicMirror] = RequestIngestion,
        analytics: bool = False,
    ) -> None:
        self.root = Location(spark, root)
        self.bronze = intake(spark, f"{root}/bronze")
        self.silver = SilverStage(spark, f"{root}/silver", rules)
        self.gold = GoldStage(spark, f"{root}/gold")
        self.analytics = AnalyticsFeed(spark, f"{root}/analytics")
        analytics_enabled = analytics or self.analytics.root.exists()
        self._silver_consumers = (
            [self.gold, self.analytics] if analytics_enabled else [self.gold]
        )

    def start(
        self, source_df: DataFrame, trigger_interval: str
    ) -> list[StreamingQuery]:
        """Start all stages concurrently, each running a micro-batch every `trigger_interval`."""
        return [
            self.bronze.start(source_df, trigger_interval),
            self.silver.start(self.bronze.topic.stream(), trigger_interval),
            *(
                stage.start(self.silver.topic.stream(), trigger_interval)
                for stage in self._silver_consumers
            ),
        ]

    def drain(self, source_df: DataFrame) -> None:
        """Process all currently available input through to gold, then return."""
        self.bronze.drain(source_df)
        self.silver.drain(self.bronze.topic.stream())
        drain_tasks = (
            partial(stage.drain, self.silver.topic.stream())
            for stage in self._silver_consumers
        )
        run_concurrently(self.root.spark, *drain_tasks)

    def expire(
        self, as_of: datetime, retention_days: Mapping[str, int] = RETENTION_DAYS
    ) -> list[ExpiringTable]:
        """Apply each topic's retention policy to the batches that all its consumers have read, and return the topics.

        Safe to call while the stages are running. Seen IDs and running counts are stored separately and do not expire.
        """
        topics = {
            "raw_log": (self.bronze.topic, [self.silver]),
            "silver_log": (self.silver.topic, self._silver_consumers),
            "dead_letter_log": (self.silver.dead_letters, []),
            "analytics_log": (self.analytics.topic, []),
        }
        for name, (topic, consumers) in topics.items():
            first_unread = min(
                (stage.first_unread(topic) for stage in consumers), default=None
            )
            topic.expire(
                as_of - timedelta(days=retention_days[name]), before=first_unread
            )
        return [topic for topic, _ in topics.values()]


class RecoveryDrill:
    """Processes raw records through to gold, failing each stage once mid-batch and restarting it.

    The failure is injected after a stage writes its events and before it writes its rollup. Run this on a new
    cluster or storage system to verify that recovery works there.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Location(spark, root)
        self._has_stopped = False
        self.silver, self.gold = self._fresh_stages()

    def drain(self, raw_df: DataFrame) -> None:
        """Process all currently available input through to gold. Failures are injected on the first call only."""
        if not self._has_stopped:
            failing_silver, failing_gold = self._fresh_stages()
            failing_silver.activity = _FaultInjector(
                failing_silver.root, failing_silver.activity.rollup
            )
            failing_gold.summary = _FaultInjector(
                failing_gold.root, failing_gold.summary.rollup
            )
            failing_silver.activity.expect_stop(lambda: failing_silver.drain(raw_df))
            failing_gold.summary.expect_stop(
                lambda: failing_gold.drain(self.silver.topic.stream())
            )
            self._has_stopped = True
        self.silver.drain(raw_df)
        self.gold.drain(self.silver.topic.stream())

    def destinations(self) -> DataFrame:
        """Return the sinks that contain each raw record, as `seq`, `destination` and `event_id`.

        Raises `RuntimeError` if the hourly summary total does not match the gold table's row count.
        """
        silver_df = self.silver.topic.read()
        gold_df = self.gold.events.read()
        summary_count = (
            self.gold.summary.read().agg(F.sum("event_count")).first()[0] or 0
        )
        gold_count = gold_df.count()
        if summary_count != gold_count:
            raise RuntimeError(
                f"after recovery the summary counts {summary_count} events, but gold has {gold_count}"
            )

        seq_type = silver_df.schema["seq"].dataType

        def tag_destination(destination: str, df: DataFrame) -> DataFrame:
            return df.select(
                col("seq").cast(seq_type),
                lit(destination).alias("destination"),
                "event_id",
            )

        return (
            tag_destination("dead_letter", self.silver.dead_letters.read())
            .union(tag_destination("silver", silver_df))
            .union(
                tag_destination(
                    "gold",
                    gold_df.select("event_id").join(silver_df, "event_id", "left"),
                )
            )
            .union(tag_destination("gold_reject", self.gold.rejects.read()))
        )

    def _fresh_stages(self) -> tuple[SilverStage, GoldStage]:
        spark = self.root.spark
        return SilverStage(spark, (self.root / "silver").path), GoldStage(
            spark, (self.root / "gold").path
        )


class _FaultInjector(RollupTable):
    """A rollup table stub that fails the stage when the rollup is updated."""

    def __init__(self, root: Location, rollup: Rollup) -> None:
        super().__init__(root, rollup)
        self._tripped = False

    def fold(self, events_df: DataFrame, batch_id: int) -> None:
        self._tripped = True
        raise InterruptedError(f"the recovery drill stops batch {batch_id} on purpose")

    def expect_stop(self, run_stage: Callable[[], None]) -> None:
        try:
            run_stage()
        except StreamingQueryException:
            if not self._tripped:
                raise
