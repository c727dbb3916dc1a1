"""Load records from the raw topic into the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.dedup import first_per_key
from cupel.operators.enrichment import (
    SILVER_ENRICHMENT_COLUMNS,
    apply_silver_rules,
    silver_document,
)
from cupel.operators.rollups import COMPANY_TYPE_ACTIVITY
from cupel.operators.validation import (
    filter_accepted,
    dead_letters,
    select_routing_columns,
    validate_events,
)
from cupel.rules import SILVER_RULES, SilverRules
from cupel.session import cached, run_concurrently
from cupel.sinks.keyed import SeenKeys
from cupel.sinks.rollups import RollupTable
from cupel.sinks.tables import ExpiringTable
from cupel.sinks.topics import FolderTopic, record_columns
from cupel.streaming.stage import Stage, start_query

# Written alongside each silver record so that the topic can be queried without parsing payloads.
SILVER_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "company_id",
    "timestamp_ms",
    *SILVER_ENRICHMENT_COLUMNS,
)


class SilverStage(Stage):
    """Validates and enriches raw records, and publishes the first valid record for each event ID.

    Invalid records go to the dead-letter table and their IDs are not marked as seen. Seen IDs are derived from the
    published records to keep the two consistent, and are stored separately to outlive the topic's retention.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: SilverRules = SILVER_RULES
    ) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self.topic = FolderTopic(self.root / "silver_topic")
        self.dead_letters = ExpiringTable(
            self.root / "dead_letters", clock="created_at"
        )
        self.seen_ids = SeenKeys(self.root / "seen_ids", ["event_id"])
        self.activity = RollupTable(self.root, COMPANY_TYPE_ACTIVITY)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        with cached(
            select_routing_columns(
                apply_silver_rules(df, self._rules), "json_text", *SILVER_COLUMNS
            )
        ) as validated_df:
            run_concurrently(
                self.spark,
                lambda: self._publish(
                    filter_accepted(validated_df).drop("payload"), batch_id
                ),
                lambda: self.dead_letters.append(dead_letters(validated_df), batch_id),
            )
        published_df = self.topic.read([batch_id])
        run_concurrently(
            self.spark,
            lambda: self.activity.fold(published_df, batch_id),
            lambda: self.seen_ids.add(published_df, batch_id),
        )

    def _publish(self, valid_df: DataFrame, batch_id: int) -> None:
        new_events_df = self.seen_ids.unseen(first_per_key(valid_df), batch_id)
        records_df = new_events_df.withColumns(
            record_columns(col("event_id"), silver_document())
        )
        self.topic.append(records_df.drop("json_text"), batch_id)


def start_dead_letters(
    raw_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    rules: SilverRules = SILVER_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append only the rejected raw records to a table. With one output and no state, Spark's file sink suffices."""
    writer = (
        dead_letters(validate_events(raw_df, rules=rules))
        .writeStream.format("parquet")
        .option("path", table_path)
    )
    return start_query(writer, checkpoint_path, trigger_interval)
