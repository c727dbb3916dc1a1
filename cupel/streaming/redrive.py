"""Redrive repairable dead letters into the bronze layer."""

from __future__ import annotations

from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, trim, unix_millis, when

from cupel.functions import documents
from cupel.functions.text import non_empty
from cupel.operators.decoding import decode_events, has_key, is_object
from cupel.operators.dedup import first_per_key
from cupel.operators.joins import build_key_filter
from cupel.operators.validation import (
    filter_accepted,
    check_rules,
    dead_letters,
    select_routing_columns,
)
from cupel.rules import SILVER_RULES, SilverRules
from cupel.session import cached, run_concurrently
from cupel.sinks.keyed import SeenKeys
from cupel.sinks.tables import AppendTable
from cupel.sinks.topics import FolderTopic
from cupel.streaming.ingestion import BRONZE_TOPIC
from cupel.streaming.stage import Stage

REPAIR_COLUMNS = (
    "event_type",
    "company_id",
    "timestamp_ms",
    "type_repaired",
    "time_repaired",
)


def dead_letters_to_records(dead_letters_df: DataFrame) -> DataFrame:
    """Convert rows from a stage's dead-letter table back to the raw record schema."""
    return dead_letters_df.select(
        "seq", col("created_at").alias("appended_at"), col("raw_event").alias("payload")
    )


def repair_dead_letters(
    dead_letters_df: DataFrame, rules: SilverRules = SILVER_RULES
) -> DataFrame:
    """Repair the two errors that have an unambiguous fix, then validate.

    The event type is trimmed and its ASCII letters are uppercased. A missing `timestamp` defaults to the dead
    letter's arrival time.
    """
    events_df = decode_events(
        dead_letters_df,
        ["event_id", "event_type", "company_id", "timestamp_ms"],
        keys=rules.required_keys,
    )
    normalized_type = translate(trim("event_type"), ascii_lowercase, ascii_uppercase)
    is_timestamp_missing = is_object() & ~has_key("timestamp")
    repaired_df = events_df.withColumns(
        {
            "event_type": normalized_type,
            "timestamp_ms": when(
                is_timestamp_missing, unix_millis("appended_at")
            ).otherwise(col("timestamp_ms")),
            "type_repaired": ~normalized_type.eqNullSafe(col("event_type")),
            "time_repaired": is_timestamp_missing,
        }
    )
    required_keys = tuple(key for key in rules.required_keys if key != "timestamp")
    return check_rules(repaired_df, replace(rules, required_keys=required_keys))


class DeadLetterRedrive(Stage):
    """Publishes repaired dead letters to the bronze topic once per event ID, skipping IDs already in `gold`.

    Records that are still invalid remain dead letters. Every record is marked as processed, so later runs handle
    only new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gold: DataFrame,
        rules: SilverRules = SILVER_RULES,
    ) -> None:
        super().__init__(spark, root)
        self._gold = gold
        self._rules = rules
        self.topic = FolderTopic(self.root / BRONZE_TOPIC)
        self.redriven = AppendTable(self.root / "redriven_events")
        self.still_dead = AppendTable(self.root / "still_dead_letters")
        self._handled = SeenKeys(self.root / "handled_dead_letters", ["seq"])
        self._sent = SeenKeys(self.root / "redriven_ids", ["event_id"])

    def apply(self, df: DataFrame, batch_id: int) -> None:
        repaired_df = repair_dead_letters(
            self._handled.unseen(df, batch_id), self._rules
        )
        with cached(
            select_routing_columns(
                repaired_df, "event_id", "json_text", *REPAIR_COLUMNS
            )
        ) as validated_df:
            run_concurrently(
                self.spark,
                lambda: self._resend(
                    filter_accepted(validated_df)
                    .filter(non_empty("event_id"))
                    .drop("payload"),
                    batch_id,
                ),
                lambda: self.still_dead.append(dead_letters(validated_df), batch_id),
                lambda: self._handled.add(validated_df, batch_id),
            )

    def _resend(self, valid_df: DataFrame, batch_id: int) -> None:
        existing_df = self._gold.transform(
            build_key_filter(valid_df.select("event_id"))
        )
        missing_from_gold_df = first_per_key(valid_df).join(
            existing_df, "event_id", "left_anti"
        )
        self.redriven.append(
            self._sent.unseen(missing_from_gold_df, batch_id), batch_id
        )
        redriven_df = self.redriven.read([batch_id])
        json_text = col("json_text")
        type_update = {"event_type": col("event_type")}
        json_with_timestamp = documents.with_members(
            json_text, {**type_update, "timestamp": col("timestamp_ms")}
        )
        document = when(col("time_repaired"), json_with_timestamp).otherwise(
            documents.with_members(json_text, type_update)
        )
        events_df = redriven_df.select(
            "event_id",
            "appended_at",
            col("seq").alias("letter_seq"),
            document.alias("document"),
        )
        run_concurrently(
            self.spark,
            lambda: self.topic.publish(events_df, batch_id),
            lambda: self._sent.add(redriven_df, batch_id),
        )
