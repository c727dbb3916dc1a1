"""Publish keyed JSON records to a folder exactly once, and relay them from there to Kafka."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif
from pyspark.sql.streaming import DataStreamWriter

from cupel.sinks.tables import ExpiringTable
from cupel.sources.topics import encode_sequence_number, stream_folder_topic

# Digits reserved for `monotonically_increasing_id`, which combines the partition ID and a row counter.
_ROW_DIGITS = 16


class FolderTopic(ExpiringTable):
    """A topic stored as Parquet with the columns `seq`, `appended_at`, `record_key` and `payload`.

    Producers may write extra columns, similar to record headers. Consumers do not read them.
    """

    def publish(self, df: DataFrame, batch_id: int, key: str = "event_id") -> None:
        """Append each row's `document`, keyed by `key`. `seq` is ordered by `appended_at`, then batch, and has gaps."""
        seq = encode_sequence_number(
            "appended_at", lit(batch_id), monotonically_increasing_id(), _ROW_DIGITS
        )
        records = df.withColumns(
            {"seq": seq, **record_columns(col(key), col("document"))}
        )
        self.append(records.drop("document"), batch_id)

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest record."""
        self.location.make_folder()
        return stream_folder_topic(self.location.spark, self.location.path)


def record_columns(key: Column, document: Column) -> dict[str, Column]:
    """Encode a key and a JSON document as UTF-8 bytes. An empty key becomes null."""
    return {
        "record_key": nullif(key, lit("")).cast("binary"),
        "payload": document.cast("binary"),
    }


def as_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink."""
    return records.select(col("record_key").alias("key"), col("payload").alias("value"))


def kafka_writer(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Build a Kafka stream writer. Delivery is at-least-once; every downstream stage tolerates duplicates."""
    writer_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        **(options or {}),
    }
    return as_kafka_rows(records).writeStream.format("kafka").options(**writer_options)
