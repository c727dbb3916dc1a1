"""Read a topic as a stream of records: `seq`, `appended_at`, `record_key` and `payload`.

`seq` is the arrival order. Files may store it as a bigint, which is widened to a decimal on read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_millis

from cupel.session import configure_session

RECORD_SCHEMA = (
    "seq decimal(38,0), appended_at timestamp, record_key binary, payload binary"
)
LOG_SCHEMA = f"{RECORD_SCHEMA}, log_partition int, log_offset bigint"
KAFKA_SCHEME = "kafka://"

# A sequence number has 15 digits for the epoch millisecond and this many to break ties within it.
_TIEBREAKER_DIGITS = 23
_OFFSET_DIGITS = 18

# By default Spark ignores new files over a week older than the newest, which could skip restored or copied files.
_UNLIMITED_FILE_AGE = "365000d"


def stream_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream `kafka://<servers>/<topic>` or a folder topic from its earliest record.

    `options` are passed to the reader, for example `maxOffsetsPerTrigger` or `maxBytesPerTrigger` to limit batch size.
    """
    if not address.startswith(KAFKA_SCHEME):
        return stream_folder_topic(spark, address, options)
    bootstrap_servers, topic = split_kafka_address(address)
    reader_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Increase parsing parallelism, since a topic has far fewer partitions than the cluster has cores.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    return from_kafka_rows(
        configure_session(spark)
        .readStream.format("kafka")
        .options(**reader_options)
        .load()
    )


def stream_folder_topic(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream records from a folder whose Parquet files are added in arrival order."""
    return stream_parquet(spark, folder, RECORD_SCHEMA, options)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch-read all records of an extract or folder topic, including Kafka partitions and offsets if stored."""
    return (
        configure_session(spark)
        .read.schema(LOG_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under a path."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader_options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_FILE_AGE,
        **(options or {}),
    }
    reader = (
        configure_session(spark).readStream.schema(schema).options(**reader_options)
    )
    # The file source accepts a single file only when its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def split_kafka_address(address: str) -> tuple[str, str]:
    """Parse `kafka://<servers>/<topic>` into its bootstrap servers and topic."""
    bootstrap_servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (address.startswith(KAFKA_SCHEME) and bootstrap_servers and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, got {address!r}")
    return bootstrap_servers, topic


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to records, with `seq` ordered by timestamp, partition and offset.

    This matches arrival order if the topic uses broker timestamps (`LogAppendTime`).
    """
    return kafka_df.select(
        encode_sequence_number(
            "timestamp", col("partition"), col("offset"), _OFFSET_DIGITS
        ).alias("seq"),
        col("timestamp").alias("appended_at"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
    )


def encode_sequence_number(
    timestamp_column: str, major: Column, minor: Column, minor_digits: int
) -> Column:
    """Encode a sequence number that sorts by millisecond timestamp, then by the `major` and `minor` counters."""
    components = (
        (unix_millis(timestamp_column), _TIEBREAKER_DIGITS),
        (major, minor_digits),
        (minor, 0),
    )
    return sum(
        value.cast("decimal(19,0)") * expr(f"{10**digits}BD")
        for value, digits in components
    )
