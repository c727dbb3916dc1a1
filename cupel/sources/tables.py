"""Read Parquet extracts from a data directory. Each extract is a file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.locations import Location
from cupel.rules import BUSINESS_EVENTS, GOLD_EVENTS
from cupel.session import configure_session

_LOG_SCHEMA = "seq bigint, log_partition int, log_offset bigint, appended_at timestamp, record_key binary, payload binary"
_LINES_SCHEMA = "seq bigint, file_name string, line_no bigint, loaded_at timestamp, line_text string"

SCHEMAS = {
    "api_requests": (
        "request_id bigint, route string, received_at timestamp, peer_ip string, user_agent string, body string"
    ),
    "envelope_lines": _LINES_SCHEMA,
    "event_lines": _LINES_SCHEMA,
    "archive_objects": "object_name string, last_modified timestamp, object_text string",
    "raw_log": _LOG_SCHEMA,
    "silver_log": _LOG_SCHEMA,
    "dead_letter_log": _LOG_SCHEMA,
    "gold_events": GOLD_EVENTS.schema,
    "business_events": BUSINESS_EVENTS.schema,
    "event_lookups": "lookup_id bigint, asked_at timestamp, wanted_id string",
    "schema_versions": "schema_id bigint, subject string, schema_version int, schema_text string",
}

# Tables whose rows are all parsed as JSON in the scan stage, before any shuffle.
_PARSED_IN_SCAN = (
    "raw_log",
    "silver_log",
    "dead_letter_log",
    "envelope_lines",
    "event_lines",
)

# Minimum compressed JSON bytes per task, and the bytes per core at which a scan no longer needs repartitioning.
_MIN_TASK_BYTES = 128 * 2**10
_REPARTITION_THRESHOLD_BYTES = 2 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    path = table_path(data_dir, table_name)
    df = read_extract(spark, path, table_name)
    return (
        repartition_small_input(df, Location(spark, path).size())
        if table_name in _PARSED_IN_SCAN
        else df
    )


def read_extract(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Recursively read the Parquet files at `path` using the schema declared for `table_name`."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(path, recursiveFileLookup=True)
    )


def repartition_small_input(
    df: DataFrame, size_bytes: int, key: str | None = None
) -> DataFrame:
    """Repartition a small input that Spark would otherwise parse on a single core. Large inputs are not shuffled.

    If `key` is given, partition assignment and row order within each partition are deterministic.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_tasks <= 1 or size_bytes >= num_cores * _REPARTITION_THRESHOLD_BYTES:
        return df
    return (
        df.repartition(num_tasks, key).sortWithinPartitions(key)
        if key
        else df.repartition(num_tasks)
    )
