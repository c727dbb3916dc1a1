"""Apply each topic's retention period to its stored copy, which is partitioned by day."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    zeroifnull,
)

from cupel.functions.times import utc_day
from cupel.locations import Location
from cupel.rules import RETENTION_DAYS
from cupel.session import run_concurrently
from cupel.sinks.versions import PartitionedTable
from cupel.sources.topics import LOG_SCHEMA, read_log


def get_partitioned_topic(location: Location) -> PartitionedTable:
    """Return the topic's table, partitioned by `log_day` and sorted by `seq`."""
    return PartitionedTable(location, "log_day", ["seq"])


def expire_records(
    topics: Mapping[str, Location],
    output: str,
    as_of: datetime,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Drop records appended before `as_of` minus their topic's retention period, and return a daily report.

    A plain Parquet topic is not modified; its retained records are partitioned into `<output>/<topic>`. An already
    partitioned topic is updated in place: expired partitions are dropped, and only the cutoff day is rewritten.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    spark = next(iter(topics.values())).spark
    jobs = (
        partial(
            _expire_topic,
            name,
            source,
            Location(spark, output) / name,
            as_of - timedelta(days=retention_days[name]),
        )
        for name, source in topics.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))


def _expire_topic(
    topic: str, source: Location, copy: Location, oldest_kept: datetime
) -> DataFrame:
    is_retained = col("appended_at") >= oldest_kept
    if (table := get_partitioned_topic(source)).versions():
        df = table.read(f"{LOG_SCHEMA}, log_day date")
        cutoff_date = oldest_kept.astimezone(UTC).date()
        old_partitions = [
            partition
            for partition in table.partitions()
            if partition <= f"log_day={cutoff_date}"
        ]
        retained_df = table.replace(
            df.filter(is_retained & (col("log_day") == cutoff_date)),
            emptied=old_partitions,
        )
    else:
        df = read_log(source.spark, source.path).withColumn(
            "log_day", utc_day("appended_at")
        )
        retained_df = get_partitioned_topic(copy).replace(
            df.filter(is_retained), emptied=get_partitioned_topic(copy).partitions()
        )
    expired_df = df.filter(~is_retained).select(
        "log_day", zeroifnull(octet_length("payload")).alias("expired_bytes")
    )
    status_df = retained_df.select("log_day").unionByName(
        expired_df, allowMissingColumns=True
    )
    return status_df.groupBy(lit(topic).alias("topic"), "log_day").agg(
        count_if(isnull("expired_bytes")).alias("kept_records"),
        count("expired_bytes").alias("expired_records"),
        zeroifnull(F.sum("expired_bytes")).alias("expired_bytes"),
    )
