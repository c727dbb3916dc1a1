"""Read and write bucketed Parquet directories, which Spark can join on the bucket column without a shuffle.

Spark only reads bucketing metadata from a catalog, so each directory is temporarily registered under a unique table
name while it is written or resolved. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.locations import Location
from cupel.sinks.tables import DATA_SKIPPING_OPTIONS


def write_bucketed(
    df: DataFrame,
    location: Location,
    column: str,
    num_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Write bucketed Parquet sorted by `sort_by`. Input partitioned to match the buckets gives one file per bucket."""
    writer = (
        df.write.format("parquet")
        .options(path=location.qualified(), **DATA_SKIPPING_OPTIONS)
        .bucketBy(num_buckets, column)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(table_name)


def read_bucketed(
    location: Location, schema: StructType, column: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed`, preserving its bucketing."""
    storage_ddl = f"USING parquet CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(location.spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_ddl} LOCATION {{path}}"
        location.spark.sql(statement, path=location.qualified())
        return location.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.cupel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
