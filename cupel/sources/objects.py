"""Read a directory tree of single-event objects, listing and opening them on the executors.

These archives have one file per event. Spark's file sources would hold the entire listing on the driver, and they
skip empty files. This module lists each directory level with a Spark job instead. Storage is accessed through
Arrow's file systems (local, HDFS, S3, GCS and Azure), which take their credentials from the executors' environment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, struct
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.locations import Location
from cupel.rules import RAW_ARCHIVE
from cupel.session import materialize, configure_session

_ENTRY_SCHEMA = pa.schema(
    [
        ("object_name", pa.string()),
        ("last_modified", pa.timestamp("us", "UTC")),
        ("size_bytes", pa.int64()),
        ("is_folder", pa.bool_()),
    ]
)

_ENTRIES_PER_BATCH = 10_000

# Reading small objects is latency-bound, so each task issues this many concurrent requests.
_CONCURRENT_READS = 16


def read_object_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under `root` as one row: `object_name`, `last_modified`, `size_bytes` and `object_text`.

    No files are opened unless the query uses `object_text`, and filtering by name opens only the matching files.
    """
    uri = quote(
        re.sub("^s3a:", "s3:", Location(configure_session(spark), root).qualified()),
        safe=":/@",
    )
    num_tasks = spark.sparkContext.defaultParallelism

    @pandas_udf("binary")
    def read_content(names: pd.Series) -> pd.Series:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_object(name: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base_path}/{name}", compression=None
            ) as stream:
                return stream.read()

        with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
            return pd.Series(list(pool.map(read_object, names)), dtype=object)

    levels = []
    folders = spark.range(0, 1, numPartitions=1).select(lit("").alias("object_name"))
    while not folders.isEmpty():
        levels.append(materialize(_list_children(folders, uri)))
        folders = levels[-1].where("is_folder").repartition(num_tasks, "object_name")
    files = reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
    return files.repartition(num_tasks, "object_name").withColumn(
        "object_text", read_content("object_name").cast("string")
    )


def filter_raw_event_objects(objects: DataFrame) -> DataFrame:
    """Keep the raw archive's completed event objects, excluding partial uploads and other folders."""
    name = col("object_name")
    return objects.where(name.startswith(f"{RAW_ARCHIVE}/") & name.endswith(".json"))


def objects_as_records(objects: DataFrame) -> DataFrame:
    """Convert the raw archive's event objects to records, with `seq` ordered by modification time, then name."""
    return filter_raw_event_objects(objects).select(
        struct("last_modified", "object_name").alias("seq"),
        col("last_modified").alias("appended_at"),
        col("object_text").alias("payload"),
        col("object_name").alias("source_file"),
    )


def _list_children(folders: DataFrame, uri: str) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["object_name"].to_pylist():
                entries = (
                    {
                        "object_name": f"{folder}/{entry.base_name}".removeprefix("/"),
                        "last_modified": entry.mtime,
                        "size_bytes": entry.size,
                        "is_folder": entry.type == fs.FileType.Directory,
                    }
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(f"{base_path}/{folder}")
                    )
                )
                while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    return folders.mapInArrow(list_folders, from_arrow_schema(_ENTRY_SCHEMA))
