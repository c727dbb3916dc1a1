"""Read folders of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
)

from cupel.locations import Location
from cupel.session import materialize, configure_session
from cupel.sources.objects import read_object_tree

# A file is considered unchanged as long as these columns match.
FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")

# Internal files that writers create alongside data: markers, metadata, checksums and temporary folders.
_INTERNAL_FILE_PATTERN = (
    r"(^|/)(_SUCCESS$|_temporary/|_pending-|_spark_metadata/)|\.crc$"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the identity columns of every file Spark would read under a folder, without opening any."""
    listing = configure_session(spark).read.load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    return listing.select(
        *(col("_metadata")[name].alias(name) for name in FILE_IDENTITY_COLUMNS)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each file Spark skips due to a `_` or `.` prefix, excluding internal files."""
    names = read_object_tree(spark, folder).select(
        col("object_name").alias("file_name")
    )
    return names.filter(
        col("file_name").rlike(r"(^|/)[_.]")
        & ~col("file_name").rlike(_INTERNAL_FILE_PATTERN)
    )


def read_json_lines(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read the files under a folder as one row per line: `file_name`, 1-based `line_no`, `loaded_at` and `line_text`.

    If `files` (a subset of the rows from `list_files`) is given, only those are opened. See also `list_hidden_files`.
    Large files are still read in splits. Lines are numbered within each split and offset by the line count of the
    preceding splits, so no file has to be processed by a single task.
    """
    text_df = configure_session(spark).read.text(folder, recursiveFileLookup=True)
    if files is not None:
        # Safe to collect: these paths are a subset of the file listing that the driver already holds.
        text_df = text_df.filter(
            col("_metadata.file_path").isin([row.file_path for row in files.collect()])
        )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    # Materialize to pin the split boundaries; a second scan might split the files differently.
    lines = materialize(
        text_df.select(
            _relative_path(spark, folder, path).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            col("_metadata.file_modification_time").alias("loaded_at"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.max("row").alias("last_row"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (cumulative_lines - col("last_row")).alias("shift")
    )
    line_no = (col("row") + col("shift")).alias("line_no")
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name", line_no, "loaded_at", "line_text"
    )


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Convert lines to records. If `seq` is missing, derive it from load time, file name and line number."""
    seq = (
        col("seq")
        if "seq" in lines.columns
        else struct("loaded_at", "file_name", "line_no")
    )
    return lines.select(
        seq.alias("seq"),
        col("loaded_at").alias("appended_at"),
        col("line_text").alias("payload"),
        col("file_name").alias("source_file"),
    )


def _relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """Return `path` relative to `root`, or just the file name if `root` is the file itself."""
    relative_path = substr(
        path, lit(len(Location(spark, root).qualified().rstrip("/")) + 2)
    )
    return coalesce(nullif(relative_path, lit("")), substring_index(path, "/", -1))
