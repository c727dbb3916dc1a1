"""Load JSON Lines files strictly, rejecting an entire file if any of its lines is malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from cupel.functions import documents
from cupel.locations import Location
from cupel.operators.joins import join_skewed
from cupel.session import materialize
from cupel.sinks.versions import VersionedTable


class BadLineError(ValueError):
    """Raised when a line is not exactly one JSON value and `fail_on_bad_line` is set."""


def scan_strictly(
    lines: DataFrame, output: str, fail_on_bad_line: bool = False
) -> DataFrame:
    """Write the lines of files that contain only valid JSON lines, and return a per-file report.

    Values are written as raw text, preserving the distinction between missing and null keys. With
    `fail_on_bad_line`, any malformed line raises `BadLineError` before anything is written.
    """
    bad_line_no = when(
        ~documents.is_json(documents.utf8_text(col("line_text"))), col("line_no")
    )
    file_stats_df = materialize(
        lines.select("file_name", bad_line_no.alias("bad_line"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )
    failed_df = file_stats_df.filter(col("bad_lines") > 0)
    if fail_on_bad_line and (failure := failed_df.orderBy("file_name").first()):
        raise BadLineError(
            f"line {failure.first_bad_line} of {failure.file_name} is not exactly one JSON value"
        )

    valid_df = join_skewed(
        lines,
        failed_df.select("file_name"),
        ["file_name"],
        spread_by=["line_no"],
        how="left_anti",
    )
    written_df = VersionedTable(Location(lines.sparkSession, output)).replace(valid_df)
    loaded_counts_df = written_df.groupBy("file_name").agg(
        count("*").alias("loaded_lines")
    )
    return file_stats_df.join(loaded_counts_df, "file_name", "left").select(
        *file_stats_df.columns,
        when(col("bad_lines") > 0, "failed").otherwise("loaded").alias("status"),
        zeroifnull("loaded_lines").alias("loaded_lines"),
    )
