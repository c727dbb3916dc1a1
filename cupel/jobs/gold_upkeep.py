"""Gold table maintenance jobs: partition by month and rescore with the current rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cupel.functions import scores
from cupel.functions.times import utc_month
from cupel.locations import Location
from cupel.operators.decoding import with_column_computed_once
from cupel.rules import SILVER_RULES, SilverRules
from cupel.sinks.versions import PartitionedTable, VersionedTable

_RESCORED_COLUMNS = ("data_quality_score", "business_context", "partition_key")


def partition_by_month(gold: DataFrame, output: str) -> DataFrame:
    """Partition gold rows by `created_month`, overwrite only the months in the input, and return the full table.

    Files are sorted by company and event time, so Parquet statistics enable data skipping on both.
    """
    table = PartitionedTable(
        Location(gold.sparkSession, output),
        "created_month",
        ["company_id", "timestamp_ms"],
    )
    return table.replace(gold.withColumn("created_month", utc_month("created_at")))


def rescore(
    gold: DataFrame, output: str, rules: SilverRules = SILVER_RULES
) -> DataFrame:
    """Write the gold table with recomputed score, context and partition key, and return the rows that changed."""
    recomputed = struct(
        scores.completeness_score(scores.stored_metadata_is_blank(), rules).alias(
            "data_quality_score"
        ),
        scores.context_by_prefix(rules).alias("business_context"),
        scores.company_type_key().alias("partition_key"),
    )
    scored_df = with_column_computed_once(gold, "current", recomputed)
    updated_df = scored_df.withColumns(
        {name: col("current")[name] for name in _RESCORED_COLUMNS}
    ).drop("current")
    VersionedTable(Location(gold.sparkSession, output)).replace(updated_df)
    return scored_df.filter(struct(*_RESCORED_COLUMNS) != col("current")).select(
        "event_id",
        col("data_quality_score").alias("old_score"),
        col("current.data_quality_score").alias("new_score"),
        col("business_context").alias("old_context"),
        col("current.business_context").alias("new_context"),
        col("current.partition_key").alias("new_partition_key"),
    )
