"""Erase company data from the stores that have no retention limit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exists, lit, when

from cupel.functions.times import utc_day
from cupel.jobs import rebuilds
from cupel.locations import Location
from cupel.operators.decoding import decode_events, is_object
from cupel.session import run_concurrently
from cupel.sinks.versions import VersionedTable

_ROLLUPS_BY_TABLE = {
    "gold_events": {"hourly_summary": rebuilds.rebuild_hourly_summary},
    "business_events": {
        "company_analytics": rebuilds.rebuild_company_analytics,
        "event_type_summary": rebuilds.rebuild_event_type_summary,
    },
}


def erase_companies(
    gold: DataFrame,
    business_events: DataFrame,
    objects: DataFrame,
    company_ids: Sequence[str],
    output: str,
) -> DataFrame:
    """Write the event tables, their three rollups and the archive under `output` without the companies' events.

    IDs are matched exactly. An archived object that is not a JSON object is erased if its text contains an ID, as a
    corrupt copy might. Returns `kept_rows` (counted from the written output) and `erased_rows` per store and day.
    Each table is written atomically, so a failed erasure can be rerun. The inputs may be a previous run's output.
    """
    root = Location(gold.sparkSession, output)
    ids = list(company_ids)
    is_target_company = col("company_id").isin(ids)
    contains_target_id = exists(
        lit(ids).cast("array<string>"), lambda x: col("object_text").contains(x)
    )
    decoded_df = decode_events(objects, ["company_id"], payload="object_text")
    is_target_object = when(is_object(), is_target_company).otherwise(
        contains_target_id
    )

    def erase(
        name: str,
        df: DataFrame,
        columns: Sequence[str],
        should_erase: Column,
        timestamp_col: str,
    ) -> DataFrame:
        retained_df = VersionedTable(root / name).replace(
            df.filter(~should_erase.eqNullSafe(True)).select(*columns)
        )
        for rollup, rebuild in _ROLLUPS_BY_TABLE.get(name, {}).items():
            rebuild(retained_df, (root / rollup).path)
        erased_df = df.filter(should_erase).select(
            timestamp_col, lit(False).alias("is_kept")
        )
        status_df = erased_df.union(retained_df.select(timestamp_col, lit(True)))
        return status_df.groupBy(
            lit(name).alias("store_name"), utc_day(timestamp_col).alias("store_day")
        ).agg(
            count_if("is_kept").alias("kept_rows"),
            count_if(~col("is_kept")).alias("erased_rows"),
        )

    reports = run_concurrently(
        root.spark,
        lambda: erase(
            "gold_events", gold, gold.columns, is_target_company, "created_at"
        ),
        lambda: erase(
            "business_events",
            business_events,
            business_events.columns,
            is_target_company,
            "created_at",
        ),
        lambda: erase(
            "archive_objects",
            decoded_df,
            objects.columns,
            is_target_object,
            "last_modified",
        ),
    )
    return reduce(DataFrame.union, reports)
