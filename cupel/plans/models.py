"""Plans that train models on the gold table. Saved models go to `model_dir`, or to a scratch path by default."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics.forecast import forecast_week
from cupel.analytics.inactivity import InactivityModel, with_inactivity_label
from cupel.analytics.segments import segment_companies
from cupel.analytics.type_suggestions import suggest_types
from cupel.locations import Location
from cupel.session import new_scratch_path
from cupel.sinks.versions import VersionedTable
from cupel.sources.tables import read_table

INACTIVITY_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)
FORECAST_START = datetime(2025, 3, 17, tzinfo=UTC)


def company_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster companies into four segments by event type distribution, and save the segment centroids."""
    segmentation = segment_companies(read_table(spark, data_dir, "gold_events"))
    output_dir = model_dir or new_scratch_path(spark, "segment-profiles")
    VersionedTable(Location(spark, output_dir)).replace(segmentation.centres)
    return segmentation.companies


def company_inactivity_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = INACTIVITY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the inactivity model as of `cutoff`, and return each company's risk score and actual outcome."""
    gold = read_table(spark, data_dir, "gold_events")
    model = InactivityModel.train(gold, cutoff)
    model.save(spark, model_dir or new_scratch_path(spark, "inactivity-model"))
    labeled_scores = with_inactivity_label(model.score(gold, cutoff), gold, cutoff)
    return labeled_scores.select("company_id", "recent_events", "went_quiet", "risk")


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast hourly volume per event type for the week beginning at `start`, and return it alongside actuals."""
    return forecast_week(read_table(spark, data_dir, "gold_events"), start)


def suggest_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely event type for dead letters with a missing or unknown type."""
    return suggest_types(
        read_table(spark, data_dir, "gold_events"),
        read_table(spark, data_dir, "dead_letter_log"),
    )
