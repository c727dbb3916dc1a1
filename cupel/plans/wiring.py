"""Shared plan helpers for streaming or batch-loading a source table into a stage, and a common column order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cupel.locations import Location
from cupel.sources.tables import SCHEMAS, read_table, table_path
from cupel.streaming.replay import replay
from cupel.streaming.stage import Stage

# Hourly summary column order when business_context is derived from event_type and so is not part of the key.
HOURLY_COLUMNS = (
    "company_id",
    "event_type",
    "date_hour",
    "business_context",
    "event_count",
    "first_event_timestamp",
    "last_event_timestamp",
    "avg_data_quality_score",
)


def stream_table(
    data_dir: str,
    table_name: str,
    consumer: Callable[[DataFrame], None],
    output_root: Location,
    order: str = "seq",
    min_batches: int = 1,
) -> None:
    """Replay a table as a stream, sorted by `order`, to a consumer that writes under `output_root`."""
    source = Location(output_root.spark, table_path(data_dir, table_name))
    replay(
        source,
        SCHEMAS[table_name],
        consumer,
        output_root / "replay",
        order,
        min_batches,
    )


def load_table(
    data_dir: str,
    table_name: str,
    stage: Stage,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Load a table into a new stage as a single batch, and return the batch number."""
    return stage.load(
        transform(read_table(stage.spark, data_dir, table_name)), load_id=table_name
    )
