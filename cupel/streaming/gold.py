"""Load events from the silver topic into the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from cupel.operators import upserts
from cupel.operators.rollups import HOURLY_SUMMARY, with_arrival_seq
from cupel.operators.validation import (
    filter_accepted,
    dead_letters,
    decode_for_table,
    select_routing_columns,
    count_validation_outcomes,
)
from cupel.rules import GOLD_EVENTS
from cupel.session import cached, run_concurrently
from cupel.sinks.keyed import StoredEvents
from cupel.sinks.rollups import RollupTable
from cupel.sinks.tables import AppendTable
from cupel.streaming.stage import Stage


class GoldStage(Stage):
    """Upserts silver events into the gold table and maintains the hourly summary.

    For an existing event ID, only the processing columns are updated. The summary counts first inserts only. Records
    that violate table constraints are quarantined without failing the stream.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_summary: bool = True
    ) -> None:
        super().__init__(spark, root)
        self.events = StoredEvents(self.root / GOLD_EVENTS.name)
        self.summary = RollupTable(self.root, HOURLY_SUMMARY) if keep_summary else None
        self.rejects = AppendTable(self.root / "gold_rejects")
        self._counts = AppendTable(self.root / "batch_counts")

    def seed(self, existing_df: DataFrame) -> None:
        """Initialize the gold table and its summary from an existing table's rows."""
        seed_tasks = [lambda: self.events.seed(existing_df)]
        if self.summary:
            seed_tasks.append(lambda: self.summary.seed(with_arrival_seq(existing_df)))
        self._seed(*seed_tasks)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        with cached(
            select_routing_columns(
                decode_for_table(df, GOLD_EVENTS), *GOLD_EVENTS.columns
            )
        ) as validated_df:
            run_concurrently(
                self.spark,
                lambda: self._store(filter_accepted(validated_df), batch_id),
                lambda: self.rejects.append(dead_letters(validated_df), batch_id),
                lambda: self._counts.append(
                    count_validation_outcomes(validated_df), batch_id
                ),
            )

    def consumed(self) -> DataFrame:
        """Return a single row with the cumulative counts of consumed, accepted and rejected records."""
        counts_df = self._counts.read(
            schema="consumed_records bigint, accepted_records bigint, refused_records bigint"
        )
        return counts_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        )

    def _merge(self, records_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return upserts.upsert_changes(records_df, existing_df, GOLD_EVENTS)

    def _store(self, records_df: DataFrame, batch_id: int) -> None:
        self.events.upsert(
            self._merge(
                records_df, self.events.rows_for(records_df, batch_id, GOLD_EVENTS)
            ),
            batch_id,
        )
        if self.summary:
            self.summary.fold(
                upserts.first_inserts(self.events.changed_in(batch_id), GOLD_EVENTS),
                batch_id,
            )


class GapFill(GoldStage):
    """Inserts silver events that are missing from the gold table. Existing rows are never updated."""

    def _merge(self, records_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return upserts.insert_absent(records_df, existing_df, GOLD_EVENTS)
