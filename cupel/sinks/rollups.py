"""Materialized rollups, updated incrementally with each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.locations import Location
from cupel.operators.rollups import Rollup
from cupel.sinks.journal import SEED_BATCH
from cupel.sinks.keyed import KeyedTable, SeenKeys


class RollupTable:
    """The totals of a rollup, stored under `root` in a folder named after the rollup.

    Distinct counts cannot be merged, so a rollup that counts companies also tracks the (key, company) pairs seen.
    """

    def __init__(self, root: Location, rollup: Rollup) -> None:
        self.rollup = rollup
        self.totals = KeyedTable(root / rollup.name, rollup.keys)
        self._counted = SeenKeys(
            root / f"{rollup.name}_companies", (*rollup.keys, "company_id")
        )

    def seed(self, events: DataFrame) -> None:
        """Initialize the totals by aggregating existing events."""
        self.totals.seed(self._summarize(events, SEED_BATCH))

    def fold(self, events: DataFrame, batch_id: int) -> None:
        """Aggregate a batch of new events and upsert the affected totals."""
        totals = self._summarize(events, batch_id)
        if self.totals.is_written(before=batch_id):
            totals = self.rollup.merge(
                self.totals.read_near(totals, before=batch_id), totals
            )
        self.totals.upsert(totals, batch_id)

    def read(self, *extra_columns: str) -> DataFrame:
        """Return the current report, with any `extra_columns` from the totals, such as the audit timestamps."""
        return self.rollup.report(self.totals.read(), *extra_columns)

    def changed_in(self, batch_id: int, *extra_columns: str) -> DataFrame:
        """Return the report rows that a batch changed, with their new values."""
        return self.rollup.report(self.totals.changed_in(batch_id), *extra_columns)

    def _summarize(self, events: DataFrame, batch_id: int) -> DataFrame:
        if not self.rollup.counts_companies:
            return self.rollup.summarize(events)
        self._counted.add(
            self._counted.unseen(self.rollup.company_pairs(events), batch_id), batch_id
        )
        return self.rollup.summarize(events, self._counted.changed_in(batch_id))
