"""Direct load of files, the raw archive or the raw topic into the business tables."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from cupel.functions.times import utc_day
from cupel.locations import Location
from cupel.operators import upserts
from cupel.operators.dedup import last_per_key
from cupel.operators.enrichment import (
    apply_direct_rules,
    build_business_rows,
    direct_document,
)
from cupel.operators.joins import join_skewed
from cupel.operators.rollups import (
    COMPANY_ANALYTICS,
    EVENT_TYPE_SUMMARY,
    with_arrival_seq,
)
from cupel.operators.validation import (
    CONSTRAINT_VIOLATION,
    filter_accepted,
    dead_letters,
    select_routing_columns,
)
from cupel.rules import BUSINESS_EVENTS, DIRECT_RULES, ENRICHED_ARCHIVE, DirectRules
from cupel.session import cached, run_concurrently, materialize
from cupel.sinks.json_files import DayArchive, JsonExport
from cupel.sinks.keyed import SeenKeys, StoredEvents
from cupel.sinks.rollups import RollupTable
from cupel.sinks.tables import AppendTable
from cupel.sources.registry import require_subject
from cupel.streaming.stage import Stage, compute_checksum

# The declared fields of an archived or exported event. The files also contain all other input fields.
PROCESSED_EVENT_SCHEMA = """
    source_seq variant, event_id string, event_type string, company_id string, user_id string, timestamp variant,
    message_id string, original_event variant, processed_at bigint, rules_version string, partition_key string,
    data_quality_score decimal(3,2), business_context string
"""

_DELIVERY_COLUMNS = ("source_file", "appended_at")


class EnrichedArchive(DayArchive):
    """Archive of enriched events, partitioned by day. Within a day, the latest record for an event ID is kept."""

    def __init__(self, root: Location) -> None:
        super().__init__(root, ENRICHED_ARCHIVE)

    def append(self, df: DataFrame, batch_id: int) -> None:
        dated_df = df.select(
            utc_day("appended_at").alias("day"),
            "event_id",
            "seq",
            "appended_at",
            "document",
        )
        super().append(last_per_key(dated_df, ["day", "event_id"]), batch_id)

    def current(self, *columns: str) -> DataFrame:
        """Return the latest record per day and event ID.

        Each batch is already deduplicated on those keys, so ordering by batch is sufficient.
        """
        keys = ["year", "month", "day", "event_id"]
        versions_df = self.read(PROCESSED_EVENT_SCHEMA).select(
            *dict.fromkeys([*keys, "batch", *columns])
        )
        return last_per_key(versions_df, keys, "batch").select(*columns)


class DirectStage(Stage):
    """Base class for stages that apply the direct rules to records from a topic or files.

    File records carry a `source_file` column. Each file is processed once per delivery time, so a growing directory
    can be reloaded in full without creating duplicates.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: DirectRules = DIRECT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.archive = EnrichedArchive(self.root)
        self.export = JsonExport(self.root / "processed_events")
        self._loaded_files = SeenKeys(
            self.root / f"loaded_files/{self.name}", _DELIVERY_COLUMNS
        )

    @abstractmethod
    def write(self, records_df: DataFrame, batch_id: int) -> None:
        """Write new records to the sinks."""

    def load(self, df: DataFrame, load_id: str | None = None) -> int:
        if load_id is None and "source_file" in df.columns:
            load_id = compute_checksum(df.select(*_DELIVERY_COLUMNS))
        return super().load(df, load_id)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        if "source_file" not in df.columns:
            self.write(df, batch_id)
            return
        deliveries_df = df.select(*_DELIVERY_COLUMNS).distinct()
        if self._loaded_files.is_written(before=batch_id):
            deliveries_df = materialize(
                self._loaded_files.unseen(deliveries_df, batch_id)
            )
            df = join_skewed(
                df, deliveries_df, _DELIVERY_COLUMNS, spread_by=["seq"], how="left_semi"
            )
        run_concurrently(
            self.spark,
            lambda: self.write(df, batch_id),
            lambda: self._loaded_files.add(deliveries_df, batch_id),
        )


class DirectLoad(DirectStage):
    """Validates, enriches, archives, upserts, aggregates and exports each batch of records.

    The job fails at startup if the event subject is missing from the schema `registry`. Events that violate only
    table constraints are archived but not loaded. Rollups count each event ID once, using its first inserted values.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: DataFrame,
        rules: DirectRules = DIRECT_RULES,
    ) -> None:
        require_subject(registry)
        super().__init__(spark, root, rules)
        self.events = StoredEvents(self.root / BUSINESS_EVENTS.name)
        self.companies = RollupTable(self.root, COMPANY_ANALYTICS)
        self.event_types = RollupTable(self.root, EVENT_TYPE_SUMMARY)
        self.rejects = AppendTable(self.root / "rejects")

    def seed(self, existing_df: DataFrame) -> None:
        """Initialize the business event table and its rollups from an existing table's rows."""
        self._seed(
            lambda: self.events.seed(existing_df),
            lambda: self.companies.seed(with_arrival_seq(existing_df)),
            lambda: self.event_types.seed(with_arrival_seq(existing_df)),
        )

    def write(self, records_df: DataFrame, batch_id: int) -> None:
        is_enriched = isnull("error_type") | (col("error_type") == CONSTRAINT_VIOLATION)
        document = when(is_enriched, direct_document()).alias("document")
        with cached(
            select_routing_columns(
                build_business_rows(records_df, self.rules),
                document,
                *BUSINESS_EVENTS.columns,
            )
        ) as validated_df:
            # The type of `seq` varies by source, and all sources share one quarantine table.
            rejected_df = dead_letters(validated_df).withColumn(
                "seq", col("seq").cast("string")
            )
            run_concurrently(
                self.spark,
                lambda: self._upsert(filter_accepted(validated_df), batch_id),
                lambda: self.archive.append(validated_df.filter(is_enriched), batch_id),
                lambda: self.export.append(filter_accepted(validated_df), batch_id),
                lambda: self.rejects.append(rejected_df, batch_id),
            )

    def _upsert(self, records_df: DataFrame, batch_id: int) -> None:
        existing_df = self.events.rows_for(records_df, batch_id, BUSINESS_EVENTS)
        self.events.upsert(
            upserts.upsert(records_df, existing_df, BUSINESS_EVENTS), batch_id
        )
        inserted_df = upserts.first_inserts(
            self.events.changed_in(batch_id), BUSINESS_EVENTS
        )
        run_concurrently(
            self.spark,
            lambda: self.companies.fold(inserted_df, batch_id),
            lambda: self.event_types.fold(inserted_df, batch_id),
        )


class ArchiveOnlyLoad(DirectStage):
    """Writes only the direct load's enriched archive."""

    def write(self, records_df: DataFrame, batch_id: int) -> None:
        enriched_df = filter_accepted(apply_direct_rules(records_df, self.rules))
        self.archive.append(
            enriched_df.withColumn("document", direct_document()), batch_id
        )


class ExportOnlyLoad(DirectStage):
    """Writes only the direct load's JSON Lines export."""

    def write(self, records_df: DataFrame, batch_id: int) -> None:
        accepted_df = filter_accepted(build_business_rows(records_df, self.rules))
        self.export.append(
            accepted_df.withColumn("document", direct_document()), batch_id
        )
