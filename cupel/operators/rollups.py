"""Event table rollup definitions, shared by full rebuilds and incremental updates.

A rollup stores only mergeable aggregates: counts, exact sums, min/max, and first and last values. Means are
computed on read, so they are rounded only once. "First" and "last" refer to arrival order, given by `seq`.
Their positions are stored alongside the values, so results do not depend on which batch contains an event.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    max_by,
    min_by,
    nvl2,
    sort_array,
    struct,
    to_json,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from cupel.functions import scores, times
from cupel.operators.joins import join_null_safe

LATE_AFTER_MS = 2 * times.HOUR_MS

# The ingestion time of a group's first event by arrival order, and the maximum ingestion time of its events.
AUDIT_TIME_COLUMNS = ("created_at", "updated_at")

_POSITION_ELEMENT_TYPE = "struct<number decimal(38,0), text string>"


@dataclass(frozen=True)
class Rollup:
    """An aggregate table with one row per combination of `keys`.

    `totals` aggregates events, `merges` maps each aggregate to a function combining its stored and incoming values,
    and `measures` returns the non-key output columns. If `counts_companies` is set, the aggregates also include
    an exact distinct count of `companies`.
    """

    name: str
    keys: tuple[str, ...]
    totals: Callable[[DataFrame], DataFrame]
    merges: Mapping[str, Callable[[Column, Column], Column]]
    measures: Callable[[], Sequence[Column | str]]
    counts_companies: bool = False

    def report(self, totals: DataFrame, *more: str) -> DataFrame:
        """Select the keys, the measures and any extra columns named in `more` from `totals`."""
        return totals.select(*self.keys, *self.measures(), *more)

    def rebuild(self, events: DataFrame) -> DataFrame:
        """Recompute the report from all events."""
        return self.report(self.summarize(events))

    def company_pairs(self, events: DataFrame) -> DataFrame:
        """Return the distinct combinations of grouping keys and non-null `company_id`."""
        return (
            events.filter(isnotnull("company_id"))
            .select(*self.keys, "company_id")
            .distinct()
        )

    def summarize(
        self, events: DataFrame, new_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate the events. If `new_pairs` is given, count companies from those pairs only."""
        totals = self.totals(events)
        if not self.counts_companies:
            return totals
        pairs = self.company_pairs(events) if new_pairs is None else new_pairs
        company_counts = pairs.groupBy(*self.keys).agg(count("*").alias("companies"))
        return join_null_safe(totals, company_counts, self.keys, "left").fillna(
            {"companies": 0}
        )

    def merge(self, stored: DataFrame, later: DataFrame) -> DataFrame:
        """Merge stored and incoming aggregates, returning rows only for the keys in `later`."""
        existing_df = stored.select(*self.keys, struct(*self.merges).alias("stored"))
        merged_cols = {
            name: nvl2("stored", merge_fn(col("stored")[name], col(name)), name).cast(
                data_type
            )
            for name, data_type in later.dtypes
            if (merge_fn := self.merges.get(name))
        }
        return (
            join_null_safe(later, existing_df, self.keys, "left")
            .withColumns(merged_cols)
            .drop("stored")
        )


def with_arrival_seq(stored: DataFrame) -> DataFrame:
    """Add a `seq` column that orders a stored table's rows by arrival."""
    return stored.withColumn("seq", struct("created_at", "event_id"))


def _arrival_aggregates(events: DataFrame) -> list[Column]:
    """Build aggregates for a group's first and last event positions and its audit timestamps."""
    ingested_at = next(
        (col(name) for name in ("created_at", "appended_at") if name in events.columns),
        lit(None),
    )
    seq_type = events.schema["seq"].dataType
    return [
        _normalize_position(F.min("seq"), seq_type).alias("first_position"),
        _normalize_position(F.max("seq"), seq_type).alias("last_position"),
        min_by(ingested_at.cast("timestamp"), "seq").alias("created_at"),
        F.max(ingested_at.cast("timestamp")).alias("updated_at"),
    ]


def _normalize_position(seq: Column, seq_type: DataType) -> Column:
    """Normalize a number, or a struct of numbers, timestamps and strings, to a common order-preserving schema.

    The `scale` field identifies the original sequence format.
    """

    def normalize_element(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            return struct(lit(0), value).cast(_POSITION_ELEMENT_TYPE)
        number = unix_micros(value) if isinstance(data_type, TimestampType) else value
        return struct(number, lit("")).cast(_POSITION_ELEMENT_TYPE)

    fields = seq_type.fields if isinstance(seq_type, StructType) else []
    elements = [
        normalize_element(seq[field.name], field.dataType) for field in fields
    ] or [normalize_element(seq, seq_type)]
    return struct(
        lit(",".join(field.name for field in fields)).alias("scale"),
        array(*elements).alias("steps"),
    )


def _stored_comes_after(position_col: str) -> Column:
    """Check whether the stored position sorts after the incoming one.

    Positions in different formats, such as from a seed and a topic, are not comparable, so batch order applies.
    """
    stored = col("stored")[position_col]
    later = col(position_col)
    return (stored["scale"] == later["scale"]) & (stored["steps"] > later["steps"])


def _merge_first(stored: Column, later: Column) -> Column:
    return when(_stored_comes_after("first_position"), later).otherwise(stored)


def _merge_last(stored: Column, later: Column) -> Column:
    return when(_stored_comes_after("last_position"), stored).otherwise(later)


_ARRIVAL_MERGES = {
    "first_position": _merge_first,
    "last_position": _merge_last,
    "created_at": _merge_first,
    "updated_at": greatest,
}


def _merge_count_maps(stored: Column, later: Column) -> Column:
    return map_zip_with(
        stored, later, lambda _key, old, new: coalesce(old + new, old, new)
    )


def hourly_totals(
    events: DataFrame, *more: Column, clock_ms: str = "processed_at"
) -> DataFrame:
    """Aggregate by company, event type, context and the hour of `clock_ms`, with any extra aggregates in `more`."""
    hour = times.utc_hour(times.epoch_ms_to_timestamp(col(clock_ms))).alias("date_hour")
    return events.groupBy(
        "company_id", "event_type", scores.context_or_other(), hour
    ).agg(
        count("*").alias("event_count"),
        min_by("timestamp_ms", "seq").alias("first_event_timestamp"),
        max_by("timestamp_ms", "seq").alias("last_event_timestamp"),
        scores.score_sum().alias("score_sum"),
        *_arrival_aggregates(events),
        *more,
    )


def _hourly_measures() -> list[Column | str]:
    avg_score = scores.mean_score("score_sum", "event_count").alias(
        "avg_data_quality_score"
    )
    return ["event_count", "first_event_timestamp", "last_event_timestamp", avg_score]


# Event count and mean quality score per processing-time hour. Null scores count as 0.
HOURLY_SUMMARY = Rollup(
    name="hourly_summary",
    keys=("company_id", "event_type", "business_context", "date_hour"),
    totals=hourly_totals,
    merges={
        "event_count": add,
        "first_event_timestamp": _merge_first,
        "last_event_timestamp": _merge_last,
        "score_sum": add,
        **_ARRIVAL_MERGES,
    },
    measures=_hourly_measures,
)


def _activity_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("company_id", "event_type").agg(
        count("*").alias("event_count"),
        min_by("timestamp_ms", "seq").alias("first_seen"),
        max_by("timestamp_ms", "seq").alias("last_seen"),
        *_arrival_aggregates(events),
    )


# Running count per company and event type, with the event times of the first and last events to arrive.
COMPANY_TYPE_ACTIVITY = Rollup(
    name="company_type_activity",
    keys=("company_id", "event_type"),
    totals=_activity_totals,
    merges={
        "event_count": add,
        "first_seen": _merge_first,
        "last_seen": _merge_last,
        **_ARRIVAL_MERGES,
    },
    measures=lambda: ["event_count", "first_seen", "last_seen"],
)


def _company_totals(events: DataFrame) -> DataFrame:
    context_totals = events.groupBy("company_id", "business_context").agg(
        count("*").alias("events"),
        F.max("timestamp_ms").alias("latest_ms"),
        count("data_quality_score").alias("scored_events"),
        scores.score_sum().alias("score_sum"),
        *_arrival_aggregates(events),
    )
    # Pre-aggregation limits collect_list to one entry per company and context, rather than one per event.
    count_entry = when(
        isnotnull("business_context"), struct("business_context", "events")
    )
    return context_totals.groupBy("company_id").agg(
        F.sum("events").alias("total_events"),
        F.max("latest_ms").alias("last_event_timestamp"),
        F.sum("scored_events").alias("scored_events"),
        scores.score_sum("score_sum").alias("score_sum"),
        map_from_entries(collect_list(count_entry)).alias("context_counts"),
        F.min("first_position").alias("first_position"),
        F.max("last_position").alias("last_position"),
        min_by("created_at", "first_position").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    )


def _company_measures() -> list[Column | str]:
    return [
        "total_events",
        "last_event_timestamp",
        scores.mean_score("score_sum", "scored_events").alias("avg_data_quality"),
        to_json(map_from_entries(sort_array(map_entries("context_counts")))).alias(
            "business_contexts"
        ),
    ]


# Per company: event count, maximum event time, mean of non-null scores, and counts by context.
COMPANY_ANALYTICS = Rollup(
    name="company_analytics",
    keys=("company_id",),
    totals=_company_totals,
    merges={
        "total_events": add,
        "last_event_timestamp": greatest,
        "scored_events": add,
        "score_sum": add,
        "context_counts": _merge_count_maps,
        **_ARRIVAL_MERGES,
    },
    measures=_company_measures,
)


def _type_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(
        count("*").alias("total_count"),
        count("data_quality_score").alias("scored_events"),
        scores.score_sum().alias("score_sum"),
        max_by("timestamp_ms", "seq").alias("last_arrival_ms"),
        *_arrival_aggregates(events),
    )


def _type_measures() -> list[Column | str]:
    return [
        "total_count",
        col("companies").alias("unique_companies"),
        scores.mean_score("score_sum", "scored_events").alias("avg_quality_score"),
        times.epoch_ms_to_truncated_timestamp(col("last_arrival_ms")).alias(
            "last_occurrence"
        ),
    ]


# Per event type: event count, distinct companies, mean of non-null scores, and event time of the last event to arrive.
EVENT_TYPE_SUMMARY = Rollup(
    name="event_type_summary",
    keys=("event_type",),
    totals=_type_totals,
    merges={
        "total_count": add,
        "companies": add,
        "scored_events": add,
        "score_sum": add,
        "last_arrival_ms": _merge_last,
        **_ARRIVAL_MERGES,
    },
    measures=_type_measures,
    counts_companies=True,
)


def _event_hour_totals(events: DataFrame) -> DataFrame:
    delay_ms = unix_millis("appended_at") - unix_millis("event_hour")
    return events.groupBy("event_type", "event_hour").agg(
        count("*").alias("event_count"),
        count_if(delay_ms >= LATE_AFTER_MS).alias("late_events"),
        F.max("appended_at").alias("last_appended_at"),
    )


# Per event type and `event_hour` (the producer's event time): counts of events, distinct companies and late events.
EVENT_HOUR_COUNTS = Rollup(
    name="event_hour_counts",
    keys=("event_type", "event_hour"),
    totals=_event_hour_totals,
    merges={
        "event_count": add,
        "companies": add,
        "late_events": add,
        "last_appended_at": greatest,
    },
    measures=lambda: ["event_count", "companies", "late_events", "last_appended_at"],
    counts_companies=True,
)
