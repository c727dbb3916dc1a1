"""Operational reports on pipeline throughput, lag and record reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from cupel.functions import times
from cupel.functions.aggregates import sum_if
from cupel.functions.text import non_empty
from cupel.operators.decoding import decode_events
from cupel.operators.envelopes import envelope_fields
from cupel.operators.ordered import OrderedGroups, exact_percentiles
from cupel.operators.requests import explode_batch_requests
from cupel.operators.validation import (
    INVALID_EVENT_TYPE,
    MALFORMED_JSON,
    MISSING_REQUIRED,
    filter_accepted,
    decode_for_table,
    validate_events,
)
from cupel.rules import GOLD_EVENTS
from cupel.session import materialize

LAG_PERCENTILES = {"p50_lag_ms": 50, "p95_lag_ms": 95, "p99_lag_ms": 99}


def hourly_throughput(raw: DataFrame) -> DataFrame:
    """Compute total and rejected record counts, records per second and the error rate for each arrival hour."""
    hourly = (
        validate_events(raw)
        .groupBy(times.utc_hour("appended_at").alias("date_hour"))
        .agg(
            count("*").alias("total_events_processed"),
            count("error_type").alias("rejected_events"),
        )
    )
    total = col("total_events_processed")
    return hourly.withColumns(
        {
            "events_per_second": total / times.HOUR_SECONDS,
            "error_rate": col("rejected_events") / total,
        }
    )


def reconcile(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Count rejects by reason, duplicates, silver events and those already in gold, per day and topic partition."""
    group_keys = ("log_day", "log_partition")
    is_valid = isnull("error_type")
    # Pre-aggregate to limit skew: even a heavily duplicated event id has only one row per day and partition.
    event_counts = (
        validate_events(raw)
        .withColumn("log_day", times.utc_day("appended_at"))
        .groupBy(
            *group_keys, "error_type", when(is_valid, col("event_id")).alias("event_id")
        )
        .agg(
            count("*").alias("records"),
            F.min(when(is_valid, col("seq"))).alias("first_seq"),
        )
    )
    has_first_occurrence = col("first_seq") == F.min("first_seq").over(
        Window.partitionBy("event_id")
    )
    flagged = event_counts.withColumn("holds_first", has_first_occurrence).join(
        gold.select("event_id", lit(True).alias("in_gold")), "event_id", "left"
    )
    error_types = (MALFORMED_JSON, MISSING_REQUIRED, INVALID_EVENT_TYPE)
    return flagged.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        *(
            sum_if(col("error_type") == error_type, "records").alias(error_type)
            for error_type in error_types
        ),
        (sum_if(is_valid, "records") - count_if("holds_first")).alias("duplicates"),
        count_if("holds_first").alias("silver_events"),
        count_if(col("holds_first") & col("in_gold")).alias("already_in_gold"),
    )


def partition_health(log: DataFrame) -> DataFrame:
    """Count missing offsets, duplicate offsets and records not keyed by their event id, per topic partition.

    A missing offset means the extract lost a record. An incorrect key can route duplicates of an event to
    different partitions, where their relative order is lost.
    """
    key = col("record_key")
    offsets = (
        decode_events(log, ["event_id"])
        .groupBy("log_partition", "log_offset")
        .agg(
            count("*").alias("records"),
            count_if(key.isNull()).alias("unkeyed"),
            count_if(key != col("event_id").cast("binary")).alias("miskeyed"),
        )
    )
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return offsets.groupBy("log_partition").agg(
        F.sum("records").alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        count_if(col("records") > 1).alias("repeated_offsets"),
        F.sum("unkeyed").alias("unkeyed_records"),
        F.sum("miskeyed").alias("miskeyed_records"),
    )


def write_backlog(gold: DataFrame) -> DataFrame:
    """Count the events validated and written to gold in each hour, and the backlog at the end of that hour."""
    validated_at = times.epoch_ms_to_timestamp(col("processed_at"))
    stage_hours = create_map(
        lit(True),
        times.utc_hour(validated_at),
        lit(False),
        times.utc_hour("created_at"),
    )
    hourly = materialize(
        gold.filter(validated_at.isNotNull())
        .select(explode(stage_hours).alias("is_validation", "date_hour"))
        .groupBy("date_hour")
        .agg(
            count_if("is_validation").alias("validated_events"),
            count_if(~col("is_validation")).alias("written_events"),
        )
    )
    backlog_delta = col("validated_events") - col("written_events")
    return (
        OrderedGroups.of(hourly, (), ["date_hour"])
        .running_sum("waiting_events", backlog_delta)
        .rows()
    )


def load_statistics(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count the events gold would hold per business context after upserting the silver records, with load totals."""
    upserts = materialize(
        filter_accepted(decode_for_table(silver, GOLD_EVENTS))
        .groupBy("event_id")
        .agg(
            max_by("business_context", "seq").alias("business_context"),
            count("*").alias("records"),
        )
    )
    unchanged = gold.join(upserts, "event_id", "left_anti").select(
        "business_context", lit(0).alias("records")
    )
    context_counts = materialize(
        unchanged.unionByName(upserts.drop("event_id"))
        .groupBy("business_context")
        .agg(count("*").alias("event_count"), F.sum("records").alias("records"))
    )
    return context_counts.select(
        "business_context",
        "event_count",
        context_counts.agg(F.sum("event_count")).scalar().alias("total_events"),
        context_counts.agg(F.sum("records")).scalar().alias("processed_by_sink"),
    )


def distinct_messages(requests: DataFrame) -> DataFrame:
    """Deduplicate envelopes by message id, returning the earliest with its copy count and last received time."""
    envelopes = filter_accepted(explode_batch_requests(requests)).select(
        "received_at",
        "request_id",
        "element_no",
        *envelope_fields("message_id", "event_type", "company_id"),
    )
    # Envelopes without a message id are keyed by request and position, so each counts as a separate message.
    fallback_keys = (
        when(non_empty("message_id"), None).otherwise(col(name))
        for name in ("request_id", "element_no")
    )
    messages = envelopes.groupBy("message_id", *fallback_keys).agg(
        F.min(
            struct(
                "received_at", "request_id", "element_no", "event_type", "company_id"
            )
        ).alias("kept"),
        count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
    )
    return messages.select("*", "kept.*").select(
        "request_id",
        "element_no",
        "message_id",
        "event_type",
        "company_id",
        "copies",
        "last_received_at",
    )


def dispatch_lags(requests: DataFrame, late_after_ms: int = times.HOUR_MS) -> DataFrame:
    """Compute exact percentiles of the lag from dispatch to ingestion, per day and platform."""
    envelopes = filter_accepted(explode_batch_requests(requests)).select(
        "received_at", *envelope_fields("platform", "source_timestamp")
    )
    lags = envelopes.filter(times.is_valid_epoch_ms(col("source_timestamp"))).select(
        times.utc_day("received_at").alias("received_day"),
        "platform",
        (unix_millis("received_at") - col("source_timestamp")).alias("lag_ms"),
    )
    keys = ["received_day", "platform"]
    late_count = sum_if(col("lag_ms") > late_after_ms, "occurrences").alias(
        "late_events"
    )
    report = exact_percentiles(
        lags,
        keys,
        "lag_ms",
        LAG_PERCENTILES,
        late_count,
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return report.select(
        *keys,
        col("row_count").alias("event_count"),
        "late_events",
        *LAG_PERCENTILES,
        "max_lag_ms",
    )
