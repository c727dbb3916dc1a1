"""Batch lookups of individual events, and listing of the raw archive."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from cupel.functions.text import first_matching_label, non_empty
from cupel.operators.decoding import decode_events, decode_events_with_id
from cupel.operators.joins import join_skewed, build_key_filter
from cupel.operators.substrings import find_first_substring_matches
from cupel.rules import RAW_ARCHIVE
from cupel.session import materialize


def event_statuses(
    lookups: DataFrame, gold: DataFrame, dead_letters: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the furthest status each lookup's event reached: processed, rejected, accepted or unknown."""
    unique_lookups = _deduplicate_lookups(lookups)
    occurrences = (
        gold.select(col("event_id").alias("wanted_id"), lit(0).alias("rank"))
        .union(decode_events_with_id(dead_letters).select("event_id", lit(1)))
        .union(decode_events_with_id(raw).select("event_id", lit(2)))
        .transform(build_key_filter(unique_lookups.select("wanted_id")))
    )
    min_ranks = occurrences.groupBy("wanted_id").agg(F.min("rank").alias("rank"))
    status = coalesce(
        get(lit(["processed", "rejected", "accepted"]), "rank"), lit("unknown")
    )
    joined = join_skewed(
        unique_lookups, min_ranks, ["wanted_id"], spread_by=["lookup_id"], how="left"
    )
    return joined.select("lookup_id", "wanted_id", status.alias("status"))


def event_traces(
    lookups: DataFrame,
    raw: DataFrame,
    dead_letters: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Trace each lookup's event, returning the furthest layer reached, any rejection reason and its archive object.

    The layers are the raw topic, a silver stage's dead letters and topic, the gold table and the raw archive.
    """
    unique_lookups = _deduplicate_lookups(lookups)
    event_fields = struct("event_type", "company_id")
    layers = (
        decode_events_with_id(raw).select("event_id", col("seq").alias("raw_seq")),
        dead_letters.select("event_id", col("seq").alias("letter_seq"), "error_type"),
        silver.select("event_id", col("seq").alias("silver_seq")),
        gold.select("event_id", event_fields.alias("stored")),
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    occurrences = reduce(union_by_name, layers).withColumnRenamed(
        "event_id", "wanted_id"
    )
    archived = _archived_events(unique_lookups.filter(non_empty("wanted_id")), objects)
    matches = union_by_name(
        occurrences.transform(build_key_filter(unique_lookups.select("wanted_id"))),
        archived.select("wanted_id", "object_name", event_fields.alias("archived")),
    )
    traces = matches.groupBy("wanted_id").agg(
        count("raw_seq").alias("raw_records"),
        count("letter_seq").alias("dead_letters"),
        min_by("error_type", "letter_seq").alias("first_error"),
        *(
            F.min(name).alias(name)
            for name in ("silver_seq", "stored", "object_name", "archived")
        ),
    )
    outcomes = [
        ("stored", isnotnull("stored")),
        ("gold_reject", isnotnull("silver_seq")),
        ("dead_letter", col("raw_records") > 0),
        ("archived", isnotnull("object_name")),
    ]
    joined = join_skewed(
        unique_lookups, traces, ["wanted_id"], spread_by=["lookup_id"], how="left"
    )
    event = when(col("outcome") == "archived", col("archived")).otherwise(col("stored"))
    return joined.withColumn(
        "outcome", first_matching_label(outcomes, "unknown")
    ).select(
        "lookup_id",
        "wanted_id",
        "outcome",
        *(zeroifnull(name).alias(name) for name in ("raw_records", "dead_letters")),
        "first_error",
        "silver_seq",
        "object_name",
        *(event[name].alias(name) for name in ("event_type", "company_id")),
    )


def list_objects(objects: DataFrame) -> DataFrame:
    """List the raw archive recursively, with each object's name, size and modification time, and the total count."""
    size = (
        col("size_bytes")
        if "size_bytes" in objects.columns
        else octet_length("object_text").cast("bigint")
    )
    archived = _filter_raw_archive(objects)
    total = archived.agg(count("*")).scalar()
    return archived.select(
        "object_name",
        size.alias("size_bytes"),
        "last_modified",
        total.alias("total_objects"),
    )


def fetch_events(lookups: DataFrame, objects: DataFrame) -> DataFrame:
    """For each lookup, return the first `<wanted_id>.json` object in path order and the number of copies.

    Objects are matched by name alone. Only the selected objects are parsed.
    """
    unique_lookups = _deduplicate_lookups(lookups.filter(non_empty("wanted_id")))
    return join_skewed(
        unique_lookups,
        _archived_events(unique_lookups, objects),
        ["wanted_id"],
        spread_by=["lookup_id"],
    ).select(
        "lookup_id",
        "wanted_id",
        "object_name",
        "copies",
        "event_type",
        "company_id",
        "object_text",
    )


def search_paths(lookups: DataFrame, objects: DataFrame) -> DataFrame:
    """For each lookup, return the first object by name whose path contains `wanted_id` as a literal substring."""
    unique_lookups = _deduplicate_lookups(lookups.filter(non_empty("wanted_id")))
    archived = _filter_raw_archive(objects).select("object_name", "last_modified")
    matches = find_first_substring_matches(
        archived.select(col("object_name").alias("text")),
        unique_lookups.select(col("wanted_id").alias("fragment")),
    )
    matched_objects = matches.withColumnsRenamed(
        {"fragment": "wanted_id", "text": "object_name"}
    ).join(archived, "object_name")
    joined = join_skewed(
        unique_lookups, matched_objects, ["wanted_id"], spread_by=["lookup_id"]
    )
    return joined.select("lookup_id", "wanted_id", "object_name", "last_modified")


def _archived_events(lookups: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one decoded event for each `wanted_id` found in the raw archive."""
    lookup_files = lookups.select(
        "wanted_id", concat("wanted_id", lit(".json")).alias("file_name")
    ).distinct()
    candidates = (
        _filter_raw_archive(objects)
        .withColumn("file_name", substring_index("object_name", "/", -1))
        .transform(build_key_filter(lookup_files.select("file_name")))
    )
    first_matches = (
        candidates.groupBy("file_name")
        .agg(F.min("object_name").alias("object_name"), count("*").alias("copies"))
        .join(lookup_files, "file_name")
        .join(candidates.select("object_name", "object_text"), "object_name")
    )
    return decode_events(
        first_matches, ["event_type", "company_id"], payload="object_text"
    )


def _deduplicate_lookups(lookups: DataFrame) -> DataFrame:
    """Return the distinct (`lookup_id`, `wanted_id`) pairs, since a lookup may be captured more than once."""
    return materialize(lookups.select("lookup_id", "wanted_id").distinct())


def _filter_raw_archive(objects: DataFrame) -> DataFrame:
    return objects.filter(col("object_name").startswith(f"{RAW_ARCHIVE}/"))
