"""Suggest an event type for dead letters that lack a valid one, using naive Bayes over their metadata.

The model is a table with one row per feature. Dead letters are scored by joining to it, so no feature is dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    lit,
    log,
    map_entries,
    map_keys,
    regexp_substr,
    size,
    sort_array,
    to_json,
    transform,
    zeroifnull,
)

from cupel.functions import documents
from cupel.functions.aggregates import sum_if
from cupel.operators.decoding import decode_events, with_column_computed_once
from cupel.operators.joins import join_skewed
from cupel.rules import EVENT_TYPES
from cupel.session import materialize

# Matches categorical values such as "transfer". Ids, amounts and free text do not predict the event type.
_LABEL_PATTERN = r"\A[A-Za-z_-]++\z"

_SMOOTHING = 0.1

# Sum log-likelihoods as decimals so that confidence scores do not depend on the order of a distributed sum.
_LOG_LIKELIHOOD_TYPE = "decimal(20,10)"


def suggest_types(gold: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Predict the most likely type and its probability for each dead letter that has metadata but no valid type."""
    has_valid_type = col("event_type").isin(*EVENT_TYPES).eqNullSafe(True)
    # Aggregate events with the same type and features into one weighted training example.
    examples = materialize(
        _with_features(gold.filter(has_valid_type))
        .groupBy("event_type", "clues")
        .count()
    )
    unlabelled = _with_features(
        decode_events(dead_letters, ["event_type", "metadata"]).filter(~has_valid_type)
    )
    features = materialize(
        unlabelled.select("seq", "event_type", explode("clues")).toDF(
            "seq", "given_type", "clue"
        )
    )

    type_counts = examples.agg(*_events_per_type()).first()
    log_scores = (
        zeroifnull(F.sum(name)) + math.log(type_counts[name] + _SMOOTHING)
        for name in EVENT_TYPES
    )
    scored = (
        join_skewed(
            features,
            _compute_log_likelihoods(examples),
            ["clue"],
            spread_by=["seq"],
            how="left",
        )
        .groupBy("seq", "given_type")
        .agg(array(*log_scores).alias("log_odds"))
    )
    max_score = array_max("log_odds")
    return scored.select(
        "seq",
        "given_type",
        element_at(
            lit(list(EVENT_TYPES)), array_position("log_odds", max_score).cast("int")
        ).alias("suggested_type"),
        (
            1
            / aggregate(
                "log_odds", lit(0.0), lambda acc, score: acc + exp(score - max_score)
            )
        ).alias("confidence"),
    )


def _with_features(events: DataFrame) -> DataFrame:
    """Keep events with metadata keys and add their features as `clues`: each key, the key set and categorical pairs."""

    def to_categorical_feature(entry: Column) -> Column:
        category = regexp_substr(documents.as_text(entry["value"]), lit(_LABEL_PATTERN))
        return concat(entry["key"], lit("="), category)

    parsed = with_column_computed_once(
        events, "members", documents.parse_members(col("metadata"))
    )
    keys = sort_array(map_keys("members"))
    categorical_features = array_compact(
        transform(map_entries("members"), to_categorical_feature)
    )
    return parsed.filter(size("members") > 0).withColumn(
        "clues", concat(keys, array(to_json(keys)), categorical_features)
    )


def _events_per_type() -> list[Column]:
    return [
        zeroifnull(sum_if(col("event_type") == name, "count")).alias(name)
        for name in EVENT_TYPES
    ]


def _compute_log_likelihoods(examples: DataFrame) -> DataFrame:
    """Compute the smoothed log-likelihood of each feature (`clue`), with one column per event type."""
    counts = materialize(
        examples.withColumn("clue", explode("clues"))
        .groupBy("clue")
        .agg(*_events_per_type())
    )
    num_features, *totals = counts.agg(
        count("*"), *(zeroifnull(F.sum(name)) for name in EVENT_TYPES)
    ).first()
    log_likelihoods = {
        name: log((col(name) + _SMOOTHING) / (total + _SMOOTHING * num_features)).cast(
            _LOG_LIKELIHOOD_TYPE
        )
        for name, total in zip(EVENT_TYPES, totals, strict=True)
    }
    return counts.withColumns(log_likelihoods)
