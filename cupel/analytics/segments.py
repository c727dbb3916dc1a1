"""Cluster companies into segments by their event type distribution."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
)

from cupel.rules import EVENT_TYPES
from cupel.session import run_concurrently, materialize

_COMPANIES_PER_TASK = 50_000


class Segmentation(NamedTuple):
    """Each company's segment and distance to its centroid, and each segment's centroid (mean share per event type)."""

    companies: DataFrame
    centres: DataFrame


def segment_companies(
    gold: DataFrame, segments: int = 4, min_events: int = 20, restarts: int = 4
) -> Segmentation:
    """Cluster companies with at least `min_events` events by k-means, keeping the lowest-cost seeded run."""
    profiles = _build_company_profiles(gold, min_events)
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(None).cast("int"))
    else:
        features = profiles.withColumn("features", array_to_vector(array(*EVENT_TYPES)))
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=50, predictionCol="segment")
            for seed in range(restarts)
        )
        models = run_concurrently(
            gold.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        # Round the cost so that floating-point noise cannot break ties between runs that found the same clusters.
        assignments = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
        ).transform(features)

    centroids = materialize(
        assignments.groupBy("segment").agg(
            *(avg(name).alias(name) for name in EVENT_TYPES)
        )
    )
    centroid_lookup = centroids.select("segment", struct(*EVENT_TYPES).alias("centre"))
    distance = sqrt(sum((col(name) - col("centre")[name]) ** 2 for name in EVENT_TYPES))
    # Safe to broadcast: the lookup has only one row per segment.
    companies = assignments.join(broadcast(centroid_lookup), "segment").select(
        "company_id", "event_count", "segment", distance.alias("centre_distance")
    )
    return Segmentation(companies, centroids)


def _build_company_profiles(gold: DataFrame, min_events: int) -> DataFrame:
    """Compute each company's event type shares, partitioned and sorted deterministically for reproducible runs."""
    event_type = col("event_type")
    shares = (
        (count_if(event_type == name) / count("*")).alias(name) for name in EVENT_TYPES
    )
    valid_events = gold.filter(event_type.isin(*EVENT_TYPES))
    company_stats = valid_events.groupBy("company_id").agg(
        count("*").alias("event_count"), *shares
    )
    profiles = materialize(company_stats.filter(col("event_count") >= min_events))
    num_partitions = max(1, math.ceil(profiles.count() / _COMPANIES_PER_TASK))
    return materialize(
        profiles.repartition(num_partitions, "company_id").sortWithinPartitions(
            "company_id"
        )
    )
