"""Churn model that predicts which companies are about to stop sending events."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
)

from cupel.functions.times import DAY_SECONDS
from cupel.locations import Location
from cupel.session import materialize
from cupel.sinks.versions import VersionedTable

LOOKBACK = timedelta(days=28)
QUIET_PERIOD = timedelta(days=14)

FEATURES = ("volume", "last_week_volume", "active_days", "silence", "missed_days")

# Round weights to this many decimal places so distributed summation order cannot change a risk score.
_WEIGHT_PLACES = 6


@dataclass(frozen=True)
class InactivityModel:
    """Logistic regression model of the probability that a company sends no events in the next `QUIET_PERIOD`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, gold: DataFrame, cutoff: datetime) -> InactivityModel:
        """Train on the latest `QUIET_PERIOD` whose labels were fully known at `cutoff`."""
        as_of = cutoff - QUIET_PERIOD
        examples = materialize(
            with_inactivity_label(recent_activity(gold, as_of), gold, as_of)
        )
        positives, total = examples.agg(count_if("went_quiet"), count("*")).first()
        if positives in (0, total):
            return cls(
                math.log((positives + 1) / (total - positives + 1)),
                dict.fromkeys(FEATURES, 0.0),
            )
        labelled = examples.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("went_quiet").cast("double").alias("label"),
        )
        model = GeneralizedLinearRegression(family="binomial", regParam=0.05).fit(
            labelled
        )
        weights = (
            round(float(weight), _WEIGHT_PLACES) for weight in model.coefficients
        )
        return cls(
            round(model.intercept, _WEIGHT_PLACES),
            dict(zip(FEATURES, weights, strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InactivityModel:
        """Load the latest model saved under `path`."""
        params = VersionedTable(Location(spark, path)).read().first().asDict()
        return cls(params.pop("intercept"), params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row table."""
        params = {"intercept": self.intercept, **self.weights}
        df = spark.range(0, 1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in params.items())
        )
        VersionedTable(Location(spark, path)).replace(df)

    def score(self, gold: DataFrame, as_of: datetime) -> DataFrame:
        """Predict `risk` for each company active in the lookback window before `as_of`. Later rows are ignored."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        risk = (1 / (1 + exp(-log_odds))).alias("risk")
        return recent_activity(gold, as_of).select("company_id", "recent_events", risk)


def recent_activity(gold: DataFrame, as_of: datetime) -> DataFrame:
    """Compute features for each company with events in the lookback window before `as_of`."""
    age_days = (as_of.timestamp() - col("created_at").cast("double")) / DAY_SECONDS
    activity = (
        gold.filter(_created_between(as_of - LOOKBACK, as_of))
        .groupBy("company_id")
        .agg(
            count("*").alias("recent_events"),
            count_if(age_days <= 7).alias("last_week_events"),
            bit_count(bit_or(F.pow(2, floor(age_days)).cast("bigint"))).alias("days"),
            F.min(age_days).alias("newest_age"),
            F.max(age_days).alias("oldest_age"),
        )
    )
    # Historical rate of active days, used to estimate how many the company has missed since its last event.
    active_day_rate = col("days") / (col("oldest_age") - col("newest_age") + 7)
    return activity.select(
        "company_id",
        "recent_events",
        log1p("recent_events").alias("volume"),
        log1p("last_week_events").alias("last_week_volume"),
        log1p("days").alias("active_days"),
        log1p("newest_age").alias("silence"),
        log1p(active_day_rate * col("newest_age")).alias("missed_days"),
    )


def with_inactivity_label(
    companies: DataFrame, gold: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the `went_quiet` label: true if the company has no events in the `QUIET_PERIOD` starting at `as_of`."""
    active = (
        gold.filter(_created_between(as_of, as_of + QUIET_PERIOD))
        .select("company_id")
        .distinct()
    )
    labelled = companies.join(
        active.withColumn("went_quiet", lit(False)), "company_id", "left"
    )
    return labelled.fillna({"went_quiet": True})


def _created_between(start: datetime, end: datetime) -> Column:
    return (col("created_at") >= start) & (col("created_at") < end)
