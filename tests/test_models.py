"""Test models for accuracy on held-out data, leakage of future rows, and sensitivity to partitioning."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from cupel.analytics.estimates import heavy_partition_keys, stratified_sample
from cupel.analytics.forecast import forecast_week
from cupel.analytics.inactivity import InactivityModel
from cupel.analytics.segments import segment_companies
from cupel.analytics.type_suggestions import suggest_types
from cupel.plans import models
from cupel.sources.tables import read_table
from tests import guarantees
from tests.brute_force.values import EVENT_TYPES
from tests.support import load_tables, record, make_table_df, collect_sorted_values


@pytest.fixture(scope="module")
def gold(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "gold_events")


def collect_rows(df):
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


@pytest.mark.parametrize(
    "name", ["company_inactivity_risk", "hourly_volume_forecast", "company_segments"]
)
def test_accuracy_with_enough_history(spark, data_root, name):
    data_dir = data_root / "sf0.1"
    getattr(guarantees, name)(
        collect_rows(getattr(models, name)(spark, str(data_dir))), load_tables(data_dir)
    )


def test_suggestions_recover_misspelled_event_types(spark, data_root):
    rows = collect_rows(models.suggest_event_types(spark, str(data_root / "sf0.1")))
    type_pairs = [
        ((row.given_type or "").strip(" ").upper(), row.suggested_type) for row in rows
    ]
    correct_flags = [
        suggested == true_type
        for true_type, suggested in type_pairs
        if true_type in EVENT_TYPES
    ]
    assert len(correct_flags) >= 50
    assert sum(correct_flags) >= 0.7 * len(correct_flags)


def test_suggestions_use_rare_long_feature_in_large_vocabulary(spark):
    long_value = "long" * 10
    common_df = spark.range(10_000).selectExpr(
        "'USER_LOGIN' AS event_type", "to_json(map(id % 5000, 1)) AS metadata"
    )
    rare_rows = [
        ("USER_LOGIN", '{"how": "typed"}'),
        ("USER_LOGOUT", f'{{"how": "{long_value}"}}'),
    ]
    dead_letters_df = make_table_df(
        spark, "dead_letter_log", [record(0, {"metadata": {"how": long_value}})]
    )
    suggestions_df = suggest_types(
        common_df.union(spark.createDataFrame(rare_rows, common_df.schema)),
        dead_letters_df,
    )
    assert collect_sorted_values(suggestions_df, "suggested_type") == ["USER_LOGOUT"]


def test_forecast_uses_older_history(spark):
    start = models.FORECAST_START
    history = [
        ("USER_LOGIN", start - timedelta(weeks=weeks_ago)) for weeks_ago in range(9, 13)
    ]
    forecast_df = forecast_week(
        spark.createDataFrame(history, "event_type string, created_at timestamp"), start
    )
    assert collect_sorted_values(
        forecast_df.filter("predicted_events > 0"), "date_hour"
    ) == [start.replace(tzinfo=None)]


def test_inactivity_risk_is_unaffected_by_future_rows_or_model_reload(
    spark, gold, tmp_path
):
    cutoff = models.INACTIVITY_CUTOFF
    history_df = gold.filter(col("created_at") < cutoff).repartition(5)
    InactivityModel.train(gold, cutoff).save(spark, str(tmp_path))
    loaded_model = InactivityModel.load(spark, str(tmp_path))
    retrained_model = InactivityModel.train(history_df, cutoff)
    risks = collect_sorted_values(
        loaded_model.score(gold, cutoff), "company_id", "risk"
    )
    assert risks == collect_sorted_values(
        retrained_model.score(history_df, cutoff), "company_id", "risk"
    )


def test_forecast_ignores_future_rows(gold):
    start = models.FORECAST_START
    history_df = gold.filter(col("created_at") < start).repartition(5)
    columns = ("event_type", "date_hour", "predicted_events")
    assert collect_sorted_values(
        forecast_week(gold, start), *columns
    ) == collect_sorted_values(forecast_week(history_df, start), *columns)


def test_segments_and_samples_are_independent_of_partitioning(gold):
    input_dfs = (gold, gold.repartition(7, "user_id"))
    segments = [
        collect_sorted_values(segment_companies(df).companies, "company_id", "segment")
        for df in input_dfs
    ]
    samples = [
        collect_sorted_values(stratified_sample(df), "event_id") for df in input_dfs
    ]
    assert (segments[0], samples[0]) == (segments[1], samples[1])


def test_detects_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id < 2100 THEN 'early' WHEN id % 260 = 1 THEN 'light' END"
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"coalesce({key_expr}, string(id)) AS partition_key"
    )
    approx_counts = dict(
        collect_sorted_values(heavy_partition_keys(df), "partition_key", "approx_count")
    )
    assert approx_counts == pytest.approx({"spread": 2000, "early": 2089}, abs=400)
