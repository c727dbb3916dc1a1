"""Test keyed table scalability: bounded directory counts, no shuffle of stored rows, and data skipping."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, format_string, lit

from cupel.functions.times import WEEK_MS
from cupel.locations import Location
from cupel.sinks.keyed import (
    MAX_UNCOMPACTED_FOLDERS,
    KeyedTable,
    SeenKeys,
    StoredEvents,
)
from tests.brute_force.values import EPOCH
from tests.support import (
    create_large_data_session,
    create_session,
    collect_sorted_values,
)


def sum_plan_metric(df, node_prefix, metric):
    """Execute `df` and sum a metric over plan nodes whose name starts with `node_prefix`. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        total += (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


@pytest.fixture
def location(spark, tmp_path):
    return Location(
        create_large_data_session(spark, **{"spark.sql.adaptive.enabled": "false"}),
        str(tmp_path / "it's 100%"),
    )


def test_lookup_shuffles_batch_but_not_table(location):
    session = location.spark
    table = KeyedTable(location / "rows", ["id"])
    seen_keys = SeenKeys(location / "ids", ["id"])
    table.seed(session.range(20_000).withColumn("value", -col("id")))
    seen_keys.add(session.range(20_000), 0)
    batch_df = session.range(19_990, 20_010)

    matched_df = table.read_near(batch_df, before=1)
    unseen_df = seen_keys.unseen(batch_df, before=1)
    assert collect_sorted_values(matched_df, "id", "value") == [
        (key, -key) for key in range(19_990, 20_000)
    ]
    assert collect_sorted_values(unseen_df, "id") == list(range(20_000, 20_010))
    assert (
        0
        < sum(
            sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
            for df in (matched_df, unseen_df)
        )
        <= 60
    )


def test_compaction_bounds_directory_count_without_rewriting_large_snapshot(
    spark, tmp_path
):
    session = create_session(spark, {"spark.sql.shuffle.partitions": 1})
    seen_keys = SeenKeys(Location(session, str(tmp_path)), ["id"])
    seen_keys.add(session.range(-200_000, 0), 0)
    seen_keys.compact()
    (initial_snapshot,) = seen_keys.parts()
    for batch_number in range(1, 51):
        seen_keys._tidy_parts(before=batch_number)
        seen_keys.add(session.range(batch_number, batch_number + 1, 1, 1), batch_number)
        assert seen_keys.parts()[0] == initial_snapshot
        assert len(seen_keys.parts()) <= MAX_UNCOMPACTED_FOLDERS + 4
    assert collect_sorted_values(
        seen_keys.unseen(session.range(-3, 53), before=51), "id"
    ) == [0, 51, 52]
    assert len(seen_keys.superseded()) > 40


def test_company_and_time_filters_skip_data_after_upsert(location):
    def make_events(ids_df, score):
        return ids_df.select(
            col("id").cast("string").alias("event_id"),
            format_string("c%02d", col("id") % 20).alias("company_id"),
            (col("id") * (WEEK_MS // 100_000)).alias("timestamp_ms"),
            lit(score).alias("score"),
        )

    table = StoredEvents(location)
    table.seed(make_events(location.spark.range(400_000), 0))
    table.compact()
    table.upsert(make_events(location.spark.range(7, 400_000, 1_000), 1), 1)
    company_df = table.select("c07")
    period_df = table.select(start=EPOCH, end=EPOCH + timedelta(weeks=1))
    for df, expected_counts in (
        (company_df, {0: 19_600, 1: 400}),
        (period_df, {0: 99_900, 1: 100}),
    ):
        score_counts_df = df.groupBy("score").count()
        assert sum_plan_metric(score_counts_df, "Scan", "numOutputRows") < 200_000
        assert dict(score_counts_df.collect()) == expected_counts
