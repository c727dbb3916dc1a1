"""Test table sinks, the batch journal and the database sink, including failed and retried writes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, input_file_name, lit, now

from cupel.functions import documents
from cupel.locations import Location
from cupel.rules import BUSINESS_EVENTS, GOLD_EVENTS
from cupel.sinks.database import (
    DIALECTS,
    Database,
    DatabaseTable,
    build_create_table_sql,
    upsert_statement,
)
from cupel.sinks.journal import SEED_TOKEN, BatchOrderError, Journal
from cupel.sinks.json_files import DayArchive, JsonExport
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.tables import AppendTable, EmptyTableError
from cupel.sinks.topics import as_kafka_rows, record_columns
from cupel.sinks.versions import PartitionedTable, VersionedTable
from tests.support import record, silver_event, collect_sorted_values


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, str(tmp_path / "a table, with spaces"))


def test_append_is_atomic_and_idempotent(spark, location):
    table = AppendTable(location)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(0, 4, 1, 2).selectExpr("1 div (id - 3) AS id"), 1)
    assert location.glob("*") == []
    with pytest.raises(EmptyTableError):
        table.read()
    table.append(spark.range(2), 1)
    table.append(spark.range(5), 1)
    assert collect_sorted_values(AppendTable(location).read(), "id") == [0, 1]


def test_keyed_table_merges_upserts_and_supports_time_travel_after_compaction(
    spark, location
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, value int, gone boolean")

    table = KeyedTable(location, ["key"])
    table.seed(make_df(("a", 0, False), ("b", 0, False), (None, 0, False)).drop("gone"))
    table.upsert(
        make_df(("a", 1, True), (None, 1, False), ("c", 1, False)), 1, delete_if="gone"
    )
    table.upsert(make_df(("a", None, False), ("c", 2, True)), 2, delete_if="gone")
    for _ in ("as written", "compacted"):
        reopened = KeyedTable(location, ["key"])
        assert collect_sorted_values(reopened.read(), "key", "value") == [
            (None, 1),
            ("a", None),
            ("b", 0),
        ]
        assert collect_sorted_values(reopened.read(before=2), "key", "value") == [
            (None, 1),
            ("b", 0),
            ("c", 1),
        ]
        reopened.compact()
    assert all("snapshot-0000000002" in path for path in table.read().inputFiles())


def test_journal_rejects_seed_after_first_batch(location):
    with Journal(location).batch("first"):
        pass
    with pytest.raises(BatchOrderError, match="cannot be seeded"), Journal(
        location
    ).batch(SEED_TOKEN):
        pass


def test_concurrent_writers_get_distinct_batch_numbers(location, monkeypatch):
    def touch_with_concurrent_writer(marker):
        monkeypatch.undo()
        with Journal(location).batch("rival"):
            marker.touch()

    monkeypatch.setattr(Location, "touch", touch_with_concurrent_writer)
    with pytest.raises(BatchOrderError, match="another writer"), Journal(
        location
    ).batch("mine"):
        pass
    with Journal(location).batch("mine") as batch:
        assert batch.number == 2


def test_journal_detects_retries_and_rejects_skipping_uncommitted_batch(location):
    journal = Journal(location)
    with journal.batch("day/1.csv") as first_batch:
        assert first_batch == (1, False)
    with pytest.raises(InterruptedError), journal.batch("day/2.csv"):
        raise InterruptedError
    with pytest.raises(BatchOrderError, match="day/2.csv"), journal.batch("day/3.csv"):
        pass
    for token, expected in [
        ("day/1.csv", (1, True)),
        ("day/2.csv", (2, False)),
        ("day/3.csv", (3, False)),
    ]:
        with Journal(location).batch(token) as batch:
            assert batch == expected


def test_versioned_table_supports_self_overwrite(spark, location):
    table = VersionedTable(location)
    table.replace(table.replace(spark.range(3)).filter("id > 0"))
    assert collect_sorted_values(VersionedTable(location).read(), "id") == [1, 2]


def test_partition_overwrite_preserves_other_partitions(spark, location):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    table = PartitionedTable(location, "month")
    original_files = table.replace(
        spark.createDataFrame([(january, 1), (february, 2)], "month date, value int")
    ).inputFiles()
    table.replace(spark.createDataFrame([(february, 3)], "month date, value int"))
    assert collect_sorted_values(table.read(), "month", "value") == [
        (january, 1),
        (february, 3),
    ]
    assert set(
        collect_sorted_values(
            table.read().filter(col("month") == january), input_file_name()
        )
    ) < set(original_files)


def test_empty_kafka_key_becomes_null(spark):
    events_df = spark.createDataFrame(
        [("", "{}"), ("é", "[]")], "event_id string, document string"
    )
    records_df = events_df.withColumns(record_columns(col("event_id"), col("document")))
    assert collect_sorted_values(as_kafka_rows(records_df), "key", "value") == [
        (None, b"{}"),
        ("é".encode(), b"[]"),
    ]


@pytest.fixture
def database_table(spark):
    table = DatabaseTable(spark, Database.of_session(spark))
    table.create()
    table.create()
    return table


def test_ddl_includes_constraints_and_upsert_updates_only_refreshed_columns():
    ddl = build_create_table_sql(GOLD_EVENTS, DIALECTS["mysql"])
    assert all(
        clause in ddl
        for clause in (
            "company_id VARCHAR(255) NOT NULL",
            "VARCHAR(45)",
            "PRIMARY KEY (event_id)",
        )
    )
    set_clause = upsert_statement(
        BUSINESS_EVENTS, DIALECTS["postgresql"], "staging"
    ).partition("DO UPDATE SET ")[2]
    assert [assignment.split()[0] for assignment in set_clause.split(", ")] == [
        *BUSINESS_EVENTS.refreshed,
        "updated_at",
    ]
    with pytest.raises(ValueError, match="unsupported database"):
        build_create_table_sql(GOLD_EVENTS, Database("jdbc:sqlite:events").dialect)


@pytest.mark.parametrize(
    "output_at",
    [JsonExport, lambda root: DayArchive(root, "events")],
    ids=["export", "archive"],
)
def test_json_lines_round_trip_preserves_numeric_literals(spark, location, output_at):
    nested_json = '{"amount":153.0,"huge":1e400,"long":1234567890123456789012345678901234567890123}'
    document = f'{{"event_id":19.90,"timestamp":7,"score":0.705,"original_event":{nested_json}}}'
    sink = output_at(location)
    sink.append(
        spark.range(1).select(
            lit(document).alias("document"), now().alias("appended_at")
        ),
        1,
    )
    loaded_df = sink.read(
        "event_id string, timestamp bigint, score decimal(3,2), absent int, original_event variant"
    )
    event_json = documents.json_text(col("original_event"))
    actual = loaded_df.select(
        "event_id", "timestamp", col("score").cast("string"), "absent", event_json
    ).collect()
    assert actual == [("19.90", 7, "0.71", None, nested_json)]
