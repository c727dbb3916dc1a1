"""Tests for file sources, Kafka sources and the schema registry."""

import os
from datetime import timedelta

import pytest

from cupel.analytics.lookups import list_objects
from cupel.sources.files import read_json_lines
from cupel.sources.objects import read_object_tree
from cupel.sources.registry import SchemaError, latest_schema
from cupel.sources.topics import from_kafka_rows, split_kafka_address
from cupel.streaming.direct import DirectLoad
from tests.support import (
    START_TIME,
    registry,
    create_session,
    collect_sorted_values,
    write_files,
)


def test_read_json_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    lines = [f'{{"n": {line_no}}}' if line_no % 7 else "" for line_no in range(1, 301)]
    write_files(
        tmp_path, {"day 1/a+b%.jsonl": "\n".join(lines) + "\n", "z.jsonl": "1\r\n2"}
    )
    small_split_spark = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": 500}
    )
    expected = [
        ("day 1/a+b%.jsonl", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    actual = collect_sorted_values(
        read_json_lines(small_split_spark, str(tmp_path)),
        "file_name",
        "line_no",
        "line_text",
    )
    assert actual == [*expected, ("z.jsonl", 1, "1"), ("z.jsonl", 2, "2")]
    assert (
        collect_sorted_values(
            read_json_lines(spark, str(tmp_path / "z.jsonl")), "file_name"
        )
        == ["z.jsonl"] * 2
    )


def test_list_objects_includes_nested_directories(spark, tmp_path):
    files = {
        "raw-events/2025/03/31/a b.json": '{\n"k": "é"\n}',
        "raw-events/c.part": "",
        "raw-events-old/d.json": "{}",
    }
    write_files(tmp_path, files)
    for name in files:
        os.utime(tmp_path / name, (0, START_TIME.timestamp()))
    objects_df = list_objects(read_object_tree(spark, str(tmp_path)))
    modified_at = START_TIME.replace(tzinfo=None)
    assert collect_sorted_values(objects_df, *objects_df.columns) == [
        ("raw-events/2025/03/31/a b.json", 13, modified_at, 2),
        ("raw-events/c.part", 0, modified_at, 2),
    ]


def test_kafka_rows_get_unique_seq_ordered_by_timestamp_partition_and_offset(spark):
    rows = [
        (b"k", b"b", 0, 10**17, START_TIME),
        (b"k", b"a", 0, 7, START_TIME),
        (b"j", b"c", 2, 7, START_TIME),
    ]
    rows.append((b"i", b"d", 1, 0, START_TIME + timedelta(milliseconds=1)))
    kafka_df = spark.createDataFrame(
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert list(
        dict(
            collect_sorted_values(from_kafka_rows(kafka_df), "seq", "payload")
        ).values()
    ) == [b"a", b"b", b"c", b"d"]


def test_split_kafka_address_parses_brokers_and_requires_topic():
    assert split_kafka_address("kafka://one:9092,two:9092/raw") == (
        "one:9092,two:9092",
        "raw",
    )
    with pytest.raises(ValueError, match="expected kafka://"):
        split_kafka_address("kafka://one:9092")


def test_invalid_latest_schema_does_not_fall_back_to_older_version(spark):
    with pytest.raises(SchemaError, match="not a record definition"):
        latest_schema(registry(spark, '{"fields": []}', "{"))


def test_direct_load_requires_registered_schema(spark, tmp_path):
    with pytest.raises(SchemaError, match="no schema is registered"):
        DirectLoad(spark, str(tmp_path / "business"), registry(spark))
    assert not list(tmp_path.iterdir())
