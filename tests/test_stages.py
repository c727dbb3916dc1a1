"""Tests for stage side outputs and behaviour across batches, failures and reruns.

All events and malformed payloads are synthetic.
"""

import json
import os
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from cupel.locations import Location
from cupel.rules import SilverRules
from cupel.sources.tables import SCHEMAS
from cupel.sources.topics import stream_parquet, stream_topic
from cupel.streaming.alerts import ErrorRateAlerts
from cupel.streaming.direct import DirectLoad
from cupel.streaming.gold import GapFill, GoldStage
from cupel.streaming.horizon import HorizonDedupStage
from cupel.streaming.ingestion import EnvelopeBackfill, RequestIngestion, TopicMirror
from cupel.streaming.layers import MedallionPipeline
from cupel.streaming.redrive import DeadLetterRedrive
from cupel.streaming.rollups import AnalyticsFeed, CompanyTypeActivityStage
from cupel.streaming.sessions import LoginMatchStage, UserSessionStage
from cupel.streaming.silver import SilverStage
from tests.brute_force.values import CONTEXT_STAMP, to_epoch_millis
from tests.support import (
    START_TIME,
    create_large_data_session,
    make_request,
    event,
    record,
    registry,
    silver_event,
    make_table_df,
    collect_sorted_values,
    write_table,
)

MINUTE, HOUR = 60_000, 3_600_000


class Producer:
    """Appends records to a file-based topic and consumes each append as one batch with a new stage instance."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.topic = base_dir / "topic"
        self.root = str(base_dir / "out")
        self.sent = 0

    def send(self, *payloads, after=None):
        records = [
            record(self.sent + index, payload, after)
            for index, payload in enumerate(payloads)
        ]
        write_table(self.topic / f"{self.sent}.parquet", "raw_log", records[::-1])
        self.sent += len(records)

    def run(self, stage_cls, *payloads, after=None):
        if payloads:
            self.send(*payloads, after=after)
        stage = stage_cls(self.spark, self.root)
        stage.drain(stream_topic(self.spark, str(self.topic)))
        return stage


@pytest.fixture
def producer(spark, tmp_path):
    return Producer(spark, tmp_path)


@pytest.fixture
def break_once(monkeypatch):
    """Return a function that makes the next commit to an output fail, simulating a crash just before the commit."""
    original_move_to = Location.move_to
    outputs_to_fail = set()

    def move_or_fail(self, target):
        if matched_outputs := outputs_to_fail.intersection(target.path.split("/")):
            outputs_to_fail.difference_update(matched_outputs)
            raise InterruptedError("stopped by the test")
        original_move_to(self, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    return outputs_to_fail.add


def read_published_records(topic):
    return [
        (key, json.loads(payload))
        for _, key, payload in collect_sorted_values(
            topic.read(), "seq", "record_key", "payload"
        )
    ]


def test_ingestion_is_idempotent_and_accounts_for_every_request(spark, tmp_path):
    envelope = {
        "data": {"amount": 1.5, "memo": None},
        "headers": {CONTEXT_STAMP: {"accountId": None}},
    }
    requests = [
        make_request(1, "/collect", [7, envelope]),
        make_request(2, "/events", {"event_type": 5}),
        make_request(3, "/health", {}),
    ]
    stage = RequestIngestion(spark, str(tmp_path))
    assert stage.load(make_table_df(spark, "api_requests", requests * 2)) == 1
    assert stage.load(make_table_df(spark, "api_requests", requests[::-1] * 2)) == 1
    stage.load(
        make_table_df(
            spark,
            "api_requests",
            [
                *requests,
                make_request(4, "/events", {"event_type": "A", "company_id": ""}),
            ],
        )
    )

    (key, envelope_event), (_, flat_event) = read_published_records(stage.topic)
    assert key.decode() == envelope_event["event_id"]
    assert (envelope_event["original_event"], envelope_event["event_type"]) == (
        envelope,
        "UNKNOWN",
    )
    assert [
        envelope_event[name] for name in ("company_id", "session_id", "message_id")
    ] == [None] * 3
    assert (
        flat_event["metadata"],
        flat_event["user_agent"],
        flat_event["ip_address"],
    ) == ({}, None, "192.0.2.1")
    assert collect_sorted_values(
        stage.rejects.read(), "request_id", "error_type", "error_detail", "raw_text"
    ) == [
        (1, "invalid_envelope", None, "7"),
        (
            2,
            "schema_violation",
            "event_type wrong_type, company_id missing",
            '{"event_type": 5}',
        ),
        (3, "unknown_route", "/health", "{}"),
    ]
    receipts = collect_sorted_values(
        stage.receipts.read().filter("status = 'accepted'"), "timestamp", "event_id"
    )
    assert receipts == [
        (payload["timestamp"], payload["event_id"])
        for payload in (envelope_event, flat_event)
    ]


def test_backfill_and_redrive_share_bronze_topic_without_duplicates(spark, tmp_path):
    def make_lines_df(base_seq, *lines):
        file_metadata = {"file_name": "a.jsonl", "loaded_at": START_TIME}
        rows = [
            {
                "seq": base_seq + line_no,
                "line_no": line_no,
                "line_text": line,
                **file_metadata,
            }
            for line_no, line in enumerate(lines, 1)
        ]
        return make_table_df(spark, "envelope_lines", rows)

    backfill = EnvelopeBackfill(spark, str(tmp_path))
    backfill.load(make_lines_df(0, "{}", "[]"))
    backfill.load(make_lines_df(10, "{}", "[]", '{"data": 3}'))
    assert collect_sorted_values(
        backfill.line_counts(), "accepted_lines", "skipped_lines"
    ) == [(2, 1)]
    assert collect_sorted_values(backfill.rejects.read(), "line_no", "error_type") == [
        (2, "invalid_envelope")
    ]

    event_without_timestamp = {
        "event_id": "a",
        "event_type": " user_login",
        "company_id": None,
        "extra": [1],
    }
    dead_letters = [record(0, event_without_timestamp), record(1, b"{")]
    redrive = DeadLetterRedrive(
        spark, str(tmp_path), make_table_df(spark, "gold_events", [])
    )
    redrive.load(make_table_df(spark, "dead_letter_log", dead_letters))
    redrive.load(
        make_table_df(
            spark,
            "dead_letter_log",
            [*dead_letters, record(2, event_without_timestamp)],
        )
    )
    assert collect_sorted_values(redrive.still_dead.read(), "raw_event") == [b"{"]

    first, second, repaired = (
        payload for _, payload in read_published_records(redrive.topic)
    )
    assert (first["original_event"], second["original_event"]) == ({}, {"data": 3})
    assert repaired == {
        **event_without_timestamp,
        "event_type": "USER_LOGIN",
        "timestamp": to_epoch_millis(START_TIME),
    }


@pytest.mark.parametrize(
    "output", ["silver_topic", "dead_letters", "company_type_activity"]
)
def test_silver_recovers_from_commit_failure_on_any_output(
    producer, break_once, output
):
    producer.run(
        SilverStage, event("a", event_type="nope"), event("a", note=None), event(None)
    )
    break_once(output)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        producer.run(
            SilverStage, event("a"), event(None), b"\xff", event("b", timestamp=7)
        )
    stage = producer.run(SilverStage)

    enrichment_fields = {
        "data_quality_score": 0.5,
        "partition_key": "acme_USER_LOGIN",
        "business_context": "user_activity",
    }
    records = read_published_records(stage.topic)
    assert [key for key, _ in records] == [b"a", None, b"b"]
    assert records[0][1] == event(
        "a",
        note=None,
        processed_at=to_epoch_millis(START_TIME) + 1000,
        **enrichment_fields,
    )
    assert collect_sorted_values(stage.dead_letters.read(), "seq") == [0, 5]
    assert collect_sorted_values(
        stage.activity.read(), "event_count", "first_seen", "last_seen"
    ) == [(3, 1000, 7)]


def test_silver_applies_custom_rules(spark, tmp_path):
    rules = SilverRules(("event_id",), None, Decimal("0.30"), (("App", "classes"),))
    stage = SilverStage(spark, str(tmp_path), rules)
    stage.load(
        make_table_df(
            spark,
            "raw_log",
            [record(0, {"event_id": "a", "event_type": "App\\Opened"})],
        )
    )
    assert collect_sorted_values(
        stage.topic.read(), "data_quality_score", "business_context"
    ) == [(0, "classes")]


def test_gold_counts_events_once_after_summary_commit_failure(
    spark, producer, break_once
):
    producer.run(GoldStage, silver_event("a"), silver_event("a"))
    break_once("hourly_summary")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        producer.run(
            GoldStage,
            silver_event("a", user_id="u", data_quality_score=1),
            silver_event("b"),
            b"[]",
        )
    stage = producer.run(GoldStage)
    assert collect_sorted_values(
        stage.consumed(), "consumed_records", "accepted_records", "refused_records"
    ) == [(5, 4, 1)]

    backfill_records = [
        record(0, silver_event("b", data_quality_score=0)),
        record(1, silver_event("c", data_quality_score=0.8)),
    ]
    GapFill(spark, producer.root).load(
        make_table_df(spark, "silver_log", backfill_records)
    )
    stored_events = collect_sorted_values(
        stage.events.read(), "event_id", "user_id", "data_quality_score"
    )
    assert stored_events == [
        ("a", None, 1),
        ("b", None, Decimal("0.5")),
        ("c", None, Decimal("0.8")),
    ]
    assert collect_sorted_values(
        stage.summary.read(), "event_count", "avg_data_quality_score"
    ) == [(3, Decimal("0.6"))]


def test_direct_load_recovers_from_failure_with_consistent_outputs(
    spark, tmp_path, break_once
):
    def run_direct_load(*records):
        stage = DirectLoad(spark, str(tmp_path), registry(spark, "{}"))
        stage.load(make_table_df(spark, "raw_log", list(records)))
        return stage

    run_direct_load(
        record(0, event("a", event_type="UserLeft", extra=None)),
        record(1, event("b", company_id=None)),
    )
    second_batch = [
        record(2, event("a", event_type="AccountClosed")),
        record(3, event("c"), after=timedelta(days=1)),
    ]
    for output in ("company_analytics", "day=01"):
        break_once(output)
    with pytest.raises(InterruptedError):
        run_direct_load(*second_batch)
    run_direct_load(*second_batch)
    stage = run_direct_load(*second_batch)

    assert collect_sorted_values(stage.events.read(), "event_id", "event_type") == [
        ("a", "AccountClosed"),
        ("c", "USER_LOGIN"),
    ]
    assert collect_sorted_values(
        stage.event_types.read(), "event_type", "total_count"
    ) == [("USER_LOGIN", 1), ("UserLeft", 1)]
    assert collect_sorted_values(stage.companies.read(), "business_contexts") == [
        '{"other":1,"user_management":1}'
    ]
    assert collect_sorted_values(stage.rejects.read(), "event_id", "error_detail") == [
        ("b", "company_id")
    ]
    assert collect_sorted_values(
        stage.archive.current("object_key", "event_type"), "object_key", "event_type"
    ) == [
        ("events/2025/03/31/a.json", "AccountClosed"),
        ("events/2025/03/31/b.json", "USER_LOGIN"),
        ("events/2025/04/01/c.json", "USER_LOGIN"),
    ]
    files = (tmp_path / "processed_events").rglob("part-*.json")
    exported_by_seq = {
        row["source_seq"]: row
        for file in files
        for row in map(json.loads, file.read_text().splitlines())
    }
    assert sorted(exported_by_seq) == [0, 2, 3]
    assert exported_by_seq[0]["extra"] is None


def test_analytics_feed_publishes_only_changed_counts_and_counts_distinct_companies(
    producer,
):
    producer.run(AnalyticsFeed, event("a"), event("b", timestamp=HOUR))
    feed = producer.run(
        AnalyticsFeed, event("a"), event("c"), event("d", company_id="other")
    )
    messages = read_published_records(feed.topic)
    assert [
        (message["event_count"], message["companies"]) for _, message in messages
    ] == [(1, 1), (1, 1), (3, 2)]
    assert messages[0][0] == messages[2][0] != messages[1][0]


def test_alerts_are_not_duplicated_on_retry_and_clear_when_error_rate_drops(
    producer, break_once
):
    producer.run(ErrorRateAlerts, None, None, *[event("a")] * 3)
    break_once("error_rate_alerts")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        producer.run(ErrorRateAlerts, None)
    assert (
        collect_sorted_values(
            producer.run(ErrorRateAlerts).alerts.read(), "records", "rejected_records"
        )
        == [(6, 3)] * 4
    )
    assert producer.run(ErrorRateAlerts, *[event("a")] * 4).alerts.read().isEmpty()


def test_dedup_state_persists_across_restarts_and_expires_after_horizon(
    spark, tmp_path
):
    producer = Producer(create_large_data_session(spark), tmp_path)
    producer.run(
        HorizonDedupStage,
        event("a"),
        event("a"),
        event("b"),
        event("c"),
        after=timedelta(0),
    )
    producer.run(
        HorizonDedupStage, event("a"), after=timedelta(days=7, microseconds=-1)
    )
    producer.run(HorizonDedupStage, *map(event, "abdefg"), after=timedelta(days=7))
    stage = producer.run(HorizonDedupStage, event("a"), after=timedelta(days=14))
    published_events = collect_sorted_values(
        stage.topic.read().filter("event_id < 'd'"), "seq", "event_id"
    )
    assert published_events == [(0, "a"), (2, "b"), (3, "c"), (6, "b"), (11, "a")]
    assert "c" not in collect_sorted_values(stage.last_arrivals.read(), "event_id")


def test_late_file_with_old_mtime_is_read_and_ordered_by_seq(producer):
    producer.sent = 10
    producer.run(CompanyTypeActivityStage, event("b", timestamp=2))
    producer.run(CompanyTypeActivityStage, event("c", timestamp=1))
    write_table(
        producer.topic / "restored.parquet",
        "raw_log",
        [record(0, event("a", timestamp=3))],
    )
    os.utime(producer.topic / "restored.parquet", (0, 1_000))
    activity_df = producer.run(CompanyTypeActivityStage).table.read()
    assert collect_sorted_values(
        activity_df, "event_count", "first_seen", "last_seen"
    ) == [(3, 3, 1)]


def test_summary_timestamps_follow_request_order_when_files_arrive_out_of_order(
    spark, tmp_path
):
    pipeline = MedallionPipeline(spark, str(tmp_path / "layers"))
    for request_id in (50, 10):
        request = make_request(
            request_id, "/events", {"event_type": "USER_LOGIN", "company_id": "acme"}
        )
        write_table(
            tmp_path / f"requests/{request_id}.parquet", "api_requests", [request]
        )
        pipeline.drain(
            stream_parquet(spark, str(tmp_path / "requests"), SCHEMAS["api_requests"])
        )
    timestamps = collect_sorted_values(
        pipeline.gold.summary.read(), "first_event_timestamp", "last_event_timestamp"
    )
    assert timestamps == [
        (to_epoch_millis(START_TIME) + 10_000, to_epoch_millis(START_TIME) + 50_000)
    ]


def test_ingestion_preserves_numeric_literals_in_envelope(spark, tmp_path):
    envelope = f'{{"data":{{"amount":153.0,"id":{"7" * 43},"rate":1e400}}}}'
    stage = RequestIngestion(spark, str(tmp_path), "/collect")
    stage.load(
        make_table_df(
            spark,
            "api_requests",
            [{**make_request(1, "/collect", None), "body": f"[{envelope}]"}],
        )
    )
    assert (
        collect_sorted_values(stage.topic.read(), "payload")[0]
        .decode()
        .endswith(f'"original_event":{envelope}}}')
    )


def test_retention_expires_only_consumed_records_and_preserves_dedup_state(producer):
    pipeline = MedallionPipeline(producer.spark, producer.root, intake=TopicMirror)

    def ingest_events(*events):
        producer.send(*events)
        pipeline.bronze.drain(stream_topic(producer.spark, str(producer.topic)))

    ingest_events(event("a"))
    pipeline.silver.drain(pipeline.bronze.topic.stream())
    pipeline.gold.drain(pipeline.silver.topic.stream())
    ingest_events(event("a"), event("b"))
    pipeline.expire(START_TIME + timedelta(days=100))
    assert (
        collect_sorted_values(pipeline.bronze.topic.read(), "seq"),
        collect_sorted_values(pipeline.silver.topic.read(), "seq"),
    ) == ([1, 2], [])
    assert [folder[-2:] for folder in pipeline.bronze.topic.expired_folders()] == ["01"]
    pipeline.silver.drain(pipeline.bronze.topic.stream())
    assert collect_sorted_values(pipeline.silver.topic.read(), "event_id") == ["b"]


def test_late_event_merges_two_sessions(producer):
    def make_event_at(minute):
        return event(f"e{minute}", user_id="u", timestamp=minute * MINUTE)

    def sessionize(*events):
        rows = collect_sorted_values(
            producer.run(UserSessionStage, *events).sessions.read(),
            "start_ms",
            "end_ms",
            "event_count",
        )
        return [(start // MINUTE, end // MINUTE, count) for start, end, count in rows]

    assert sessionize(make_event_at(10), make_event_at(70), make_event_at(101)) == [
        (10, 10, 1),
        (70, 70, 1),
        (101, 101, 1),
    ]
    assert sessionize(make_event_at(40), make_event_at(0)) == [
        (0, 70, 4),
        (101, 101, 1),
    ]


def test_login_matching_handles_out_of_order_logouts(producer):
    def make_auth_event(action, event_id, hours):
        return event(
            event_id,
            event_type=f"USER_{action}",
            session_id="s",
            timestamp=hours * HOUR,
        )

    def match_logins(*events):
        return collect_sorted_values(
            producer.run(LoginMatchStage, *events).matches.read(),
            "login_id",
            "logout_id",
        )

    assert match_logins(
        make_auth_event("LOGOUT", "late", 23), make_auth_event("LOGIN", "a", 10)
    ) == [("a", None)]
    assert match_logins(make_auth_event("LOGIN", "b", 11)) == [
        ("a", None),
        ("b", "late"),
    ]
    assert match_logins(make_auth_event("LOGOUT", "soon", 13)) == [
        ("a", "soon"),
        ("b", "soon"),
    ]


def test_all_stages_run_concurrently(spark, tmp_path):
    def write_request_file(request_id):
        flat_event = {"event_type": "USER_LOGIN", "company_id": "acme"}
        write_table(
            tmp_path / "part.parquet",
            "api_requests",
            [make_request(req_id, "/events", flat_event) for req_id in (1, request_id)],
        )
        (tmp_path / "part.parquet").rename(
            tmp_path / "requests" / f"{request_id}.parquet"
        )

    (tmp_path / "requests").mkdir()
    pipeline = MedallionPipeline(spark, str(tmp_path / "layers"))
    queries = pipeline.start(
        stream_parquet(spark, str(tmp_path / "requests"), SCHEMAS["api_requests"]),
        "200 milliseconds",
    )
    try:
        for request_id in (2, 3):
            write_request_file(request_id)
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted_values(
                pipeline.gold.summary.read(), "event_count"
            ) == [request_id]
    finally:
        for query in queries:
            query.stop()
