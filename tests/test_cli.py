"""End-to-end CLI tests against local directories. All events and malformed lines are synthetic."""

import json
import os
from datetime import timedelta

import pytest

from cupel import cli
from cupel.analytics.inactivity import FEATURES, InactivityModel
from cupel.jobs.retention import get_partitioned_topic
from cupel.jobs.strict_scan import BadLineError
from cupel.locations import Location
from cupel.rules import BUSINESS_EVENTS
from cupel.sinks.database import Database, DatabaseTable
from cupel.sinks.json_files import JsonExport
from cupel.sinks.keyed import KeyedTable
from cupel.sinks.tables import AppendTable
from cupel.sinks.versions import VersionedTable
from cupel.sources.files import list_files, read_json_lines
from cupel.streaming.rollups import CompanyAnalyticsStage
from tests.support import (
    START_TIME,
    make_request,
    event,
    record,
    collect_sorted_values,
    write_files,
    write_table,
)


@pytest.fixture
def cupel(spark, tmp_path, messy_dir, capsys):
    """Run a CLI command and return its stdout, expanding `~` to `tmp_path` and `@` to `messy_dir`."""

    def run_command(command):
        cli.main(
            [
                arg.replace("~", str(tmp_path)).replace("@", str(messy_dir))
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def here(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_requests_reach_gold_after_ingest_and_redrive(cupel, here, tmp_path):
    bodies = [
        {"event_type": event_type, "company_id": "acme"}
        for event_type in ("USER_LOGIN", "user_logout")
    ]
    requests = [
        make_request(request_id, "/events", body)
        for request_id, body in enumerate(bodies)
    ]
    write_table(tmp_path / "in/0.parquet", "api_requests", requests)

    def run_silver_and_gold():
        cupel("silver --topic ~/bronze/bronze_topic --root ~/silver")
        assert "consumed_records" in cupel(
            "gold --topic ~/silver/silver_topic --root ~/gold"
        )
        return collect_sorted_values(
            KeyedTable(here / "gold/gold_events", ["event_id"]).read(), "event_type"
        )

    cupel("ingest --requests ~/in --root ~/bronze")
    assert run_silver_and_gold() == ["USER_LOGIN"]
    cupel("compact-table --table ~/gold/gold_events")
    cupel(
        "redrive --letters ~/silver/dead_letters --table ~/gold/gold_events --root ~/bronze"
    )
    assert run_silver_and_gold() == ["USER_LOGIN", "USER_LOGOUT"]
    assert "USER_LOGOUT" in cupel("monitor --table ~/gold/gold_events")


def test_deliver_loads_raw_events_into_business_database_table(spark, cupel, tmp_path):
    duplicates = [
        event("a", user_id="first"),
        event("a", user_id="second", event_type="UserLeft", metadata={"k": "v"}),
    ]
    write_table(
        tmp_path / "topic/0.parquet",
        "raw_log",
        [record(seq, payload) for seq, payload in enumerate(duplicates)],
    )
    database = Database.of_session(spark)
    cupel(f"deliver business --topic ~/topic --root ~/delivery --url {database.url}")
    stored_df = DatabaseTable(spark, database, BUSINESS_EVENTS).read()
    assert collect_sorted_values(
        stored_df, "user_id", "business_context", "metadata"
    ) == [("first", "user_management", '{"k":"v"}')]


def test_direct_load_merges_both_archive_layouts_and_topic_into_one_table(
    cupel, here, tmp_path
):
    write_table(
        tmp_path / "in/0.parquet",
        "api_requests",
        [make_request(1, "/collect", {"headers": {"type": "Collected"}})],
    )
    records = [record(0, event("b", event_type="Streamed")), record(1, None)]
    write_table(tmp_path / "topic/0.parquet", "raw_log", records)
    objects = {
        f"store/raw-events/2025/03/31/{name}.json": event("a", event_type=name)
        for name in ("Older", "Newer")
    }
    write_files(
        tmp_path, {name: json.dumps(body, indent=2) for name, body in objects.items()}
    )
    write_files(tmp_path, {"store/raw-events/empty.json": ""})
    for mtime, name in enumerate(objects):
        os.utime(tmp_path / name, (0, mtime))

    cupel("archive --requests ~/in --root ~/raw")
    for source in ("--lines ~/raw/raw-events", "--objects ~/store", "--topic ~/topic"):
        cupel(f"direct {source} --registry @/schema_versions.parquet --root ~/business")
    events_df = KeyedTable(here / "business/business_events", ["event_id"]).read()
    assert collect_sorted_values(events_df, "event_type") == [
        "Collected",
        "Newer",
        "Streamed",
    ]

    write_files(tmp_path, {"store/raw-events/c.json": json.dumps(event("c"))})
    cupel(
        "direct --objects ~/store --registry @/schema_versions.parquet --root ~/business"
    )
    exported_df = JsonExport(here / "business/processed_events").read(
        "event_type string"
    )
    assert collect_sorted_values(exported_df, "event_type") == [
        "Collected",
        "Newer",
        "Older",
        "Streamed",
        "USER_LOGIN",
    ]
    assert collect_sorted_values(
        AppendTable(here / "business/rejects").read(), "raw_event"
    ) == [None, b""]


def test_strict_scan_fails_on_bad_line_only_when_flag_is_set(cupel, here, tmp_path):
    write_files(
        tmp_path, {"in/good.jsonl": '{"a": null}\n7\n', "in/bad.jsonl": "{}\n\n{}\n"}
    )
    with pytest.raises(BadLineError, match="line 2 of bad.jsonl"):
        cupel("scan --lines ~/in --output ~/out --fail-on-bad-line")
    assert not (tmp_path / "out").exists()
    cupel("scan --lines ~/in --output ~/out")
    assert collect_sorted_values(VersionedTable(here / "out").read(), "line_text") == [
        "7",
        '{"a": null}',
    ]


def test_backfill_publishes_only_new_files(cupel, here, tmp_path):
    for name in ("b", "a"):
        write_files(tmp_path, {f"in/{name}.jsonl": "{}\nnot json\n{}\n"})
        assert "skipped_lines" in cupel("backfill --lines ~/in --root ~/bronze")
    topic_df = AppendTable(here / "bronze/bronze_topic").read()
    assert [
        row[1:]
        for row in collect_sorted_values(topic_df, "seq", "file_name", "line_no")
    ] == [(f"{name}.jsonl", line_no) for name in ("b", "a") for line_no in (1, 3)]


def test_backfill_publishes_new_file_with_reused_name_and_logs_hidden_file(
    cupel, here, tmp_path, caplog
):
    files = {
        "first/events.json": "{}\n",
        "second/events.json": '{"data": 1}\n',
        "copy/events.json": "{}\n",
    }
    write_files(tmp_path, {**files, "copy/_late.json": "{}\n", "copy/_SUCCESS": ""})
    for input_dir in ("first", "second", "copy", "second"):
        cupel(f"backfill --lines ~/{input_dir} --root ~/bronze")
    event_ids = collect_sorted_values(
        AppendTable(here / "bronze/bronze_topic").read(), "event_id"
    )
    assert len(event_ids) == len(set(event_ids)) == 2
    assert [
        message.split()[0] for message in caplog.messages if "was skipped" in message
    ] == ["_late.json"]


def test_read_json_lines_opens_only_selected_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"new file%.jsonl": "{}\n", "loaded.jsonl.gz": "reading this would fail"},
    )
    selected_files_df = list_files(spark, str(tmp_path)).filter("file_size = 3")
    assert collect_sorted_values(
        read_json_lines(spark, str(tmp_path), selected_files_df), "file_name"
    ) == ["new file%.jsonl"]


def test_retention_keeps_records_at_cutoff_and_rewrites_only_cutoff_partition(
    cupel, here, tmp_path
):
    records = [
        record(seq, None, after=timedelta(microseconds=seq))
        for seq in (-1, 0, 10**11, 10**12)
    ]
    write_table(tmp_path / "raw/0.parquet", "raw_log", records)

    def run_retention(source, days):
        as_of = (START_TIME + timedelta(days)).isoformat()
        stdout = cupel(
            f"expire --topics raw={source} --days raw=2 --as-of {as_of} --output ~/kept"
        )
        return (
            collect_sorted_values(
                get_partitioned_topic(here / "kept/raw").read(), "seq"
            ),
            stdout,
        )

    assert (
        run_retention("~/raw", 2)[0]
        == run_retention("~/kept/raw", 2)[0]
        == [0, 10**11, 10**12]
    )
    retained_seqs, stdout = run_retention("~/kept/raw", 3.5)
    assert retained_seqs == [10**12]
    assert "version=000001/log_day=2025-04-01" in stdout
    assert len(list(tmp_path.glob("kept/raw/*/log_day=2025-04-11"))) == 1


def test_lookup_and_maintenance_commands_run_on_pipeline_output(cupel, here, tmp_path):
    payloads = [
        event("a"),
        event("b", company_id=None),
        event("c", event_type="nope"),
        event("e", company_id="other"),
    ]
    write_table(
        tmp_path / "topic/0.parquet",
        "raw_log",
        [record(seq, body) for seq, body in enumerate(payloads)],
    )
    write_files(
        tmp_path, {"store/raw-events/2025/03/31/d.json": json.dumps(event("d"))}
    )
    cupel("silver --topic ~/topic --root ~/silver")
    cupel("gold --topic ~/silver/silver_topic --root ~/gold")

    def run_query(command, *columns):
        cupel(f"{command} --output ~/answers")
        return dict(
            collect_sorted_values(VersionedTable(here / "answers").read(), *columns)
        )

    lookup_args = "--ids a b c d --topic ~/topic --table ~/gold/gold_events"
    statuses = run_query(
        f"status {lookup_args} --letters ~/silver/dead_letters", "wanted_id", "status"
    )
    assert list(statuses.values()) == ["processed", "accepted", "rejected", "unknown"]
    outcomes = run_query(
        f"trace {lookup_args} --silver ~/silver --objects ~/store",
        "wanted_id",
        "outcome",
    )
    assert list(outcomes.values()) == [
        "stored",
        "gold_reject",
        "dead_letter",
        "archived",
    ]
    assert run_query(
        "lookup --ids a d --objects ~/store", "wanted_id", "company_id"
    ) == {"d": "acme"}
    events_command = f"events --table ~/gold/gold_events --company acme --end {START_TIME.isoformat()}"
    assert run_query(events_command, "event_id", "company_id") == {"a": "acme"}

    assert "silver_topic/batch-0000000001" in cupel("expire-flow --root ~")
    store_args = "--table ~/gold/gold_events --business-table @/business_events.parquet --objects ~/store"
    cupel(f"erase --companies acme {store_args} --output ~/erased")
    assert collect_sorted_values(
        VersionedTable(here / "erased/gold_events").read(), "event_id"
    ) == ["e"]


def test_query_saves_model_to_model_dir(spark, cupel, tmp_path):
    cupel("query company_inactivity_risk --data @ --model-dir ~/model")
    assert set(InactivityModel.load(spark, str(tmp_path / "model")).weights) == set(
        FEATURES
    )


def test_lists_and_packs_archive_on_disk(cupel, here, tmp_path):
    write_files(
        tmp_path,
        {
            f"store/raw-events/{name}": json.dumps(event("a"))
            for name in ("a.json", "old/a.json")
        },
    )
    assert "raw-events/old/a.json" in cupel("list-archive --objects ~/store")
    cupel("pack-archive --objects ~/store --output ~/packed")
    assert collect_sorted_values(
        VersionedTable(here / "packed/events").read(), "event_id"
    ) == ["a"]


def test_seeded_incremental_rollup_without_new_events_matches_rebuild(
    cupel, spark, here, tmp_path
):
    write_table(tmp_path / "topic/0.parquet", "raw_log", [record(0, event("e0"))])
    cupel(
        "follow company-analytics --topic ~/topic --seed @/business_events.parquet --root ~/followed"
    )
    cupel(
        "rebuild company-analytics --table @/business_events.parquet --output ~/rebuilt"
    )
    incremental_df = CompanyAnalyticsStage(
        spark, str(tmp_path / "followed")
    ).table.read()
    rebuilt_df = VersionedTable(here / "rebuilt").read()
    assert collect_sorted_values(
        incremental_df, *incremental_df.columns
    ) == collect_sorted_values(rebuilt_df, *incremental_df.columns)


def test_query_writes_result_to_output(cupel, here):
    assert "total_events" in cupel("query gold_overview --data @ --output ~/overview")
    assert collect_sorted_values(
        VersionedTable(here / "overview").read(), "total_events"
    ) == [801]


def test_check_schema_reports_record_counts(cupel, here):
    stdout = cupel(
        "check-schema --table @/raw_log.parquet --registry @/schema_versions.parquet --output ~/verdicts"
    )
    valid_flags = collect_sorted_values(
        VersionedTable(here / "verdicts").read(), "is_valid"
    )
    counts = json.loads(stdout)
    assert (counts["records"], counts["valid_records"]) == (
        len(valid_flags),
        sum(valid_flags),
    )


def test_direct_load_rejects_multiple_sources(cupel):
    with pytest.raises(SystemExit):
        cupel("direct --lines ~/a --topic ~/b --registry ~/c --root ~/d")
