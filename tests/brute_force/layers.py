"""Reference implementations of the bronze, silver and gold layers and the direct load."""

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.brute_force import values as v
from tests.brute_force.ingestion import bronze_events

_PROCESSING_COLUMNS = "processed_at data_quality_score business_context"
_BUSINESS_COLUMNS = "event_id event_type company_id user_id timestamp_ms business_context data_quality_score"


def aggregate_hourly(events, clock="processed_at"):
    """Yield the key, summary measures and events for each hourly group. `events` must be in arrival order."""

    def get_group_key(event):
        context = "other" if event.business_context is None else event.business_context
        return (
            event.company_id,
            event.event_type,
            context,
            v.truncate_to_hour(v.from_epoch_millis(getattr(event, clock))),
        )

    for key, rows in v.group_by(events, get_group_key).items():
        avg_score = v.mean([row.data_quality_score or 0 for row in rows])
        yield key, (
            len(rows),
            rows[0].timestamp_ms,
            rows[-1].timestamp_ms,
            avg_score,
        ), rows


def _build_hourly_summary_rows(events):
    for (company, event_type, context, hour), measures, _ in aggregate_hourly(events):
        yield company, event_type, hour, context, *measures


def upsert_gold_events(stored, events):
    rows_by_id = {row.event_id: row for row in stored}
    for event in v.filter_valid_for_gold(events):
        row = rows_by_id.setdefault(
            event.event_id,
            v.with_fields(event, created_at=event.clock, updated_at=event.clock),
        )
        if v.select_fields(row, _PROCESSING_COLUMNS) != v.select_fields(
            event, _PROCESSING_COLUMNS
        ):
            updates = {
                column: getattr(event, column) for column in _PROCESSING_COLUMNS.split()
            }
            rows_by_id[event.event_id] = v.with_fields(
                row, **updates, updated_at=event.clock
            )
    return rows_by_id.values()


def _upsert_business_events(stored, events):
    rows_by_id = {row.event_id: row for row in stored}
    for event in v.prepare_business_events(events):
        row = rows_by_id.get(event.event_id) or v.with_fields(
            event, created_at=event.clock
        )
        update_columns = (
            "event_type",
            "business_context",
            "data_quality_score",
            "metadata",
        )
        rows_by_id[event.event_id] = v.with_fields(
            row,
            **{column: getattr(event, column) for column in update_columns},
            updated_at=event.clock,
        )
    return rows_by_id


def read_archived_events(tables):
    """Return the decoded events from the raw archive, in write order."""
    sorted_objects = sorted(
        tables.archive_objects, key=lambda row: (row.last_modified, row.object_name)
    )
    return [
        v.decode(row.object_name, row.last_modified, row.object_text)
        for row in sorted_objects
        if row.object_name.startswith("raw-events/")
        and row.object_name.endswith(".json")
    ]


def bronze_to_silver(tables):
    for event in v.to_silver(v.topic(tables.raw_log)):
        yield v.select_fields(
            event,
            "seq event_id event_type user_id company_id timestamp_ms processed_at data_quality_score partition_key "
            "business_context",
        )


def bronze_dead_letters(tables):
    for event in v.topic(tables.raw_log):
        if v.failure(event):
            yield event.seq, event.event_id, event.payload, v.failure(
                event
            ), event.clock


def bronze_to_hourly_summary(tables):
    return _build_hourly_summary_rows(v.to_silver(v.topic(tables.raw_log)))


def requests_to_gold(tables):
    return _build_hourly_summary_rows(
        v.filter_valid_for_gold(v.to_silver(bronze_events(tables)))
    )


def bronze_to_gold_restart(tables):
    events = v.topic(tables.raw_log)
    yield from (
        (event.seq, "dead_letter", event.event_id)
        for event in events
        if v.failure(event)
    )
    for event in v.to_silver(events):
        yield event.seq, "silver", event.event_id
        yield event.seq, (
            "gold_reject" if v.find_gold_violations(event) else "gold"
        ), event.event_id


def dead_letter_redrive(tables):
    skip_ids = {row.event_id for row in tables.gold_events} | {None, ""}
    for event in v.topic(tables.dead_letter_log):
        normalized_type = "".join(
            char.upper() if char.isascii() else char
            for char in (event.event_type or "").strip(" ")
        )
        if (
            event.event_id not in skip_ids
            and "company_id" in event.body
            and normalized_type in v.EVENT_TYPES
        ):
            skip_ids.add(event.event_id)
            is_timestamp_missing = "timestamp" not in event.body
            timestamp_ms = (
                v.to_epoch_millis(event.clock)
                if is_timestamp_missing
                else event.timestamp_ms
            )
            yield event.event_id, event.seq, normalized_type, event.company_id, timestamp_ms, normalized_type != event.event_type, is_timestamp_missing


def silver_to_gold(tables):
    for row in upsert_gold_events(tables.gold_events, v.topic(tables.silver_log)):
        yield v.select_fields(
            row,
            "event_id event_type user_id company_id timestamp_ms processed_at ip_address user_agent session_id "
            "data_quality_score partition_key business_context metadata created_at updated_at",
        )


def live_gold_selective_reads(tables):
    for row in upsert_gold_events(tables.gold_events, v.topic(tables.silver_log)):
        day_of_march = (
            row.timestamp_ms - v.to_epoch_millis(datetime(2025, 2, 28, tzinfo=UTC))
        ) // 86_400_000
        filter_matches = {
            "company": row.company_id == "co_w6n3z5",
            "period": day_of_march in (23, 24),
            "company_period": row.company_id == "co_k7m2q9" and 20 <= day_of_march < 27,
        }
        values = v.select_fields(
            row,
            f"event_id event_type company_id user_id timestamp_ms {_PROCESSING_COLUMNS} created_at updated_at",
        )
        yield from (
            (name, *values) for name in filter(filter_matches.get, filter_matches)
        )


def expire_live_topics(tables):
    raw_events = v.topic(tables.raw_log)
    silver_events = v.to_silver(raw_events)
    analytics_events = (
        event
        for event in silver_events
        if event.event_id is not None and v.from_epoch_millis(event.timestamp_ms)
    )
    hourly_groups = v.group_by(
        analytics_events,
        lambda event: (
            event.event_type,
            v.truncate_to_hour(v.from_epoch_millis(event.timestamp_ms)),
        ),
    )
    layers = {
        "bronze": (raw_events, 7),
        "silver": (silver_events, 30),
        "dead_letter": (filter(v.failure, raw_events), 30),
        "analytics": (
            [
                max(events, key=lambda event: event.clock)
                for events in hourly_groups.values()
            ],
            30,
        ),
        "gold": (v.filter_valid_for_gold(silver_events), 100_000),
    }
    for layer, (events, retention_days) in layers.items():
        cutoff = datetime(2025, 5, 2, 12, tzinfo=UTC) - timedelta(days=retention_days)
        retained_by_day = Counter(
            event.clock.date() for event in events if event.clock >= cutoff
        )
        yield from ((layer, day, count) for day, count in retained_by_day.items())


def deliver_to_database(tables):
    for row in upsert_gold_events([], v.topic(tables.silver_log)):
        yield v.select_fields(
            row,
            "event_id event_type user_id company_id timestamp_ms processed_at user_agent data_quality_score "
            "business_context",
        )


def insert_if_absent(tables):
    existing_rows = [v.with_fields(row, inserted=False) for row in tables.gold_events]
    incoming_rows = [
        v.with_fields(e, inserted=True, created_at=e.clock)
        for e in v.filter_valid_for_gold(v.topic(tables.silver_log))
    ]
    for row in v.deduplicate_by_event_id(existing_rows + incoming_rows):
        yield v.select_fields(
            row,
            f"event_id inserted event_type company_id user_id timestamp_ms {_PROCESSING_COLUMNS} created_at",
        )


def gold_constraint_rejects(tables):
    for event in v.topic(tables.silver_log):
        if event.value is v.NOT_JSON:
            yield event.seq, None, "malformed_json", ""
        elif v.find_gold_violations(event):
            yield event.seq, event.event_id, "constraint_violation", ",".join(
                v.find_gold_violations(event)
            )


def gold_change_feed(tables):
    latest_by_id = {
        row.event_id: v.select_fields(row, _PROCESSING_COLUMNS)
        for row in tables.gold_events
    }
    for event in v.filter_valid_for_gold(v.topic(tables.silver_log)):
        old = latest_by_id.get(event.event_id)
        new = v.select_fields(event, _PROCESSING_COLUMNS)
        latest_by_id[event.event_id] = new
        change_type = (
            "insert" if old is None else "unchanged" if old == new else "update"
        )
        yield event.seq, event.event_id, change_type, old and old[1], new[
            1
        ], old and old[2], new[2]


def gold_sink_stats(tables):
    gold_rows = upsert_gold_events(tables.gold_events, v.topic(tables.silver_log))
    applied_count = len(v.filter_valid_for_gold(v.topic(tables.silver_log)))
    for context, count in Counter(row.business_context for row in gold_rows).items():
        yield context, count, len(gold_rows), applied_count


def direct_load_files(tables):
    for row in _upsert_business_events(
        tables.business_events, v.lines(tables.event_lines)
    ).values():
        yield v.select_fields(
            row, f"{_BUSINESS_COLUMNS} metadata created_at updated_at"
        )


def direct_load_stream(tables):
    for row in _upsert_business_events(
        tables.business_events, v.topic(tables.raw_log)
    ).values():
        yield v.select_fields(
            row, f"{_BUSINESS_COLUMNS} metadata created_at updated_at"
        )


def direct_load_archive(tables):
    events = read_archived_events(tables)
    rows_by_id = _upsert_business_events(tables.business_events, events)
    existing_ids = {row.event_id for row in tables.business_events}
    for event_id in {event.event_id for event in v.prepare_business_events(events)}:
        yield event_id, event_id not in existing_ids, *v.select_fields(
            rows_by_id[event_id], f"{_BUSINESS_COLUMNS} created_at updated_at"
        )[1:]


def enriched_archive(tables):
    enriched = v.enrich_for_direct_load(v.lines(tables.event_lines))
    for event in {
        (event.clock.date(), event.event_id): event for event in enriched
    }.values():
        object_key = (
            None
            if event.event_id is None
            else f"events/{event.clock:%Y/%m/%d}/{event.event_id}.json"
        )
        enriched_fields = v.select_fields(
            event, "partition_key data_quality_score business_context"
        )
        yield event.seq, event.event_id, object_key, event.event_type, event.processed_at, "1.0.0", *enriched_fields


def processed_events_export(tables):
    for event in v.prepare_business_events(v.lines(tables.event_lines)):
        yield v.select_fields(
            event,
            "seq event_id event_type company_id user_id timestamp_ms message_id data_id processed_at partition_key "
            "data_quality_score business_context",
        )


def rollup_drift_audit(tables):
    versions_by_id = v.group_by(
        tables.business_events + v.prepare_business_events(v.lines(tables.event_lines)),
        lambda e: e.event_id,
    )
    transitions = [
        (rows[0].event_type, rows[-1].event_type) for rows in versions_by_id.values()
    ]
    for event_type in {
        event_type for transition in transitions for event_type in transition
    }:
        original, current = (
            [
                transition
                for transition in transitions
                if transition[index] == event_type
            ]
            for index in (0, 1)
        )
        unchanged_count = original.count((event_type, event_type))
        yield event_type, len(original), len(current), len(
            original
        ) - unchanged_count, len(current) - unchanged_count
