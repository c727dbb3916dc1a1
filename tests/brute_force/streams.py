"""Brute-force reference implementations of the streaming rollups, alerts and sessionization."""

from collections import Counter
from datetime import timedelta

from tests.brute_force import values as v
from tests.brute_force.ingestion import collected_events
from tests.brute_force.layers import aggregate_hourly


def _average_quality_score(rows):
    return v.mean(
        [row.data_quality_score for row in rows if row.data_quality_score is not None]
    )


def _aggregate_by_company(events):
    for company_id, rows in v.group_by(events, lambda row: row.company_id).items():
        context_counts = Counter(
            row.business_context for row in rows if row.business_context is not None
        )
        latest_ms = max(row.timestamp_ms for row in rows)
        yield company_id, len(rows), latest_ms, _average_quality_score(rows), v.spelled(
            dict(sorted(context_counts.items()))
        )


def _aggregate_by_event_type(events):
    for event_type, rows in v.group_by(events, lambda row: row.event_type).items():
        last_ms = rows[-1].timestamp_ms
        truncated_ms = abs(last_ms) // 1000 * (1000 if last_ms > 0 else -1000)
        last_occurred_at = v.from_epoch_millis(last_ms) and v.from_epoch_millis(
            truncated_ms
        )
        yield event_type, len(rows), v.distinct(
            row.company_id for row in rows
        ), _average_quality_score(rows), last_occurred_at


def _get_business_inserts(tables):
    return v.deduplicate_by_event_id(
        v.sort_by_creation_time(tables.business_events)
        + v.prepare_business_events(v.topic(tables.raw_log))
    )


def _get_dated_silver_events(tables):
    events = v.deduplicate_by_event_id(
        event for event in v.topic(tables.silver_log) if event.event_id is not None
    )
    return [event for event in events if v.from_epoch_millis(event.timestamp_ms)]


def stream_company_type_activity(tables):
    for key, rows in v.group_by(
        v.to_silver(v.topic(tables.raw_log)), lambda e: (e.company_id, e.event_type)
    ).items():
        yield *key, len(rows), rows[0].timestamp_ms, rows[-1].timestamp_ms


def stream_hourly_summary(tables):
    events = v.deduplicate_by_event_id(
        v.sort_by_creation_time(tables.gold_events)
        + v.filter_valid_for_gold(v.topic(tables.silver_log))
    )
    for key, metrics, _ in aggregate_hourly(events):
        yield *key, *metrics


def _get_audit_timestamps(rows):
    timestamps = [getattr(row, "created_at", None) or row.clock for row in rows]
    return timestamps[0], max(timestamps)


def deliver_hourly_summary(tables):
    events = v.deduplicate_by_event_id(
        v.sort_by_creation_time(tables.gold_events)
        + v.filter_valid_for_gold(v.topic(tables.silver_log))
    )
    return (
        (*key, *metrics, *_get_audit_timestamps(rows))
        for key, metrics, rows in aggregate_hourly(events)
        if key[-1]
    )


def deliver_business_rollups(tables):
    events = _get_business_inserts(tables)
    by_company = v.group_by(events, lambda row: row.company_id)
    by_type = v.group_by(events, lambda row: row.event_type)
    for key, count, latest_ms, avg_score, context_counts in _aggregate_by_company(
        events
    ):
        yield "company_analytics", key, count, avg_score, latest_ms, context_counts, None, None, *_get_audit_timestamps(
            by_company[key]
        )
    for (
        key,
        count,
        company_count,
        avg_score,
        last_occurred_at,
    ) in _aggregate_by_event_type(events):
        yield "event_type_summary", key, count, avg_score, None, None, company_count, last_occurred_at, *_get_audit_timestamps(
            by_type[key]
        )


def stream_dedup_within_horizon(tables):
    last_arrival = {}
    valid_events = (event for event in v.topic(tables.raw_log) if not v.failure(event))
    for event in sorted(valid_events, key=lambda event: (event.clock, event.seq)):
        if event.event_id not in last_arrival or event.clock - last_arrival[
            event.event_id
        ] >= timedelta(days=7):
            yield v.select_fields(event, "seq event_id event_type company_id clock")
        last_arrival[event.event_id] = event.clock


def hourly_summary_by_event_time(tables):
    for key, metrics, rows in aggregate_hourly(
        v.sort_by_creation_time(tables.gold_events), clock="timestamp_ms"
    ):
        yield *key, *metrics, sum(
            v.truncate_to_hour(v.from_epoch_millis(row.processed_at)) != key[-1]
            for row in rows
        )


def stream_company_analytics(tables):
    return _aggregate_by_company(_get_business_inserts(tables))


def requests_to_business_tables(tables):
    return _aggregate_by_company(v.prepare_business_events(collected_events(tables)))


def company_analytics_rebuild(tables):
    return _aggregate_by_company(tables.business_events)


def stream_event_type_summary(tables):
    return _aggregate_by_event_type(_get_business_inserts(tables))


def event_type_summary_rebuild(tables):
    return _aggregate_by_event_type(v.sort_by_creation_time(tables.business_events))


def stream_analytics_feed(tables):
    hourly_groups = v.group_by(
        _get_dated_silver_events(tables),
        lambda e: (
            e.event_type,
            v.truncate_to_hour(v.from_epoch_millis(e.timestamp_ms)),
        ),
    )
    for (event_type, hour), rows in hourly_groups.items():
        late_count = sum(row.clock - hour >= timedelta(hours=2) for row in rows)
        company_count = v.distinct(row.company_id for row in rows)
        yield event_type, hour, len(rows), company_count, late_count, max(
            row.clock for row in rows
        )


def stream_error_rate_alerts(tables):
    slide_duration = timedelta(minutes=15)
    record_counts = Counter()
    rejected_counts = Counter()
    for event in v.topic(tables.raw_log):
        for offset in range(4):
            window_start = (
                v.truncate_to_hour(event.clock)
                + (event.clock.minute // 15 - offset) * slide_duration
            )
            record_counts[window_start] += 1
            rejected_counts[window_start] += v.failure(event) is not None
    for window_start, count in record_counts.items():
        if count >= 5 and rejected_counts[window_start] * 10 > count * 3:
            yield window_start, window_start + 4 * slide_duration, count, rejected_counts[
                window_start
            ], rejected_counts[
                window_start
            ] / count


def stream_user_sessions(tables):
    events = (
        event
        for event in _get_dated_silver_events(tables)
        if event.user_id and event.company_id is not None
    )
    for key, rows in v.group_by(
        events, lambda event: (event.company_id, event.user_id)
    ).items():
        sessions = []
        for row in sorted(rows, key=lambda row: row.timestamp_ms):
            if (
                not sessions
                or row.timestamp_ms - sessions[-1][-1].timestamp_ms > 1_800_000
            ):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            payment_count = sum(row.event_type == "PAYMENT_RECEIVED" for row in session)
            yield *key, session[0].timestamp_ms, session[-1].timestamp_ms, len(
                session
            ), payment_count


def stream_login_logout_match(tables):
    events = (
        event
        for event in _get_dated_silver_events(tables)
        if event.session_id and event.company_id is not None
    )
    for key, rows in v.group_by(
        events, lambda event: (event.company_id, event.session_id)
    ).items():
        logouts = sorted(
            (row.timestamp_ms, row.event_id)
            for row in rows
            if row.event_type == "USER_LOGOUT"
        )
        for login in (row for row in rows if row.event_type == "USER_LOGIN"):
            candidates = (
                (logout_id, logout_ms - login.timestamp_ms)
                for logout_ms, logout_id in logouts
            )
            match = next(
                (
                    candidate
                    for candidate in candidates
                    if 0 <= candidate[1] <= 12 * 3_600_000
                ),
                (None, None),
            )
            yield login.event_id, *key, login.timestamp_ms, *match
