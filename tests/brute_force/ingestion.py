"""Reference implementations of ingestion from API requests and backfill files."""

import json
import math
from collections import Counter

from tests.brute_force import values as v


def _get_unique_requests(tables, route):
    requests_by_id = {
        request.request_id: request
        for request in tables.api_requests
        if request.route == route
    }
    return sorted(
        requests_by_id.values(),
        key=lambda request: (request.received_at, request.request_id),
    )


def _parse_batch_elements(request):
    body = v.parse_json(request.body)
    return (
        [body] if isinstance(body, dict) else body if isinstance(body, list) else None
    )


def _read_collected_envelopes(tables):
    for request in _get_unique_requests(tables, "/collect"):
        for index, element in enumerate(_parse_batch_elements(request) or []):
            if envelope := v.read_envelope(element):
                yield v.with_fields(
                    envelope,
                    **vars(request),
                    element_no=index,
                    timestamp_ms=v.to_epoch_millis(request.received_at),
                )


def _validate_flat_event(body):
    if not isinstance(body, dict):
        return [("body", "malformed_json" if body is v.NOT_JSON else "wrong_type")]
    violations = [
        (name, "wrong_type" if name in body else "missing")
        for name in ("event_type", "company_id")
        if not isinstance(body.get(name), str)
    ]
    violations += [
        (name, "wrong_type")
        for name in v.OPTIONAL_FIELDS
        if not isinstance(body.get(name), str | None)
    ]
    metadata = body.get("metadata")
    is_string_map = isinstance(metadata, dict) and all(
        isinstance(value, str) for value in metadata.values()
    )
    return (
        violations
        if metadata is None or is_string_map
        else [*violations, ("metadata", "wrong_type")]
    )


def _build_flat_events(tables):
    for request in _get_unique_requests(tables, "/events"):
        body = v.parse_json(request.body)
        if not _validate_flat_event(body):
            server_fields = {
                "event_id": f"flat-{request.request_id}",
                "timestamp": v.to_epoch_millis(request.received_at),
                "metadata": body.get("metadata") or {},
                "ip_address": body.get("ip_address") or request.peer_ip,
            }
            yield v.decode(
                request.request_id,
                request.received_at,
                v.spelled({**body, **server_fields}),
            )


def _read_backfill_envelopes(tables):
    for line in sorted(tables.envelope_lines, key=lambda line: line.seq):
        if envelope := v.read_envelope(v.parse_json(line.line_text)):
            yield v.with_fields(envelope, **vars(line))


def collected_events(tables):
    """Yield the events parsed from `/collect` batch requests."""
    for event in _read_collected_envelopes(tables):
        body = {
            name: getattr(event, name)
            for name in ("event_type", "company_id", "user_id", "user_agent")
        }
        body.update(
            event_id=f"{event.request_id}-{event.element_no}",
            timestamp=event.timestamp_ms,
        )
        yield v.decode(
            event.request_id,
            event.received_at,
            json.dumps({**body, "ip_address": event.peer_ip}),
        )


def bronze_events(tables):
    """Return the events published by `/events` and `/collect`, in arrival order."""
    return sorted(
        [*_build_flat_events(tables), *collected_events(tables)],
        key=lambda event: event.clock,
    )


def collect_to_bronze(tables):
    for event in _read_collected_envelopes(tables):
        yield v.select_fields(
            event,
            "request_id element_no event_type user_id company_id timestamp_ms source_timestamp target_subscription "
            "message_id platform tracked_device peer_ip user_agent",
        )


def collect_to_raw_archive(tables):
    for event in _read_collected_envelopes(tables):
        amount = event.data.get("amount")
        yield (
            *v.select_fields(event, "request_id element_no"),
            f"raw-events/{event.received_at:%Y/%m/%d}",
            *v.select_fields(event, "event_type company_id timestamp_ms"),
            v.text(event.data.get("id")),
            float(amount) if v.is_number(amount) else None,
        )


def flat_requests_to_bronze(tables):
    for event in _build_flat_events(tables):
        yield (
            *v.select_fields(
                event, "seq event_type user_id company_id timestamp_ms metadata"
            ),
            len(event.body["metadata"]),
            *v.select_fields(event, "ip_address user_agent session_id"),
        )


def replay_envelope_files(tables):
    events = list(_read_backfill_envelopes(tables))
    counts_by_file = Counter(event.file_name for event in events)
    for event in events:
        fields = v.select_fields(
            event,
            "seq file_name line_no event_type company_id user_id message_id source_timestamp",
        )
        yield *fields, v.to_epoch_millis(event.loaded_at), counts_by_file[
            event.file_name
        ]


def collect_receipts(tables):
    for request in _get_unique_requests(tables, "/collect"):
        elements = _parse_batch_elements(request)
        valid_indices = tuple(
            index
            for index, element in enumerate(elements or [])
            if v.read_envelope(element)
        )
        status = "rejected" if elements is None else "accepted"
        yield request.request_id, status, len(valid_indices), len(elements or []) - len(
            valid_indices
        ), valid_indices, v.to_epoch_millis(request.received_at)


def flat_request_violations(tables):
    for request in _get_unique_requests(tables, "/events"):
        for field, violation in _validate_flat_event(v.parse_json(request.body)):
            yield request.request_id, field, violation


def _validate_envelope(envelope):
    def check_required_field(parent, key, expected_type, path):
        if not isinstance(parent.get(key), expected_type):
            yield path, "wrong_type" if key in parent else "missing"

    if not isinstance(envelope, dict):
        yield "envelope", "malformed"
        return
    for section in ("data", "headers"):
        yield from check_required_field(envelope, section, dict, section)
    if isinstance(data := envelope.get("data"), dict):
        yield from check_required_field(data, "id", str, "data.id")
        if data.get("amount") is not None and not v.is_number(data["amount"]):
            yield "data.amount", "wrong_type"
    if isinstance(headers := envelope.get("headers"), dict):
        for key in ("type", "targetSubscription"):
            yield from check_required_field(headers, key, str, f"headers.{key}")
        for name, key in v.STAMPS.items():
            if not isinstance(headers.get(key), dict | None):
                yield f"{name}_stamp", "wrong_type"


def validate_envelopes(tables):
    for line in tables.envelope_lines:
        for path, violation in _validate_envelope(v.parse_json(line.line_text)):
            yield line.seq, path, violation, line.file_name, line.line_no


def dedup_client_retries(tables):
    for attempts in v.group_by(
        _read_collected_envelopes(tables),
        lambda e: e.message_id or (e.request_id, e.element_no),
    ).values():
        first_attempt = v.select_fields(
            attempts[0], "request_id element_no message_id event_type company_id"
        )
        yield *first_attempt, len(attempts), attempts[-1].received_at


def dispatch_lag(tables):
    timestamped_events = (
        event
        for event in _read_collected_envelopes(tables)
        if v.from_epoch_millis(event.source_timestamp)
    )
    for key, events in v.group_by(
        timestamped_events, lambda event: (event.received_at.date(), event.platform)
    ).items():
        lags = sorted(event.timestamp_ms - event.source_timestamp for event in events)
        percentiles = (
            lags[math.ceil(len(lags) * percent / 100) - 1]
            for percent in (50, 95, 99, 100)
        )
        yield *key, len(lags), sum(lag > 3_600_000 for lag in lags), *percentiles


def transaction_amount_totals(tables):
    transactions = (
        event
        for event in _read_backfill_envelopes(tables)
        if "Transaction" in (event.event_type or "")
    )
    deduplicated = (
        rows[0]
        for rows in v.group_by(
            transactions, lambda event: event.message_id or event.seq
        ).values()
    )

    def get_company_month(event):
        event_time = v.from_epoch_millis(event.source_timestamp)
        return event.company_id, event_time and event_time.date().replace(day=1)

    for key, events in v.group_by(deduplicated, get_company_month).items():
        raw_amounts = (event.data.get("amount") for event in events)
        amounts = [
            v.round_to_two_places(amount)
            for amount in raw_amounts
            if v.is_number(amount) and abs(amount) < 10**12
        ]
        yield *key, len(events), len(amounts), sum(amounts)
