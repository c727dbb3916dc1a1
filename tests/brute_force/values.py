"""JSON, timestamp and score helpers, and business rules shared by several plans."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from types import SimpleNamespace

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOT_JSON = object()
OPTIONAL_FIELDS = ("user_id", "ip_address", "user_agent", "session_id")
REQUIRED_FIELDS = ("event_id", "event_type", "company_id", "timestamp")
EVENT_TYPES = (
    "USER_LOGIN USER_LOGOUT INVOICE_CREATED INVOICE_UPDATED INVOICE_DELETED PAYMENT_RECEIVED "
    "CUSTOMER_CREATED CUSTOMER_UPDATED PRODUCT_CREATED PRODUCT_UPDATED"
).split()
CONTEXT_STAMP = (
    r"X-Message-Stamp-App\Shared\Infrastructure\Messenger\Stamp\NewContextStamp"
)
TIME_STAMP = r"X-Message-Stamp-App\Core\Messaging\Messenger\Stamp\TimestampStamp"
MESSAGE_STAMP = r"X-Message-Stamp-App\Core\Messaging\Messenger\Stamp\MessageIdStamp"
DEVICE_STAMP = (
    r"X-Message-Stamp-App\Shared\Infrastructure\Messenger\Stamp\AmplitudeTrackStamp"
)
STAMPS = {
    "context": CONTEXT_STAMP,
    "time": TIME_STAMP,
    "message": MESSAGE_STAMP,
    "device": DEVICE_STAMP,
}
MAX_LENGTHS = {
    **dict.fromkeys(
        (
            "event_id",
            "event_type",
            "user_id",
            "company_id",
            "session_id",
            "partition_key",
        ),
        255,
    ),
    "business_context": 50,
    "ip_address": 45,
}


class JsonDecimal(Decimal):
    """A JSON number with a fraction or an exponent that preserves its original literal."""

    def __init__(self, literal):
        self.literal = literal


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(raw):
    try:
        return json.loads(
            raw.decode() if isinstance(raw, bytes) else raw,
            parse_float=JsonDecimal,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return NOT_JSON


def as_object(value):
    return value if isinstance(value, dict) else {}


def spelled(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{spelled(key)}:{spelled(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(spelled, value))}]"
    return (
        value.literal
        if isinstance(value, JsonDecimal)
        else json.dumps(value, ensure_ascii=False)
    )


def text(value):
    return value if value is None or isinstance(value, str) else spelled(value)


def is_number(value):
    return type(value) in (int, Decimal, JsonDecimal)


def as_int64(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def round_to_two_places(value):
    with localcontext(prec=500):
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_number(value)
            else None
        )


def mean(scores):
    return round_to_two_places(Decimal(sum(scores)) / len(scores)) if scores else None


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def from_epoch_millis(epoch_ms):
    try:
        return EPOCH + timedelta(milliseconds=epoch_ms)
    except (OverflowError, TypeError):
        return None


def truncate_to_hour(timestamp):
    return timestamp and timestamp.replace(minute=0, second=0, microsecond=0)


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(values):
    return len(set(values) - {None})


def select_fields(row, field_names):
    return tuple(getattr(row, name) for name in field_names.split())


def with_fields(row, **values):
    return SimpleNamespace(**{**vars(row), **values})


def deduplicate_by_event_id(events):
    return [
        group[0] for group in group_by(events, lambda event: event.event_id).values()
    ]


def classify_by_prefix(event_type):
    context_by_prefix = {
        "USER": "user_activity",
        "INVOICE": "billing",
        "PAYMENT": "payments",
        "CUSTOMER": "customer_management",
        "PRODUCT": "product_management",
    }
    prefix, separator, _ = event_type.partition("_")
    return context_by_prefix.get(prefix, "other") if separator else "other"


def classify_by_substring(event_type):
    context_by_keyword = {
        "Transaction": "financial",
        "Account": "account_management",
        "User": "user_management",
    }
    return next(
        (
            context
            for keyword, context in context_by_keyword.items()
            if keyword in event_type
        ),
        "other",
    )


def flag_missing_fields(event, metadata):
    return [
        *(getattr(event, name) is None for name in OPTIONAL_FIELDS),
        metadata is NOT_JSON or not metadata,
    ]


def score_completeness(event, metadata):
    return Decimal("1.00") - Decimal("0.10") * sum(flag_missing_fields(event, metadata))


def score_identity_fields(event):
    return (
        Decimal(
            5
            + 2 * bool(event.event_id)
            + 2 * bool(event.event_type)
            + bool(event.company_id)
        )
        / 10
    )


def decode(seq, arrival_time, payload):
    value = parse_json(payload)
    body = as_object(value)
    string_fields = (
        "event_id",
        "event_type",
        "company_id",
        "message_id",
        "partition_key",
        "business_context",
        *OPTIONAL_FIELDS,
    )
    return SimpleNamespace(
        seq=seq,
        clock=arrival_time,
        payload=payload,
        value=value,
        body=body,
        timestamp_ms=as_int64(body.get("timestamp")),
        processed_at=as_int64(body.get("processed_at")),
        data_quality_score=round_to_two_places(body.get("data_quality_score")),
        metadata=spelled(body.get("metadata", {})),
        data_id=text(
            as_object(as_object(body.get("original_event")).get("data")).get("id")
        ),
        **{name: text(body.get(name)) for name in string_fields},
    )


def topic(log):
    return [
        decode(row.seq, row.appended_at, row.payload)
        for row in sorted(log, key=lambda row: row.seq)
    ]


def lines(table):
    return [
        decode(row.seq, row.loaded_at, row.line_text)
        for row in sorted(table, key=lambda row: row.seq)
    ]


def failure(event):
    if event.value is NOT_JSON:
        return "malformed_json"
    if any(key not in event.body for key in REQUIRED_FIELDS):
        return "missing_required"
    return None if event.event_type in EVENT_TYPES else "invalid_event_type"


def to_silver(events):
    return [
        with_fields(
            event,
            processed_at=to_epoch_millis(event.clock),
            data_quality_score=score_completeness(event, event.body.get("metadata")),
            partition_key=(
                None
                if event.company_id is None
                else f"{event.company_id}_{event.event_type}"
            ),
            business_context=classify_by_prefix(event.event_type),
        )
        for event in deduplicate_by_event_id(
            event for event in events if not failure(event)
        )
    ]


def find_gold_violations(event):
    required_fields = (
        "event_id",
        "event_type",
        "company_id",
        "timestamp_ms",
        "processed_at",
    )
    violations = [name for name in required_fields if getattr(event, name) is None]
    violations += [
        name
        for name, max_length in MAX_LENGTHS.items()
        if len(getattr(event, name) or "") > max_length
    ]
    if abs(event.data_quality_score or 0) > Decimal("9.99"):
        violations.append("data_quality_score")
    return sorted(violations)


def filter_valid_for_gold(events):
    return [event for event in events if not find_gold_violations(event)]


def enrich_for_direct_load(events):
    return [
        with_fields(
            event,
            processed_at=to_epoch_millis(event.clock),
            data_quality_score=score_identity_fields(event),
            partition_key=text(event.body.get("company_id", "unknown")),
            business_context=classify_by_substring(event.event_type),
        )
        for event in events
        if "event_id" in event.body and event.event_type is not None
    ]


def prepare_business_events(events):
    validated_fields = {
        "event_id",
        "event_type",
        "company_id",
        "user_id",
        "timestamp_ms",
    }
    return [
        event
        for event in enrich_for_direct_load(events)
        if not validated_fields.intersection(find_gold_violations(event))
    ]


def sort_by_creation_time(table):
    return sorted(table, key=lambda row: (row.created_at, row.event_id))


def read_envelope(value):
    """Return the flattened fields of a message envelope, or None if it is malformed."""
    headers = value.get("headers", {}) if isinstance(value, dict) else None
    if not isinstance(headers, dict):
        return None
    context, time, message, device = stamps = [
        headers.get(key, {}) for key in STAMPS.values()
    ]
    if not all(isinstance(stamp, dict) for stamp in stamps):
        return None
    return SimpleNamespace(
        event_type=text(headers.get("type", "UNKNOWN")),
        target_subscription=text(headers.get("targetSubscription")),
        company_id=text(context.get("accountId", "unknown")),
        user_id=text(context.get("userId")),
        platform=text(context.get("requestPlatform")),
        source_timestamp=as_int64(time.get("dispatchedAt")),
        message_id=text(message.get("id")),
        tracked_device=text(device.get("trackedDevice")),
        data=as_object(value.get("data")),
    )
