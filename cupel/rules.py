"""Declarative definitions of domain constants, the two rule profiles, and table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# The event types that the silver layer accepts.
EVENT_TYPES = (
    "USER_LOGIN",
    "USER_LOGOUT",
    "INVOICE_CREATED",
    "INVOICE_UPDATED",
    "INVOICE_DELETED",
    "PAYMENT_RECEIVED",
    "CUSTOMER_CREATED",
    "CUSTOMER_UPDATED",
    "PRODUCT_CREATED",
    "PRODUCT_UPDATED",
)

# Optional string fields of an event.
OPTIONAL_FIELDS = ("user_id", "ip_address", "user_agent", "session_id")

# Defaults for a missing event type or company, and the fallback context when no rule matches the type.
UNKNOWN_TYPE = "UNKNOWN"
UNKNOWN_COMPANY = "unknown"
OTHER_CONTEXT = "other"

# Ingestion routes for envelope batches and single flat events, respectively.
COLLECT_ROUTE = "/collect"
EVENTS_ROUTE = "/events"

# Schema registry subject for the event schema.
EVENT_SUBJECT = "events-value"

# Root directories of the raw and enriched archives.
RAW_ARCHIVE = "raw-events"
ENRICHED_ARCHIVE = "events"

# Retention period per topic, in days.
RETENTION_DAYS = {
    "raw_log": 7,
    "silver_log": 30,
    "dead_letter_log": 30,
    "analytics_log": 30,
}

SCORE_TYPE = "decimal(3,2)"


@dataclass(frozen=True)
class StampKeys:
    """Header keys for the four stamps that producers attach to an envelope."""

    context: str = (
        r"X-Message-Stamp-App\Shared\Infrastructure\Messenger\Stamp\NewContextStamp"
    )
    time: str = r"X-Message-Stamp-App\Core\Messaging\Messenger\Stamp\TimestampStamp"
    message: str = r"X-Message-Stamp-App\Core\Messaging\Messenger\Stamp\MessageIdStamp"
    device: str = (
        r"X-Message-Stamp-App\Shared\Infrastructure\Messenger\Stamp\AmplitudeTrackStamp"
    )


@dataclass(frozen=True)
class SilverRules:
    """Rules for the medallion pipeline: an event type allowlist, and a quality score penalty per missing field."""

    required_keys: tuple[str, ...] = (
        "event_id",
        "event_type",
        "company_id",
        "timestamp",
    )
    event_types: tuple[str, ...] | None = EVENT_TYPES
    gap_penalty: Decimal = Decimal("0.10")
    context_by_prefix: tuple[tuple[str, str], ...] = (
        ("USER_", "user_activity"),
        ("INVOICE_", "billing"),
        ("PAYMENT_", "payments"),
        ("CUSTOMER_", "customer_management"),
        ("PRODUCT_", "product_management"),
    )


@dataclass(frozen=True)
class DirectRules:
    """Rules for the direct load: any event type, and a quality score bonus per identifying field present."""

    required_keys: tuple[str, ...] = ("event_id", "event_type")
    event_types: tuple[str, ...] | None = None
    base_score: Decimal = Decimal("0.50")
    bonuses: tuple[tuple[str, Decimal], ...] = (
        ("event_id", Decimal("0.20")),
        ("event_type", Decimal("0.20")),
        ("company_id", Decimal("0.10")),
    )
    context_by_substring: tuple[tuple[str, str], ...] = (
        ("Transaction", "financial"),
        ("Account", "account_management"),
        ("User", "user_management"),
    )
    version: str = "1.0.0"


STAMPS = StampKeys()
SILVER_RULES = SilverRules()
DIRECT_RULES = DirectRules()


@dataclass(frozen=True)
class Field:
    """A data column's name, type and constraints."""

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition with one row per `key`. Upserting an existing key updates only the `refreshed` columns."""

    name: str
    fields: tuple[Field, ...]
    refreshed: tuple[str, ...]
    key: tuple[str, ...] = ("event_id",)

    @property
    def columns(self) -> tuple[str, ...]:
        """The data column names, excluding the two audit timestamps."""
        return tuple(field.name for field in self.fields)

    @property
    def schema(self) -> str:
        """The storage schema as a DDL string: the data columns followed by the audit timestamps."""
        columns_ddl = ", ".join(
            f"{field.name} {field.data_type}" for field in self.fields
        )
        return f"{columns_ddl}, created_at timestamp, updated_at timestamp"


GOLD_EVENTS = TableSpec(
    name="gold_events",
    fields=(
        Field("event_id", required=True, max_length=255),
        Field("event_type", required=True, max_length=255),
        Field("user_id", max_length=255),
        Field("company_id", required=True, max_length=255),
        Field("timestamp_ms", "bigint", required=True),
        Field("processed_at", "bigint", required=True),
        Field("ip_address", max_length=45),
        Field("user_agent"),
        Field("session_id", max_length=255),
        Field("data_quality_score", SCORE_TYPE),
        Field("partition_key", max_length=255),
        Field("business_context", max_length=50),
        Field("metadata"),
    ),
    refreshed=("processed_at", "data_quality_score", "business_context"),
)

BUSINESS_EVENTS = TableSpec(
    name="business_events",
    fields=(
        Field("event_id", required=True, max_length=255),
        Field("event_type", required=True, max_length=255),
        Field("company_id", required=True, max_length=255),
        Field("user_id", max_length=255),
        Field("timestamp_ms", "bigint", required=True),
        Field("business_context", max_length=50),
        Field("data_quality_score", SCORE_TYPE),
        Field("metadata"),
    ),
    refreshed=("event_type", "business_context", "data_quality_score", "metadata"),
)


def _build_rollup_spec(
    name: str, key: tuple[Field, ...], measures: tuple[Field, ...]
) -> TableSpec:
    update_columns = (*(field.name for field in measures), "created_at")
    return TableSpec(
        name, (*key, *measures), update_columns, tuple(field.name for field in key)
    )


HOURLY_SUMMARY_TABLE = _build_rollup_spec(
    "events_summary",
    key=(
        Field("company_id", required=True, max_length=255),
        Field("event_type", required=True, max_length=255),
        Field("business_context", required=True, max_length=50),
        Field("date_hour", "timestamp", required=True),
    ),
    measures=(
        Field("event_count", "bigint", required=True),
        Field("first_event_timestamp", "bigint", required=True),
        Field("last_event_timestamp", "bigint", required=True),
        Field("avg_data_quality_score", SCORE_TYPE),
    ),
)

COMPANY_ANALYTICS_TABLE = _build_rollup_spec(
    "company_analytics",
    key=(Field("company_id", required=True, max_length=255),),
    measures=(
        Field("total_events", "bigint", required=True),
        Field("last_event_timestamp", "bigint"),
        Field("avg_data_quality", SCORE_TYPE),
        Field("business_contexts"),
    ),
)

EVENT_TYPE_SUMMARY_TABLE = _build_rollup_spec(
    "event_type_summary",
    key=(Field("event_type", required=True, max_length=255),),
    measures=(
        Field("total_count", "bigint", required=True),
        Field("unique_companies", "bigint", required=True),
        Field("avg_quality_score", SCORE_TYPE),
        Field("last_occurrence", "timestamp"),
    ),
)
