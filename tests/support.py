"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from cupel.operators.skew import SAMPLE_STRIDE_SETTING
from cupel.session import configure_session
from cupel.sinks.keyed import MAX_UNCOMPACTED_BYTES_SETTING
from cupel.sources.tables import SCHEMAS
from tests.brute_force.values import NOT_JSON, parse_json

START_TIME = datetime(2025, 3, 31, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,2)": pa.decimal128(3, 2),
}


def create_session(spark, settings):
    """Create a session that shares the SparkContext but has its own configuration."""
    session = configure_session(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def create_large_data_session(spark, **overrides):
    """Create a session where a few dozen rows make a hot key, every table counts as large and auto-broadcast is off."""
    settings = {
        SAMPLE_STRIDE_SETTING: 4,
        MAX_UNCOMPACTED_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session(spark, {**settings, **overrides})


def write_table(path, table_name, rows):
    """Write dict rows to a single Parquet file using the schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_files(folder, texts_by_path):
    """Write text files under `folder` from a mapping of relative path to content."""
    for relative_path, text in texts_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())


@cache
def load_tables(folder):
    """Load every source table in `folder` as a list of rows."""
    tables = {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }
    return SimpleNamespace(
        **{
            name: [SimpleNamespace(**row) for row in rows]
            for name, rows in tables.items()
        }
    )


def event(event_id, **fields):
    """Build a valid flat event, with `fields` extending or overriding the defaults."""
    return {
        "event_id": event_id,
        "event_type": "USER_LOGIN",
        "company_id": "acme",
        "timestamp": 1000,
        **fields,
    }


def silver_event(event_id, **fields):
    """Build a silver event that passes validation for the gold table."""
    return event(
        event_id,
        **{
            "processed_at": 2000,
            "data_quality_score": 0.5,
            "business_context": "billing",
            **fields,
        },
    )


def record(seq, payload, after=None):
    """Build a topic record appended at `START_TIME + after`, where `after` defaults to `seq` seconds."""
    return {
        "seq": seq,
        "log_partition": 0,
        "log_offset": seq,
        "appended_at": START_TIME
        + (timedelta(seconds=seq) if after is None else after),
        "record_key": None,
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    }


def make_request(request_id, route, body):
    """Build an API request row from a fake client, received `request_id` seconds after `START_TIME`."""
    client = {"peer_ip": "192.0.2.1", "user_agent": "caller/1"}
    received_at = START_TIME + timedelta(seconds=request_id)
    return {
        "request_id": request_id,
        "route": route,
        "received_at": received_at,
        "body": json.dumps(body),
        **client,
    }


def registry(spark, *schema_texts):
    """Build a schema registry DataFrame with `schema_texts` as consecutive versions of the event subject."""
    rows = [
        {
            "schema_id": version,
            "subject": "events-value",
            "schema_version": version,
            "schema_text": text,
        }
        for version, text in enumerate(schema_texts)
    ]
    return make_table_df(spark, "schema_versions", rows)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame from dict rows using the schema of `table_name`."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def collect_sorted_values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    values = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(values, key=_sort_key)


def physical_plan(df):
    """Return the output of `df.explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual, expected):
    """Assert that an Arrow table matches the expected tuples, ignoring row order and `metadata` JSON formatting."""

    def normalize_row(row):
        return tuple(
            _normalize_value(name, value)
            for name, value in zip(actual.column_names, row, strict=True)
        )

    actual_counts = Counter(normalize_row(row.values()) for row in actual.to_pylist())
    expected_counts = Counter(map(normalize_row, expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _to_arrow_table(table_name, rows):
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in columns),
    )


def _normalize_value(column_name, value):
    if column_name == "metadata" and parse_json(value) is not NOT_JSON:
        parsed = json.loads(value, parse_int=Decimal, parse_float=Decimal)
        return json.dumps(parsed, sort_keys=True, default=float)
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(value):
    return [
        (part is not None, part)
        for part in (value if isinstance(value, tuple) else (value,))
    ]
