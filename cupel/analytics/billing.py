"""Billing reports: invoices, prices and transaction totals. All sums use exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_substr,
    struct,
    when,
    zeroifnull,
)

from cupel.functions import documents, times
from cupel.functions.text import first_matching_label, non_empty
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.dedup import first_per_key
from cupel.operators.envelopes import envelope_fields, is_readable, parse_envelope_lines
from cupel.operators.ordered import OrderedGroups
from cupel.session import materialize

_AMOUNT_TYPE = "decimal(18,2)"
_TOTAL_TYPE = "decimal(28,2)"

# Metadata amount format: an optional minus sign, up to 12 digits, a decimal point and two digits.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}\.[0-9]{2}\z"

# Envelope amounts are ignored unless their absolute value is below this limit.
_MAX_AMOUNT = 10**12


def invoice_states(gold: DataFrame) -> DataFrame:
    """Return each invoice's latest amount by event time, payments and status (open, paid, deleted or unknown)."""
    event_types = (
        "INVOICE_CREATED",
        "INVOICE_UPDATED",
        "INVOICE_DELETED",
        "PAYMENT_RECEIVED",
    )
    is_created, is_updated, is_deleted, is_payment = (
        col("event_type") == event_type for event_type in event_types
    )
    # Parse the amount as a variant, because only JSON string amounts are valid.
    parsed = _with_metadata_fields(
        gold, event_types, {"invoice_id": "string", "amount": "variant"}
    )
    amount_text = when(
        documents.is_string(col("fields.amount")),
        documents.as_text(col("fields.amount")),
    )
    events = parsed.filter(non_empty("fields.invoice_id")).withColumn(
        "amount", regexp_substr(amount_text, lit(_AMOUNT_PATTERN)).cast(_AMOUNT_TYPE)
    )
    amount_sort_key = when(
        (is_created | is_updated) & isnotnull("amount"),
        struct("timestamp_ms", "event_id"),
    )
    invoices = events.groupBy("company_id", "fields.invoice_id").agg(
        F.min(when(is_created, col("timestamp_ms"))).alias("created_ms"),
        max_by("amount", amount_sort_key).alias("amount"),
        count_if(is_payment).alias("payments"),
        zeroifnull(F.sum(when(is_payment, col("amount"))))
        .cast(_TOTAL_TYPE)
        .alias("paid"),
        bool_or(is_deleted).alias("is_deleted"),
    )
    status_rules = [
        ("deleted", col("is_deleted")),
        ("unknown", isnull("amount")),
        ("paid", col("paid") >= col("amount")),
    ]
    return invoices.withColumn(
        "status", first_matching_label(status_rules, "open")
    ).drop("is_deleted")


def price_history(gold: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per product and run of equal prices, ordered by event time."""
    product_keys = ["company_id", "product_id"]
    parsed = _with_metadata_fields(
        gold,
        ("PRODUCT_CREATED", "PRODUCT_UPDATED"),
        {"product_id": "string", "price": "string"},
    ).select(
        "company_id", "fields.product_id", "fields.price", "timestamp_ms", "event_id"
    )
    prices = materialize(parsed.filter(non_empty("product_id") & non_empty("price")))
    is_run_start = ~col("price").eqNullSafe(col("last_price"))
    numbered = (
        OrderedGroups.of(prices, product_keys, ["timestamp_ms", "event_id"])
        .previous("last_price", col("price"))
        .running_sum("run", is_run_start.cast("int"))
        .rows()
    )

    # Copy the first row of each run into the previous version to set that version's `valid_to_ms`.
    run = col("run")
    target_versions = when(is_run_start & (run > 1), array(run, run - 1)).otherwise(
        array(run)
    )
    exploded = numbered.withColumn(
        "version_no", explode(target_versions.cast("array<int>"))
    )
    is_in_run = col("version_no") == run
    price = when(is_in_run, col("price")).otherwise(col("last_price"))
    return exploded.groupBy(*product_keys, "version_no", price.alias("price")).agg(
        F.min("timestamp_ms").alias("valid_from_ms"),
        F.max(when(~is_in_run, col("timestamp_ms"))).alias("valid_to_ms"),
        count_if(is_in_run).alias("event_count"),
    )


def transaction_totals(envelope_lines: DataFrame) -> DataFrame:
    """Sum transaction envelope amounts per company and dispatch month, deduplicating resent messages."""
    amount = documents.as_number(
        documents.get_member(col("envelope"), "data", "amount"), "decimal(38,24)"
    )
    readable = parse_envelope_lines(envelope_lines).filter(is_readable(col("envelope")))
    transactions = readable.select(
        "seq",
        *envelope_fields("event_type", "company_id", "message_id", "source_timestamp"),
        when(F.abs(amount) < _MAX_AMOUNT, amount.cast(_AMOUNT_TYPE)).alias("amount"),
    ).filter(col("event_type").contains("Transaction"))
    # Lines without a message id are keyed by `seq`, so they are not treated as duplicates.
    keyed = transactions.withColumn(
        "own_seq", when(non_empty("message_id"), None).otherwise(col("seq"))
    )
    messages = first_per_key(keyed.drop("event_type"), ["message_id", "own_seq"])
    month = times.utc_month(times.epoch_ms_to_timestamp(col("source_timestamp"))).alias(
        "dispatch_month"
    )
    return messages.groupBy("company_id", month).agg(
        count("*").alias("transactions"),
        count("amount").alias("with_amount"),
        zeroifnull(F.sum("amount")).cast(_TOTAL_TYPE).alias("total_amount"),
    )


def _with_metadata_fields(
    gold: DataFrame, event_types: tuple[str, ...], fields: dict[str, str]
) -> DataFrame:
    filtered = gold.filter(col("event_type").isin(*event_types))
    return with_column_computed_once(
        filtered, "fields", documents.parse_object(col("metadata"), fields)
    )
