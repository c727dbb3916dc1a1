"""Reference implementations of gold reports that parse JSON or traverse graphs. The others are checked against SQL."""

import re
from decimal import Decimal
from itertools import groupby

from tests.brute_force import values as v
from tests.brute_force.audits import find_connected_components

_AMOUNT_PATTERN = re.compile(r"-?[0-9]{1,12}\.[0-9]{2}")


def _get_events_with_metadata(tables, event_types):
    matching_rows = (row for row in tables.gold_events if row.event_type in event_types)
    sorted_rows = sorted(
        matching_rows, key=lambda row: (row.timestamp_ms, row.event_id)
    )
    return [
        v.with_fields(row, metadata=v.as_object(v.parse_json(row.metadata)))
        for row in sorted_rows
    ]


def _extract_amounts(rows, *event_types):
    raw_amounts = (
        row.metadata.get("amount") for row in rows if row.event_type in event_types
    )
    return [
        Decimal(text)
        for text in raw_amounts
        if isinstance(text, str) and _AMOUNT_PATTERN.fullmatch(text)
    ]


def invoice_lifecycle(tables):
    events = _get_events_with_metadata(
        tables,
        ("INVOICE_CREATED", "INVOICE_UPDATED", "INVOICE_DELETED", "PAYMENT_RECEIVED"),
    )
    for key, rows in v.group_by(
        events, lambda row: (row.company_id, v.text(row.metadata.get("invoice_id")))
    ).items():
        if not key[1]:
            continue
        event_types = [row.event_type for row in rows]
        created_ms = next(
            (row.timestamp_ms for row in rows if row.event_type == "INVOICE_CREATED"),
            None,
        )
        invoice_amount = [
            None,
            *_extract_amounts(rows, "INVOICE_CREATED", "INVOICE_UPDATED"),
        ][-1]
        paid_amount = sum(_extract_amounts(rows, "PAYMENT_RECEIVED"))
        status = (
            "unknown"
            if invoice_amount is None
            else "paid" if paid_amount >= invoice_amount else "open"
        )
        status = "deleted" if "INVOICE_DELETED" in event_types else status
        yield *key, created_ms, invoice_amount, event_types.count(
            "PAYMENT_RECEIVED"
        ), paid_amount, status


def product_price_history(tables):
    events = [
        v.with_fields(
            row,
            product=v.text(row.metadata.get("product_id")),
            price=v.text(row.metadata.get("price")),
        )
        for row in _get_events_with_metadata(
            tables, ("PRODUCT_CREATED", "PRODUCT_UPDATED")
        )
    ]
    priced_events = (event for event in events if event.product and event.price)
    for key, rows in v.group_by(
        priced_events, lambda row: (row.company_id, row.product)
    ).items():
        price_runs = [list(run) for _, run in groupby(rows, key=lambda row: row.price)]
        start_times = [*(run[0].timestamp_ms for run in price_runs), None]
        for version, run in enumerate(price_runs, start=1):
            yield *key, version, run[0].price, start_times[version - 1], start_times[
                version
            ], len(run)


def linked_user_groups(tables):
    user_events = [row for row in tables.gold_events if row.user_id]
    events_by_ip = v.group_by(user_events, lambda row: row.ip_address)
    linkable_ips = {
        ip
        for ip, rows in events_by_ip.items()
        if ip and len({row.user_id for row in rows}) <= 10
    }
    events_by_user = v.group_by(user_events, lambda row: row.user_id)
    for component in find_connected_components(
        {
            user_id: {row.ip_address for row in rows} & linkable_ips
            for user_id, rows in events_by_user.items()
        }
    ):
        group_id = min(component)
        yield from ((user_id, group_id, len(component)) for user_id in component)
