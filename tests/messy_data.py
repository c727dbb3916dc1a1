"""Generate a small dataset with frequent edge cases and, for each key type, a hot key holding a third of the rows.

All data, including the malformed payloads and IP addresses, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from cupel.sources.tables import SCHEMAS
from tests.brute_force.values import (
    CONTEXT_STAMP,
    DEVICE_STAMP,
    MESSAGE_STAMP,
    TIME_STAMP,
    EVENT_TYPES,
    to_epoch_millis,
)
from tests.support import write_table

_ABSENT = object()
_NOON_MS = to_epoch_millis(datetime(2025, 3, 28, 12, tzinfo=UTC))

_COMPANIES = [
    "Acme",
    "acme ",
    "café",
    "café",
    "\U0001f3ed",
    "￥",
    "",
    "unknown",
    "a/b=c",
    "c" * 250,
]
_CLASS_NAMES = [
    "App\\CardTransactionSettled",
    "App\\UserAccountOpened",
    "App\\UserLeft",
    "App\\user",
    "UNKNOWN",
    "",
]
_EDGE_CASE_EVENT_TYPES = [
    " user_login ",
    "invoice_created",
    "USER_LOGIN\t",
    "uſer_login",
    "USER",
    *_CLASS_NAMES,
]
_EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -1500,
    1_743_000_000,
    -62_135_596_800_001,
    253_402_300_800_000,
    2**63 - 1,
    -(2**63),
]
_EDGE_CASE_VALUES = [
    _ABSENT,
    _ABSENT,
    None,
    None,
    "",
    " ",
    17,
    2.5,
    True,
    [],
    {"a": [1]},
    "x" * 256,
    "\U0001f600" * 255,
]
_INVALID_INTEGERS = [
    _ABSENT,
    None,
    "1743000000000",
    1_743_000_000_000.0,
    1.5,
    2**63,
    1e30,
    False,
]
_EDGE_CASE_METADATA = [
    _ABSENT,
    None,
    {},
    [],
    "",
    0,
    0.0,
    False,
    True,
    7,
    "{}",
    '{"invoice_id": "i0"}',
    ["a"],
    {"": "empty"},
]
_INVALID_PAYLOADS = [
    "",
    "  ",
    "null",
    "12",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    "NaN",
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 1,}',
]


class _MessyDataGenerator(random.Random):
    def usually(self, default, alternatives, share=0.12):
        return self.choice(alternatives) if self.random() < share else default

    def skewed(self, prefix, cardinality):
        return f"{prefix}{self.usually(0, range(cardinality), share=0.67)}"

    def company(self):
        return self.usually("acme", _COMPANIES, share=0.45)

    def event_time(self):
        return self.usually(
            _NOON_MS + self.randrange(-100, 100) * 900_000 + self.choice([0, 0, 1]),
            _EDGE_CASE_TIMESTAMPS,
            0.06,
        )

    def event_type(self):
        return self.choice(
            [
                *EVENT_TYPES,
                "USER_LOGIN",
                "USER_LOGOUT",
                "USER_LOGOUT",
                "PRODUCT_UPDATED",
            ]
        )

    def moments(self, count, start_month_day, num_days):
        start = datetime(2025, *start_month_day, tzinfo=UTC)
        active_hours = [
            self.randrange(num_days * 24) for _ in range(max(1, count // 12))
        ]
        offsets = (
            timedelta(hours=self.choice(active_hours), seconds=self.random() * 3600)
            for _ in range(count)
        )
        return sorted(start + offset for offset in offsets)

    def metadata(self):
        fields = {
            "invoice_id": self.usually(self.skewed("i", 20), _EDGE_CASE_VALUES),
            "amount": self.usually(
                f"{self.randrange(-5, 99)}.50",
                [12.25, "1.5", "1.50\n", "١.00", "1" * 13 + ".00"],
            ),
            "product_id": self.usually(self.skewed("p", 5), _EDGE_CASE_VALUES),
            "price": self.usually(
                self.choice(["1.00", "1.00", "1.0", "2.00"]), _EDGE_CASE_VALUES
            ),
            self.choice(["note", "Note", "cost.centre", "año"]): self.choice(
                ["line\nbreak", 'q"\\', " ", 3]
            ),
        }
        return self.usually(_drop_absent_fields(fields), _EDGE_CASE_METADATA, share=0.2)

    def envelope(self):
        def make_stamp(**fields):
            present = _drop_absent_fields(
                {
                    key: self.usually(value, _EDGE_CASE_VALUES)
                    for key, value in fields.items()
                }
            )
            return self.usually(
                present, [_ABSENT, _ABSENT, _ABSENT, None, [], "{}", {}], share=0.08
            )

        amounts = [
            _ABSENT,
            None,
            "9.99",
            7,
            -0.005,
            2.675,
            999_999_999_999.999,
            10**12,
            1e300,
            1e-7,
            True,
        ]
        data = {
            "id": self.usually(self.skewed("d", 300), _EDGE_CASE_VALUES),
            "amount": self.usually(12.5, amounts, 0.5),
        }
        headers = {
            "type": self.usually(
                self.choice([*_CLASS_NAMES, _CLASS_NAMES[0], "USER_LOGIN"]),
                _EDGE_CASE_VALUES,
            ),
            "targetSubscription": self.usually("wallet", _EDGE_CASE_VALUES),
            CONTEXT_STAMP: make_stamp(
                userId=self.skewed("u", 30),
                accountId=self.company(),
                requestPlatform="web",
            ),
            TIME_STAMP: make_stamp(
                dispatchedAt=self.usually(self.event_time(), _INVALID_INTEGERS)
            ),
            MESSAGE_STAMP: make_stamp(id=self.skewed("m", 200)),
            DEVICE_STAMP: make_stamp(trackedDevice="phone"),
        }
        parts = {
            "data": _drop_absent_fields(data),
            "headers": _drop_absent_fields(headers),
        }
        return _drop_absent_fields(
            {
                key: self.usually(part, _EDGE_CASE_VALUES, share=0.06)
                for key, part in parts.items()
            }
        )

    def event(self, **overrides):
        string_fields = {
            "event_id": self.skewed("e", 400) + self.usually("", [" "]),
            "event_type": self.usually(
                self.event_type(), _EDGE_CASE_EVENT_TYPES, share=0.2
            ),
            "company_id": self.company(),
            "user_id": self.skewed("u", 30),
            "ip_address": self.usually(
                f"192.0.2.{self.randrange(200)}", ["", "9" * 46]
            ),
            "user_agent": self.usually(
                "tester/1.0", ["agent  ", "é" * 40_000], share=0.03
            ),
            "session_id": self.skewed("s", 6),
        }
        fields = {
            **{
                key: self.usually(value, _EDGE_CASE_VALUES, share=0.07)
                for key, value in string_fields.items()
            },
            "timestamp": self.usually(self.event_time(), _INVALID_INTEGERS, share=0.08),
            "metadata": self.metadata(),
            "message_id": self.usually(
                _ABSENT, [f"m{self.randrange(80)}", "", "e1"], share=0.4
            ),
            "original_event": self.usually(
                _ABSENT, [self.envelope(), '{"data": {"id": "d0"}}', None], share=0.4
            ),
            self.choice(
                ["processed_at", "Event_Id", "year", "damaged", "v`0"]
            ): self.usually(_ABSENT, [1, "x"], 0.3),
        }
        return _drop_absent_fields({**fields, **overrides})

    def silver_event(self):
        scores = [
            _ABSENT,
            None,
            "0.9",
            1,
            100,
            9.994,
            9.995,
            -9.995,
            0.845,
            1e300,
            0.6000000000000001,
        ]
        return self.event(
            processed_at=self.usually(
                _NOON_MS,
                [_NOON_MS + 3_600_000] * 10 + _EDGE_CASE_TIMESTAMPS + _INVALID_INTEGERS,
                share=0.2,
            ),
            data_quality_score=self.usually(0.6, scores, share=0.25),
            partition_key=self.usually("key", _EDGE_CASE_VALUES),
            business_context=self.usually(
                "billing", [_ABSENT, None, "", "other", "c" * 50, "c" * 51], share=0.2
            ),
        )

    def text(self, value, share=0.1, indent=None):
        payload = json.dumps(value, ensure_ascii=self.random() < 0.5, indent=indent)
        with_duplicate_keys = payload.replace(
            "{", '{"event_id": null, "metadata": {"k": 1, "k": 2}, ', 1
        )
        malformed = [
            payload[: len(payload) // 2],
            payload + payload,
            payload + "]",
            payload + "],[1",
            payload + ",{}",
            "﻿" + payload,
        ]
        return self.usually(
            payload,
            [
                *malformed,
                *_INVALID_PAYLOADS,
                *[f" {payload}\t", with_duplicate_keys] * 4,
            ],
            share,
        )

    def log(self, count, start_month_day, num_days, make_payload):
        rows = [
            {
                "seq": 2**53 + 3 * index,
                "log_partition": self.randrange(3),
                "log_offset": index // 2,
                "record_key": self.choice([None, b"", b"e0", b"\xff"]),
                "appended_at": timestamp
                - self.usually(timedelta(0), [timedelta(hours=5)], share=0.03),
                "payload": self.usually(
                    self.text(make_payload()).encode(),
                    [None, b'{"event_id": "\xff"}'],
                    share=0.02,
                ),
            }
            for index, timestamp in enumerate(
                self.moments(count, start_month_day, num_days)
            )
        ]
        return self.sample(rows, len(rows))

    def lines(self, make_payload):
        rows = []
        files = zip([150, 1, 60, 40, 9, 80], self.moments(6, (3, 24), 1), strict=True)
        for file_index, (num_lines, base_time) in enumerate(files):
            for line_no in range(1, num_lines + 1):
                location = {
                    "file_name": f"files/{file_index}.jsonl",
                    "line_no": line_no,
                }
                line_text = self.text(make_payload(), share=0.15 * (file_index % 2))
                loaded_at = base_time + timedelta(days=file_index // 2)
                rows.append(
                    {
                        "seq": 2 * len(rows),
                        **location,
                        "loaded_at": loaded_at,
                        "line_text": line_text,
                    }
                )
        return self.sample(rows, len(rows))

    def requests(self):
        rows = []
        for timestamp in self.moments(300, (3, 31), 2):
            batch = [
                self.usually(self.envelope(), [None, 4, "{}", [], self.event()])
                for _ in range(self.randrange(6))
            ]
            flat_event = self.event(
                metadata=self.usually(
                    {"a": "1", "b": ""}, [*_EDGE_CASE_METADATA, {"a": None}], share=0.3
                )
            )
            route, body = self.choice(
                [
                    ("/collect", self.envelope()),
                    ("/collect", batch),
                    ("/events", flat_event),
                ]
            )
            request = {
                "request_id": self.randrange(2**62),
                "route": self.usually(route, ["/Collect", "/events/"], share=0.03),
                "received_at": self.usually(
                    timestamp, [datetime(2025, 4, 1, tzinfo=UTC)], share=0.3
                ),
                "peer_ip": self.usually("198.51.100.1", [None, ""]),
                "user_agent": self.usually("caller/2", [None]),
                "body": self.usually(self.text(body), [None], share=0.02),
            }
            rows += [request] * self.usually(1, [2, 30], share=0.04)
        return self.sample(rows, len(rows))

    def objects(self):
        prefixes = [
            "raw-events/2025/03/24/",
            "raw-events/2025/03/25/",
            "raw-events/",
            "raw-events-old/",
            "notes/",
        ]
        rows_by_name = {}
        for timestamp in self.moments(250, (3, 24), 3):
            name = (
                self.choice(prefixes)
                + self.skewed("e", 400)
                + self.usually(".json", [".json.partial", "é.json"])
            )
            last_modified = timestamp.replace(minute=0, second=0, microsecond=0)
            text = self.text(self.event(), share=0.15, indent=2)
            rows_by_name[name] = {
                "object_name": name,
                "last_modified": last_modified,
                "object_text": text,
            }
        return list(rows_by_name.values())

    def stored(self, ids, make_event_type):
        scores = [None, Decimal("-0.25"), Decimal("9.99"), Decimal("0.55")]
        for event_id, timestamp in zip(
            self.sample(ids, len(ids)), self.moments(len(ids), (1, 27), 56), strict=True
        ):
            company = self.company()
            event_type = make_event_type()
            metadata = self.metadata()
            yield {
                "event_id": f"e{event_id}",
                "event_type": event_type,
                "company_id": company,
                "user_id": self.usually(
                    self.skewed("u", 250), [None, "", "￥", "\U0001f600"]
                ),
                "timestamp_ms": self.event_time(),
                "processed_at": self.event_time(),
                "ip_address": self.usually(self.skewed("192.0.2.", 900), [None, ""]),
                "user_agent": self.usually("tester/1.0", [None, ""]),
                "session_id": self.usually(self.skewed("s", 6), [None, ""]),
                "data_quality_score": self.usually(Decimal("1.00"), scores, share=0.4),
                "partition_key": self.usually(
                    f"{company}_{event_type}", [None, "", "old"]
                ),
                "business_context": self.usually(
                    "billing", [None, "", "other", 'q"é', "user_activity"], share=0.5
                ),
                "metadata": (
                    None
                    if metadata is _ABSENT
                    else self.text(metadata, indent=self.choice([None, 1]))
                ),
                "created_at": timestamp.replace(second=0, microsecond=0),
                "updated_at": timestamp,
            }

    def lookups(self):
        edge_case_ids = [
            None,
            "",
            "%",
            "_",
            ".",
            "e",
            "E1",
            " e1",
            "03/25/e",
            "raw-events/",
            "old/",
            "é.json",
            "25/e0.json",
        ]
        asked_at = datetime(2025, 4, 6, tzinfo=UTC)
        for lookup_id in range(200):
            wanted_id = self.usually(self.skewed("e", 900), edge_case_ids, share=0.25)
            yield from [
                {"lookup_id": lookup_id, "asked_at": asked_at, "wanted_id": wanted_id}
            ] * self.usually(1, [2])


def _drop_absent_fields(fields):
    return {key: value for key, value in fields.items() if value is not _ABSENT}


def _generate_schema_versions():
    fields = [
        {"name": "event_id", "type": "string"},
        {"name": "Event_Id", "type": "long", "default": 0},
        {"name": "v`0", "type": "long", "default": 0},
        {
            "name": "event_type",
            "type": {"type": "enum", "name": "Kind", "symbols": EVENT_TYPES[:6]},
        },
        {"name": "user_id", "type": ["null", "string"], "default": None},
        {"name": "session_id", "type": ["string", "null"]},
        {
            "name": "timestamp",
            "type": {"type": "long", "logicalType": "timestamp-millis"},
        },
        {"name": "metadata", "type": {"type": "map", "values": "string"}},
    ]
    versions = [
        (
            "events-value",
            9,
            json.dumps({"fields": [{"name": "timestamp", "type": "long"}]}),
        ),
        ("events-value", 10, json.dumps({"fields": fields})),
        ("other-value", 11, json.dumps({"fields": []})),
        ("other-value", 12, json.dumps({"fields": "none"})),
        ("other-value", 13, "{"),
    ]
    for schema_id, (subject, version, text) in enumerate(versions):
        yield {
            "schema_id": schema_id,
            "subject": subject,
            "schema_version": version,
            "schema_text": text,
        }


def write_messy_tables(folder, seed=7):
    """Generate every source table and write it to `folder` as Parquet."""
    gen = _MessyDataGenerator(seed)
    tables = {
        "api_requests": gen.requests(),
        "envelope_lines": gen.lines(gen.envelope),
        "event_lines": gen.lines(gen.event),
        "archive_objects": gen.objects(),
        "raw_log": gen.log(700, (3, 10), 28, gen.event),
        "silver_log": gen.log(900, (3, 1), 28, gen.silver_event),
        "dead_letter_log": gen.log(300, (3, 1), 28, gen.event),
        "gold_events": gen.stored(
            [0, *range(300, 1100)],
            lambda: gen.usually(gen.event_type(), _EDGE_CASE_EVENT_TYPES, 0.05),
        ),
        "business_events": gen.stored(
            range(0, 800, 3), lambda: gen.choice(_CLASS_NAMES)
        ),
        "event_lookups": gen.lookups(),
        "schema_versions": _generate_schema_versions(),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, list(rows))


def write_empty_tables(folder):
    """Write every source table to `folder`, leaving all but the schema registry empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            list(_generate_schema_versions()) if name == "schema_versions" else [],
        )
