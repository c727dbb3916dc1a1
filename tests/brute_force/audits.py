"""Reference implementations of the topic, archive and schema audits and the maintenance jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from tests.brute_force import values as v
from tests.brute_force.layers import read_archived_events, upsert_gold_events

_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    v.JsonDecimal: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def find_connected_components(links_by_node):
    """Yield the connected components of `links_by_node`, where nodes that share a link are connected."""
    nodes_by_link = defaultdict(list)
    for node, links in links_by_node.items():
        for link in links:
            nodes_by_link[link].append(node)
    unvisited = set(links_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                other
                for link in links_by_node[node]
                for other in nodes_by_link.pop(link, [])
            } & unvisited
            unvisited -= neighbours
            component.extend(neighbours)
        yield component


def _get_distinct_lookups(tables):
    return {(row.lookup_id, row.wanted_id) for row in tables.event_lookups}


def _list_raw_archive_objects(tables):
    raw_objects = (
        row
        for row in tables.archive_objects
        if row.object_name.startswith("raw-events/")
    )
    return sorted(raw_objects, key=lambda row: row.object_name)


def _get_latest_schema_fields(tables):
    versions = (row for row in tables.schema_versions if row.subject == "events-value")
    return v.parse_json(max(versions, key=lambda row: row.schema_version).schema_text)[
        "fields"
    ]


def _find_schema_violations(body, fields):
    missing, mistyped, strict_violations = [], [], []
    for field in fields:
        name, field_type, value = field["name"], field["type"], body.get(field["name"])
        is_long = v.as_int64(value) is not None
        if name not in body:
            missing += [] if "default" in field else [name]
        elif not isinstance(field_type, dict):
            type_checks = [("string", isinstance(value, str)), ("long", is_long)]
            type_checks.append((["null", "string"], isinstance(value, str | None)))
            mistyped += [name] if (field_type, False) in type_checks else []
        elif field_type["type"] == "enum":
            strict_violations += [] if value in field_type["symbols"] else [name]
        elif field_type.get("values") == "string":
            is_string_map = isinstance(value, dict) and all(
                isinstance(item, str) for item in value.values()
            )
            strict_violations += [] if is_string_map else [name]
        elif field_type["type"] == "long" and "logicalType" in field_type:
            strict_violations += [] if is_long else [name]
    return missing, mistyped, strict_violations


def ingest_metrics(tables):
    for hour, events in v.group_by(
        v.topic(tables.raw_log), lambda event: v.truncate_to_hour(event.clock)
    ).items():
        rejected_count = sum(v.failure(event) is not None for event in events)
        yield hour, len(events), rejected_count, len(
            events
        ) / 3600, rejected_count / len(events)


def bronze_reconciliation(tables):
    events = v.topic(tables.raw_log)
    partition_by_seq = {row.seq: row.log_partition for row in tables.raw_log}
    silver_seqs = {event.seq for event in v.to_silver(events)}
    gold_ids = {row.event_id for row in tables.gold_events}
    for key, rows in v.group_by(
        events, lambda event: (event.clock.date(), partition_by_seq[event.seq])
    ).items():
        outcomes = Counter(v.failure(row) or row.seq in silver_seqs for row in rows)
        counts = (
            outcomes[outcome]
            for outcome in (
                "malformed_json",
                "missing_required",
                "invalid_event_type",
                False,
                True,
            )
        )
        yield *key, len(rows), *counts, sum(
            row.seq in silver_seqs and row.event_id in gold_ids for row in rows
        )


def topic_partition_health(tables):
    id_by_seq = {event.seq: event.event_id for event in v.topic(tables.raw_log)}
    for partition, rows in v.group_by(
        tables.raw_log, lambda row: row.log_partition
    ).items():
        offset_counts = Counter(row.log_offset for row in rows)
        min_offset = min(offset_counts)
        max_offset = max(offset_counts)
        keyed_rows = [row for row in rows if row.record_key is not None]
        key_mismatches = sum(
            id_by_seq[row.seq] is not None
            and row.record_key != id_by_seq[row.seq].encode()
            for row in keyed_rows
        )
        offset_errors = (
            max_offset - min_offset + 1 - len(offset_counts),
            sum(count > 1 for count in offset_counts.values()),
        )
        yield partition, len(rows), min_offset, max_offset, *offset_errors, len(
            rows
        ) - len(keyed_rows), key_mismatches


def gold_write_backlog(tables):
    timestamped_rows = [
        row for row in tables.gold_events if v.from_epoch_millis(row.processed_at)
    ]
    validated_by_hour = Counter(
        v.truncate_to_hour(v.from_epoch_millis(row.processed_at))
        for row in timestamped_rows
    )
    written_by_hour = Counter(
        v.truncate_to_hour(row.created_at) for row in timestamped_rows
    )
    backlog = 0
    for hour in sorted(validated_by_hour | written_by_hour):
        backlog += validated_by_hour[hour] - written_by_hour[hour]
        yield hour, validated_by_hour[hour], written_by_hour[hour], backlog


def event_status(tables):
    statuses = {event.event_id: "accepted" for event in v.topic(tables.raw_log)}
    statuses |= {
        event.event_id: "rejected" for event in v.topic(tables.dead_letter_log)
    }
    statuses |= {row.event_id: "processed" for row in tables.gold_events} | {
        None: "unknown"
    }
    for lookup_id, event_id in _get_distinct_lookups(tables):
        yield lookup_id, event_id, statuses.get(event_id, "unknown")


def archive_list(tables):
    raw_objects = _list_raw_archive_objects(tables)
    for row in raw_objects:
        yield row.object_name, len(row.object_text.encode()), row.last_modified, len(
            raw_objects
        )


def archive_lookup(tables):
    objects_by_filename = v.group_by(
        _list_raw_archive_objects(tables),
        lambda row: row.object_name.rpartition("/")[2],
    )
    for lookup_id, event_id in _get_distinct_lookups(tables):
        if event_id and (matches := objects_by_filename.get(f"{event_id}.json")):
            event = v.decode(None, None, matches[0].object_text)
            yield lookup_id, event_id, matches[0].object_name, len(
                matches
            ), *v.select_fields(event, "event_type company_id payload")


def trace_events(tables):
    raw_by_id = v.group_by(v.topic(tables.raw_log), lambda event: event.event_id) | {
        None: []
    }
    silver_events = v.to_silver(v.topic(tables.raw_log))
    silver_seq_by_id = {
        event.event_id: event.seq
        for event in silver_events
        if event.event_id is not None
    }
    gold_by_id = {
        row.event_id: (row.event_type, row.company_id)
        for row in upsert_gold_events(tables.gold_events, silver_events)
    }
    archive_by_id = {row[1]: row for row in archive_lookup(tables)}
    for lookup_id, event_id in _get_distinct_lookups(tables):
        errors = [
            v.failure(event)
            for event in raw_by_id.get(event_id, [])
            if v.failure(event)
        ]
        outcome_conditions = {
            "stored": event_id in gold_by_id,
            "gold_reject": event_id in silver_seq_by_id,
            "dead_letter": raw_by_id.get(event_id),
            "archived": event_id in archive_by_id,
        }
        outcome = next(filter(outcome_conditions.get, outcome_conditions), "unknown")
        event_fields = (
            archive_by_id[event_id][4:6]
            if outcome == "archived"
            else gold_by_id.get(event_id, (None, None))
        )
        locations = silver_seq_by_id.get(event_id), (
            archive_by_id[event_id][2] if event_id in archive_by_id else None
        )
        yield lookup_id, event_id, outcome, len(raw_by_id.get(event_id, [])), len(
            errors
        ), [*errors, None][0], *locations, *event_fields


def erase_company_data(tables, company="co_v4t8r1"):
    def belongs_to_company(text):
        event = v.decode(None, None, text)
        return (
            event.company_id == company
            if isinstance(event.value, dict)
            else company in text
        )

    erase_flags_by_table = {
        "gold_events": [
            (row.created_at, row.company_id == company) for row in tables.gold_events
        ],
        "business_events": [
            (row.created_at, row.company_id == company)
            for row in tables.business_events
        ],
        "archive_objects": [
            (row.last_modified, belongs_to_company(row.object_text))
            for row in tables.archive_objects
        ],
    }
    for table_name, erase_flags in erase_flags_by_table.items():
        for day, rows in v.group_by(erase_flags, lambda entry: entry[0].date()).items():
            erased_count = sum(is_erased for _, is_erased in rows)
            yield table_name, day, len(rows) - erased_count, erased_count


def archive_fragment_search(tables):
    raw_objects = _list_raw_archive_objects(tables)
    for lookup_id, fragment in _get_distinct_lookups(tables):
        if fragment and (
            match := next(
                (row for row in raw_objects if fragment in row.object_name), None
            )
        ):
            yield lookup_id, fragment, match.object_name, match.last_modified


def archive_compaction(tables):
    events = read_archived_events(tables)
    latest_by_id = {event.event_id: event for event in events if event.event_id}
    for day, rows in v.group_by(events, lambda event: event.clock.date()).items():
        valid_rows = [row for row in rows if row.event_id]
        latest_rows = [row for row in valid_rows if latest_by_id[row.event_id] is row]
        total_bytes = sum(len(row.payload.encode()) for row in rows)
        company_count = v.distinct(row.company_id for row in latest_rows)
        yield day, len(rows), total_bytes, len(latest_rows), company_count, len(
            valid_rows
        ) - len(latest_rows), len(rows) - len(valid_rows)


def retention_expire(tables):
    for table_name, retention_days in (
        ("raw_log", 7),
        ("silver_log", 30),
        ("dead_letter_log", 30),
    ):
        cutoff = datetime(2025, 4, 7, 12, tzinfo=UTC) - timedelta(days=retention_days)
        for day, rows in v.group_by(
            getattr(tables, table_name), lambda row: row.appended_at.date()
        ).items():
            expired = [row for row in rows if row.appended_at < cutoff]
            yield table_name, day, len(rows) - len(expired), len(expired), sum(
                len(row.payload or b"") for row in expired
            )


def jsonl_strict_scan(tables):
    for file_name, rows in v.group_by(
        tables.event_lines, lambda row: row.file_name
    ).items():
        malformed_lines = [
            row.line_no for row in rows if v.parse_json(row.line_text) is v.NOT_JSON
        ]
        yield file_name, len(rows), len(malformed_lines), min(
            malformed_lines, default=None
        ), *(("failed", 0) if malformed_lines else ("loaded", len(rows)))


def rescore_gold(tables):
    for row in tables.gold_events:
        score = v.score_completeness(row, v.parse_json(row.metadata))
        context = v.classify_by_prefix(row.event_type)
        partition_key = f"{row.company_id}_{row.event_type}"
        if (score, context, partition_key) != v.select_fields(
            row, "data_quality_score business_context partition_key"
        ):
            yield row.event_id, row.data_quality_score, score, row.business_context, context, partition_key


def dead_letter_triage(tables):
    def get_failure_reason(event):
        details = {
            "missing_required": ",".join(
                key for key in v.REQUIRED_FIELDS if key not in event.body
            ),
            "invalid_event_type": event.event_type,
        }
        return v.failure(event) or "valid_now", details.get(v.failure(event))

    for key, rows in v.group_by(
        v.topic(tables.dead_letter_log), get_failure_reason
    ).items():
        timestamps = [row.clock for row in rows]
        yield *key, len(rows), v.distinct(row.company_id for row in rows), min(
            timestamps
        ), max(timestamps), rows[0].seq


def duplicate_conflicts(tables):
    compared_fields = (
        "event_type company_id user_id timestamp_ms ip_address user_agent session_id"
    )
    valid_events = (
        event
        for event in v.topic(tables.raw_log)
        if not v.failure(event) and event.event_id is not None
    )
    for event_id, rows in v.group_by(
        valid_events, lambda event: event.event_id
    ).items():
        if len(rows) > 1:
            conflicting_fields = (
                name
                for name in compared_fields.split()
                if len({getattr(row, name) for row in rows}) > 1
            )
            conflicts_csv = ",".join(
                name.removesuffix("_ms") for name in conflicting_fields
            )
            variant_count = len({v.select_fields(row, compared_fields) for row in rows})
            yield event_id, len(rows), rows[0].seq, rows[
                -1
            ].seq, conflicts_csv, variant_count


def duplicate_delivery_groups(tables):
    events_by_seq = {event.seq: event for event in v.topic(tables.raw_log)}
    links_by_seq = {
        seq: [
            link
            for link in enumerate(v.select_fields(event, "event_id message_id data_id"))
            if link[1]
        ]
        for seq, event in events_by_seq.items()
    }
    for component in find_connected_components(links_by_seq):
        id_count = v.distinct(events_by_seq[seq].event_id or None for seq in component)
        first_seq = min(component)
        yield from (
            (seq, events_by_seq[seq].event_id, first_seq, len(component), id_count)
            for seq in component
            if len(component) > 1
        )


def rule_profile_comparison(tables):
    def get_labels(event):
        silver_label = (
            "rejected" if v.failure(event) else v.classify_by_prefix(event.event_type)
        )
        return silver_label, next(
            (row.business_context for row in v.enrich_for_direct_load([event])),
            "rejected",
        )

    for key, rows in v.group_by(v.topic(tables.raw_log), get_labels).items():
        yield *key, len(rows), v.distinct(row.event_type for row in rows), v.distinct(
            row.company_id for row in rows
        )


def field_completeness(tables):
    for company, rows in v.group_by(
        tables.gold_events, lambda row: row.company_id
    ).items():
        missing_flags = [
            v.flag_missing_fields(row, v.parse_json(row.metadata)) for row in rows
        ]
        missing_counts = [sum(column) for column in zip(*missing_flags, strict=True)]
        least_complete_field = (
            (*v.OPTIONAL_FIELDS, "metadata")[missing_counts.index(max(missing_counts))]
            if any(missing_counts)
            else None
        )
        yield company, len(rows), *missing_counts, sum(
            not any(row) for row in missing_flags
        ), least_complete_field


def metadata_key_profile(tables):
    for event_type, rows in v.group_by(
        tables.gold_events, lambda row: row.event_type
    ).items():
        entries = (
            entry
            for row in rows
            for entry in v.as_object(v.parse_json(row.metadata)).items()
        )
        for key, occurrences in v.group_by(entries, lambda entry: entry[0]).items():
            value_counts = Counter(
                value for _, value in occurrences if isinstance(value, str)
            )
            top_value = max(sorted(value_counts), key=value_counts.get, default=None)
            yield event_type, key, len(occurrences), len(occurrences) / len(rows), len(
                value_counts
            ), top_value


def validate_against_schema(tables):
    fields = _get_latest_schema_fields(tables)
    for event in v.topic(tables.raw_log):
        violations = _find_schema_violations(event.body, fields)
        yield event.seq, *map(",".join, violations), not any(violations[:2]), not any(
            violations
        )


def schema_version_fit(tables):
    events_by_day = v.group_by(
        v.topic(tables.raw_log), lambda event: event.clock.date()
    )
    for schema in tables.schema_versions:
        fields = v.as_object(v.parse_json(schema.schema_text)).get("fields")
        for day, rows in events_by_day.items() if isinstance(fields, list) else ():
            valid_count = sum(
                isinstance(row.value, dict)
                and not any(_find_schema_violations(row.body, fields)[:2])
                for row in rows
            )
            yield schema.schema_id, day, schema.subject, schema.schema_version, len(
                rows
            ), valid_count, valid_count / len(rows)


def schema_drift_profile(tables):
    declared_fields = {field["name"] for field in _get_latest_schema_fields(tables)}
    events = [
        event for event in v.topic(tables.raw_log) if isinstance(event.value, dict)
    ]
    timestamps_by_key_and_type = defaultdict(list)
    for event in events:
        for key, value in event.body.items():
            timestamps_by_key_and_type[
                key, _JSON_TYPE_NAMES.get(type(value), "null")
            ].append(event.clock)
    for (key, json_type), timestamps in timestamps_by_key_and_type.items():
        yield key, json_type, len(timestamps), len(timestamps) / len(events), min(
            timestamps
        ), max(timestamps), key in declared_fields
