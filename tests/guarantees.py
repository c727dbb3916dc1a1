"""Invariant checks for plans with non-deterministic output: estimates, samples and models.

Each function is named after the plan it checks, and takes the result rows and the input tables.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tests.brute_force import values as v


def stream_dedup_within_horizon(rows, tables):
    emitted = {
        row.seq: v.select_fields(row, "event_id event_type company_id appended_at")
        for row in rows
    }
    assert len(emitted) == len(rows)
    last_emitted_at = {}
    valid_events = (event for event in v.topic(tables.raw_log) if not v.failure(event))
    for event in sorted(valid_events, key=lambda event: (event.clock, event.seq)):
        if event.event_id not in last_emitted_at:
            assert event.seq in emitted
        elif event.clock - last_emitted_at[event.event_id] < timedelta(days=7):
            assert event.seq not in emitted
        if event.seq in emitted:
            assert emitted.pop(event.seq) == v.select_fields(
                event, "event_id event_type company_id clock"
            )
            last_emitted_at[event.event_id] = event.clock
    assert not emitted


def approx_distinct_reach(rows, tables):
    period_groups = v.group_by(
        tables.gold_events,
        lambda row: (row.event_type, v.get_week_start(row.created_at)),
    )
    period_groups |= v.group_by(tables.gold_events, lambda row: (row.event_type, None))
    assert len(rows) == len(period_groups)
    for row in rows:
        events = period_groups.pop((row.event_type, row.week_start))
        assert row.event_count == len(events)
        for estimate, column in (
            (row.approx_companies, "company_id"),
            (row.approx_users, "user_id"),
        ):
            exact = v.distinct(getattr(event, column) for event in events)
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def approx_lag_percentiles(rows, tables):
    timestamped_events = (
        row
        for row in tables.gold_events
        if v.from_epoch_millis(row.timestamp_ms)
        and v.from_epoch_millis(row.processed_at)
    )
    weekly_groups = v.group_by(
        timestamped_events,
        lambda row: (row.event_type, v.get_week_start(row.created_at)),
    )
    assert len(rows) == len(weekly_groups)
    for row in rows:
        lags = sorted(
            event.processed_at - event.timestamp_ms
            for event in weekly_groups.pop((row.event_type, row.week_start))
        )
        assert (row.event_count, row.max_lag_ms) == (len(lags), lags[-1])
        assert row.p50_lag_ms <= row.p95_lag_ms <= row.p99_lag_ms
        for quantile, estimate in (
            (0.5, row.p50_lag_ms),
            (0.95, row.p95_lag_ms),
            (0.99, row.p99_lag_ms),
        ):
            assert estimate in lags
            assert bisect_left(lags, estimate) <= (quantile + 0.005) * len(lags) + 1
            assert bisect_right(lags, estimate) >= (quantile - 0.005) * len(lags) - 1


def approx_hot_partition_keys(rows, tables):
    counts = Counter(
        row.partition_key for row in tables.gold_events if row.partition_key is not None
    )
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        row.partition_key for row in rows
    }
    for row in rows:
        assert row.total_events == total
        assert counts[row.partition_key] >= 0.004 * total
        assert abs(row.approx_count - counts[row.partition_key]) <= 0.001 * total


def audit_sample(rows, tables):
    def get_stratum(row):
        return row.event_type, row.data_quality_score

    samples = v.group_by(rows, get_stratum)
    percentile_ranks = []
    for key, events in v.group_by(
        v.sort_by_creation_time(tables.gold_events), get_stratum
    ).items():
        positions = {
            (event.event_id, event.company_id): position
            for position, event in enumerate(events)
        }
        assert len(samples[key]) == min(25, len(events))
        for row in samples[key]:
            assert (row.stratum_rows, row.weight) == (
                len(events),
                len(events) / len(samples[key]),
            )
            percentile_ranks.append(
                (positions.pop((row.event_id, row.company_id)) + 0.5) / len(events)
            )
    assert len(percentile_ranks) == len(rows)
    assert not rows or abs(np.mean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(rows)
    )


def company_segments(rows, tables):
    events_by_company = v.group_by(
        (row for row in tables.gold_events if row.event_type in v.EVENT_TYPES),
        lambda row: row.company_id,
    )
    event_counts = {
        company_id: len(events)
        for company_id, events in events_by_company.items()
        if len(events) >= 20
    }
    assert sorted(
        v.select_fields(row, "company_id event_count") for row in rows
    ) == sorted(event_counts.items())
    if not rows:
        return
    type_counts = [
        Counter(event.event_type for event in events_by_company[row.company_id])
        for row in rows
    ]
    features = np.array(
        [
            [counts[event_type] / counts.total() for event_type in v.EVENT_TYPES]
            for counts in type_counts
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= {0, 1, 2, 3}
    centroids = {
        segment: features[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assigned_distances = np.linalg.norm(
        features - np.array([centroids[segment] for segment in segments]), axis=1
    )
    nearest_distances = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert [row.centre_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert (
        len(rows) < 40
        or (assigned_distances**2).sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


def company_inactivity_risk(rows, tables):
    cutoff = datetime(2025, 3, 10, tzinfo=UTC)

    def count_events_by_company(start, days):
        end = start + timedelta(days=days)
        return Counter(
            row.company_id
            for row in tables.gold_events
            if start <= row.created_at < end
        )

    counts_after_cutoff = count_events_by_company(cutoff, 14)
    expected = [
        (company_id, count, company_id not in counts_after_cutoff)
        for company_id, count in count_events_by_company(
            cutoff - timedelta(days=28), 28
        ).items()
    ]
    assert sorted(
        v.select_fields(row, "company_id recent_events went_quiet") for row in rows
    ) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    inactive_risks, active_risks = (
        np.array([row.risk for row in rows if row.went_quiet is label])
        for label in (True, False)
    )
    if min(len(inactive_risks), len(active_risks)) >= 100:
        assert (np.sign(inactive_risks[:, None] - active_risks).mean() + 1) / 2 >= 0.7


def hourly_volume_forecast(rows, tables):
    forecast_start = datetime(2025, 3, 17, tzinfo=UTC)
    history = [row for row in tables.gold_events if row.created_at < forecast_start]
    hourly_counts = Counter(
        (row.event_type, v.truncate_to_hour(row.created_at))
        for row in tables.gold_events
    )
    expected_keys = [
        (event_type, forecast_start + timedelta(hours=hour))
        for event_type in {row.event_type for row in history}
        for hour in range(168)
    ]
    actual = sorted(
        v.select_fields(row, "event_type date_hour actual_events") for row in rows
    )
    assert actual == sorted((*key, hourly_counts[key]) for key in expected_keys)
    assert all(0 <= row.predicted_events < math.inf for row in rows)
    if len(history) >= 30_000:
        baseline_counts = Counter(
            row.event_type
            for row in history
            if row.created_at >= forecast_start - timedelta(days=49)
        )
        baseline_error = sum(
            abs(row.actual_events - baseline_counts[row.event_type] / 1176)
            for row in rows
        )
        assert (
            sum(abs(row.actual_events - row.predicted_events) for row in rows)
            <= 0.8 * baseline_error
        )
        week_total = sum(row.actual_events for row in rows)
        assert sum(row.predicted_events for row in rows) == pytest.approx(
            week_total, rel=0.1
        )


def suggest_event_types(rows, tables):
    dead_letter_events = (
        event
        for event in v.topic(tables.dead_letter_log)
        if v.as_object(event.body.get("metadata"))
    )
    invalid_type_events = [
        (event.seq, event.event_type)
        for event in dead_letter_events
        if event.event_type not in v.EVENT_TYPES
    ]
    assert (
        sorted(v.select_fields(row, "seq given_type") for row in rows)
        == invalid_type_events
    )
    assert all(
        row.suggested_type in v.EVENT_TYPES and 0 <= row.confidence <= 1 for row in rows
    )
