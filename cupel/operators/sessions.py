"""User sessionization and login/logout matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    struct,
    when,
)

from cupel.functions import times
from cupel.functions.text import non_empty
from cupel.operators.ordered import OrderedGroups

USER_KEYS = ("company_id", "user_id")
LOGIN_KEYS = ("company_id", "session_id")


def build_activity_spans(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate events into one span per user and time bucket of `gap_ms`.

    Events in the same bucket always belong to the same session, so `merge_spans` sorts at most one row per
    bucket regardless of how many events a user sends.
    """
    event_time = col("timestamp_ms")
    valid_events = events.filter(
        non_empty("user_id")
        & isnotnull("company_id")
        & times.is_valid_epoch_ms(event_time)
    )
    spans = valid_events.groupBy(
        *USER_KEYS, floor(event_time / gap_ms).alias("slot")
    ).agg(
        F.min(event_time).alias("start_ms"),
        F.max(event_time).alias("end_ms"),
        count("*").alias("event_count"),
        count_if(col("event_type") == "PAYMENT_RECEIVED").alias("payment_events"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Merge spans at most `gap_ms` apart into sessions. `is_stored` distinguishes existing sessions from new spans.

    Returns new and updated sessions, plus any stored sessions that were merged into another, flagged with
    `is_absorbed`.
    """
    user_window = Window.partitionBy(*USER_KEYS).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary = when(
        prev_max_end.isNull() | (col("start_ms") - prev_max_end > gap_ms),
        col("start_ms"),
    )
    sessionized = spans.withColumn("opening", boundary).withColumn(
        "session_start", F.max("opening").over(user_window)
    )

    # If a stored session's start time changed, emit an extra row under its old key.
    old_start = when(
        col("is_stored") & (col("start_ms") != col("session_start")), col("start_ms")
    )
    rekeyed = sessionized.withColumn(
        "start_ms", explode(array_compact(array("session_start", old_start)))
    )
    sessions = rekeyed.groupBy(*USER_KEYS, "start_ms").agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("event_count").alias("event_count"),
        F.sum("payment_events").alias("payment_events"),
        bool_or(col("start_ms") != col("session_start")).alias("is_absorbed"),
        bool_and("is_stored").alias("is_stored"),
    )
    return sessions.filter(col("is_absorbed") | ~col("is_stored")).drop("is_stored")


def filter_login_logout_events(events: DataFrame) -> DataFrame:
    """Return login and logout events that have a company ID, a session ID and a valid timestamp."""
    is_valid = (
        non_empty("session_id")
        & isnotnull("company_id")
        & times.is_valid_epoch_ms(col("timestamp_ms"))
    )
    return events.filter(
        is_valid & col("event_type").isin("USER_LOGIN", "USER_LOGOUT")
    ).select(
        *LOGIN_KEYS,
        "event_id",
        "timestamp_ms",
        (col("event_type") == "USER_LOGIN").alias("is_login"),
    )


def match_logouts(events: DataFrame, max_duration_ms: int) -> DataFrame:
    """Match each login to the first logout in its session that occurs 0 to `max_duration_ms` later, inclusive.

    Scans each session in reverse time order with a running minimum of its logouts, which avoids a self-join.
    `events` is read more than once, so it should be a plain scan or be cached.
    """
    with_sort_key = events.withColumn("age", -col("timestamp_ms"))
    logout = when(~col("is_login"), struct("timestamp_ms", "event_id"))
    groups = OrderedGroups.of(
        with_sort_key, LOGIN_KEYS, ["age", "is_login", "event_id"]
    ).running_min("logout", logout)
    duration = col("logout.timestamp_ms") - col("timestamp_ms")
    return (
        groups.rows()
        .filter("is_login")
        .select(
            col("event_id").alias("login_id"),
            *LOGIN_KEYS,
            col("timestamp_ms").alias("login_ms"),
            when(duration <= max_duration_ms, col("logout.event_id")).alias(
                "logout_id"
            ),
            when(duration <= max_duration_ms, duration).alias("duration_ms"),
        )
    )
