"""Stages that sessionize silver events and match logins to logouts.

Events must count however late they arrive, and producer clocks can be heavily skewed, so no watermark is suitable.
Open sessions and logins are kept in state tables instead, and each batch reprocesses only the rows it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, floor, lit

from cupel.functions.times import HOUR_MS, MINUTE_MS
from cupel.operators import sessions
from cupel.operators.decoding import decode_events_with_id
from cupel.operators.joins import join_skewed
from cupel.session import cached
from cupel.sinks.keyed import KeyedTable
from cupel.streaming.stage import DeduplicatingStage

_SLOT_KEY_COLUMNS = (*sessions.LOGIN_KEYS, "slot")


class UserSessionStage(DeduplicatingStage):
    """Maintains a table of user sessions. A late event can extend a session or merge two sessions."""

    def __init__(
        self, spark: SparkSession, root: str, gap_ms: int = 30 * MINUTE_MS
    ) -> None:
        super().__init__(spark, root)
        self._gap_ms = gap_ms
        self.sessions = KeyedTable(
            self.root / "user_sessions",
            (*sessions.USER_KEYS, "start_ms"),
            sessions.USER_KEYS,
        )

    def decode(self, records_df: DataFrame) -> DataFrame:
        return decode_events_with_id(
            records_df, *sessions.USER_KEYS, "event_type", "timestamp_ms"
        )

    def fold(self, events_df: DataFrame, batch_id: int) -> None:
        spans_df = sessions.build_activity_spans(events_df, self._gap_ms).withColumn(
            "is_stored", lit(False)
        )
        if self.sessions.is_written(before=batch_id):
            existing_df = self.sessions.read_near(events_df, before=batch_id)
            spans_df = spans_df.unionByName(
                existing_df.withColumn("is_stored", lit(True))
            )
        self.sessions.upsert(
            sessions.merge_spans(spans_df, self._gap_ms),
            batch_id,
            delete_if="is_absorbed",
        )


class LoginMatchStage(DeduplicatingStage):
    """Maintains a table of logins matched to their logouts.

    A logout may arrive before its login, or replace a matched logout that has a later event time.
    """

    def __init__(
        self, spark: SparkSession, root: str, within_ms: int = 12 * HOUR_MS
    ) -> None:
        super().__init__(spark, root)
        self._within_ms = within_ms
        self.matches = KeyedTable(self.root / "login_matches", ["login_id"])
        self._marks = KeyedTable(
            self.root / "logins_and_logouts", ["event_id"], _SLOT_KEY_COLUMNS
        )

    def decode(self, records_df: DataFrame) -> DataFrame:
        return decode_events_with_id(
            records_df, *sessions.LOGIN_KEYS, "event_type", "timestamp_ms"
        )

    def fold(self, events_df: DataFrame, batch_id: int) -> None:
        slot = floor(col("timestamp_ms") / self._within_ms)
        auth_events_df = new_events_df = sessions.filter_login_logout_events(
            events_df
        ).withColumn("slot", slot)
        self._marks.upsert(new_events_df, batch_id)
        if self._marks.is_written(before=batch_id):
            auth_events_df = new_events_df.unionByName(
                self._affected(new_events_df, batch_id)
            )
        with cached(auth_events_df):
            self.matches.upsert(
                sessions.match_logouts(auth_events_df, self._within_ms), batch_id
            )

    def _affected(self, new_events_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored logins whose match the new events can change, plus candidate logouts for those and new logins.

        Event time is bucketed into slots as long as the match window, so a login can match only in its own slot or
        the next.
        """
        affected_slots_df = (
            new_events_df.withColumn("step", explode(lit([-1, 0, 1])))
            .withColumn("slot", col("slot") + col("step"))
            .groupBy(*_SLOT_KEY_COLUMNS)
            .agg(bool_or(col("step") <= 0).alias("reopens_logins"))
        )
        candidates_df = join_skewed(
            self._marks.read_near(affected_slots_df, before=batch_id),
            affected_slots_df,
            _SLOT_KEY_COLUMNS,
            spread_by=["event_id"],
        )
        return candidates_df.filter(col("reopens_logins") | ~col("is_login")).select(
            new_events_df.columns
        )
