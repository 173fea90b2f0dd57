"""Sessionization of user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tallywake.functions.measures import sum_or_zero, sum_columns
from tallywake.operators.dedupe import deduplicate_events
from tallywake.operators.sessions import (
    SESSION_GAP,
    build_event_spans,
    sessionize_spans,
    compute_span_slice_boundaries,
    drop_missing_user_or_time,
)
from tallywake.sources.tables import ACTIVITY_LOG


def activity_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's sessions across all apps, with their entry and exit events.

    Inactivity longer than ``gap`` starts a new session. Events with the same timestamp are ordered
    by ``event_id``. Events without a user ID or a timestamp are excluded.
    """
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    sort_key = struct("ts", "event_id")
    spans = build_event_spans(
        deduplicate_events(
            drop_missing_user_or_time(raw_events), "user_id", "ts", "amount_cents"
        ),
        gap,
        F.min(sort_key)["event_id"].alias("first_event_id"),
        F.max(sort_key)["event_id"].alias("last_event_id"),
        count("*").alias("n_events"),
        sum_or_zero("amount_cents").alias("sum_cents"),
    )
    return (
        sessionize_spans(spans, gap, compute_span_slice_boundaries(raw_events, gap))
        .groupBy("user_id", col("linked_start").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            min_by("first_event_id", "session_end").alias("first_event_id"),
            max_by("last_event_id", "session_end").alias("last_event_id"),
            *sum_columns("n_events", "sum_cents"),
        )
    )
