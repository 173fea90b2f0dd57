"""Sessionization of user events by inactivity gap.

A *span* is a run of one user's events with no gap above the session timeout. It has ``user_id``,
``session_start``, ``session_end`` and any aggregates. Events are pre-aggregated into short spans,
which are then linked into sessions, so the number of rows sorted per user is bounded by the time
range rather than the event count. Users whose timestamps are scattered over an extreme range are
split into slices, and their sessions are linked across slice boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, window

from tallywake.functions.clock import to_micros
from tallywake.operators.running import (
    with_sliced_running_aggregates,
    compute_slice_boundaries,
)
from tallywake.operators.slices import SliceBoundaries
from tallywake.sources.files import materialize

SESSION_GAP = timedelta(minutes=30)

_TIMELINE_KEY_AND_ORDER = ["user_id"], ["session_start", "_is_later"]


def drop_missing_user_or_time(events: DataFrame) -> DataFrame:
    """Drop events with a null ``user_id`` or ``ts``."""
    return events.filter(col("user_id").isNotNull() & col("ts").isNotNull())


def build_event_spans(
    events: DataFrame, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events into one span per user and time bucket.

    Buckets have length ``gap``, so a user's events in one bucket always share a session.
    """
    return (
        events.withColumn("_slot", _time_bucket_start(gap))
        .groupBy("user_id", "_slot")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *aggregates,
        )
        .drop("_slot")
    )


def compute_span_slice_boundaries(
    events: DataFrame, gap: timedelta
) -> SliceBoundaries | None:
    """Compute slice boundaries for users with too many time buckets for one task, if any."""
    buckets = drop_missing_user_or_time(events).select(
        "user_id", _time_bucket_start(gap).alias("session_start")
    )
    return compute_slice_boundaries(
        buckets.withColumn("_is_later", lit(False)),
        *_TIMELINE_KEY_AND_ORDER,
        n_rows=events.count(),
    )


def sessionize_spans(
    spans: DataFrame, gap: timedelta, boundaries: SliceBoundaries | None = None
) -> DataFrame:
    """Add ``linked_start``, the start time of the session that each span belongs to.

    Spans share a session if they overlap or are at most ``gap`` apart.
    """
    if boundaries is None:
        return _assign_session_starts(spans, gap, None)
    non_skewed = _assign_session_starts(spans.filter(~boundaries.is_cut_key), gap, None)
    return non_skewed.unionByName(
        _assign_session_starts(spans.filter(boundaries.is_cut_key), gap, boundaries)
    )


def _assign_session_starts(
    spans: DataFrame, gap: timedelta, boundaries: SliceBoundaries | None
) -> DataFrame:
    """Assign session start times in two window passes, which share one shuffle if unsliced.

    Sliced input is read twice per pass, so it is materialized first.
    """

    def with_running_max(df: DataFrame, value: Column, inclusive: bool) -> DataFrame:
        # Among spans with the same start time, non-null values must sort first.
        df = df.withColumns({"linked_start": value, "_is_later": value.isNull()})
        df = materialize(df, "spans") if boundaries else df
        aggregates = {"linked_start": F.max}
        return with_sliced_running_aggregates(
            df, *_TIMELINE_KEY_AND_ORDER, aggregates, boundaries, inclusive=inclusive
        )

    # ``linked_start`` first holds the latest end of any preceding span, then the session start.
    with_previous_end = with_running_max(spans, col("session_end"), inclusive=False)
    idle_time = col("session_start") - col("linked_start")
    is_same_session = coalesce(idle_time <= lit(gap), lit(False))
    new_session_start = when(~is_same_session, col("session_start"))
    return with_running_max(with_previous_end, new_session_start, inclusive=True).drop(
        "_is_later"
    )


def _time_bucket_start(gap: timedelta) -> Column:
    return window("ts", f"{to_micros(gap)} microseconds").start
