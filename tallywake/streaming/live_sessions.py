"""Incremental sessionization that handles arbitrarily late events.

A late event may extend a stored session or merge two sessions. Spark's ``session_window`` drops
events behind the watermark, so this job uses the stored table as its state instead: each
micro-batch merges its new events with nearby stored sessions and writes back those that changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallywake.functions.clock import to_micros
from tallywake.functions.measures import sum_or_zero
from tallywake.operators.sessions import (
    SESSION_GAP,
    build_event_spans,
    sessionize_spans,
    compute_span_slice_boundaries,
    drop_missing_user_or_time,
)
from tallywake.sources.files import new_work_folder
from tallywake.sources.ledger import define_ledger_table
from tallywake.sources.periods import compute_covering_periods
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import ACTIVITY_LOG
from tallywake.streaming.runner import (
    FILES_PER_BATCH,
    create_deduplicating_writer,
    start_stream,
)

# Sessions whose end differs from their latest arrival time by more than this share one partition,
# so devices with severe clock skew cannot create thousands of partitions.
_MAX_EVENT_TIME_SKEW = timedelta(weeks=5)
_OUTLIER_PARTITION = "stray"
_WEEK_MICROS = to_micros(timedelta(weeks=1))

# Partitioned by start and end week, so lookups by time can prune partitions without limiting
# session length. Every update adds events, so the event count serves as the version.
SESSIONS = Table(
    "sessions",
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint,"
    " sum_cents bigint, weeks string, is_replaced boolean",
    key=("user_id", "session_start", "session_end", "weeks"),
    version=("n_events", "is_replaced"),
    partition="weeks",
    time="session_end",
    since="session_start",
)
SEEN_EVENTS = define_ledger_table(
    "session_events",
    "event_id",
    "user_id bigint, ts timestamp_ntz, amount_cents bigint",
)
TABLES = (SESSIONS, SEEN_EVENTS)


def start_sessions(
    spark: SparkSession,
    activity_path: str,
    store_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the query that maintains the session table in ``store_dir``."""
    activity_df = ACTIVITY_LOG.stream_from(spark, activity_path, files_per_batch)
    events = SEEN_EVENTS.conform(drop_missing_user_or_time(activity_df))
    return start_stream(
        create_deduplicating_writer(events, store_dir, SEEN_EVENTS, _add_events),
        store_dir,
        every,
    )


def read_sessions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current sessions, including those that may still be open."""
    return _filter_current_sessions(Store(spark, store_dir).read(SESSIONS)).drop(
        "weeks"
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole activity log into a new store and return its sessions."""
    store_dir = new_work_folder(spark, "sessions")
    start_sessions(spark, ACTIVITY_LOG.path_in(data_dir), store_dir).awaitTermination()
    return read_sessions(spark, store_dir)


def _add_events(store: Store, events: DataFrame) -> None:
    spans_df = build_event_spans(
        events,
        SESSION_GAP,
        count("*").alias("n_events"),
        sum_or_zero("amount_cents").alias("sum_cents"),
        F.max("received_at").alias("received_at"),
    )
    combined_df = _filter_current_sessions(
        _read_nearby_sessions(store, events)
    ).unionByName(spans_df, allowMissingColumns=True)
    changes_df = _compute_session_changes(
        sessionize_spans(
            combined_df, SESSION_GAP, compute_span_slice_boundaries(events, SESSION_GAP)
        )
    )
    store.insert(SESSIONS, changes_df)


def _compute_session_changes(spans_df: DataFrame) -> DataFrame:
    """Return the merged sessions containing new spans, plus tombstones for those they replace."""
    window = Window.partitionBy("user_id", "linked_start")
    start = col("linked_start")
    end = F.max("session_end").over(window)
    last_arrival = F.max("received_at").over(window)
    weeks = when(
        F.abs(last_arrival - end) <= _MAX_EVENT_TIME_SKEW,
        concat_ws("_", _epoch_week(start), _epoch_week(end)),
    )
    merged = struct(
        start.alias("session_start"),
        end.alias("session_end"),
        F.sum("n_events").over(window).alias("n_events"),
        F.sum("sum_cents").over(window).alias("sum_cents"),
        weeks.otherwise(_OUTLIER_PARTITION).alias("weeks"),
    )
    stored = struct("session_start", "session_end", "n_events", "sum_cents", "weeks")
    is_stored = col("weeks").isNotNull()
    first_new_start = F.min(when(~is_stored, col("session_start"))).over(window)
    # A stored session whose key is unchanged needs no tombstone: its new version supersedes it.
    key_cols = ("session_start", "session_end", "weeks")
    is_replaced = (col("whole.n_events") > col("n_events")) & (
        struct(*key_cols) != struct(*(f"whole.{name}" for name in key_cols))
    )
    return (
        spans_df.withColumns(
            {"whole": merged, "leads": col("session_start") == first_new_start}
        )
        .filter(when(is_stored, is_replaced).otherwise(col("leads")))
        .withColumn("change", when(is_stored, stored).otherwise(col("whole")))
        .select("user_id", "change.*", is_stored.alias("is_replaced"))
    )


def _read_nearby_sessions(store: Store, events: DataFrame) -> DataFrame:
    """Read a superset of the stored sessions within one session gap of their user's events."""
    if not store.partitions(SESSIONS):
        return store.read(SESSIONS)
    periods = compute_covering_periods(events, "ts").widened(SESSION_GAP)

    def may_overlap(partition: str) -> bool:
        if partition == _OUTLIER_PARTITION:
            return True
        first_week, last_week = map(int, partition.split("_"))
        return periods.touch(first_week * _WEEK_MICROS, (last_week + 1) * _WEEK_MICROS)

    # A short session ends within days of a nearby event, so its end day works as a join key.
    # Long sessions join on a null day instead.
    days = array(
        lit(None), *(_epoch_day(col("ts")) + offset for offset in range(-1, 3))
    )
    keys_df = events.select(
        col("user_id").alias("user"), explode(days).alias("day")
    ).distinct()
    first_day = _epoch_day(col("session_start"))
    last_day = _epoch_day(col("session_end"))
    day_matches = col("day").eqNullSafe(when(last_day - first_day <= 1, last_day))

    def filter_keys(stored_df: DataFrame) -> DataFrame:
        return stored_df.join(
            keys_df, (col("user_id") == col("user")) & day_matches, "semi"
        )

    return store.read(
        SESSIONS,
        set(filter(may_overlap, store.partitions(SESSIONS))),
        filter_keys,
        periods,
    )


def _filter_current_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~col("is_replaced")).drop("is_replaced")


def _epoch_day(time: Column) -> Column:
    return unix_date(time.cast("date"))


def _epoch_week(time: Column) -> Column:
    return floor(_epoch_day(time) / 7)
