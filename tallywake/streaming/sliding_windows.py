"""Incremental per-app traffic totals over one-hour windows that slide every 15 minutes.

An event is *timely* if its event time is within an hour of its arrival time. Only timely events are
aggregated; the rest are written once, with all their columns, to a side table. This check depends
only on the event itself, so the result is independent of micro-batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tallywake.functions.measures import sum_or_zero, sum_columns
from tallywake.sources.files import new_work_folder
from tallywake.sources.ledger import define_ledger_table
from tallywake.sources.store import Store, Table
from tallywake.sources.tables import ACTIVITY_LOG
from tallywake.streaming.runner import (
    FILES_PER_BATCH,
    create_deduplicating_writer,
    start_stream,
)

LATENESS_TOLERANCE = timedelta(hours=1)
WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

# Every update to a window adds events, so the event count serves as the version.
WINDOWS = Table(
    "windows",
    "window_start timestamp_ntz, window_end timestamp_ntz, app_id bigint, n_events bigint,"
    " sum_cents bigint",
    key=("window_start", "window_end", "app_id"),
    version=("n_events",),
    partition="trunc(date(window_start), 'month')",
    time="window_start",
)
OUT_OF_TOLERANCE_EVENTS = Table(
    "untimely_events", ACTIVITY_LOG.schema, key=("event_id",)
)
SEEN_EVENTS = define_ledger_table(
    "seen_events",
    "event_id",
    "app_id bigint, ts timestamp_ntz, amount_cents bigint, is_timely boolean,"
    " user_id bigint, event_type string, props string",
)
TABLES = (WINDOWS, OUT_OF_TOLERANCE_EVENTS, SEEN_EVENTS)


def start_sliding_windows(
    spark: SparkSession,
    activity_path: str,
    store_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the query that maintains the window and side tables in ``store_dir``."""
    time_skew = F.abs(col("received_at") - col("ts"))
    # Only the side table needs these columns, so null them for timely events before any shuffle.
    detail_cols = ("user_id", "event_type", "props")
    events = (
        ACTIVITY_LOG.stream_from(spark, activity_path, files_per_batch)
        .withColumn(
            "is_timely", coalesce(time_skew <= lit(LATENESS_TOLERANCE), lit(False))
        )
        .withColumns({name: when(~col("is_timely"), col(name)) for name in detail_cols})
    )
    return start_stream(
        create_deduplicating_writer(events, store_dir, SEEN_EVENTS, _add_events),
        store_dir,
        every,
    )


def read_windows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current window totals, including windows that are still open."""
    return Store(spark, store_dir).read(WINDOWS)


def read_untimely_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the events that were excluded from the window totals."""
    return Store(spark, store_dir).read(OUT_OF_TOLERANCE_EVENTS)


def stream_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole activity log into a new store and return its windows."""
    store_dir = new_work_folder(spark, "sliding-windows")
    start_sliding_windows(
        spark, ACTIVITY_LOG.path_in(data_dir), store_dir
    ).awaitTermination()
    return read_windows(spark, store_dir)


def _add_events(store: Store, events: DataFrame) -> None:
    store.insert(OUT_OF_TOLERANCE_EVENTS, events.filter(~col("is_timely")))
    delta_df = _compute_window_totals(events.filter(col("is_timely")))
    store.insert(
        WINDOWS,
        _merge_partial_totals(delta_df.unionByName(store.matching(WINDOWS, delta_df))),
    )


def _compute_window_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per slide interval, then roll those totals up into sliding windows."""
    slides_df = events.groupBy(
        window("ts", SLIDE_DURATION).start.alias("step"), "app_id"
    ).agg(count("*").alias("n_events"), sum_or_zero("amount_cents").alias("sum_cents"))
    windowed_df = slides_df.withColumn(
        "window", window("step", WINDOW_DURATION, SLIDE_DURATION)
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return _merge_partial_totals(windowed_df.withColumns(bounds))


def _merge_partial_totals(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*WINDOWS.key).agg(*sum_columns("n_events", "sum_cents"))
