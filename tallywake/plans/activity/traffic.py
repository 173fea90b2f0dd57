"""Event and user counts over time and by user segment.

Events are deduplicated and grouped by device-reported event time, even if late or implausible.
Events without a timestamp are excluded. Anonymous events count as events but not as users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_add,
    when,
    window,
)

from tallywake.functions.event_types import normalize_event_type
from tallywake.functions.measures import sum_or_zero
from tallywake.operators.asof import asof_join
from tallywake.operators.dedupe import deduplicate_events, deduplicate_events_and_users
from tallywake.operators.sliding import sliding_distinct
from tallywake.sources.tables import ACTIVITY_LOG, APPS, PROFILE_CHANGES


def activity_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, distinct users and amounts by hourly window and normalized event type."""
    group_cols = {
        "window_start": window("ts", "1 hour").start,
        "event_kind": normalize_event_type(),
    }
    raw_events = _drop_null_timestamps(ACTIVITY_LOG.read(spark, data_dir)).withColumns(
        group_cols
    )
    window_end = timestamp_add("HOUR", lit(1), "window_start").alias("window_end")
    return (
        deduplicate_events_and_users(
            raw_events, list(group_cols), event_columns=["amount_cents"]
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_events").alias("n_events"),
            count("user_id").alias("n_users"),
            sum_or_zero("amount_cents").alias("sum_cents"),
        )
        .select(
            "window_start", window_end, "event_kind", "n_events", "n_users", "sum_cents"
        )
    )


def activity_sliding_users(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute exact event and active user counts per app over windows sliding daily at midnight.

    Every non-empty window has a row, even if it extends beyond the date range of the data.
    """
    raw_events = _drop_null_timestamps(ACTIVITY_LOG.read(spark, data_dir))
    events_with_day = raw_events.withColumn("day", col("ts").cast("date"))
    windows = sliding_distinct(
        deduplicate_events_and_users(events_with_day, ["app_id", "day"]),
        group=["app_id"],
        day="day",
        member="user_id",
        days=days,
        amounts=["n_events"],
    )
    return windows.select(
        col("window_start").cast("timestamp_ntz"),
        col("window_end").cast("timestamp_ntz"),
        "app_id",
        "n_events",
        col("n_members").alias("n_users"),
    )


def activity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity by app platform and the user's segment as of event time.

    The segment comes from the latest profile change effective at or before the event, regardless
    of when the change arrived. It is null for anonymous events and while the user has no profile,
    and the platform is null for unknown apps, so every event counts in exactly one row.
    """
    raw_events = ACTIVITY_LOG.read(spark, data_dir)
    changes = PROFILE_CHANGES.read(spark, data_dir)
    segment = when(~col("is_deleted"), col("segment")).alias("segment")
    events = asof_join(
        deduplicate_events(
            _drop_null_timestamps(raw_events), "user_id", "ts", "app_id", "amount_cents"
        ),
        changes.select("user_id", "changed_at", "change_id", segment),
        key=["user_id"],
        time="ts",
        valid_from="changed_at",
        tie_break="change_id",
        n_rows=raw_events.count() + changes.count(),
    )
    return (
        events.join(APPS.read(spark, data_dir), "app_id", "left")
        .groupBy(col("ts").cast("date").alias("event_date"), "platform", "segment")
        .agg(
            count("*").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            sum_or_zero("amount_cents").alias("sum_cents"),
        )
    )


def _drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter(col("ts").isNotNull())
