"""Deduplication of redelivered events and versioned records.

All of these operators are aggregations, so each task partially aggregates its rows before the
shuffle and the duplicates of a hot key never end up in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping, struct


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate an at-least-once feed to one row per ``event_id`` with the given columns.

    Duplicates of an event are identical in every column, so only the selected ones are shuffled.
    """
    return events.select("event_id", *columns).distinct()


def deduplicate_events_and_users(
    events: DataFrame, group: Sequence[str], event_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct events (``n_events`` = 1) and users (``n_events`` = 0).

    ``event_columns`` are set only on event rows, and ``user_id`` only on user rows. Computing both
    in one shuffle avoids a second shuffle of nearly all rows. A user's events arrive close together
    and can be combined map-side; deduplicating events first would scatter them across partitions.
    """
    event_key = [*group, "event_id", *event_columns]
    user_key = [*group, "user_id"]
    grouped = events.groupingSets([event_key, user_key], *event_key, "user_id")
    return grouped.agg(grouping("user_id").alias("n_events"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, comparing ``version_columns`` in order."""
    value_columns = [
        name for name in df.columns if name not in (*key, *version_columns)
    ]
    latest = df.groupBy(*key).agg(
        F.max(struct(*version_columns, *value_columns)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*df.columns)
