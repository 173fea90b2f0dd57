"""Exact distinct counts over multi-day sliding windows with a one-day step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from tallywake.functions.measures import sum_columns


def sliding_distinct(
    df: DataFrame,
    group: Sequence[str],
    day: str,
    member: str,
    days: int,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Count rows and distinct ``member`` values and sum ``amounts`` per group and sliding window.

    Each window is ``days`` days long. Returns the dates ``window_start`` and ``window_end``
    (exclusive), the group columns, ``n_rows``, ``n_members`` and the sums. Nulls are excluded from
    the distinct count.

    A member is counted on its first active day in each window, determined from the number of days
    since it was last active. This makes the distinct count additive, so only daily totals, rather
    than raw rows, are exploded into the overlapping windows.
    """
    sums = sum_columns("n_rows", *amounts)
    member_days = (
        df.withColumn("n_rows", lit(1)).groupBy(*group, member, day).agg(*sums)
    )
    previous_day = lag(day).over(Window.partitionBy(*group, member).orderBy(day))
    daily = (
        member_days.withColumn(
            "_days_away", least(datediff(day, previous_day), lit(days))
        )
        .groupBy(*group, day, "_days_away")
        .agg(count(member).alias("n_members"), *sums)
    )
    is_first_in_window = col("_days_into_window") < col("_days_away")
    n_first_seen = when(is_first_in_window, col("n_members")).otherwise(0)
    window_end = date_add("window_start", days).alias("window_end")
    return (
        daily.withColumn("_days_into_window", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_sub(day, "_days_into_window").alias("window_start"), *group)
        .agg(F.sum(n_first_seen).alias("n_members"), *sums)
        .select("window_start", window_end, *group, "n_rows", "n_members", *amounts)
    )
