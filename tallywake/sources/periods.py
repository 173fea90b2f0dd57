"""Time ranges that cover a DataFrame's rows, used as a filter for Parquet page skipping."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from tallywake.functions.clock import to_micros, to_epoch_micros

MAX_PERIODS = 48

_MAX_SLOTS = 10_000
_MIN_BUCKET_MICROS = to_micros(timedelta(minutes=1))


class Periods(NamedTuple):
    """Inclusive epoch-microsecond ranges covering a set of rows, and the rows' partition labels."""

    ranges: list[tuple[int, int]]
    labels: frozenset[str] = frozenset()

    def widened(self, margin: timedelta) -> Periods:
        margin_us = to_micros(margin)
        return self._replace(
            ranges=[
                (first - margin_us, last + margin_us) for first, last in self.ranges
            ]
        )

    def touch(self, start: int, end: int) -> bool:
        return any(end >= first and start <= last for first, last in self.ranges)

    def touched_by(self, start: str, end: str) -> Column:
        """Return the ``touch`` overlap check as a predicate on two epoch-microsecond columns."""
        predicates = (
            f"{end} >= {first}L AND {start} <= {last}L" for first, last in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")


def compute_covering_periods(
    df: DataFrame, time: str, label: Column | None = None
) -> Periods:
    """Return at most ``MAX_PERIODS`` ranges covering every ``time``, split at the largest gaps."""
    timestamps = df.select(
        lit(label).alias("label"), to_epoch_micros(col(time)).alias("at")
    )
    bucket_size = _MIN_BUCKET_MICROS
    while True:
        buckets = timestamps.groupBy("label", floor(col("at") / float(bucket_size)))
        bucket_bounds = (
            buckets.agg(F.min("at"), F.max("at")).limit(_MAX_SLOTS + 1).collect()
        )
        if len(bucket_bounds) <= _MAX_SLOTS:
            break
        if bucket_size > 2**63:
            raise ValueError(f"the rows belong in more than {_MAX_SLOTS} partitions")
        bucket_size *= 1_000

    ranges = sorted((first, last) for *_, first, last in bucket_bounds)
    running_max_end = list(accumulate((last for _, last in ranges), max))
    gaps = sorted(
        (ranges[i][0] - running_max_end[i - 1], i) for i in range(1, len(ranges))
    )
    split_indices = sorted(
        i for gap, i in gaps[1 - MAX_PERIODS :] if gap > _MIN_BUCKET_MICROS
    )
    merged = [
        (ranges[i][0], running_max_end[j - 1])
        for i, j in pairwise([0, *split_indices, len(ranges)])
        if i < j
    ]
    return Periods(merged, frozenset(row.label for row in bucket_bounds))
