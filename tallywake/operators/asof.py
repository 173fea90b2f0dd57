"""As-of (point-in-time) join of each row to the version of its key valid at the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallywake.operators.running import with_running_aggregates
from tallywake.operators.slices import MIN_SLICE_ROWS


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    *,
    key: Sequence[str],
    time: str,
    valid_from: str,
    tie_break: str,
    n_rows: int | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Left join each row to the latest version of its key with ``valid_from <= time``.

    Ties on ``valid_from`` are resolved by the highest ``tie_break``. Each input row is returned
    exactly once, with nulls if unmatched; null keys and null timestamps never match. The inputs
    must not share columns other than ``key``. ``n_rows`` is an optional estimate of their combined
    row count.

    Both inputs are unioned into one sorted timeline and the latest version is forward-filled, so
    the cost scales with the sum of their sizes rather than the product, as a range join would.
    """
    version_columns = [name for name in versions.columns if name not in key]
    if conflicts := sorted(set(version_columns) & set(df.columns)):
        raise ValueError(f"both sides of the as-of join have the columns {conflicts}")

    value_columns = [
        name for name in version_columns if name not in (valid_from, tie_break)
    ]
    changes = (
        versions.dropna(subset=[*key, valid_from])
        .groupBy(*key, col(valid_from).alias(time))
        .agg(F.max(struct(valid_from, tie_break, *value_columns)).alias("_version"))
    )
    # The salt lets many rows with the same timestamp be split across tasks. It is null for
    # versions, so they sort before the rows that share their timestamp.
    salted = df.withColumn("_spread", F.hash(*df.columns))
    timeline = with_running_aggregates(
        salted.unionByName(changes, allowMissingColumns=True),
        key,
        [time, "_spread"],
        {"_version": F.max},
        n_rows=df.count() + versions.count() if n_rows is None else n_rows,
        min_slice_rows=min_slice_rows,
    )
    matched_columns = (col("_version")[name].alias(name) for name in version_columns)
    return timeline.filter(col("_spread").isNotNull()).select(
        *df.columns, *matched_columns
    )
