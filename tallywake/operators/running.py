"""Running aggregates over each key's ordered rows, with skewed keys split across tasks."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit

from tallywake.operators.slices import (
    MIN_SLICE_ROWS,
    SLICE_COLUMN,
    SliceBoundaries,
    find_cuts,
)

Aggregates = Mapping[str, Callable[[str], Column]]


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Aggregates,
    *,
    inclusive: bool = True,
    n_rows: int | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Replace columns with per-key running aggregates, including the current row if ``inclusive``.

    ``aggregates`` maps a column to ``F.sum``, ``F.min``, ``F.max`` or another function that ignores
    nulls and can merge its own partial results. ``order`` is ascending, nulls first, and should be
    unique within a key. Null keys form their own group.

    Skewed keys are split into slices. Each slice is seeded with an extra row holding the aggregate
    of all preceding slices, so the rows are still shuffled only once. Computing the boundaries
    eagerly runs a small job; pass an estimate as ``n_rows`` if counting ``df`` is expensive.
    """
    boundaries = compute_slice_boundaries(df, key, order, n_rows, min_slice_rows)
    return with_sliced_running_aggregates(
        df, key, order, aggregates, boundaries, inclusive=inclusive
    )


def compute_slice_boundaries(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> SliceBoundaries | None:
    """Compute the slice boundaries for ``with_sliced_running_aggregates``.

    ``df`` may be a cheaper approximation of the DataFrame that will be aggregated.
    """
    return find_cuts(
        df, key, order, df.count() if n_rows is None else n_rows, min_slice_rows
    )


def with_sliced_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Aggregates,
    boundaries: SliceBoundaries | None,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Compute the same result as ``with_running_aggregates`` using precomputed boundaries.

    If ``boundaries`` is None, consecutive calls share one shuffle.
    """
    if boundaries is None:
        return _aggregate_over_window(
            df, aggregates, Window.partitionBy(*key).orderBy(*order), inclusive
        )

    seed_rows = _aggregate_preceding_slices(df, boundaries, aggregates).withColumn(
        "_is_opening", lit(True)
    )
    # Seed rows are null in every ``order`` column, so they sort first within their slice.
    seeded = boundaries.assign(df).unionByName(seed_rows, allowMissingColumns=True)
    window = Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order)
    aggregated = _aggregate_over_window(seeded, aggregates, window, inclusive)
    return aggregated.filter(col("_is_opening").isNull()).select(*df.columns)


def _aggregate_preceding_slices(
    df: DataFrame, boundaries: SliceBoundaries, aggregates: Aggregates
) -> DataFrame:
    """For each slice of a skewed key, aggregate all of that key's preceding slices."""
    has_value = reduce(operator.or_, (col(name).isNotNull() for name in aggregates))
    slice_totals = (
        boundaries.assign(df.filter(boundaries.is_cut_key & has_value))
        # A slice with no non-null values still needs the aggregates of the preceding slices.
        .unionByName(
            boundaries.opened_slices(df.sparkSession), allowMissingColumns=True
        )
        .groupBy(*boundaries.key, SLICE_COLUMN)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
    )
    window = Window.partitionBy(*boundaries.key).orderBy(SLICE_COLUMN)
    return _aggregate_over_window(slice_totals, aggregates, window, inclusive=False)


def _aggregate_over_window(
    df: DataFrame, aggregates: Aggregates, window: WindowSpec, inclusive: bool
) -> DataFrame:
    frame = window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    return df.withColumns(
        {name: agg_func(name).over(frame) for name, agg_func in aggregates.items()}
    )
