"""Cube aggregation with an exact distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    explode,
    lit,
    shiftright,
    when,
)

from tallywake.functions.bits import single_bit_mask
from tallywake.functions.measures import sum_or_zero, sum_columns


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], member: str, amounts: Sequence[str] = ()
) -> DataFrame:
    """Cube by ``dimensions``, counting rows and distinct ``member`` values and summing ``amounts``.

    Returns ``rolled_up`` (a grouping id with one bit per rolled-up dimension, the first being most
    significant), the dimensions, ``n_rows``, ``n_members`` and the sums. ``member`` must be an
    integer column.

    ``cube`` with ``count_distinct`` shuffles every row once per grouping set. This instead packs
    member ids into 64-bit bitmap words, one bit per id, and partitions by word so that each task
    rolls up its cells locally. The result is exact for any ids, and denser ids save more work.
    """
    member_id = col(member).cast("bigint")
    bitmap_columns = {
        "_word": shiftright(member_id, 6),
        "_bits": single_bit_mask(member_id),
    }
    sums = sum_columns("n_rows", *amounts)
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    # Pre-aggregate so that even a heavily skewed member's bitmap word has only one row per cell.
    cells_by_word = (
        df.withColumns({**bitmap_columns, "n_rows": lit(1)})
        .groupBy("_word", *dimensions)
        .agg(bit_or("_bits").alias("_bits"), *sums)
        .repartition("_word")
    )
    grouping_ids = explode(lit(list(range(2 ** len(dimensions)))))
    return (
        cells_by_word.withColumn("rolled_up", grouping_ids)
        .withColumns(masked_dimensions)
        .groupBy("_word", "rolled_up", *dimensions)
        .agg(bit_count(bit_or("_bits")).alias("n_members"), *sums)
        .groupBy("rolled_up", *dimensions)
        .agg(sum_or_zero("n_members").alias("n_members"), *sums)
        .select("rolled_up", *dimensions, "n_rows", "n_members", *amounts)
    )
