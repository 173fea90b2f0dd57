"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int, rank: str
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order``, with a 1-based row number in ``rank``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only
    ``limit`` rows per task. This optimization applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)
