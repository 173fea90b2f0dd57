"""Aggregation helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to combine partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def sum_or_zero(column: str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def widened(column: Column) -> Column:
    """Cast a bigint to decimal so that sums and products stay exact beyond the 64-bit range."""
    return column.cast("decimal(19,0)")
