"""Helpers for using 64-bit integers as bitsets."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
    )
