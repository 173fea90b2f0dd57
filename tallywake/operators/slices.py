"""Split skewed keys into ordered slices so that window functions can run across many tasks.

A boundary is a position in the sort order of one key's rows. Boundaries are chosen by row count
rather than time range, so they can also split a key whose rows share one timestamp. They only
affect partitioning: results are the same with any boundaries, or with none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"
MIN_SLICE_ROWS = 30_000
MAX_SLICES = 16_384

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class SliceBoundaries:
    """Up to ``MAX_SLICES`` boundaries ``(*key, *order)``, stored as one sorted array literal."""

    key: Sequence[str]
    order: Sequence[str]
    positions: Column
    count: int
    is_cut_key: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of boundaries at or before the row, or 0 if unsliced."""
        position = when(self.is_cut_key, struct(*self.key, *self.order))
        df = df.withColumns({"_position": position, SLICE_COLUMN: lit(0)})
        # Unroll the binary search so that it stays within Spark codegen.
        for bit in reversed(range(self.count.bit_length())):
            candidate = col(SLICE_COLUMN) + 2**bit
            is_at_or_after = col("_position") >= get(self.positions, candidate - 1)
            df = df.withColumn(
                SLICE_COLUMN,
                when(is_at_or_after, candidate).otherwise(col(SLICE_COLUMN)),
            )
        return df.drop("_position")

    def opened_slices(self, spark: SparkSession) -> DataFrame:
        """Return the key and ``SLICE_COLUMN`` of the slice that starts at each boundary."""
        key = (col("col")[name].alias(name) for name in self.key)
        return spark.tvf.posexplode(self.positions).select(
            *key, (col("pos") + 1).alias(SLICE_COLUMN)
        )


def find_cuts(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    n_rows: int,
    min_slice_rows: int,
) -> SliceBoundaries | None:
    """Return slice boundaries for keys too large for one task, or None if there are no such keys.

    A slice is about a quarter of an average shuffle partition. Runs one job, which shuffles a few
    dozen sampled rows per slice. ``n_rows`` may be an estimate of the row count of ``df``.
    """
    n_partitions = _get_shuffle_partitions(df.sparkSession)
    n_slices = min(
        n_rows // min_slice_rows, n_partitions * _SLICES_PER_PARTITION, MAX_SLICES
    )
    if n_slices < 2:
        return None

    # Sample by hash so that Spark can apply the filter during the scan, before any shuffle.
    sample_fraction = n_slices * _SAMPLES_PER_SLICE / n_rows
    is_sampled = xxhash64(*key, *order) / 2.0**64 + 0.5 < sample_fraction
    samples = df.select(*key, *order).filter(is_sampled).distinct()
    # Keys with too few samples to fill a slice get no boundary. The limit guards against a severe
    # underestimate of ``n_rows``; any key it leaves unsliced is still processed in full.
    boundaries = (
        samples.withColumn(
            "_place", row_number().over(Window.partitionBy(*key).orderBy(*order))
        )
        .filter(col("_place") % _SAMPLES_PER_SLICE == 0)
        .limit(MAX_SLICES)
    )
    # Serialize the boundaries as JSON, which Spark constant-folds into a single typed literal.
    key_hash = xxhash64(struct(*key))
    boundaries_json, n_boundaries, key_hashes = boundaries.agg(
        to_json(collect_list(struct(*key, *order)), _TIMESTAMP_OPTIONS),
        F.count("*"),
        collect_set(key_hash),
    ).first()
    if n_boundaries == 0:
        return None
    positions = from_json(
        lit(boundaries_json), ArrayType(samples.schema), _TIMESTAMP_OPTIONS
    )
    return SliceBoundaries(
        key, order, sort_array(positions), n_boundaries, key_hash.isin(key_hashes)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
