"""Partition a corpus into task-sized slices and count key occurrences across them.

Duplicate detection generates a key for every word or every few bytes, and most keys occur only
once. Using one row per key would shuffle several times the corpus size. Instead, each slice sends
each counting task a single row of distinct keys, packed into four bytes each, and receives only
the repeated ones. Keys are pre-aggregated per slice, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, xxhash64

from tallywake.llm.arrays import lengths_to_bounds, pack, find_run_bounds, unpack
from tallywake.llm.corpus import (
    estimate_partition_count,
    deduplicate_by_doc_id,
    text_or_empty,
)

_COUNTS_SCHEMA = "slice bigint, bucket bigint, keys binary, counts binary"
# Spark tracks every map/reduce task pair in a shuffle, so above this cap slices share tasks.
_MAX_TASKS = 50_000


class SlicedCorpus:
    """A corpus hash-partitioned into slices, shuffled once however often a query reads it."""

    def __init__(self, docs: DataFrame, slice_bytes: int):
        docs = deduplicate_by_doc_id(
            docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        )
        self.count = estimate_partition_count(docs, slice_bytes)
        slice_id = pmod(xxhash64("doc_id"), self.count).alias("slice")
        texts = docs.select(slice_id, "doc_id", text_or_empty().alias("text"))
        self._texts = self._dealt(texts, "slice")

    def grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Group ``df`` by ``partition_col`` (ids below ``count``), co-partitioned with the slices."""
        return self._dealt(df, partition_col).groupBy(partition_col)

    def each(self, func: Callable, side_input: DataFrame, schema: str) -> DataFrame:
        """Apply ``func(docs, rows)`` to each slice, sorted by id, and its ``side_input`` rows."""

        def process_slice(docs: pa.Table, rows: pa.Table) -> pa.Table:
            return func(docs.sort_by("doc_id"), rows)

        return (
            self._slices()
            .cogroup(self.grouped(side_input, "slice"))
            .applyInArrow(process_slice, schema)
        )

    def repeats(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return corpus-wide counts of each slice's repeated 64-bit hashes; see ``RepeatCounts``."""
        n_buckets = self.count

        def count_slice_keys(docs: pa.Table) -> pa.Table:
            keys = np.sort(_to_short_keys(hash_fn(docs), n_buckets))
            runs = find_run_bounds(keys)
            keys, counts = keys[runs[:-1]], np.diff(runs)
            bounds = find_run_bounds(keys >> 32)
            slice_ids = np.full(len(bounds) - 1, docs["slice"][0].as_py())
            return _build_count_rows(
                slice_ids, keys[bounds[:-1]] >> 32, keys, counts, bounds
            )

        partial_counts = self._slices().applyInArrow(count_slice_keys, _COUNTS_SCHEMA)
        return self.grouped(partial_counts, "bucket").applyInArrow(
            _aggregate_repeat_counts, _COUNTS_SCHEMA
        )

    def _slices(self) -> GroupedData:
        # Fresh attribute ids let one query reference the slices repeatedly without ambiguity.
        return self._texts.toDF(*self._texts.columns).groupBy("slice")

    def _dealt(self, df: DataFrame, partition_col: str) -> DataFrame:
        df = df.withColumn(partition_col, col(partition_col).cast("int"))
        return df.repartitionById(min(self.count, _MAX_TASKS), partition_col)


class RepeatCounts:
    """Lookup of corpus-wide counts for one slice's hashes, built from its ``repeats`` rows.

    About one hash in a thousand has a short-key collision, so counts may be overestimated. They
    are never underestimated and are consistent across slices.
    """

    def __init__(self, rows: pa.Table, n_buckets: int):
        rows = rows.sort_by("bucket")
        keys, bounds = unpack(rows["keys"], np.uint32)
        buckets = np.repeat(rows["bucket"].to_numpy().astype(np.int64), np.diff(bounds))
        self._keys = np.append(buckets << 32 | keys, np.iinfo(np.int64).max)
        self._counts = np.append(unpack(rows["counts"], np.uint32)[0], np.uint32(1))
        self._n_buckets = n_buckets

    def of(self, hashes: np.ndarray) -> np.ndarray:
        keys = _to_short_keys(hashes, self._n_buckets)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)


def _to_short_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce the upper 32 bits of each hash to a bucket id, keeping the lower 32 bits."""
    return ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _build_count_rows(slice_ids, buckets, keys, counts, bounds) -> pa.Table:
    return pa.table(
        {
            "slice": slice_ids.astype(np.int64),
            "bucket": buckets.astype(np.int64),
            "keys": pack(keys.astype(np.uint32), bounds),
            "counts": pack(np.minimum(counts, 2**32 - 1).astype(np.uint32), bounds),
        }
    )


def _aggregate_repeat_counts(sent: pa.Table) -> pa.Table:
    keys, bounds = unpack(sent["keys"], np.uint32)
    key_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_ids, unpack(sent["counts"], np.uint32)[0])[key_ids]
    is_repeat = totals > 1
    bounds = lengths_to_bounds(is_repeat)[bounds]
    slice_ids = sent["slice"].to_numpy()
    buckets = sent["bucket"].to_numpy()
    rows = _build_count_rows(
        slice_ids, buckets, keys[is_repeat], totals[is_repeat], bounds
    )
    return rows.filter(np.diff(bounds) > 0)
