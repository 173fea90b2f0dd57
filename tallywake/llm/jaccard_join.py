"""An exact similarity join of documents in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. By the triangle inequality, a document can have a
match in another cell only if it is at most twice the distance threshold farther from that cell's
pivot than from its own, so only these boundary documents are replicated. Cells are joined
recursively: by Spark while they are too large for one task, then locally within the task.

Pivots cannot separate documents that are all equally far from them, or all close. Unrelated texts
are the first case, so the join starts from the exact neighbourhoods computed by ``shingles`` rather
than the whole corpus. Large near-duplicate clusters are the second, and are compared in tiles. When
only cluster ids are needed, already connected pairs are skipped, which makes such clusters cheap.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallywake.llm.arrays import lengths_to_bounds, ranges
from tallywake.llm.components import connected_components
from tallywake.llm.corpus import deduplicate_by_doc_id
from tallywake.llm.groups import join_groups
from tallywake.llm.shingles import ShingleSets
from tallywake.llm.tables import DOCUMENTS
from tallywake.sources.files import materialize

N_PIVOTS = 8

# A document's load is its shingle count plus this overhead, which also caps documents per task.
_LOAD_PER_DOCUMENT = 2**12
# Tiles allow more documents per task, since larger tiles require less replication.
_TILE_LOAD_PER_DOCUMENT = 2**9
# Only split a region into cells if they contain at most this fraction of its pairs.
_WORTHWHILE = 0.8
_PARTITION_RESULT_SCHEMA = (
    "region bigint, doc_id bigint, load bigint, cells bigint, partners array<bigint>"
)


class JaccardJoinConfig(NamedTuple):
    """Similarity criteria, plus two task sizing options that do not affect the result.

    Each document is represented as a set of shingles of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; shorter documents yield one shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. Null or blank texts have no shingles or links.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    task_load: int = 2**20
    slice_bytes: int = 2**24

    @property
    def ratio(self) -> Fraction:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        return Fraction(self.threshold).limit_denominator(10_000)


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the connected component. Rows with a null id are dropped,
    duplicate ids count once, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    shingle_sets = ShingleSets(
        docs, config.shingle_words, config.ratio, config.slice_bytes
    )
    return shingle_sets.documents_in(
        _join_shingle_sets(shingle_sets, config, every_link=False)
    )


def similarity_join(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(doc_id, other_id)`` links between distinct shingle sets, and set membership.

    A set is identified by its smallest document id, and ``other_id`` is the smaller id in a link.
    The membership table is ``doc_id, n_shingles, set_id``. Null and duplicate ids are handled as in
    ``cluster_near_duplicates``, which is far cheaper for large clusters, as links grow quadratically.
    """
    shingle_sets = ShingleSets(
        docs, config.shingle_words, config.ratio, config.slice_bytes
    )
    links = _join_shingle_sets(shingle_sets, config, every_link=True)
    members = shingle_sets.documents_in(links.limit(0).toDF("doc_id", "component_id"))
    return links.distinct(), members.withColumnRenamed("component_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_near_duplicates`` cluster, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = cluster_near_duplicates(docs, config).filter("doc_id != component_id")
    return docs.join(duplicates.select("doc_id"), "doc_id", "anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and near-duplicate cluster."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def _join_shingle_sets(
    shingle_sets: ShingleSets, config: JaccardJoinConfig, every_link: bool
) -> DataFrame:
    """Self-join distinct sets into links (possibly duplicated) if ``every_link``, else components."""
    threshold = config.ratio
    task_load = config.task_load
    load = (col("n_shingles") + _LOAD_PER_DOCUMENT).alias("load")
    regions = shingle_sets.neighbourhoods().join(
        shingle_sets.distinct.select("doc_id", load), "doc_id"
    )
    tasks = _partition_regions(
        regions.withColumnRenamed("component_id", "region"), task_load
    )
    result = None
    while True:
        partitions = tasks.join(shingle_sets.distinct, "doc_id").groupBy(
            "region", "piece"
        )
        joined = partitions.applyInArrow(
            lambda rows: _join_partition(rows, threshold, every_link),
            _PARTITION_RESULT_SCHEMA,
        )
        joined = materialize(joined, "regions")
        links = joined.select("doc_id", explode("partners").alias("other_id"))
        result = links if result is None else links.union(result)

        # A region is finished if it has a single partition or all its documents share one label.
        members = joined.filter(col("cells") > 0).drop("partners")
        if every_link:
            members = members.withColumn("label", col("doc_id"))
        else:
            result = connected_components(result)
            members = members.join(result, "doc_id", "left")
            members = members.withColumn("label", coalesce("component_id", "doc_id"))
        pending_regions = materialize(_unfinished(members, task_load), "open-regions")
        if pending_regions.count() == 0:
            return result
        members = materialize(
            join_groups(members, pending_regions, "region", "total"), "open-members"
        )
        tasks = _partition_regions(
            _cells(members.filter("splits")), task_load
        ).unionByName(
            _tiles(members.filter("not splits"), task_load), allowMissingColumns=True
        )


def _partition_count(load_col: str, task_load: int) -> Column:
    return ceil(col(load_col) / task_load)


def _hash_partition_id(load_col: str, task_load: int) -> Column:
    return pmod(xxhash64("doc_id"), _partition_count(load_col, task_load))


def _explode_partition_ids(load_col: str, task_load: int) -> Column:
    return explode(sequence(lit(0), _partition_count(load_col, task_load) - 1))


def _partition_regions(regions: DataFrame, task_load: int) -> DataFrame:
    """Hash-partition regions to fit a task, replicating a split region's pivots to each partition."""
    region_loads = materialize(
        regions.groupBy("region").agg(F.sum("load").alias("total")), "loads"
    )
    members = materialize(
        join_groups(regions, region_loads, "region", "total"), "members"
    )
    sample_window = Window.partitionBy("region").orderBy(
        xxhash64("region", "doc_id"), "doc_id"
    )
    pivots = (
        members.filter(col("total") > task_load)
        .withColumn("pivot", row_number().over(sample_window))
        .filter(col("pivot") <= N_PIVOTS)
        .withColumn("piece", _explode_partition_ids("total", task_load))
    )
    partitioned = members.withColumn("piece", _hash_partition_id("total", task_load))
    return partitioned.unionByName(pivots, allowMissingColumns=True).drop("total")


def _unfinished(members: DataFrame, task_load: int) -> DataFrame:
    """Return each multi-component region's largest component, tile loads and whether to split it."""
    cell_cols = [f"cell{n}" for n in range(N_PIVOTS)]
    label_loads = members.groupBy("region", "label").agg(
        F.sum("load").alias("load"),
        F.sum(col("load") - _LOAD_PER_DOCUMENT + _TILE_LOAD_PER_DOCUMENT).alias(
            "tile_load"
        ),
        *(
            F.sum(col("load") * getbit("cells", lit(n))).alias(c)
            for n, c in enumerate(cell_cols)
        ),
    )
    total_load = F.sum("load")
    outside_load = F.sum("load") - F.max("load")
    pairs_in_cells = sum(F.sum(c) ** 2 for c in cell_cols)
    should_split = (outside_load > task_load) & (
        pairs_in_cells <= _WORTHWHILE * total_load**2
    )
    return (
        label_loads.groupBy("region")
        .agg(
            total_load.alias("total"),
            max_by("label", "tile_load").alias("largest"),
            F.max("tile_load").alias("inside"),
            (F.sum("tile_load") - F.max("tile_load")).alias("outside"),
            should_split.alias("splits"),
        )
        .filter(col("outside") > 0)
    )


def _cells(members: DataFrame) -> DataFrame:
    cell_ids = F.filter(lit(list(range(N_PIVOTS))), lambda n: getbit("cells", n) == 1)
    cell_members = members.withColumn("cell", explode(cell_ids))
    return cell_members.select(
        xxhash64("region", "cell").alias("region"), "doc_id", "load"
    )


def _tiles(members: DataFrame, task_load: int) -> DataFrame:
    """Pair each partition outside the largest component with every other partition exactly once."""
    is_outside = col("label") != col("largest")
    n_outside = _partition_count("outside", task_load)
    n_partitions = n_outside + _partition_count("inside", task_load)
    partition_id = when(is_outside, _hash_partition_id("outside", task_load))
    partition_id = partition_id.otherwise(
        n_outside + _hash_partition_id("inside", task_load)
    )
    other_ids = sequence(
        lit(0), when(is_outside, n_partitions).otherwise(n_outside) - 1
    )
    paired = members.withColumn("other", explode(other_ids)).filter(
        col("other") != partition_id
    )
    tile_id = least(partition_id, "other") * n_partitions + greatest(
        partition_id, "other"
    )
    return paired.select("region", "doc_id", "load", tile_id.alias("piece"))


def _join_partition(rows: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    """Find each document's matches in this partition and, if there are pivots, its cell bitmask."""
    doc_ids, first_rows, row_to_member = np.unique(
        rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    partition = _JoinPartition(rows.take(first_rows), threshold, every_link)
    members = np.arange(len(doc_ids))
    cells = np.zeros(len(rows), np.int64)
    if (pivot_rank := rows["pivot"].fill_null(0).to_numpy()).any():
        pivots = row_to_member[np.argsort(pivot_rank)[-np.count_nonzero(pivot_rank) :]]
        bitmasks = (1 << np.arange(len(pivots))) @ partition.cells(pivots, members)
        cells = bitmasks[row_to_member] * (pivot_rank == 0)
    partition.join(members)
    matched_ids = [doc_ids[partition.partners(member)] for member in row_to_member]
    new_columns = {
        "cells": cells,
        "partners": pa.array(matched_ids, pa.list_(pa.int64())),
    }
    return pa.table(
        {name: rows[name] for name in ("region", "doc_id", "load")} | new_columns
    )


class _JoinPartition:
    """Joins one task's shingle sets, either recording each link or merging its endpoints' labels."""

    def __init__(self, shingle_sets: pa.Table, threshold: Fraction, every_link: bool):
        shingles = (
            pc.list_flatten(shingle_sets["shared"]).combine_chunks().dictionary_encode()
        )
        self._shingles = shingles.indices.to_numpy()
        self._is_marked = np.zeros(len(shingles.dictionary), bool)
        self._lengths = pc.list_value_length(shingle_sets["shared"]).to_numpy()
        self._starts = lengths_to_bounds(self._lengths)
        self._bitmaps = self._as_bitmaps()
        self._sizes = shingle_sets["n_shingles"].to_numpy()
        self._ratio = threshold
        self._labels = np.arange(len(shingle_sets))
        self._links = (
            np.zeros((len(shingle_sets), len(shingle_sets)), bool)
            if every_link
            else None
        )

    def partners(self, member: int) -> np.ndarray:
        """Return linked members with a lower index, or the component label if links aren't kept."""
        if self._links is None:
            return self._labels[[member]]
        return np.flatnonzero(
            self._links[member, :member] | self._links[:member, member]
        )

    def join(self, members: np.ndarray) -> None:
        """Link similar members: recurse into cells while that prunes enough, then compare pairwise."""
        if len(members) > N_PIVOTS and np.ptp(self._labels[members]):
            cells = self.cells(
                members[np.arange(N_PIVOTS) * len(members) // N_PIVOTS], members
            )
            if (cells.sum(axis=1) ** 2).sum() <= _WORTHWHILE * len(members) ** 2:
                for cell in cells[cells.any(axis=1)]:
                    self.join(members[cell])
                return
        # Every unconnected pair has at least one member outside the largest component.
        largest_component = np.bincount(self._labels[members]).argmax()
        pending = members
        for member in members:
            if self._labels[member] != self._labels[largest_component]:
                pending = pending[pending != member]
                self._distances(
                    member, pending[self._labels[pending] != self._labels[member]]
                )

    def cells(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Return a mask per pivot of its cell's members plus boundary members from later cells."""
        distances = np.stack([self._distances(pivot, members) for pivot in pivots])
        in_window = (
            distances <= distances.min(axis=0) + 2 * float(1 - self._ratio) + 1e-9
        )
        return in_window & (np.arange(len(pivots))[:, None] <= distances.argmin(axis=0))

    def _as_bitmaps(self) -> np.ndarray | None:
        """Build one bitmap column per set, or return None if that would take more space."""
        shape = len(self._is_marked) // 64 + 1, len(self._lengths)
        if shape[0] * shape[1] > len(self._shingles):
            return None
        bitmaps, (word, bit) = np.zeros(shape, np.uint64), np.divmod(self._shingles, 64)
        member = np.repeat(np.arange(shape[1]), self._lengths)
        np.bitwise_or.at(bitmaps, (word, member), np.uint64(1) << bit.astype(np.uint64))
        return bitmaps

    def _overlaps(self, member: int, others: np.ndarray) -> np.ndarray:
        if self._bitmaps is not None:
            intersection = (
                self._bitmaps.take(others, axis=1) & self._bitmaps[:, member, None]
            )
            return np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)
        member_shingles = self._shingles[
            self._starts[member] : self._starts[member + 1]
        ]
        lengths = self._lengths[others]
        self._is_marked[member_shingles] = True
        is_shared = self._is_marked[
            self._shingles[ranges(self._starts[others], lengths)]
        ]
        self._is_marked[member_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_bounds(lengths)[:-1], dtype=np.int64
        )

    def _distances(self, member: int, others: np.ndarray) -> np.ndarray:
        overlap = self._overlaps(member, others)
        overlap[others == member] = self._sizes[member]
        union = self._sizes[member] + self._sizes[others] - overlap

        linked = others[
            self._ratio.denominator * overlap >= self._ratio.numerator * union
        ]
        if self._links is None:
            merge_mask = np.zeros(len(self._labels), bool)
            merge_mask[self._labels[linked]] = merge_mask[self._labels[member]] = True
            self._labels[merge_mask[self._labels]] = merge_mask.argmax()
        else:
            self._links[member, linked] = True
        return 1 - overlap / union
