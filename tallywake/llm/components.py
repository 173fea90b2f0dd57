"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tallywake.llm.groups import join_groups
from tallywake.sources.files import materialize

_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for each id connected to another in a two-column edge list.

    A component is labeled by its smallest id, and edges always point to the smaller id. Each
    iteration contracts each task's edges into stars, then rewires every edge to its endpoints'
    smallest neighbors, roughly halving path lengths. Every iteration is materialized, so losing an
    executor requires recomputing at most one.
    """
    while True:
        src, dst = edges.columns
        directed_edges = edges.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("target")
        )
        directed_edges = directed_edges.filter(col("node") != col("target"))
        directed_edges = materialize(
            directed_edges.mapInArrow(_contract_to_stars, "node bigint, target bigint"),
            "links",
        )

        self_loops = directed_edges.select(col("target").alias("node"), "target")
        nodes = (
            directed_edges.union(self_loops)
            .groupBy("node")
            .agg(
                F.min("target").alias("least"),
                (F.min("target") == F.max("target")).alias("is_settled"),
                count("*").alias("degree"),
            )
        )
        nodes = materialize(nodes, "nodes")
        if nodes.filter(~col("is_settled")).count() == 0:
            return nodes.select(
                col("node").alias("doc_id"), col("least").alias("component_id")
            )

        next_hops = nodes.select(
            col("node").alias("target"), col("least").alias("next"), "degree"
        )
        joined_edges = join_groups(directed_edges, nodes, "node", "degree").drop(
            "degree"
        )
        joined_edges = join_groups(joined_edges, next_hops, "target", "degree")
        is_min_neighbor = col("target") == col("least")
        edges = joined_edges.select(
            when(is_min_neighbor, col("node")).otherwise(col("least")), "next"
        )
        edges = edges.toDF("a", "b")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each id directly to the smallest id in its local component, preserving connectivity."""
    while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = np.stack(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(buffered_batches).columns
            ]
        )
        ids, edges = np.unique(edges.astype(np.int64), return_inverse=True)
        edges = edges.reshape(2, -1)
        root = np.arange(len(ids))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges[:, root[edges[0]] != root[edges[1]]]]
        leaves = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.record_batch({"node": ids[leaves], "target": ids[root[leaves]]})
