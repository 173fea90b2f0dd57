"""Word shingle sets and candidate blocking for near-duplicate detection.

Uses prefix filtering: with shingles sorted by ascending frequency, two sets that meet the
similarity threshold must share a shingle in their prefixes. For most documents the prefix shingles
are unique in the corpus, which rules out any match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, posexplode

from tallywake.llm.arrays import (
    find_words,
    is_space,
    lower_ascii,
    find_run_bounds,
    chunk_texts,
    unpack,
)
from tallywake.llm.components import connected_components
from tallywake.llm.groups import join_groups
from tallywake.llm.slicing import RepeatCounts, SlicedCorpus
from tallywake.sources.files import materialize

_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shared array<bigint>"
)


class ShingleSets:
    """The shingle sets of a corpus, materialized to shared storage.

    ``distinct`` has one ``doc_id, n_shingles, shared`` row per distinct candidate set, keyed by its
    smallest document id. ``shared`` lists the 64-bit hashes of the set's non-unique shingles in
    ascending order of frequency.
    """

    def __init__(self, docs: DataFrame, k: int, threshold: Fraction, slice_bytes: int):
        corpus = SlicedCorpus(docs, slice_bytes)
        self._threshold = threshold
        repeats = corpus.repeats(
            lambda batch: np.concatenate(list(_compute_shingle_sets(batch, k)))
        )
        profile_fn = partial(_profile_slice, k, threshold, corpus.count)
        self._profiles = materialize(
            corpus.each(profile_fn, repeats, _PROFILES_SCHEMA), "shingles"
        )

        self._linkable = self._profiles.filter(col("digest").isNotNull())
        by_digest = self._linkable.groupBy("digest")
        canonical = by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies")
        )
        self._firsts = materialize(canonical, "equal-sets")
        with_shared = self._linkable.filter(col("shared").isNotNull()).drop("digest")
        self.distinct = materialize(
            with_shared.join(self._firsts, "doc_id", "semi"), "distinct-sets"
        )

    def neighbourhoods(self) -> DataFrame:
        """Return ``doc_id, component_id``: disjoint blocks of sets with no matches across blocks."""
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("n_shingles")
        min_overlap = expr(
            f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
        postings = self.distinct.select(
            "doc_id",
            size,
            F.size("shared").cast("long").alias("n_shared"),
            prefix.alias("rarest"),
        ).select(
            "doc_id", size, "n_shared", posexplode("rarest").alias("place", "shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("hub"),
            F.min(size).alias("smallest"),
            count("*").alias("n"),
        )
        shingle_stats = materialize(shingle_stats.filter(col("n") > 1), "rare-shingles")
        # Positional filter: two sets can only overlap from their first common shingle onward.
        n_remaining = col("n_shared") - col("place")
        can_overlap = (numerator + denominator) * n_remaining >= numerator * (
            size + col("smallest")
        )
        edges = join_groups(postings, shingle_stats, "shingle", "n").filter(can_overlap)
        return connected_components(edges.select("doc_id", "hub"))

    def documents_in(self, components: DataFrame) -> DataFrame:
        """Map each document to its set's component; an unassigned set forms its own component."""
        set_components = self._firsts.join(components, "doc_id", "left").select(
            "digest",
            "n_copies",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        assigned = join_groups(
            self._linkable, materialize(set_components, "classes"), "digest", "n_copies"
        )
        singletons = self._profiles.filter(col("digest").isNull())
        columns = ["doc_id", "n_shingles"]
        return assigned.select(*columns, "component_id").union(
            singletons.select(*columns, "doc_id")
        )


def _compute_shingle_sets(docs: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(str(n)) | 1 for n in range(k)], np.uint64
    )
    for texts in chunk_texts(docs["text"]):
        data, bounds = unpack(texts)
        words = find_words(lower_ascii(data), bounds, ~is_space(data))
        hashes = words.hashes()
        shingles = np.zeros(max(0, len(hashes) - k + 1), np.uint64)
        for offset, multiplier in enumerate(multipliers):
            shingles += hashes[offset : offset + len(shingles)] * multiplier
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= k:
                doc_shingles = np.sort(shingles[start : end - k + 1])
                yield doc_shingles[find_run_bounds(doc_shingles)[:-1]]
            elif end > start:
                yield (hashes[start:end] * multipliers[: end - start]).sum(
                    keepdims=True
                )
            else:
                yield hashes[:0]


def _profile_slice(
    k: int, threshold: Fraction, n_buckets: int, docs: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Build the shingle profile of each document in a slice.

    ``digest`` is set only for candidate sets, and ``shared`` only on their first occurrence.
    """
    repeat_counts = RepeatCounts(repeats, n_buckets)
    seen = set()
    sizes, digests, shared_lists = [], [], []
    for shingles in _compute_shingle_sets(docs, k):
        counts = repeat_counts.of(shingles)
        digest = None
        shared = None
        n_shared = np.count_nonzero(counts > 1)
        if n_shared >= max(1, math.ceil(threshold * len(shingles))):
            digest = xxhash.xxh3_128_digest(shingles)
            if digest not in seen:
                shared = shingles[np.argsort(counts, kind="stable")[-n_shared:]].view(
                    np.int64
                )
            seen.add(digest)
        sizes.append(len(shingles))
        digests.append(digest)
        shared_lists.append(shared)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
        }
    )
