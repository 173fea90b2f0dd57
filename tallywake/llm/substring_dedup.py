"""Exact substring deduplication using suffix sorting by prefix-free parsing.

A *trigger* is a text window selected solely by its rolling hashes, and a *phrase* runs from just
after the start of one trigger to the end of the next. Every corpus suffix is therefore a phrase
suffix followed by a suffix of the parse, and these phrase suffixes are prefix-free. Corpus suffixes
can thus be sorted by dictionary suffix, with ties broken by parse suffix.

Three adaptations make this work on a cluster:

* A window is a trigger if its minimum hash is at either end, which bounds the phrase length.
  The first ``min_bytes`` of a suffix then always include its first trigger.
* Suffixes can match for ``min_bytes`` only if they share that trigger, so the sort is sharded by
  trigger, and phrases whose trigger is unique in the corpus are skipped.
* Only the first ``min_bytes`` matter, so parse suffixes are shuffled as raw bytes truncated to that
  length and need no global ranks. Comparisons use bytes, never hashes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2

from tallywake.llm.arrays import (
    lengths_to_bounds,
    pack,
    chunk_slices,
    ranges,
    find_run_bounds,
    unpack,
)
from tallywake.llm.slicing import RepeatCounts, SlicedCorpus
from tallywake.llm.tables import DOCUMENTS

MIN_BYTES = 100
SLICE_BYTES = 2**23
HOT_TRIGGER_THRESHOLD = 20_000

_HASHED_BYTES = 4
_SCAN_BYTES = 2**17
_PHRASES_PER_BATCH = 2**19
_SORT_BYTES = 2**24
_SHARDS_SCHEMA = "shard bigint, occurrences binary, repeats binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
# ``suffixes`` is a bitmask: bit d marks the suffix starting d bytes before the trigger at ``at``.
_POSITION_FIELDS = [("slice", "<i4"), ("at", "<u4"), ("suffixes", "<u8")]


class _ParseConfig(NamedTuple):
    min_bytes: int

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive triggers."""
        return min(64, (self.min_bytes + 1 - _HASHED_BYTES) // 2)

    @property
    def window(self) -> int:
        return self.min_bytes + 1 - self.gap

    @property
    def occurrence(self) -> np.dtype:
        """Record dtype for a phrase occurrence and its context; the trigger is at ``gap - 1``."""
        return np.dtype(
            [
                *_POSITION_FIELDS,
                ("doc_id", "<i8"),
                ("text", "u1", self.gap - 1 + self.min_bytes),
            ]
        )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    slice_bytes: int = SLICE_BYTES,
    hot_trigger: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Remove repeated substrings from ``docs(doc_id, text)``, treating text as UTF-8 bytes.

    Returns ``doc_id, n_bytes, spans, kept``. A byte is removed if it is part of a substring of
    ``min_bytes`` that also starts earlier in the input: in a document with a smaller id, or earlier
    in the same document (overlaps included). ``spans`` are the maximal removed ranges, with
    exclusive ends; ``kept`` holds the remaining bytes and may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows are
    deduplicated by id, null ids are dropped, and other columns are ignored. Triggers occurring more
    than ``hot_trigger`` times are spread across all shards, which does not affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    parsing = _ParseConfig(min_bytes)
    corpus = SlicedCorpus(docs, slice_bytes)
    triggers = corpus.repeats(partial(_hash_triggers, parsing))
    parse_slice = partial(_parse_slice, parsing, corpus.count, hot_trigger)
    parsed = corpus.each(parse_slice, triggers, _SHARDS_SCHEMA)
    repeats = corpus.grouped(parsed, "shard").applyInArrow(
        lambda shard: _find_shard_repeats(parsing, shard),
        "slice bigint, repeats binary",
    )
    return corpus.each(partial(_deduplicate_slice, parsing), repeats, _RESULT_SCHEMA)


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a SHA-256 of the remainder."""
    return remove_repeated_substrings(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _sliding_integer_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a zero-copy view of the ``size`` bytes at each offset as an unsigned integer."""
    return np.ndarray(max(0, len(data) - size + 1), f"<u{size}", data, strides=(1,))


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    words = _sliding_integer_view(data, 8)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= words[starts + offset]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _find_triggers(parsing: _ParseConfig, data: np.ndarray) -> np.ndarray:
    """Return the start offset of every trigger, including those that cross document boundaries."""
    starts = [np.empty(0, np.int64)]
    span = parsing.gap + 1
    for chunk_start in range(0, len(data) - parsing.window + 1, _SCAN_BYTES):
        ngrams = _sliding_integer_view(data, _HASHED_BYTES)[
            chunk_start : chunk_start + _SCAN_BYTES + parsing.gap
        ]
        hashes = ngrams * np.uint32(0x9E3779B1)
        minima, covered = hashes, 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        is_trigger = (minima == hashes[: -parsing.gap]) | (
            minima == hashes[parsing.gap :]
        )
        starts.append(chunk_start + np.flatnonzero(is_trigger))
    return np.concatenate(starts)


def _iter_phrases(
    parsing: _ParseConfig, data: np.ndarray, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield stacked trigger offsets, document indices and distances from phrase start to trigger.

    Batches are bounded in size because periodic text can have a trigger at every byte.
    """
    triggers = np.append(-1, _find_triggers(parsing, data))
    for batch_start in range(0, len(triggers), _PHRASES_PER_BATCH):
        batch = triggers[batch_start : batch_start + _PHRASES_PER_BATCH + 1]
        offsets = batch[1:]
        doc_idx = np.searchsorted(bounds, batch[1:], "right") - 1
        phrases = np.stack(
            (
                offsets,
                doc_idx,
                np.minimum(np.diff(batch) - 1, offsets - bounds[doc_idx]),
            )
        )
        yield phrases[:, offsets + parsing.window <= bounds[doc_idx + 1]]


def _hash_triggers(parsing: _ParseConfig, docs: pa.Table) -> np.ndarray:
    data, bounds = unpack(docs["text"])
    batches = (offsets for offsets, *_ in _iter_phrases(parsing, data, bounds))
    return np.concatenate(
        [_compute_fingerprints(data, offsets, parsing.window) for offsets in batches]
    )


def _iter_occurrences(
    parsing: _ParseConfig, docs: pa.Table, repeat_counts: RepeatCounts, hot_trigger: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of phrase occurrences and their shard keys, skipping unique triggers.

    To avoid skew, each suffix of a hot trigger is sharded by a hash of its own first ``min_bytes``.
    """
    data, bounds = unpack(docs["text"])
    lookback = parsing.gap - 1
    width = parsing.gap - 1 + parsing.min_bytes
    contexts = sliding_window_view(np.pad(data, (lookback, parsing.min_bytes)), width)
    columns = np.arange(-lookback, parsing.min_bytes, dtype=np.int32)

    for offsets, doc_idx, max_distance in _iter_phrases(parsing, data, bounds):
        min_distance = np.maximum(offsets + parsing.min_bytes - bounds[doc_idx + 1], 0)
        hashes = _compute_fingerprints(data, offsets, parsing.window)
        counts = repeat_counts.of(hashes)
        n_suffixes = np.maximum(max_distance + 1 - min_distance, 0) * (counts > 1)
        n_records = np.where(
            counts > hot_trigger, n_suffixes, np.minimum(n_suffixes, 1)
        )
        for chunk in chunk_slices(n_records * width, _SORT_BYTES):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_records[chunk])
            is_hot = counts[phrase_idx] > hot_trigger
            low = ranges(min_distance[chunk], n_records[chunk])
            high = np.where(is_hot, low, max_distance[phrase_idx])
            shard_keys = hashes[phrase_idx]
            shard_keys[is_hot] = _compute_fingerprints(
                data, (offsets[phrase_idx] - low)[is_hot], parsing.min_bytes
            )

            occurrences = np.empty(len(phrase_idx), parsing.occurrence)
            occurrences["slice"], occurrences["at"] = (
                docs["slice"][0].as_py(),
                offsets[phrase_idx],
            )
            occurrences["doc_id"] = docs["doc_id"].to_numpy()[doc_idx[phrase_idx]]
            occurrences["suffixes"] = (2 << high) - (1 << low)
            # Zero the bytes that no suffix covers, so identical phrases produce identical rows.
            is_covered = (columns >= -high[:, None]) & (
                columns < parsing.min_bytes - low[:, None]
            )
            occurrences["text"] = contexts[offsets[phrase_idx]] * is_covered
            yield occurrences, shard_keys


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()


def _iter_suffix_ranks(phrases: np.ndarray, lookback: int) -> Iterator[np.ndarray]:
    """Yield the ranks of the dictionary's suffixes, one suffix length at a time, shortest first."""
    ranks = np.unique(_as_byte_strings(phrases[:, lookback:]), return_inverse=True)[1]
    yield ranks
    for column in reversed(range(lookback)):
        ranks = np.unique(
            phrases[:, column].astype("i8") << 32 | ranks, return_inverse=True
        )[1]
        yield ranks


def _find_repeated_suffixes(
    parsing: _ParseConfig, occurrences: np.ndarray
) -> np.ndarray:
    """Return bitmasks of suffixes whose first ``min_bytes`` match an earlier one in this batch."""
    lookback = parsing.gap - 1
    text = occurrences["text"]
    parse_order = np.argsort(_as_byte_strings(text[:, lookback:]))
    mismatches = np.diff(text[parse_order, lookback:], axis=0) != 0
    lcp = np.append(
        0, np.where(mismatches.any(1), mismatches.argmax(1), parsing.min_bytes)
    )

    phrases = text[:, : lookback + parsing.window]
    _, first_idx, phrase_ids = np.unique(
        _as_byte_strings(phrases), return_index=True, return_inverse=True
    )
    phrase_ids = phrase_ids[parse_order]
    suffixes = occurrences["suffixes"][parse_order]
    input_rank = np.argsort(np.lexsort((occurrences["at"], occurrences["doc_id"])))[
        parse_order
    ]

    repeat_masks = np.zeros(len(occurrences), np.uint64)
    for distance, ranks in enumerate(_iter_suffix_ranks(phrases[first_idx], lookback)):
        bit = np.uint64(1 << distance)
        active_idx = np.flatnonzero(suffixes & bit)
        rank, sorted_idx = np.divmod(
            np.sort(ranks[phrase_ids[active_idx]] << 32 | active_idx), 2**32
        )
        # This is suffix array order, so suffixes that share their first min_bytes are adjacent.
        continuation = np.cumsum(lcp < parsing.min_bytes - distance)[sorted_idx]
        runs = find_run_bounds(rank << 32 | continuation)
        earliest = np.repeat(
            np.minimum.reduceat(input_rank[sorted_idx], runs[:-1]), np.diff(runs)
        )
        repeat_masks[parse_order[sorted_idx[input_rank[sorted_idx] > earliest]]] |= bit
    return repeat_masks


def _places(occurrences: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    positions = occurrences[[name for name, _ in _POSITION_FIELDS]].astype(
        _POSITION_FIELDS
    )
    positions["suffixes"] = suffixes
    return positions[suffixes != 0]


def _pack_by_key(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(keys, kind="stable")
    bounds = find_run_bounds(keys[order])
    return keys[order[bounds[:-1]]].astype(np.int64), pack(records[order], bounds)


def _parse_slice(
    parsing: _ParseConfig,
    n_shards: int,
    hot_trigger: int,
    docs: pa.Table,
    triggers: pa.Table,
) -> pa.Table:
    """Parse a slice into shard rows, resolving local duplicates first to reduce shuffle volume."""
    shards = []
    candidates = []
    local_repeats = [np.empty(0, _POSITION_FIELDS)]
    for occurrences, shard_keys in _iter_occurrences(
        parsing, docs, RepeatCounts(triggers, n_shards), hot_trigger
    ):
        repeat_masks = _find_repeated_suffixes(parsing, occurrences)
        local_repeats.append(_places(occurrences, repeat_masks))
        occurrences["suffixes"] &= ~repeat_masks
        is_candidate = occurrences["suffixes"] != 0
        shard_ids, packed = _pack_by_key(
            shard_keys[is_candidate] % n_shards, occurrences[is_candidate]
        )
        shards += shard_ids.tolist()
        candidates.append(packed)
    return pa.table(
        {
            "shard": [*shards, docs["slice"][0].as_py()],
            "occurrences": pa.concat_arrays([*candidates, pa.array([b""])]),
            "repeats": [b""] * len(shards) + [np.concatenate(local_repeats).tobytes()],
        }
    )


def _find_shard_repeats(parsing: _ParseConfig, shard: pa.Table) -> pa.Table:
    occurrences = unpack(shard["occurrences"], parsing.occurrence)[0]
    shard_repeats = _places(occurrences, _find_repeated_suffixes(parsing, occurrences))
    repeats = np.concatenate(
        (shard_repeats, unpack(shard["repeats"], _POSITION_FIELDS)[0])
    )
    return pa.table(list(_pack_by_key(repeats["slice"], repeats)), ["slice", "repeats"])


def _deduplicate_slice(
    parsing: _ParseConfig, docs: pa.Table, repeats: pa.Table
) -> pa.Table:
    data, bounds = unpack(docs["text"])
    positions = unpack(repeats["repeats"], _POSITION_FIELDS)[0]
    is_repeat = np.zeros(len(data), bool)
    for distance in range(parsing.gap):
        is_repeat[
            positions["at"][positions["suffixes"] >> distance & 1 == 1] - distance
        ] = True

    # Find runs of repeated suffixes, then merge overlapping or adjacent ranges within a document.
    edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] - 1 + parsing.min_bytes
    is_span_start = (starts > np.append(-1, ends)[:-1]) | np.isin(starts, bounds)
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    span_bounds = np.searchsorted(starts, bounds)
    doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    split_points = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    kept_bytes = np.concatenate(
        [data[start:end] for start, end in list(pairwise(split_points))[::2]]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": pack(
                kept_bytes, bounds - lengths_to_bounds(ends - starts)[span_bounds]
            ),
        }
    )
