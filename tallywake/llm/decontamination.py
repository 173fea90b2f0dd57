"""Detect exact and fuzzy matches of benchmark text in documents using q-gram lemma filtering.

If a passage of ``m`` characters occurs with at most ``k`` edits, at least ``m + 1 - q(k + 1)`` of
its q-grams are preserved, on at most ``k + 1`` adjacent diagonals. Each item's q-grams are
therefore indexed with their offsets, and a text's hits are grouped into overlapping diagonal bands.
A window of ``m`` characters slides along each band and is aligned wherever it meets this bound. No
match within the edit budget is missed, regardless of its offset in the item.

A benchmark that fits in one block is broadcast, which avoids shuffling the documents. A larger one
requires one pass over the documents per block, so no node holds more than one block at a time.
Only the matches from each pass are materialized and joined back to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tallywake.llm.arrays import (
    lengths_to_bounds,
    chunk_slices,
    ranges,
    find_run_bounds,
    chunk_texts,
    to_strings,
    unpack,
)
from tallywake.llm.corpus import repartition_if_small, temp_column_name
from tallywake.llm.groups import group_key
from tallywake.llm.tables import BENCHMARK, DOCUMENTS
from tallywake.sources.files import materialize

PASSAGES_PER_BLOCK = 40_000

_LEAKS_SCHEMA = "array<struct<item_id bigint, start bigint, end bigint, edits bigint>>"
_SPACE = ord(" ")
# A lone surrogate, which cannot occur in valid text.
_TEXT_SEPARATOR = "\ud800"
_CHUNK_BYTES = 2**20
_HITS_AT_ONCE = 2**21
_BANDS_AT_ONCE = 2**12
_SECTION_PASSAGES = 2**12


class MatchConfig(NamedTuple):
    """Match criteria. A leak is a benchmark passage with at most ``edit_share`` of it edited.

    Matching is case-insensitive, and runs of non-alphanumeric characters collapse to one space.
    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is a
    single passage, but items under ``min_chars`` are ignored because they would match by chance.
    The edit budget is capped so that at least one q-gram of a passage stays intact.
    """

    passage_chars: int = 64
    min_chars: int = 24
    edit_share: float = 0.08
    q: int = 8

    def max_edits(self, length):
        return np.minimum(
            np.int64(self.edit_share * length + 1e-9), length // self.q - 1
        )


class _QGramIndex(NamedTuple):
    """Benchmark item sections, with an inverted index from q-gram hash to section and offset."""

    item_ids: np.ndarray
    chars: np.ndarray
    bounds: np.ndarray
    hash_bits: int
    is_listed: np.ndarray
    posting_bounds: np.ndarray
    posting_sections: np.ndarray
    posting_offsets: np.ndarray


def with_benchmark_leaks(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_passages: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Add a column to ``docs(doc_id, text)`` locating passages from ``benchmark(item_id, text)``.

    The column ``name`` is a sorted array of ``(item_id, start, end, edits)``, with zero-based,
    end-exclusive code point offsets. There is one entry per leaked item, or per leaked section of
    4,096 passages for longer items. An entry spans the best match of every passage found (the
    earliest, on ties) and reports their minimum edit distance. Null and empty texts or items never
    match. Duplicate items count once. Duplicate rows and rows with nulls in other columns get no
    special handling, and all other columns are preserved.

    ``block_passages`` sets the approximate block size, measured in non-overlapping passages.
    """
    if not 0 < matching.q <= matching.min_chars <= matching.passage_chars:
        raise ValueError(
            "q, min_chars and passage_chars must be positive and in ascending order"
        )

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_table = _build_case_fold_table()
        return (_split_into_sections(batch, matching, fold_table) for batch in batches)

    items = benchmark.select(col("item_id").cast("long").alias("item_id"), "text")
    sections = items.mapInArrow(split_items, "item_id bigint, chars binary").distinct()
    sections = materialize(sections, "benchmark-sections")
    n_chars = (
        sections.agg(F.sum(octet_length("chars"))).first()[0] or 0
    ) // np.uint32().itemsize
    n_blocks = math.ceil(n_chars / (block_passages * matching.passage_chars))
    if n_blocks <= 1:
        return docs.withColumn(
            name, sort_array(_search_block(_shared(sections, matching), matching))
        )

    key_col = temp_column_name()
    leaks_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, group_key("doc_id", md5("text")))
    leaks = _search_in_passes(
        keyed_docs.select(key_col, "text"), sections, n_blocks, matching
    )
    joined = keyed_docs.join(leaks.toDF(key_col, leaks_col), key_col, "left")
    return joined.withColumn(
        name, coalesce(leaks_col, array().cast(_LEAKS_SCHEMA))
    ).drop(key_col, leaks_col)


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Summarise the ``with_benchmark_leaks`` results for each row of ``docs(doc_id, text)``."""
    texts = repartition_if_small(docs).select("doc_id", "text")
    item_ids = array_distinct("leaks.item_id")
    return with_benchmark_leaks(texts, "leaks", benchmark, **options).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(item_ids).cast("long").alias("n_items"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("fewest_edits"),
        array_min("leaks.start").alias("leak_start"),
        array_max("leaks.end").alias("leak_end"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which ``with_benchmark_leaks`` finds a leak, preserving all columns."""
    leaks_col = temp_column_name()
    annotated_docs = with_benchmark_leaks(docs, leaks_col, benchmark, **options)
    return annotated_docs.filter(size(leaks_col) == 0).drop(leaks_col)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, leak span and matching benchmark items."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def _search_in_passes(
    texts: DataFrame, sections: DataFrame, n_blocks: int, matching: MatchConfig
) -> DataFrame:
    """Search ``(key, text)`` rows block by block, returning one merged row per key with leaks."""
    texts = texts.toDF("key", "text")
    section_block_id = pmod(xxhash64("item_id", "chars"), n_blocks)
    pass_results = []
    for block_id in range(n_blocks):
        broadcast_index = _shared(
            sections.filter(section_block_id == block_id), matching
        )
        block_leaks = texts.select(
            "key",
            posexplode(_search_block(broadcast_index, matching)).alias("place", "leak"),
        )
        pass_results.append(materialize(block_leaks, "block-leaks").distinct())
        broadcast_index.destroy()
    leaks = (
        reduce(DataFrame.union, pass_results)
        .groupBy("key")
        .agg(sort_array(collect_list("leak")))
    )
    return materialize(leaks.toDF("key", "leaks"), "leaks")


def _shared(sections: DataFrame, matching: MatchConfig) -> Broadcast:
    index = _build_qgram_index(sections.toArrow(), matching.q)
    return sections.sparkSession.sparkContext.broadcast(tuple(index))


def _search_block(shared: Broadcast, matching: MatchConfig) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fold_table = _build_case_fold_table()
        for texts in batches:
            chunks = chunk_texts(texts, _CHUNK_BYTES)
            leaks = [
                _find_leaks(chunk, _QGramIndex(*shared.value), matching, fold_table)
                for chunk in chunks
            ]
            yield pa.concat_arrays(leaks)

    return search("text")


def _build_case_fold_table() -> np.ndarray:
    """Map each of the first 65,536 code points to lowercase if alphanumeric, else to a space."""
    code_points = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, range(2**16))
    ]
    code_points[ord(_TEXT_SEPARATOR)] = ord(_TEXT_SEPARATOR)
    return np.array(code_points, np.uint32)


def _normalise_text(text: str, fold_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and a mask of the original positions that were kept."""
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = fold_table.take(code_points, mode="clip")
    np.copyto(chars, code_points, where=code_points >= len(fold_table))
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return chars[keep_mask], keep_mask


def _split_into_sections(
    items: pa.RecordBatch, matching: MatchConfig, fold_table: np.ndarray
) -> pa.RecordBatch:
    """Split long items to fit in a block. Sections overlap so each passage lies fully within one."""
    row_indices = []
    sections = []
    section_size = _SECTION_PASSAGES + matching.passage_chars - 1
    for row, text in enumerate(to_strings(items["text"])):
        chars = _normalise_text(f"{text} ", fold_table)[0][:-1]
        if len(chars) >= matching.min_chars:
            starts = range(
                0, max(0, len(chars) - matching.passage_chars) + 1, _SECTION_PASSAGES
            )
            row_indices += [row] * len(starts)
            sections += [
                chars[start : start + section_size].tobytes() for start in starts
            ]
    item_ids = items["item_id"].take(pa.array(row_indices, pa.int64()))
    return pa.record_batch(
        {"item_id": item_ids, "chars": pa.array(sections, pa.binary())}
    )


def _hash_qgrams(chars: np.ndarray, q: int, hash_bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions add false positives, which alignment removes."""
    hashes = np.zeros(max(0, len(chars) - q + 1), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - hash_bits)


def _build_qgram_index(sections: pa.Table, q: int) -> _QGramIndex:
    chars, bounds = unpack(sections["chars"], np.uint32)
    n_qgrams = np.diff(bounds) - q + 1
    hash_bits = min(int(n_qgrams.sum()).bit_length() + 4, 23)
    hashes = _hash_qgrams(chars, q, hash_bits)[ranges(bounds[:-1], n_qgrams)]
    order = np.argsort(hashes)
    counts = np.bincount(hashes, minlength=2**hash_bits)
    return _QGramIndex(
        np.array(sections["item_id"].to_pylist(), object),
        chars,
        bounds,
        hash_bits,
        counts > 0,
        lengths_to_bounds(counts).astype(np.int32),
        np.repeat(np.arange(len(n_qgrams), dtype=np.int32), n_qgrams)[order],
        ranges(np.zeros_like(n_qgrams), n_qgrams).astype(np.int32)[order],
    )


def _find_leaks(
    texts: pa.Array, index: _QGramIndex, matching: MatchConfig, fold_table: np.ndarray
) -> pa.Array:
    """Search all texts at once, concatenated with separators longer than the edit budget."""
    band_stride = int(matching.max_edits(matching.passage_chars)) + 1
    strings = to_strings(texts)
    lengths = np.array([len(text) for text in strings])
    chars, keep_mask = _normalise_text(
        (_TEXT_SEPARATOR * band_stride).join(["", *strings, ""]), fold_table
    )
    raw_positions = np.flatnonzero(keep_mask)
    text_starts = lengths_to_bounds(lengths + band_stride) + band_stride

    best_matches = np.empty((6, 0), np.int64)
    for candidates in _find_candidate_passages(chars, index, matching, band_stride):
        match_chunks = [best_matches]
        for chunk in chunk_slices(
            np.ones(candidates.shape[1], np.int64), _BANDS_AT_ONCE
        ):
            matches = _align_candidates(
                chars, index, matching, candidates[:, chunk], band_stride
            )
            *_, start, end = matches
            row = (
                np.searchsorted(text_starts, raw_positions[(start + end) // 2], "right")
                - 1
            )
            match_chunks.append(np.vstack((row, matches)))
        best_matches = _select_best_matches(np.concatenate(match_chunks, axis=1))

    row, section, _, edits, start, end = best_matches
    group_starts = find_run_bounds(row * len(index.item_ids) + section)[:-1]
    row = row[group_starts]
    start = (
        raw_positions.take(np.minimum.reduceat(start, group_starts), mode="clip")
        - text_starts[row]
    )
    end = (
        raw_positions.take(np.maximum.reduceat(end, group_starts) - 1, mode="clip")
        + 1
        - text_starts[row]
    )
    columns = {
        "item_id": pa.array(index.item_ids[section[group_starts]], pa.int64()),
        "start": np.maximum(start, 0),
        "end": np.minimum(end, lengths[row]),
        "edits": np.minimum.reduceat(edits, group_starts),
    }
    leaks = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(texts) + 1)), leaks
    )


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Sort by (text, section, offset, edits, start, end) and keep the first per text and passage."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:3], prepend=-1).any(axis=0)]


def _find_candidate_passages(
    chars: np.ndarray, index: _QGramIndex, matching: MatchConfig, band_stride: int
) -> Iterator[np.ndarray]:
    """Yield section, offset and diagonal rows for passages that meet the q-gram bound in a band.

    A band is ``2 * band_stride`` diagonals wide and is identified by its first diagonal.
    """
    hashes = _hash_qgrams(chars, matching.q, index.hash_bits)
    positions = np.flatnonzero(index.is_listed.take(hashes))
    hashes = hashes[positions]
    posting_starts = index.posting_bounds[hashes]
    n_hits = index.posting_bounds[hashes + 1] - posting_starts
    section_lengths = np.diff(index.bounds)
    passage_lengths = np.minimum(section_lengths, matching.passage_chars)
    shift = int(section_lengths.max(initial=0))
    min_hits = (
        passage_lengths + 1 - matching.q * (matching.max_edits(passage_lengths) + 1)
    )
    n_bins = (len(chars) + shift) // band_stride + 2

    for chunk in chunk_slices(n_hits, _HITS_AT_ONCE):
        # Extend the chunk by one passage so all hits for a match are processed together.
        stop = np.searchsorted(
            positions, positions[chunk.stop - 1] + matching.passage_chars + band_stride
        )
        chunk = slice(chunk.start, stop)
        postings = ranges(posting_starts[chunk], n_hits[chunk])
        offsets = index.posting_offsets[postings]
        bins = (
            np.repeat(positions[chunk] + shift, n_hits[chunk]) - offsets
        ) // band_stride
        bins += index.posting_sections[postings].astype(np.int64) * n_bins
        hits = np.sort(bins * shift + offsets)
        bins = hits // shift
        run_bounds = find_run_bounds(bins)
        bins = bins[run_bounds[:-1]]
        counts = np.diff(run_bounds)
        counts[:-1] += counts[1:] * (np.diff(bins) == 1)
        bands = np.flatnonzero(counts >= min_hits[bins // n_bins])
        sections, bins = np.divmod(bins[bands], n_bins)
        band, offsets = _find_qualifying_windows(
            hits[ranges(run_bounds[bands], counts[bands])] % shift,
            counts[bands],
            min_hits[sections],
            (section_lengths - passage_lengths)[sections],
            matching.passage_chars - matching.q,
        )
        yield np.stack((sections[band], offsets, bins[band] * band_stride - shift))


def _find_qualifying_windows(
    offsets: np.ndarray,
    counts: np.ndarray,
    min_hits: np.ndarray,
    max_starts: np.ndarray,
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band and start of each window containing at least ``min_hits`` distinct offsets.

    A window covers ``[start, start + span]``. For each band, ``counts`` gives its number of
    ``offsets``, and window starts range from 0 to its ``max_starts`` entry.
    """
    hits = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | offsets)
    band, offsets = np.divmod(hits[find_run_bounds(hits)[:-1]], 2**32)
    # Group windows by first hit: each starts after the previous hit and covers the last required one.
    min_starts = np.where(np.diff(band, prepend=-1) == 0, np.roll(offsets, 1) + 1, 0)
    last_required_hit = np.arange(len(band)) + min_hits[band] - 1
    starts = np.maximum(min_starts, offsets.take(last_required_hit, mode="clip") - span)
    n_windows = np.maximum(np.minimum(offsets, max_starts[band]) + 1 - starts, 0)
    n_windows *= last_required_hit < np.searchsorted(band, band, "right")
    return np.repeat(band, n_windows), ranges(starts, n_windows)


def _align_candidates(
    chars: np.ndarray,
    index: _QGramIndex,
    matching: MatchConfig,
    candidates: np.ndarray,
    band_stride: int,
) -> np.ndarray:
    """Return section, offset, edits, start and end rows for candidates within the edit budget.

    The alignment is vectorised across bands and advances one passage character at a time. Each DP
    cell's cost is its edit count times the band width, plus the diagonal its alignment started on.
    """
    sections, offsets, diagonals = candidates
    width = 4 * band_stride
    window_starts = diagonals + offsets - band_stride
    passage_starts = index.bounds[sections] + offsets
    lengths = np.minimum(np.diff(index.bounds)[sections], matching.passage_chars)
    text = chars.take(
        window_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
    )
    cost = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(sections), axis=1)
    for i in range(lengths.max()):
        is_mismatch = text[i : i + width] != index.chars.take(
            passage_starts + i, mode="clip"
        )
        next_cost = cost + np.int32(width) * is_mismatch
        np.minimum(next_cost[:-1], cost[1:] + width, out=next_cost[:-1])
        for diag in range(1, width):
            np.minimum(
                next_cost[diag], next_cost[diag - 1] + width, out=next_cost[diag]
            )
        np.copyto(cost, next_cost, where=i < lengths)
    edits, start_diagonals = np.divmod(cost.min(axis=0), width)
    ends = window_starts + cost.argmin(axis=0) + lengths
    alignments = np.stack(
        (sections, offsets, edits, window_starts + start_diagonals, ends)
    )
    return alignments[:, edits <= matching.max_edits(lengths)]
