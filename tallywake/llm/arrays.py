"""Convert between Arrow columns and flat NumPy arrays inside a task.

A ragged column is stored as a flat array of values plus *bounds* (row offsets): row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**21


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size exceeds ``limit`` by at most the size of their last row."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
        )
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``limit`` bytes to cap the size of derived arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        texts[row_slice] for row_slice in chunk_slices(sizes + limit // 4096, limit)
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from values and bounds; the inverse of ``unpack``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
        0x20
    )


class TokenizedTexts(NamedTuple):
    """Byte ranges and vocabulary indices of the words in a batch of texts."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def find_words(
    data: np.ndarray,
    bounds: np.ndarray,
    in_word: np.ndarray,
    cut_before: np.ndarray | None = None,
) -> TokenizedTexts:
    """Tokenize into maximal runs of ``in_word`` bytes, split at row bounds and ``cut_before``."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    if cut_before is not None:
        is_boundary[:-1] |= cut_before
    run_bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[run_bounds[:-1]])
    encoded = pack(data, run_bounds).take(word_indices).dictionary_encode()
    starts = run_bounds[word_indices]
    return TokenizedTexts(
        starts,
        run_bounds[word_indices + 1],
        np.searchsorted(starts, bounds),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
