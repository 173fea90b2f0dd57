"""Tokenization, leetspeak normalization and context-aware scoring of toxic lexicon matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallywake.llm.arrays import find_words, lower_ascii, unpack

# Cue words for reported speech and second-person address.
REPORTING_CUES = frozenset(
    "called calling insult phrase quote quoted said says slur term word words wrote".split()
)
SECOND_PERSON_CUES = frozenset("u ur you your youre yourself".split())

# Leetspeak characters and the letters they replace.
_DISGUISES = b"013457@$!"
_DISGUISED = b"oieastasi"
_IN_WORD_SYMBOLS = b"@$!*"
_QUOTATION_MARKS = '"«»“”„'

_CUE_WINDOW_WORDS = 4
_MAX_QUOTATION_BYTES = 400
_PASSAGE_WORDS, _CLUSTER_WORDS = 400, 50
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 2.0


class TextContext:
    """A batch of texts tokenized into lowercase words.

    A symbol is treated as part of a word only when it precedes a letter or digit.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = data, bounds = unpack(texts)
        lower = lower_ascii(data)
        in_word = (lower - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        # Treat Latin-1 symbols, general punctuation and CJK punctuation as separators.
        for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            in_word.put(
                self._find(prefix)[:, None] + np.arange(length), False, mode="clip"
            )
        symbol_offsets = np.concatenate(
            [self._find(bytes([byte])) for byte in _IN_WORD_SYMBOLS]
        )
        symbol_offsets = symbol_offsets[~np.isin(symbol_offsets + 1, bounds)]
        in_word[symbol_offsets] = in_word[symbol_offsets + 1]

        self.words = find_words(lower, bounds, in_word)
        leet_table = bytes.maketrans(_DISGUISES, _DISGUISED)
        vocab_bytes = b"\n".join(
            [*self.words.vocabulary.to_numpy(zero_copy_only=False), b""]
        )
        self.vocabulary = (
            vocab_bytes.translate(leet_table)
            .decode(errors="replace")
            .lower()
            .split("\n")[:-1]
        )

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the row index of the text that contains it."""
        return np.searchsorted(self.words.bounds, word_indices, "right") - 1

    def scores(self, vocab_probs: np.ndarray) -> np.ndarray:
        """Return the toxicity probability of each text's highest-scoring passage.

        ``vocab_probs`` holds the context-free probability of each vocabulary word. A hit is
        down-weighted if it is in quotation marks, on a line starting with ``>``, or preceded by a
        reporting cue. Otherwise, a nearby second-person cue doubles its weight. False positives
        rarely cluster, so when two different words match close together, the weaker hit is counted
        again unless either is quoted or reported. Taking the maximum over passages keeps long texts
        from diluting abuse or accumulating false positives.
        """
        hits = np.flatnonzero((vocab_probs > 0)[self.words.codes])
        rows = self.rows_of(hits)
        text_starts = self.words.bounds[rows]
        text_ends = self.words.bounds[rows + 1]
        window_starts = np.maximum(hits - _CUE_WINDOW_WORDS, text_starts)
        is_quoted = self._is_quoted(self.words.starts[hits])
        is_reported = self._has_cue(REPORTING_CUES, window_starts, hits)
        is_addressed = self._has_cue(
            SECOND_PERSON_CUES,
            window_starts,
            np.minimum(hits + _CUE_WINDOW_WORDS + 1, text_ends),
        )

        probs = (
            vocab_probs[self.words.codes[hits]]
            * _QUOTED**is_quoted
            * _REPORTED**is_reported
        )
        is_direct = ~is_quoted & ~is_reported
        evidence = -np.log1p(-probs) * _ADDRESSED ** (is_addressed & is_direct)
        # Use fixed-point integers so a text's sums do not depend on the other texts in its batch.
        evidence = np.rint(evidence * 1e6).astype(np.int64)
        prefix_sums = np.append(
            0, np.cumsum(evidence + self._support(hits, rows, evidence * is_direct))
        )
        passage_ends = np.searchsorted(
            hits, np.minimum(hits + _PASSAGE_WORDS, text_ends)
        )
        max_evidence = np.zeros(len(self._bounds) - 1, np.int64)
        np.maximum.at(max_evidence, rows, prefix_sums[passage_ends] - prefix_sums[:-1])
        return 1 - np.exp(-max_evidence / 1e6)

    def _support(
        self, hits: np.ndarray, rows: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Return the co-occurrence bonus for each hit.

        A hit that closely follows a hit on a different word gets the smaller of their evidence
        values. All other hits get 0.
        """
        is_close = (np.diff(hits) < _CLUSTER_WORDS) & (np.diff(rows) == 0)
        is_different_word = np.diff(self.words.codes[hits]) != 0
        bonus = np.zeros_like(evidence)
        bonus[1:] = np.minimum(evidence[1:], evidence[:-1]) * (
            is_close & is_different_word
        )
        return bonus

    def _find(self, pattern: bytes) -> np.ndarray:
        starts = np.flatnonzero(self._data == pattern[0])
        for offset, byte in enumerate(pattern[1:], start=1):
            starts = starts[self._data.take(starts + offset, mode="clip") == byte]
        return starts

    def _has_cue(
        self, cues: frozenset[str], starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        is_cue = np.fromiter(
            map(cues.__contains__, self.vocabulary), bool, len(self.vocabulary)
        )
        cue_indices = np.flatnonzero(is_cue[self.words.codes])
        return np.searchsorted(cue_indices, stops) > np.searchsorted(
            cue_indices, starts
        )

    def _is_quoted(self, offsets: np.ndarray) -> np.ndarray:
        line_starts = np.union1d(self._find(b"\n") + 1, self._bounds)
        line = np.searchsorted(line_starts, offsets, "right") - 1
        quotes = [self._find(mark.encode()) for mark in _QUOTATION_MARKS]
        quotes = np.sort(np.concatenate([*quotes, [len(self._data)]]))
        next_quote = np.searchsorted(quotes, offsets)
        is_open = (next_quote - np.searchsorted(quotes, line_starts[line])) % 2 == 1
        limit = np.minimum(
            line_starts[line + 1], quotes[next_quote - 1] + _MAX_QUOTATION_BYTES
        )
        return is_open & (quotes[next_quote] < limit) | (
            self._data[line_starts[line]] == ord(">")
        )
