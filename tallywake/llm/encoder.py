"""Encode a task's texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallywake.llm.arrays import (
    find_words,
    is_space,
    lower_ascii,
    pack,
    to_strings,
    unpack,
)

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128
_PROBE_TEXT = " It's  one, two.\n\tÉté... 34,5 x.y "


class Encoder:
    """Encodes each text as packed ``width``-byte token ids, followed by the end-of-text id.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster.
    This gives the same ids only if the tokenizer drops whitespace and always splits between a
    letter and a following period or comma. Tokenizers that fail a basic check of this are rejected.
    """

    def __init__(self, tokenizer_json: str, eos_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.width = 2 if max(eos_id, *vocab.values()) < 2**16 else 4
        self._end = eos_id.to_bytes(self.width, "little")
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True

        self._by_word = by_word
        self._known = self._known_ids = pa.array([], pa.binary())
        if by_word and self._from_words(pa.array([_PROBE_TEXT])) != [
            self._ids(_PROBE_TEXT).tobytes()
        ]:
            raise ValueError("this tokenizer does not encode a text word by word")

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._by_word:
            return [ids + self._end for ids in self._from_words(texts)]
        return [self._ids(text).tobytes() + self._end for text in to_strings(texts)]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, f"<u{self.width}")

    def _from_words(self, texts: pa.Array) -> list[bytes]:
        data, bounds = unpack(texts)
        follows_letter = np.roll(lower_ascii(data), 1) - np.uint8(ord("a")) < 26
        is_punct = (data == ord(".")) | (data == ord(","))
        words = find_words(
            data, bounds, ~is_space(data), cut_before=follows_letter & is_punct
        )
        ids, word_bounds = unpack(self._look_up(words.vocabulary).take(words.codes))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(word_bounds[words.bounds])
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, encoding and caching any cache misses."""
        cached_words = self._known[:_MAX_CACHED_WORDS]
        cached_ids = self._known_ids[:_MAX_CACHED_WORDS]
        # Cached words that are absent from this batch all map to an extra slot at the end.
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(cached_words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(cached_words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        strings = np.array(to_strings(words.take(misses)), object)
        is_alpha = np.fromiter(map(str.isalpha, strings), bool, len(misses))
        misses = np.concatenate((misses[is_alpha], misses[~is_alpha]))
        alpha_words = strings[is_alpha]

        batches = (
            alpha_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(alpha_words), _WORDS_PER_CALL)
        )
        encoded = [*map(self._together, batches), self._one_by_one(strings[~is_alpha])]
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        self._known = pa.concat_arrays([cached_words, words.take(misses)])
        self._known_ids = pa.concat_arrays([cached_ids, *encoded])
        return self._known_ids.take(cache_indices[:-1])

    def _together(self, alpha_words: np.ndarray) -> pa.Array:
        """Encode alphabetic words in one call if each yields exactly one end-of-word token."""
        ids = self._ids(" ".join(alpha_words))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._one_by_one(alpha_words)
        return pack(ids, np.append(0, word_ends))

    def _one_by_one(self, words: np.ndarray) -> pa.Array:
        return pa.array([self._ids(word).tobytes() for word in words], pa.binary())
