"""A cuckoo filter over 64-bit hashes: approximate membership with deletion, at ~3 bytes per entry."""

from __future__ import annotations

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.8


class CuckooFilter:
    """Stores each entry as a 16-bit fingerprint in one of two buckets; 0 marks an empty slot.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: bytes | bytearray):
        self._buckets = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        n_buckets = (
            2
            ** int(
                len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytearray(n_buckets * _SLOTS_PER_BUCKET * 2))
        ).add(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, *bucket_indices = self._places(hashes)
        return (self._buckets[np.stack(bucket_indices)] == fingerprints[:, None]).any(
            axis=(0, 2)
        )

    def add(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if full: the filter has lost an entry and must be rebuilt."""
        randrange = random.Random(0).randrange
        for fingerprint, primary, bucket in zip(*self._places(hashes).tolist()):
            if self._replace(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, 0, fingerprint):
                    break
                slot = bucket, randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[slot] = int(self._buckets[slot]), fingerprint
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        for fingerprint, primary, alternate in zip(*self._places(hashes).tolist()):
            if not (
                self._replace(primary, fingerprint, 0)
                or self._replace(alternate, fingerprint, 0)
            ):
                raise KeyError("only what was added can be removed")

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints = (hashes >> 40) % 0xFFFF + 1
        primary = hashes % len(self._buckets)
        return np.stack((fingerprints, primary, self._other(primary, fingerprints)))

    def _other(self, bucket, fingerprint):
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % len(self._buckets)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots
