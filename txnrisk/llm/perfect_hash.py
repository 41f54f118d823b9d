"""A minimal perfect hash: every known key has its own number, and no number is left free."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnrisk.llm.shingles import mixed


def _hashes(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes ^ mixed(np.full(1, level, np.uint64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers from 0 for distinct keys, kept in ``keys`` in the order of their numbers.

    Keys that have a place of a level's table to themselves are numbered there, the others go on to the
    next, smaller level. The stored keys tell known from unknown ones exactly.
    """

    def __init__(self, keys: Sequence[bytes]):
        self._seed = 0
        while len(np.unique(hashes := _hashes(keys, self._seed))) < len(keys):
            self._seed += 1
        self._levels, order, left = [], [], np.arange(len(keys))
        while len(left):
            places = _places(hashes[left], len(self._levels), len(left))
            alone = np.bincount(places, minlength=len(left))[places] == 1
            numbers = np.full(len(left), -1, np.int32)
            numbers[places[alone]] = np.arange(alone.sum()) + sum(map(len, order))
            self._levels.append(numbers)
            order.append(left[alone])
            left = left[~alone]
        self.keys = pa.array(keys, pa.binary()).take(pa.array(np.concatenate([np.zeros(0, np.int64), *order])))

    def __len__(self) -> int:
        return len(self.keys)

    def numbers(self, keys: Sequence[bytes]) -> np.ndarray:
        """The number of each key, -1 for those not known."""
        found, left, hashes = np.full(len(keys), -1, np.int64), np.arange(len(keys)), _hashes(keys, self._seed)
        for level, numbers in enumerate(self._levels):
            here = numbers[_places(hashes[left], level, len(numbers))]
            found[left[here >= 0]] = here[here >= 0]
            left = left[here < 0]
        stored = self.keys.take(pa.array(found, mask=found < 0))
        return np.where(pc.fill_null(pc.equal(stored, pa.array(keys, pa.binary())), False).to_numpy(zero_copy_only=False), found, -1)
