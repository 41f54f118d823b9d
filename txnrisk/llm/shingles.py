"""Word shingles of texts, and sketches of shingle sets, as numbers."""

from __future__ import annotations

import numpy as np
import xxhash

BLOCK = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_rng = np.random.default_rng(11)
_BYTE_VALUES = _rng.integers(0, 1 << 64, 256, np.uint64)
_PLACE_FACTORS = _rng.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_BASE = int(_PLACE_FACTORS[-1])
_POWERS = np.cumprod(np.full(BLOCK + 1, _BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64))
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_IS_WORD = np.array([byte not in _WHITE_SPACE for byte in range(256)])


def _block_words(block: bytes) -> np.ndarray:
    data = np.frombuffer(block, np.uint8)
    in_word = np.concatenate([[False], _IS_WORD[data], [False]])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _POWERS[:len(data)])])
    return mixed((sums[end] - sums[start]) * _INVERSE_POWERS[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word, words being what lies between ASCII white space. Works through
    long texts in blocks that end after white space; only a word longer than a block is hashed
    by itself."""
    parts, at = [], 0
    while len(text) - at > BLOCK:
        cut = max(text.rfind(bytes([c]), at, at + BLOCK) for c in _WHITE_SPACE) + 1
        if cut > 0:
            parts.append(_block_words(text[at:cut]))
        else:
            found = [i for c in _WHITE_SPACE if (i := text.find(bytes([c]), at)) >= 0]
            cut = min(found, default=len(text))
            parts.append(np.array([xxhash.xxh3_64_intdigest(text[at:cut])], np.uint64))
        at = cut
    parts.append(_block_words(text[at:]))
    return np.concatenate(parts)


class Shingler:
    """Turns a text into the sorted hashes of its distinct shingles of ``width`` words.

    Words are what lies between ASCII white space, with A-Z lower-cased. A text with fewer
    words is one shingle; one without words has none.
    """

    def __init__(self, width: int):
        self._width = width

    def hashes(self, text: str | None) -> np.ndarray:
        words = word_hashes((text or "").encode().lower())
        if not len(words):
            return words
        width = min(self._width, len(words))
        n = len(words) - width + 1
        shingles = np.full(n, width, np.uint64)
        for i in range(width):
            shingles += words[i:i + n] * _PLACE_FACTORS[i]
        shingles = np.sort(mixed(shingles))
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


class MinHash:
    """Samples of a set of hashes: two sets agree in each sample with a chance equal to their
    similarity (intersection over union)."""

    def __init__(self, samples: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self._flip = rng.integers(0, 1 << 32, samples, np.uint32)[:, None]
        self._factor = rng.integers(0, 1 << 32, samples, np.uint32)[:, None] | np.uint32(1)
        self._number = mixed(np.arange(1, samples + 1, dtype=np.uint64))

    def samples(self, hashes: np.ndarray) -> np.ndarray:
        """The samples, each made distinct from equal values at other places."""
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._flip), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(high), 1024):
            block = self._flip ^ high[at:at + 1024]
            block *= self._factor
            np.minimum(least, block.min(axis=1), out=least)
        return mixed(least.astype(np.uint64) ^ self._number)


def band_hashes(samples: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit hash per band of ``rows`` samples."""
    by_band = samples.reshape(-1, rows)
    band = np.arange(len(by_band), dtype=np.uint64)
    for column in by_band.T:
        band = mixed(band * GOLDEN + column)
    return band.view(np.int64)


def odd_sketch(samples: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap, as signed 64-bit numbers, in which every sample flips the bit it hashes to.

    Equal samples cancel in the XOR of two sketches, so its ones tell how many samples differ.
    """
    flips = np.bincount((samples % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
