"""Tokenizer files as tasks use them, and sums of their results kept per word.

Natural text repeats its words, so tasks look up what a word encodes to instead of merging it
again. Each memory holds a bounded number of words: when full, it forgets those not met since it was
last full.
"""

from __future__ import annotations

import os
from collections.abc import Callable

MEMORY_WORDS = 500_000
LONGEST_KEPT_WORD = 200


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The tokenizer file ``name`` of ``folder`` (default: the folder TOKENIZER_DIR names),
    read where the job starts, so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Memory(dict):
    """word -> encode(word), computed at first use. Holds at most twice ``limit`` words."""

    def __init__(self, encode: Callable, limit: int = MEMORY_WORDS):
        super().__init__()
        self._encode, self._limit, self._older = encode, limit, {}

    def __missing__(self, word: str):
        value = self._older.get(word)
        if value is None:
            value = self._encode(word)
        if len(word) <= LONGEST_KEPT_WORD:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[word] = value
        return value


_per_process: dict[tuple, object] = {}


def once_per_process(key: tuple, make: Callable):
    """``make()``, called once per worker process for ``key`` and kept for later tasks."""
    if key not in _per_process:
        _per_process[key] = make()
    return _per_process[key]


# The visible stand-in for each byte in byte-level vocabularies: printable Latin-1 characters
# stand for themselves, the other bytes take the characters from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SYMBOLS = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_OTHERS)}
SYMBOL_BYTES = {symbol: b for b, symbol in BYTE_SYMBOLS.items()}


def byte_symbols(text: str) -> str:
    """The UTF-8 bytes of ``text`` in a byte-level vocabulary's symbols."""
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)
