"""A run-length index of short strings that finds their repeated windows.

The strings' suffixes are sorted and turned into a Burrows-Wheeler transform, the characters
before each suffix. Where that character stays the same from one suffix to the next, their
match is one longer a position earlier, so match lengths are measured only where a run of equal
characters ends. Streaming through the text, all other lengths follow by counting down.
"""

from __future__ import annotations

import numpy as np

SYMBOLS_AT_ONCE = 7  # of 9 bits each: a byte plus one, or 0 after the end


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of the rows of ``symbols``, in order; row by row, and
    equal suffixes in the order of their rows. Rows are padded with 0.

    Suffixes are sorted by their first symbols. Those still tied are then sorted again by what the suffixes
    behind these symbols have come to, which doubles the length known each time."""
    rows, width = symbols.shape
    padded = np.zeros((rows, width + SYMBOLS_AT_ONCE), np.int64)
    padded[:, :width] = symbols
    key = np.zeros((rows, width), np.int64)
    for i in range(SYMBOLS_AT_ONCE):
        key = (key << 9) | padded[:, i:i + width]
    order, rank = np.argsort(key, axis=None), np.zeros(rows * width, np.int64)

    def ties(places: np.ndarray, ordered: np.ndarray) -> np.ndarray:
        """Rank the suffixes at ``places`` of the order by where equals of theirs begin; returns the places still tied."""
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank[order[places]] = places[np.flatnonzero(new)][np.cumsum(new) - 1]
        return places[~(new & np.concatenate([new[1:], [True]]))]

    empty = int((symbols == 0).sum())
    order[:empty] = np.flatnonzero(symbols == 0)
    places = np.arange(empty, len(order))
    tied, known = ties(places, key.ravel()[order[places]]) if len(places) else places, SYMBOLS_AT_ONCE
    while len(tied) and known < width:
        start = order[tied]
        after = np.where(start % width + known < width, rank[np.minimum(start + known, len(rank) - 1)], 0)
        key = rank[start] * (len(rank) + 1) + after
        again = np.argsort(key)
        order[tied] = start[again]
        tied, known = ties(tied, key[again]), 2 * known
    start = order[tied]
    order[tied] = start[np.argsort(rank[start] * len(rank) + start)]
    return order


def match_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, the length of its match with the one before it."""
    rows, width = symbols.shape
    flat = symbols.ravel()
    before = np.where(order % width > 0, flat[order - 1], -1 - order // width)
    run_start = np.concatenate([[True], before[1:] != before[:-1]])
    here, there = order[run_start][1:], order[np.flatnonzero(run_start)[1:] - 1]
    padded = np.concatenate([flat, np.zeros(width, flat.dtype)])
    length, going = np.zeros(len(here), np.int64), np.arange(len(here))
    while len(going):
        a, b = here[going] + length[going], there[going] + length[going]
        inside = (a // width == here[going] // width) & (b // width == there[going] // width)
        going = going[inside & (padded[a] == padded[b]) & (padded[a] != 0)]
        length[going] += 1
    # Matches that end at e reach e - p from every later position p up to there.
    ends = np.zeros(rows * width, np.int64)
    ends[here] = here + length
    streamed = np.maximum.accumulate(ends.reshape(rows, width), axis=1).ravel() - np.arange(rows * width)
    return np.maximum(streamed, 0)[order]


def repeated_windows(strings: list[bytes], window: int) -> list[np.ndarray]:
    """Per string, the starts of its windows of ``window`` bytes that an earlier string has, or
    the same string at an earlier start."""
    width = max(map(len, strings)) + 1
    symbols = np.zeros((len(strings), width), np.int16)
    for row, string in zip(symbols, strings):
        row[:len(string)] = np.frombuffer(string, np.uint8)
        row[:len(string)] += 1
    order = sorted_suffixes(symbols)
    long = match_lengths(symbols, order) >= window
    group = np.cumsum(~long)
    first = np.full(group[-1] + 1, symbols.size, np.int64)
    np.minimum.at(first, group, order)
    again = np.zeros(symbols.size, bool)
    again[order[order != first[group]]] = True
    return [np.flatnonzero(row) for row in again.reshape(symbols.shape)]
