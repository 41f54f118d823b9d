"""SimHash fingerprints against a bit-by-bit count, and their links against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from tests.llm.test_operators import BASE, TEXTS
from txnrisk.llm import simhash_dedup


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(numbers: list[int]) -> list[int]:
    """For each number the place of the first one that steps of at most three bits reach."""
    group = [*range(len(numbers))]
    for i, a in enumerate(numbers):
        for j, b in enumerate(numbers[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame([*rows, rows[0], (None, BASE, None)], "doc_id long, text string, bits string")
    found = simhash_dedup.simhash_duplicates(table).collect()
    expected = [plain_fingerprint(text) for text in TEXTS]
    group = components(expected)
    assert len(found) == len(TEXTS) + 2
    for r in found:
        i = r["doc_id"] or 0
        assert (int(r["fingerprint"], 16), r["component_id"]) == (expected[i], group[i])
    assert simhash_dedup.simhash_duplicates(table.limit(0)).count() == 0


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = simhash_dedup.fingerprint(text)
    monkeypatch.setattr(simhash_dedup, "BLOCK", 64)
    assert simhash_dedup.fingerprint(text) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [8, 64])
def test_no_link_is_lost_in_crowded_buckets(spark, monkeypatch, crowded):
    """Fingerprints around a few centres, so that many share a chain, and pairs at every distance."""
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    numbers = set()
    for centre in rng.integers(0, 1 << 64, 3, np.uint64):
        for _ in range(150):
            flips = rng.choice(64 if rng.random() < 0.5 else 9, rng.integers(0, 7), replace=False)
            numbers.add(int(centre) ^ sum(1 << int(bit) for bit in flips))
    signed = {n - (1 << 64) if n >> 63 else n: n for n in numbers}
    table = spark.createDataFrame([(s,) for s in signed], "bits long")
    found = {frozenset((signed[r["a"]], signed[r["b"]])) for r in simhash_dedup.similar_fingerprints(table).collect()}
    assert found == {frozenset((a, b)) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 3}
