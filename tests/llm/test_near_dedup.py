"""Groups of near copies compared with brute force."""

from __future__ import annotations

import random

import pytest

from txnrisk.llm import near_dedup


def shingles(text: str, width: int) -> frozenset:
    words = text.lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def smallest_linked(texts: list[str], width: int, percent: int) -> list[int]:
    """For each text the smallest number reachable over links, by comparing all pairs."""
    sets = [shingles(text, width) for text in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and component[i] != component[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def near_copies() -> list[str]:
    """Made-up texts: copies of two originals with few to many changed, added and missing words, copies
    cut short, changed copies of changed copies, and texts that share only a passage."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = []
    for _ in range(2):
        original = [word() for _ in range(150)]
        for changes in [*range(12)] * 8:
            copy = list(original)
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = [word() for _ in range(rng.randrange(2))] or [word()]
            texts.append(" ".join(copy))
            if changes > 8:
                copy[rng.randrange(len(copy))] = word()
                texts.append(" ".join(copy))
        texts += [" ".join(original[:length]) for length in range(60, 150, 9)]
        texts += [" ".join(original[:70] + [word() for _ in range(rng.randrange(5, 60))]) for _ in range(30)]
    rng.shuffle(texts)
    return [*texts, texts[0], "", "one"]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    texts = near_copies()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(table, width, percent).collect()}
    expected = smallest_linked(texts, width, percent)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert 20 < len(set(expected)) < len(texts) - 100
    assert all(found[i]["n_shingles"] == len(shingles(text, width)) for i, text in enumerate(texts))
