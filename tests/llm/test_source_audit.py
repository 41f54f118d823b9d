"""The comparison of sources against a plain count with Python's whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.test_operators import WORDS
from txnrisk.llm import source_audit
from txnrisk.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, item string, n string"


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    result = set()
    for lang, sources in counts.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        together = sum(sources.values(), Counter())

        def share(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p, q = {s: share(c) for s, c in sources.items()}, share(together)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            result |= {(lang, s, "pair", item, -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)}
            result |= {(lang, s, "term", item, -v, i) for i, (v, item) in enumerate(sorted(terms)[:top], 1)}
    return result


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    words = [*WORDS, "Été", "naïve", "東京", "It's", "x1y", "K"]
    rows = [(i, " ".join(rng.choice(words[i % 5:], 12)) + f" once{'abcdefgh'[i % 8]}" * (i % 3), "en" if i % 4 else "fr", f"s{i % 7}", None, None) for i in range(120)]
    return rows + rows[:9] + [(500, None, None, None, None, None), (501, "", "en", "empty", None, None), (502, "few words", "de", "a", None, None), (503, "here", "de", "b", None, None)]


@pytest.mark.parametrize("small", [False, True])
def test_audit(spark, monkeypatch, small):
    if small:  # several shards, passes and pieces, and counts handed on often
        for name, value in {"SHARD_TERMS": 4, "BROADCAST_TERMS": 9, "COMPARED_TERMS": 2, "HELD_TERMS": 3, "HELD_SLOTS": 3}.items():
            monkeypatch.setattr(source_audit, name, value)
    rows = made_up_rows()
    found = source_audit.source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=10, top_terms=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_audit(rows, 10, 5))


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 3 * 10 ** 14]), 10 ** 15 + 7
    assert source_audit.shares(counts, np.array(total), 12).tolist() == [1 + 10 ** 9 * (int(c) + 2) // (total + 24) for c in counts]


def test_perfect_hash():
    keys = [f"key{i}".encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.numbers(keys)) == [*range(5000)] and table.keys.take(table.numbers(keys)).to_pylist() == keys
    assert set(table.numbers([f"other{i}".encode() for i in range(5000)])) == {-1} and len(PerfectHash([])) == 0
