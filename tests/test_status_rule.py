"""The status-reading rule against a direct Python statement of it, over generated
spellings (made up for the test): case, surrounding white space, inner spaces."""

from __future__ import annotations

import random

from txnrisk.functions import known_status
from txnrisk.functions.status import BRONZE_STATUSES


def expected(text):
    if text is None:
        return None
    key = text.strip(" \t\n\r\f\v").replace(" ", "_").upper()
    return {s.upper(): s for s in BRONZE_STATUSES}.get(key)


def spellings(n=2000, seed=4):
    rng = random.Random(seed)
    words = ["Approved", "Pending", "Flagged_Review", "Flagged Review", "Flagged  Review", "Declined",
             "Flagged_Review_Escalated", "", "Approve", "Pending_", "_Pending"]
    out = [None]
    for _ in range(n):
        w = rng.choice(words)
        w = "".join(c.upper() if rng.random() < 0.3 else c.lower() if rng.random() < 0.3 else c for c in w)
        out.append(rng.choice(["", " ", "  ", "\t"]) + w + rng.choice(["", " ", "\n", "  "]))
    return out


def test_status_rule_matches_python(spark):
    texts = spellings()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["k"] for r in df.select("i", known_status("s").alias("k")).collect()}
    bad = [(t, expected(t), got[i]) for i, t in enumerate(texts) if expected(t) != got[i]]
    assert not bad, bad[:5]
