"""The transaction-date rule against a direct Python statement of it, over many generated
texts: valid and impossible calendar values, both separators, fractions, padding and junk."""

from __future__ import annotations

import datetime as dt
import random
import re

from txnrisk.functions import parse_transaction_date

PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?")


def expected(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not PATTERN.fullmatch(t):
        return None
    try:
        day = dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
        if len(t) == 10:
            return dt.datetime(day.year, day.month, day.day)
        hh, mm, ss = int(t[11:13]), int(t[14:16]), int(t[17:19])
        frac = t[20:] if len(t) > 19 else ""
        micros = int((frac + "000000")[:6]) if frac else 0
        return dt.datetime(day.year, day.month, day.day, hh, mm, ss, micros)
    except ValueError:
        return None


def candidates(n=3000, seed=3):
    rng = random.Random(seed)
    out = [None, "", " ", "nope", "2026-03-01", "2026-02-29", "2024-02-29", "2026-13-01", "2026-00-10",
           "2026-04-31", "2026-03-01 24:00:00", "2026-03-01 23:60:00", "2026-03-01 23:59:60",
           "2026-03-01T00:00:00.5", "2026-03-01 00:00:00.", "2026-3-01", "31/03/2026 10:00",
           "2026-03-01  10:00:00", "2026-03-01t10:00:00", " 2026-03-01 10:00:00 ", "\t2026-03-01\n"]
    for _ in range(n):
        y = rng.choice([1900, 1999, 2024, 2026, 9999, rng.randint(1000, 9999)])
        m = rng.choice([0, 1, 2, 3, 4, 12, 13, rng.randint(1, 12)])
        d = rng.choice([0, 1, 28, 29, 30, 31, 32, rng.randint(1, 31)])
        text = f"{y:04d}-{m:02d}-{d:02d}"
        if rng.random() < 0.7:
            sep = rng.choice([" ", "T", " ", "_"])
            h, mi, s = rng.choice([0, 12, 23, 24, rng.randint(0, 23)]), rng.choice([0, 59, 60]), rng.choice([0, 59, 60])
            text += f"{sep}{h:02d}:{mi:02d}:{s:02d}"
            if rng.random() < 0.4:
                text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 6)))
        if rng.random() < 0.2:
            text = rng.choice([" ", "  ", "\t"]) + text + rng.choice(["", " ", "\n"])
        out.append(text)
    return out


def test_parse_rule_matches_python(spark):
    texts = candidates()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_transaction_date("s").alias("p")).collect()}
    bad = []
    for i, t in enumerate(texts):
        want = expected(t)
        have = got[i]
        if have is not None and have.tzinfo is not None:
            have = have.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if want != have:
            bad.append((t, want, have))
    assert not bad, bad[:5]
