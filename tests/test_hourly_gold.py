"""Hourly gold rebuilt from all landed rows, against a plain loop over the landings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from txnrisk.plans import hourly_gold
from txnrisk.schemas import LANDING
from txnrisk.sources.lakehouse import Lakehouse

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def made_up_landing() -> list[tuple]:
    """Rows landing hours to days after their transaction, some with a date far ahead or none."""
    rng, rows = random.Random(6), []
    for i in range(600):
        landed = START + dt.timedelta(hours=6 * rng.randrange(60))
        event = landed - dt.timedelta(minutes=rng.choice([rng.randrange(600), rng.randrange(9000)]))
        event += dt.timedelta(days=40) if i % 50 == 0 else dt.timedelta(0)
        text = None if i % 37 == 0 else event.strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i if i % 9 else None, 1, 0.5, rng.choice([1.25, 2.5, float("nan"), None]), text, rng.choice(["Approved", None]), "f.csv", landed))
    return rows + rows[:30]


def plain_comparison(rows: list[tuple]) -> dict:
    clock, counts = dt.datetime.min, defaultdict(lambda: [0, 0])
    open_before = lambda hour: clock < hour + 49 * HOUR
    for landed in sorted({r[7] for r in rows}):
        here = [(dt.datetime.fromisoformat(r[4]), r[5]) for r in rows if r[7] == landed and r[4]]
        for event, status in here:
            hour = event.replace(minute=0, second=0)
            counts[hour, status][0] += 1
            counts[hour, status][1] += event <= landed + dt.timedelta(days=1) and open_before(hour)
        clock = max([clock, *(event for event, _ in here if event <= landed + dt.timedelta(days=1))])
    return {key: tuple(n) for key, n in counts.items() if not open_before(key[0])}


def test_backfill_matches_a_plain_loop(spark, scratch_dir):
    rows = made_up_landing()
    spark.createDataFrame(rows, LANDING).write.parquet(scratch_dir + "/risk_landing.parquet")
    lake = Lakehouse(spark, scratch_dir + "/lake")
    found = hourly_gold.gold_hourly_backfill(spark, scratch_dir, lakehouse=lake).collect()
    expected = plain_comparison(rows)
    assert {(r["HourStart"], r["Status"]): (r["BatchCount"], r["StreamCount"]) for r in found} == expected
    assert any(batch > stream for batch, stream in expected.values())
    for r in found:
        amounts = [x[3] for x in rows if x[4] and x[5] == r["Status"] and dt.datetime.fromisoformat(x[4]).replace(minute=0, second=0) == r["HourStart"]]
        amounts = [a for a in amounts if a is not None and a == a]
        assert r["BatchAmount"] == (pytest.approx(sum(amounts)) if amounts else None)
    gold = lake.read(hourly_gold.HOURLY_GOLD_TABLE)
    assert gold.count() == len(expected)
    # Open hours of the table stay, closed ones are replaced.
    open_hour = gold.limit(1).selectExpr("timestamp'2030-01-01' HourStart", "timestamp'2030-01-01 01:00' HourEnd", "Status", "1.0D TotalFinancialAmount",
                                         "AverageRiskScore", "TotalTransactionCount")
    lake.overwrite_table(gold.unionByName(open_hour), hourly_gold.HOURLY_GOLD_TABLE)
    hourly_gold.gold_hourly_backfill(spark, scratch_dir, lakehouse=lake)
    assert lake.read(hourly_gold.HOURLY_GOLD_TABLE).count() == len(expected) + 1
