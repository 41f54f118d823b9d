"""Landing CSV files, the generator and the three-step pipeline."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_frames_equal
from txnrisk.operators.dedup import keep_max
from txnrisk.functions import parse_transaction_date
from txnrisk.sources.generator import gen_transactions

UTC = dt.timezone.utc


def test_generator_domains_and_repeatability(spark):
    as_of = dt.datetime(2026, 3, 31, 12, 0, 0, tzinfo=UTC)
    a = gen_transactions(spark, n=5000, seed=3, as_of=as_of, partitions=1)
    b = gen_transactions(spark, n=5000, seed=3, as_of=as_of, partitions=7)
    assert_frames_equal(a, b)
    stats = a.agg(F.min("TransactionID"), F.max("TransactionID"), F.count_distinct("TransactionID"),
                  F.min("CustomerID"), F.max("CustomerID"), F.min("RiskScore"), F.max("RiskScore"),
                  F.min("TransactionAmount"), F.max("TransactionAmount")).first()
    assert stats[0:3] == (1000, 5999, 5000)
    assert 50000 <= stats[3] and stats[4] <= 99999
    assert 0 <= stats[5] and stats[6] <= 1 and 10 <= stats[7] and stats[8] <= 5000
    assert {r[0] for r in a.select("Status").distinct().collect()} == {"Approved", "Pending", "Flagged_Review"}
    times = a.select(parse_transaction_date("TransactionDate").alias("t")).agg(F.min("t"), F.max("t")).first()
    assert times[1].replace(tzinfo=None) == as_of.replace(tzinfo=None)
    assert (as_of.replace(tzinfo=None) - times[0].replace(tzinfo=None)).days == 30
    assert gen_transactions(spark, n=50, seed=4, as_of=as_of).exceptAll(
        gen_transactions(spark, n=50, seed=3, as_of=as_of)).count() > 0


# Made-up landing file for the test: duplicates, conflicting versions, null IDs and
# null measures and keys, with its expected gold rows when the latest date survives.
DIRTY_LANDING = """TransactionID,CustomerID,RiskScore,TransactionAmount,TransactionDate,Status
1000,50001,0.10,100.10,2024-01-01 09:00:00,Approved
1000,50001,0.10,100.10,2024-01-01 09:00:00,Approved
1001,50002,0.25,200.25,2024-01-01 09:00:00,Approved
1002,50002,0.35,10.00,2024-01-01 09:00:00,Approved
1003,50003,0.90,50.00,2024-01-01 17:30:00,Approved
1004,50004,0.40,75.00,2024-01-01 09:00:00,Pending
1004,50004,0.80,75.50,2024-01-02 09:00:00,Flagged_Review
,50005,0.50,999.00,2024-01-02 09:00:00,Pending
,50006,0.60,888.00,2024-01-02 09:00:00,Pending
1005,50007,,-25.25,2024-01-02 09:00:00,Flagged_Review
1006,50008,,,2024-01-03 09:00:00,Pending
1007,50009,0.70,30.00,,Pending
1008,50010,1.00,5000.00,2024-01-03 09:00:00,
"""

EXPECTED_GOLD = {
    ("2024-01-01 09:00:00", "Approved"): (310.35, 0.2333, 3),
    ("2024-01-01 17:30:00", "Approved"): (50.0, 0.9, 1),
    ("2024-01-02 09:00:00", "Flagged_Review"): (50.25, 0.8, 2),
    ("2024-01-03 09:00:00", "Pending"): (None, None, 1),
    ("2024-01-03 09:00:00", None): (5000.0, 1.0, 1),
    (None, "Pending"): (30.0, 0.7, 1),
}


def test_draws_cover_their_ranges(spark):
    from txnrisk.functions.random import hash_uniform
    from txnrisk.sources.generator import gen_choice, gen_uniform_int, gen_uniform_rounded
    u = hash_uniform(9, F.col("id"))
    df = spark.range(200_000).select(gen_uniform_int(u, 0, 3).alias("k"),
                                     gen_uniform_rounded(u, 0.0, 1.0, 1).alias("r"),
                                     gen_choice(u, ["a", "b", "c"]).alias("c"))
    ks = dict(df.groupBy("k").count().collect())
    assert set(ks) == {0, 1, 2, 3} and all(abs(v / 50_000 - 1) < 0.03 for v in ks.values())
    rs = dict(df.groupBy("r").count().collect())
    assert set(rs) == {i / 10 for i in range(11)}
    # each end point gets half the weight of an inner value
    assert abs(rs[0.0] / rs[0.5] - 0.5) < 0.06 and abs(rs[1.0] / rs[0.5] - 0.5) < 0.06
    assert {r[0] for r in df.select("c").distinct().collect()} == {"a", "b", "c"}


def test_unseeded_runs_differ(spark):
    a = gen_transactions(spark, n=100)
    b = gen_transactions(spark, n=100)
    assert a.exceptAll(b).count() > 0
