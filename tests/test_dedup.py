"""Grouping landed rows in partitions of bounded size, whatever the size of the input's."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from txnrisk.operators import dedup
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans.landing import profile_columns


def _largest_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_copies_are_counted_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 100)
    # 1,000 different rows and a copy of each; copies differ in the sign of zero.
    rows = spark.range(2000).select((F.col("id") % 1000).alias("k"), F.when(F.col("id") < 1000, 0.0).otherwise(-0.0).alias("x")).coalesce(1)
    counted = dedup.count_copies(rows)
    assert {(r["k"], r["Copies"]) for r in counted.collect()} == {(k, 2) for k in range(1000)}
    assert _largest_partition(counted) < 200


def test_columns_are_profiled_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 100)
    rows = spark.range(2000).select("id", F.lit("a").alias("same")).coalesce(1)
    assert _largest_partition(dedup.in_small_partitions(rows)) < 200
    assert {tuple(r) for r in profile_columns(rows).collect()} == {("id", 2000, 0, 2000, 0), ("same", 2000, 0, 1, 0)}


def test_versions_are_sorted_after_they_are_dealt(spark, capsys):
    rows = spark.range(100).select((F.col("id") % 50).alias("k"), "id")
    latest = dedup.keep_max(rows, "k", ["id"])
    capsys.readouterr()
    latest.explain()
    above, exchange, below = capsys.readouterr().out.partition("Exchange")
    assert exchange and "Sort" in above and "Sort" not in below
    assert {tuple(r) for r in latest.collect()} == {(k, k + 50) for k in range(50)}


def test_timestamps_are_grouped_in_small_partitions(spark, monkeypatch, capsys):
    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 100)
    silver = spark.range(2000).coalesce(1).select(
        F.col("id").alias("TransactionID"), F.timestamp_seconds(F.col("id") % 1000).alias("TransactionDate"),
        F.lit("Approved").alias("Status"), F.lit(1.5).alias("TransactionAmount"), F.lit(0.5).alias("RiskScore"))
    gold = group_by_time_status(silver)
    capsys.readouterr()
    gold.explain()
    below_first_sums = capsys.readouterr().out.rpartition("Aggregate")[2]
    assert "Exchange hashpartitioning" in below_first_sums and ", 21)" in below_first_sums
    assert gold.count() == 1000
    assert {tuple(r)[1:] for r in gold.collect()} == {("Approved", 3.0, 0.5, 2)}


def test_landed_versions_are_sorted_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_SORT", 100)
    landing = spark.range(4000).coalesce(1).select(
        (F.col("id") % 2000).alias("TransactionID"), F.col("id").alias("CustomerID"), F.lit(0.5).alias("RiskScore"),
        F.lit(1.5).alias("TransactionAmount"), F.lit("2026-03-01").alias("TransactionDate"), F.lit("Approved").alias("Status"),
        F.lit("a.csv").alias("LandingFile"), F.timestamp_seconds("id").alias("LandedAt"))
    latest, first = dedup.latest_versions(landing), dedup.first_versions(landing)
    assert _largest_partition(latest) < 150 and _largest_partition(first) < 150
    assert {(r["TransactionID"], r["CustomerID"]) for r in latest.collect()} == {(k, k + 2000) for k in range(2000)}
    assert {(r["TransactionID"], r["CustomerID"]) for r in first.collect()} == {(k, k) for k in range(2000)}


def test_rows_are_dealt_without_gathering_them_in_memory(spark, monkeypatch, capsys):
    landing = spark.range(4000).select(
        (F.col("id") % 2000).alias("TransactionID"), F.col("id").alias("CustomerID"), F.lit(0.5).alias("RiskScore"),
        F.lit(1.5).alias("TransactionAmount"), F.lit("2026-03-01").alias("TransactionDate"), F.lit("Approved").alias("Status"),
        F.lit("a.csv").alias("LandingFile"), F.timestamp_seconds("id").alias("LandedAt"))

    def dealt_to(df) -> int:
        capsys.readouterr()
        df.explain()
        return max(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out))

    monkeypatch.setattr(dedup, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(dedup, "ROWS_PER_SORT", 10)
    assert dealt_to(dedup.latest_versions(landing)) == dealt_to(dedup.in_small_partitions(landing)) == 200
    assert dedup.latest_versions(landing).count() == 2000

    # A session with more partitions makes no difference to a large table.
    monkeypatch.setattr(dedup, "ROWS_PER_SORT", 100)
    session = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "600")
    try:
        assert dealt_to(dedup.latest_versions(landing)) == 41
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", session)
