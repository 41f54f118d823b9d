"""Merges that rewrite single parts of a table, and gold that follows them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_frames_equal, assert_same_rows
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans import corrections, daily_layers
from txnrisk.schemas import SILVER
from txnrisk.sources.lakehouse import Lakehouse

DAY = dt.datetime(2026, 3, 1, 9, tzinfo=dt.timezone.utc)


def made_up_silver(spark, rows):
    """Silver rows (ID, customer, amount, day number or None) made up for the tests."""
    return spark.createDataFrame(
        [(i, customer, 0.5, amount, None if day is None else DAY + dt.timedelta(days=day), "Approved", DAY, "made_up.csv")
         for i, customer, amount, day in rows], SILVER)


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(spark, scratch_dir + "/lake")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corrections_match_sql(spark, which, request, lake):
    data_dir = request.getfixturevalue(which)
    found = corrections.silver_by_customer_bucket_merge(spark, data_dir, lakehouse=lake)
    assert_same_rows(found, corrections.CORRECTED_SILVER_SQL, data_dir, columns=[c for c in found.columns if c != "IngestionTimestamp"])
    cost = lake.read(corrections.MERGE_COSTS_TABLE).first()
    assert cost["RowsRewritten"] == found.where("Rewritten").count()
    assert cost["RowsChanged"] == spark.read.parquet(f"{data_dir}/risk_corrections.parquet").count()


def test_untouched_buckets_keep_their_files(spark, lake):
    silver = corrections.silver_by_customer(lake)
    silver.replace(made_up_silver(spark, [(1, 3, 1.0, 0), (2, 4, 1.0, 0), (3, 5, 1.0, 0), (4, None, 1.0, 0), (5, -1, 1.0, 0)]))
    before = silver.folders()
    assert set(before) == {"3", "4", "5", "64", "63"}
    # Transaction 1 moves from bucket 3, which is left empty, to bucket 5.
    assert silver.merge(made_up_silver(spark, [(1, 5, 2.0, 0), (6, 68, 2.0, 0)])) == {"3", "4", "5"}
    after = silver.folders()
    assert set(after) == {"4", "5", "64", "63"} and all(after[p] == before[p] for p in ("64", "63"))
    assert sorted(r["TransactionID"] for r in silver.read().collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r["TransactionID"] for r in silver.read(["5", "no such part"]).collect()) == [1, 3]


def test_failed_merge_leaves_the_table(spark, lake):
    silver = corrections.silver_by_customer(lake)
    silver.replace(made_up_silver(spark, [(1, 3, 1.0, 0), (2, 4, 1.0, 0)]))
    before, folders = silver.read().collect(), silver.folders()
    failing = silver.read().withColumn("Status", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        silver.replace(failing, ["3", "4"])
    with pytest.raises(ValueError, match="outside"):
        silver.replace(made_up_silver(spark, [(9, 5, 1.0, 0)]), ["3"])
    assert silver.folders() == folders and silver.read().collect() == before


def test_refresh_rewrites_only_changed_days(spark, lake):
    prior = made_up_silver(spark, [(i, i, float(i), i % 4 if i % 5 else None) for i in range(40)])
    daily_layers.start_silver(lake, prior)
    daily_layers.refresh_gold(lake)
    before = daily_layers.gold_by_day(lake).folders()

    # Two merges before the next refresh: one row to another day, one changed, one repeated as it was.
    daily_layers.merge_silver(lake, made_up_silver(spark, [(1, 1, 1.0, 9)]))
    daily_layers.merge_silver(lake, made_up_silver(spark, [(0, 0, 7.0, None), (2, 2, 2.0, 2)]))
    gold = daily_layers.refresh_gold(lake)
    assert_frames_equal(gold, group_by_time_status(daily_layers.silver_by_day(lake).read()))
    after = daily_layers.gold_by_day(lake).folders()
    assert {day for day in before | after if before.get(day) != after.get(day)} == {"2026-03-02", "2026-03-10", "none"}
    assert daily_layers.refresh_gold(lake).count() == gold.count() and daily_layers.gold_by_day(lake).folders() == after


def test_refresh_after_a_stop(spark, lake, monkeypatch):
    daily_layers.start_silver(lake, made_up_silver(spark, [(1, 1, 1.0, 0), (2, 1, 1.0, 1)]))
    daily_layers.refresh_gold(lake)
    replace = daily_layers.PartedTable.replace

    def stopped(table, *args):
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(daily_layers.PartedTable, "replace", stopped)
    with pytest.raises(RuntimeError):
        daily_layers.merge_silver(lake, made_up_silver(spark, [(1, 1, 5.0, 1)]))
    monkeypatch.setattr(daily_layers.PartedTable, "replace", replace)
    daily_layers.refresh_gold(lake)
    daily_layers.merge_silver(lake, made_up_silver(spark, [(1, 1, 5.0, 1)]))
    monkeypatch.setattr(daily_layers.PartedTable, "replace", stopped)
    with pytest.raises(RuntimeError):
        daily_layers.refresh_gold(lake)
    monkeypatch.setattr(daily_layers.PartedTable, "replace", replace)
    assert [(r["TotalFinancialAmount"], r["TotalTransactionCount"]) for r in daily_layers.refresh_gold(lake).collect()] == [(6.0, 2)]
