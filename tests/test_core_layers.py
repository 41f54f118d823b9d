"""Silver and gold jobs against plain-SQL statements of their results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_frames_equal, assert_same_rows
from txnrisk.plans import gold, pipeline, silver
from txnrisk.sources.lakehouse import Lakehouse


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gold_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    df = gold.build_gold_risk_summary(spark, data_dir)
    assert_same_rows(df, gold.GOLD_RISK_SUMMARY_SQL, data_dir)


def test_gold_daily_matches_sql(spark, sf001):
    df = gold.gold_daily_risk_summary(spark, sf001)
    assert_same_rows(df, gold.GOLD_DAILY_RISK_SUMMARY_SQL, sf001)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_silver_latest_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    df = silver.build_silver_latest(spark, data_dir)
    assert df.select("IngestionTimestamp").distinct().count() == 1
    assert_same_rows(df, silver.SILVER_LATEST_SQL, data_dir,
                     columns=[c for c in df.columns if c != "IngestionTimestamp"])


def test_silver_any_version_keeps_whole_rows(spark, odd):
    df = silver.build_silver_transactions(spark, odd)
    landing = spark.read.parquet(f"{odd}/risk_landing.parquet")
    ids = landing.filter("TransactionID IS NOT NULL").select("TransactionID").distinct()
    assert df.count() == ids.count() == df.select("TransactionID").distinct().count()
    assert df.select("SourceFileName").distinct().collect()[0][0] == "mock_risk_transactions.csv"
    # every surviving row is one landed row (all business columns from the same row)
    from txnrisk.functions import parse_transaction_date
    landed = landing.select("TransactionID", "CustomerID", "RiskScore", "TransactionAmount",
                            parse_transaction_date("TransactionDate").alias("TransactionDate"), "Status")
    cols = ["TransactionID", "CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status"]
    matched = df.select(cols).join(landed, on=[df[c].eqNullSafe(landed[c]) for c in cols], how="left_semi")
    assert matched.count() == df.count()


def test_refresh_rerun_changes_nothing(spark, sf0001, scratch_dir):
    lh = Lakehouse(spark, scratch_dir + "/lake")
    pipeline.refresh_all_layers(spark, sf0001, lakehouse=lh)
    gold_v1 = spark.read.parquet(lh.location("fact_risk_summary"))
    silver_v1 = spark.read.parquet(lh.location("tbl_risk_transactions_silver"))
    second = pipeline.refresh_all_layers(spark, sf0001, lakehouse=lh)
    assert lh.location("fact_risk_summary") != gold_v1.inputFiles()[0]
    assert_frames_equal(second, gold_v1)
    assert_frames_equal(lh.read("tbl_risk_transactions_silver"), silver_v1)
    assert_same_rows(second, pipeline.REFRESHED_GOLD_SQL, sf0001)
