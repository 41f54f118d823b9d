"""Table commits: schema checks, failed writes, merges, and the plans of the core jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_frames_equal
from txnrisk.plans import silver
from txnrisk.sources.lakehouse import Lakehouse, SchemaMismatchError


def test_incompatible_schema_keeps_old_rows(spark, sf0001, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    prior = spark.read.parquet(f"{sf0001}/risk_silver_prior.parquet")
    lake.overwrite_table(prior, "tbl_risk_transactions_silver")
    bad = prior.withColumn("RiskScore", F.col("RiskScore").cast("string"))
    with pytest.raises(SchemaMismatchError):
        lake.overwrite_table(bad, "tbl_risk_transactions_silver")
    reordered = prior.select(*reversed(prior.columns))
    with pytest.raises(SchemaMismatchError):
        lake.overwrite_table(reordered, "tbl_risk_transactions_silver")
    assert_frames_equal(lake.read("tbl_risk_transactions_silver"), prior)


def test_failed_write_keeps_old_rows(spark, sf0001, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    prior = spark.read.parquet(f"{sf0001}/risk_silver_prior.parquet")
    lake.overwrite_table(prior, "tbl_risk_transactions_silver")
    before = lake.location("tbl_risk_transactions_silver")
    failing = prior.withColumn(
        "Status", F.when(F.col("TransactionID") % 7 == 3, F.raise_error(F.lit("made-up failure for the test")))
        .otherwise(F.col("Status")))
    with pytest.raises(Exception):
        lake.overwrite_table(failing, "tbl_risk_transactions_silver")
    assert lake.location("tbl_risk_transactions_silver") == before
    assert_frames_equal(lake.read("tbl_risk_transactions_silver"), prior)


def test_safe_overwrite_replaces_whole_table(spark, sf0001, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    out = silver.safe_overwrite_silver(spark, sf0001, lakehouse=lake)
    landing = spark.read.parquet(f"{sf0001}/risk_landing.parquet")
    assert out.count() == landing.filter("TransactionID IS NOT NULL").select("TransactionID").distinct().count()
    assert out.select("SourceFileName").distinct().collect()[0][0] == "mock_risk_transactions.csv"


def test_merge_twice_is_stable(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    base = spark.createDataFrame([(1, "a"), (2, "b")], "TransactionID long, v string")
    lake.overwrite_table(base, "t")
    change = spark.createDataFrame([(2, "B"), (3, "c")], "TransactionID long, v string")
    lake.merge_into(change, "t")
    first = sorted(lake.read("t").collect())
    lake.merge_into(change, "t")
    assert sorted(lake.read("t").collect()) == first == [(1, "a"), (2, "B"), (3, "c")]


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_core_plans(spark, sf0001):
    from txnrisk.operators.cleanse import silver_any_version
    from txnrisk.operators.summarize import group_by_time_status
    from txnrisk.sources.generator import gen_transactions
    landing = spark.read.parquet(f"{sf0001}/risk_landing.parquet")
    silver_rows = silver_any_version(landing)
    gold_rows = group_by_time_status(spark.read.parquet(f"{sf0001}/risk_silver_prior.parquet"))
    generated = gen_transactions(spark, n=100, seed=1)
    assert (_exchanges(generated), _exchanges(silver_rows), _exchanges(gold_rows)) == (0, 1, 1)
    for df in (generated, silver_rows, gold_rows):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
    scan = gold_rows._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<TransactionAmount:double,RiskScore:double,TransactionDate:timestamp,Status:string>" in scan \
        or "ReadSchema: struct<TransactionID:bigint,RiskScore:double,TransactionAmount:double,TransactionDate" in scan


WRITER = """
import sys, datetime as dt
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from txnrisk.sources.lakehouse import Lakehouse
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {root!r} + "/wh").getOrCreate())
lake = Lakehouse(spark, {root!r} + "/lake")
lake.overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "TransactionID long, v string"), "t")
lake.merge_into(spark.createDataFrame([(2, "B")], "TransactionID long, v string"), "t")
spark.stop()
"""


def test_attach_finds_tables_of_an_earlier_application(spark, scratch_dir):
    import pathlib
    import subprocess
    import sys
    repo = str(pathlib.Path(__file__).resolve().parent.parent)
    code = WRITER.format(repo=repo, root=scratch_dir)
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, capture_output=True)
    # an unfinished write left behind (no commit marker) must not be picked
    import os
    os.makedirs(f"{scratch_dir}/lake/tables/t/v-9999999999999-unfinished")
    lake = Lakehouse(spark, scratch_dir + "/lake", database="attached_lake", attach_existing=False)
    assert not lake.exists("t")
    assert lake.attach() == ["t"]
    assert sorted(lake.read("t").collect()) == [(1, "a"), (2, "B")]
    again = Lakehouse(spark, scratch_dir + "/lake", database="attached_again")
    assert sorted(again.read("t").collect()) == [(1, "a"), (2, "B")]
