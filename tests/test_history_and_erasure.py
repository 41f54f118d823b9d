"""Version history, erasure of customers, and lakehouses in another table format."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_frames_equal, assert_same_rows
from txnrisk.operators.dedup import PARSED_DATE, latest_versions
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans import erasure, history, pipeline
from txnrisk.sources.lakehouse import Lakehouse


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_version_history(spark, which, request):
    data_dir = request.getfixturevalue(which)
    found = history.silver_version_history(spark, data_dir)
    assert_same_rows(found, history.SILVER_VERSION_HISTORY_SQL, data_dir)
    # At any time the versions that hold are the latest ones landed so far.
    landing = spark.read.parquet(f"{data_dir}/risk_landing.parquet")
    moment = random.Random(3).choice(sorted({r[0] for r in landing.select("LandedAt").distinct().collect()})) + dt.timedelta(minutes=1)
    values = ["TransactionID", "CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status"]
    latest = latest_versions(landing.where(F.col("LandedAt") <= F.lit(moment))).withColumn("TransactionDate", F.col(PARSED_DATE))
    assert_frames_equal(history.as_of(found, moment).select(values), latest.select(values))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_erasure(spark, which, request, scratch_dir):
    data_dir = request.getfixturevalue(which)
    lake = Lakehouse(spark, scratch_dir + "/lake")
    assert_same_rows(erasure.erase_customers_everywhere(spark, data_dir, lakehouse=lake), erasure.ERASED_CUSTOMERS_SQL, data_dir)
    assert_frames_equal(lake.read("fact_risk_summary"), group_by_time_status(lake.read("risk_silver_prior")))
    again = erasure.erase_customers_everywhere(spark, data_dir, lakehouse=lake)
    assert {r["RowsErased"] for r in again.collect()} == {0}
    # The first run's copies are gone, and a run that did not write them only lists them.
    assert all(len(lake.folders_in(lake.path("tables", name))) == 1 for name in erasure.ERASED_TABLES)
    other = Lakehouse(spark, scratch_dir + "/lake", database="erased_again")
    erasure.erase_customers_everywhere(spark, data_dir, customers=[50001], lakehouse=other)
    assert other.read(erasure.OLD_COPIES_TABLE).count() == 5


def test_other_table_format(spark, odd, scratch_dir):
    prior = spark.read.parquet(f"{odd}/risk_silver_prior.parquet")
    silver = pipeline.convert_lakehouse_format(spark, odd, root=scratch_dir + "/orc")
    assert silver.dtypes == prior.dtypes
    assert_frames_equal(silver, prior)
    refreshed = pipeline.refresh_all_layers(spark, odd, lakehouse=Lakehouse(spark, scratch_dir + "/other", table_format="orc"))
    assert_same_rows(refreshed, pipeline.REFRESHED_GOLD_SQL, odd)
