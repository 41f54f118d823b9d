"""Upserts, incremental and resumed loads, quarantine, environments and day partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_frames_equal, assert_same_rows, duckdb_connection
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans import loads, nightly
from txnrisk.plans.daily_layers import gold_by_day, silver_by_day
from txnrisk.sources.lakehouse import Lakehouse

BUSINESS = ["TransactionID", "CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status",
            "SourceFileName"]


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(spark, scratch_dir + "/lake")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_matches_sql_and_repeats(spark, which, request, scratch_dir):
    data_dir = request.getfixturevalue(which)
    lake = Lakehouse(spark, scratch_dir + "/lake")
    at = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    first = loads.merge_landing_into_silver(spark, data_dir, lakehouse=lake, at=at)
    assert_same_rows(first, loads.MERGED_SILVER_SQL, data_dir, columns=BUSINESS)
    v1 = spark.read.parquet(lake.location("tbl_risk_transactions_silver"))
    again = loads.merge_landing_into_silver(spark, data_dir, lakehouse=lake, at=at)
    assert_frames_equal(again, v1)


def test_incremental_load_matches_sql_and_logs_runs(spark, sf001, lake):
    silver = loads.incremental_silver_load(spark, sf001, lakehouse=lake)
    assert_same_rows(silver, loads.INCREMENTAL_SILVER_SQL, sf001, columns=BUSINESS)
    con = duckdb_connection(sf001)
    wm = con.execute("SELECT max(FinishedAt) FROM ingest_runs WHERE Layer='silver' AND Outcome='succeeded'").fetchone()[0]
    files = {r[0] for r in con.execute("SELECT DISTINCT LandingFile FROM risk_landing WHERE LandedAt > ?", [wm]).fetchall()}
    runs = lake.read("ingest_runs")
    new_runs = runs.filter(F.col("RunID") > con.execute("SELECT max(RunID) FROM ingest_runs").fetchone()[0])
    assert {r[0] for r in new_runs.select("LandingFile").collect()} == files
    assert new_runs.select("RunID").distinct().count() == len(files)
    # the watermark moved: a second load finds nothing new and changes nothing
    folders = silver_by_day(lake).folders()
    second = loads.incremental_silver_load(spark, sf001, lakehouse=lake)
    assert_frames_equal(second, silver)
    assert silver_by_day(lake).folders() == folders


def test_resume_processes_pending_once(spark, sf001, lake):
    silver = loads.resume_silver_after_stop(spark, sf001, lakehouse=lake)
    assert_same_rows(silver, loads.RESUMED_SILVER_SQL, sf001, columns=BUSINESS)
    runs_after = lake.read("ingest_runs").count()
    assert loads.pending_files(spark.read.parquet(f"{sf001}/risk_landing.parquet"),
                               lake.read("ingest_runs")).count() == 0
    again = loads.resume_silver_after_stop(spark, sf001, lakehouse=lake)
    assert_frames_equal(again, silver)
    assert lake.read("ingest_runs").count() == runs_after


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_splits_all_rows(spark, which, request, scratch_dir):
    data_dir = request.getfixturevalue(which)
    lake = Lakehouse(spark, scratch_dir + "/lake")
    silver = loads.build_silver_with_quarantine(spark, data_dir, lakehouse=lake)
    assert_same_rows(silver, loads.QUARANTINED_SILVER_SQL, data_dir, columns=BUSINESS)
    quarantine = lake.read("tbl_risk_transactions_quarantine")
    landing = spark.read.parquet(f"{data_dir}/risk_landing.parquet")
    from txnrisk.plans.landing import rule_breaks
    valid = landing.filter(F.size(rule_breaks(landing)) == 0)
    assert valid.count() + quarantine.count() == landing.count()
    assert_frames_equal(quarantine.drop("Reasons"), landing.exceptAll(valid))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_per_environment(spark, which, request, scratch_dir):
    data_dir = request.getfixturevalue(which)
    out = loads.build_silver_per_environment(spark, data_dir, root=scratch_dir + "/envs")
    assert_same_rows(out, loads.SILVER_PER_ENVIRONMENT_SQL, data_dir)
    for env in [r[0] for r in out.select("Environment").distinct().collect()]:
        table = Lakehouse(spark, f"{scratch_dir}/envs/{env}").read("tbl_risk_transactions_silver")
        assert table.count() == out.filter(F.col("Environment") == env).count()


def test_partitioned_by_day(spark, odd, lake):
    counts = loads.write_silver_partitioned_by_day(spark, odd, lakehouse=lake)
    assert_same_rows(counts, loads.SILVER_ROWS_PER_DAY_SQL, odd)
    table = lake.read(loads.SILVER_BY_DAY_TABLE)
    prior = spark.read.parquet(f"{odd}/risk_silver_prior.parquet")
    assert_frames_equal(table.select(prior.columns), prior)
    # rewriting one day replaces only that day
    day = dt.date(2026, 3, 5)
    before_other = table.filter((F.col("TxnDay") != F.lit(day)) | F.col("TxnDay").isNull()).count()
    from txnrisk.functions import utc_day
    one = prior.withColumn("TxnDay", utc_day("TransactionDate")).filter(F.col("TxnDay") == F.lit(day)) \
        .orderBy("TransactionID").limit(3)
    loads.rewrite_day(lake, one, day)
    after = lake.read(loads.SILVER_BY_DAY_TABLE)
    assert after.filter(F.col("TxnDay") == F.lit(day)).count() == 3
    assert after.filter((F.col("TxnDay") != F.lit(day)) | F.col("TxnDay").isNull()).count() == before_other
    # another application finds every partition
    reopened = Lakehouse(spark, lake.root, database="days_reopened")
    assert_frames_equal(reopened.read(loads.SILVER_BY_DAY_TABLE), after)
    # a failed rewrite leaves the table as it is
    failing = after.withColumn("Status", F.raise_error(F.lit("made-up failure for the test")).cast("string"))
    with pytest.raises(Exception):
        lake.create_partitioned(failing, loads.SILVER_BY_DAY_TABLE, ["TxnDay"])
    assert_frames_equal(lake.read(loads.SILVER_BY_DAY_TABLE), after)


def test_incremental_gold_equals_full_rebuild(spark, sf001, lake):
    gold = loads.incremental_gold_refresh(spark, sf001, lakehouse=lake)
    assert_same_rows(gold, loads.INCREMENTAL_GOLD_SQL, sf001)


def test_gold_follows_silver_loads_in_between(spark, sf0001, lake, scratch_dir):
    data_dir = scratch_dir + "/data"
    for name in ("risk_silver_prior", "ingest_runs", "risk_landing"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{data_dir}/{name}.parquet")
    loads.incremental_gold_refresh(spark, data_dir, lakehouse=lake)
    # Made-up delivery after that refresh: new transactions, and known ones with another amount.
    landed = spark.read.parquet(f"{sf0001}/risk_landing.parquet").filter("TransactionID IS NOT NULL").limit(60)
    later = landed.withColumn("LandedAt", F.lit(dt.datetime(2100, 1, 1))).withColumn("TransactionAmount", F.lit(7.0))
    more = later.withColumn("TransactionID", F.col("TransactionID") + 10**9)
    later.unionByName(more).write.mode("append").parquet(f"{data_dir}/risk_landing.parquet")
    rows = loads.incremental_silver_load(spark, data_dir, lakehouse=lake).count()
    gold = loads.incremental_gold_refresh(spark, data_dir, lakehouse=lake)
    assert gold.agg(F.sum("TotalTransactionCount")).first()[0] == rows
    assert_frames_equal(gold, group_by_time_status(silver_by_day(lake).read()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_set_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(loads.silver_change_set(spark, data_dir), loads.SILVER_CHANGE_SET_SQL, data_dir)


def test_change_set_on_built_rows(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "TransactionID long, CustomerID long, RiskScore double, TransactionAmount double, " \
             "TransactionDate timestamp, Status string"
    old = spark.createDataFrame([(1, 5, 0.1, 10.0, t, "A"), (2, None, None, 1.0, None, "B"), (3, 1, 0.2, 2.0, t, "C"),
                                 (4, 1, float("nan"), 2.0, t, " C")], schema)
    new = spark.createDataFrame([(1, 5, 0.1, 10.0, t, "A"), (3, 1, 0.3, 2.0, None, "C"), (5, 1, 0.2, 2.0, t, "C"),
                                 (4, 1, float("nan"), 2.0, t, "C")], schema)
    got = {r[0]: (r[1], list(r[2])) for r in loads.change_set(old, new).collect()}
    assert got == {1: ("unchanged", []), 2: ("deleted", []), 3: ("updated", ["RiskScore", "TransactionDate"]),
                   4: ("updated", ["Status"]), 5: ("inserted", [])}


def test_chained_loads_on_one_lakehouse(spark, sf001, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/risk")
    loads.incremental_silver_load(spark, sf001, lakehouse=lake)
    resumed = loads.resume_silver_after_stop(spark, sf001, lakehouse=lake)
    assert resumed.select("TransactionID").distinct().count() == resumed.count()
    gold = loads.incremental_gold_refresh(spark, sf001, lakehouse=lake)
    assert_frames_equal(gold, group_by_time_status(silver_by_day(lake).read()))
    reopened = Lakehouse(spark, scratch_dir + "/risk", database="risk_reopened")
    assert_frames_equal(gold_by_day(reopened).read(), gold)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_nightly_cycle(spark, which, request, scratch_dir):
    data_dir, lake = request.getfixturevalue(which), Lakehouse(spark, scratch_dir + "/lake")
    gold = nightly.nightly_load_cycle(spark, data_dir, lakehouse=lake)
    assert_same_rows(gold, nightly.NIGHTLY_GOLD_SQL, data_dir)
    assert_frames_equal(gold, group_by_time_status(silver_by_day(lake).read()))
    landing = spark.read.parquet(f"{data_dir}/risk_landing.parquet")
    assert loads.pending_files(landing, lake.read("ingest_runs")).count() == 0
    folders, aside = silver_by_day(lake).folders(), lake.read("tbl_risk_transactions_quarantine").count()
    assert aside > 0
    assert_frames_equal(nightly.nightly_load_cycle(spark, data_dir, lakehouse=lake), gold)
    assert silver_by_day(lake).folders() == folders and lake.read("tbl_risk_transactions_quarantine").count() == aside


def test_nightly_cycle_merges_into_silver_once(spark, odd, scratch_dir):
    lake = Lakehouse(spark, scratch_dir + "/lake")
    nightly.nightly_load_cycle(spark, odd, lakehouse=lake)
    assert {r[0] for r in lake.read("silver_changed_groups").select("MergeNumber").distinct().collect()} == {1}
