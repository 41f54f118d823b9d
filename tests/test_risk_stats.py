"""Statistical jobs: SQL statements where the result is exact, error bounds and
brute-force recomputation where it is estimated or iterative."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_connection
from txnrisk.plans import risk_stats as r


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,rel", [
    (r.heavy_hitter_customers, r.HEAVY_HITTER_CUSTOMERS_SQL, 1e-12),
    (r.amount_anomaly_zscore, r.AMOUNT_ANOMALY_ZSCORE_SQL, 1e-9),
    (r.risk_score_drift_by_day, r.RISK_SCORE_DRIFT_BY_DAY_SQL, 1e-9),
], ids=["heavy_hitters", "zscore", "drift"])
def test_matches_sql(spark, job, sql, rel, which, request):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=rel)


def test_consistency_check_passes(spark, odd):
    rows = {row["CheckName"]: row for row in r.gold_consistency_check(spark, odd).collect()}
    assert set(rows) == {"rows", "groups", "amount", "null_amount_groups"}
    assert all(row["Passed"] for row in rows.values())
    con = duckdb_connection(odd)
    n = con.execute("SELECT count(*) FROM risk_silver_prior").fetchone()[0]
    assert rows["rows"]["Expected"] == n


def test_consistency_check_on_built_rows(spark):
    nan = float("nan")
    silver = spark.createDataFrame([("A", 0.125), ("B", nan), ("C", None)], "Status string, TransactionAmount double") \
        .withColumn("TransactionDate", F.lit(None).cast("timestamp"))
    gold = r.group_totals(silver)
    rows = {row["CheckName"]: tuple(row)[1:] for row in r.compare_totals(silver, gold).collect()}
    assert rows["amount"] == (0.13, 0.13, True) and rows["null_amount_groups"] == (1.0, 1.0, True)
    incomplete = gold.filter("Status <> 'A'")
    failed = {row["CheckName"] for row in r.compare_totals(silver, incomplete, fail=False).collect() if not row["Passed"]}
    assert failed == {"rows", "groups", "amount"}
    with pytest.raises(r.ConsistencyError):
        r.compare_totals(silver, incomplete)


def test_merged_mean_is_rounded_once(spark):
    from txnrisk.operators.summarize import merged_mean_score, partial_measures
    rows = spark.createDataFrame([(1, 1.0, 0.1234497)], "TransactionID long, TransactionAmount double, RiskScore double")
    assert partial_measures(rows, ["TransactionID"]).agg(merged_mean_score()).first()[0] == 0.1234


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_approx_distinct_within_bounds(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = {row["TxnDay"]: row for row in r.approx_distinct_customers_by_day(spark, data_dir).collect()}
    con = duckdb_connection(data_dir)
    exact = con.execute("SELECT CAST(timezone('UTC', TransactionDate) AS DATE), count(*), count(DISTINCT CustomerID) "
                        "FROM risk_silver_prior GROUP BY 1").fetchall()
    assert len(exact) == len(got)
    for day, n, d in exact:
        row = got[day]
        assert row["TxnCount"] == n
        if d < 100:
            assert row["DistinctCustomers"] == d
        else:
            assert abs(row["DistinctCustomers"] - d) <= 0.05 * d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, which, request):
    data_dir = request.getfixturevalue(which)
    from txnrisk.functions import known_status
    df = spark.read.parquet(f"{data_dir}/risk_silver_prior.parquet").withColumn("Status", known_status("Status"))
    values = {}
    for row in df.filter(F.col("TransactionAmount").isNotNull() & ~F.isnan("TransactionAmount")).collect():
        values.setdefault(row["Status"], []).append(row["TransactionAmount"])
    for row in r.approx_amount_quantiles_by_status(spark, data_dir).collect():
        v = np.sort(np.array(values.get(row["Status"], [])))
        assert row["N"] == len(v)
        for name, p in (("P50", 0.5), ("P90", 0.9), ("P99", 0.99)):
            q = row[name]
            assert q in set(v.tolist())
            at_most = int(np.searchsorted(v, q, side="right"))
            assert abs(at_most - p * len(v)) <= 0.01 * len(v) + 1


def test_audit_sample_bounds_and_repeatability(spark, sf001):
    a = r.audit_sample_by_status(spark, sf001)
    b = r.audit_sample_by_status(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    con = duckdb_connection(sf001)
    strata = dict(con.execute(
        "SELECT CASE WHEN upper(replace(trim(Status), ' ', '_')) = 'FLAGGED_REVIEW' THEN 'Flagged_Review' "
        "ELSE 'other' END, count(*) FROM risk_silver_prior GROUP BY 1").fetchall())
    got = {row[0]: row[1] for row in a.groupBy("Stratum").count().collect()}
    for stratum, p in (("Flagged_Review", 0.1), ("other", 0.01)):
        n = strata[stratum]
        assert abs(got.get(stratum, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 3
    ids = set(x[0] for x in con.execute("SELECT TransactionID FROM risk_silver_prior").fetchall())
    assert set(row[0] for row in a.select("TransactionID").collect()) <= ids
    assert a.select("TransactionID").distinct().count() == a.count()


def _clip(values, sigmas=3.0):
    v = np.array(values, dtype=float)
    initial, rounds = len(v), 0
    if initial == 0:
        return 0, 0, 0, None, None
    while True:
        rounds += 1
        m, s = v.mean(), v.std()
        keep = np.abs(v - m) <= sigmas * s
        if keep.all():
            return initial, len(v), rounds, m, s
        v = v[keep]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sigma_clip_matches_brute_force(spark, which, request):
    data_dir = request.getfixturevalue(which)
    from txnrisk.functions import known_status
    df = spark.read.parquet(f"{data_dir}/risk_silver_prior.parquet").withColumn("Status", known_status("Status"))
    values = {}
    for row in df.collect():
        values.setdefault(row["Status"], [])
        a = row["TransactionAmount"]
        if a is not None and not math.isnan(a):
            values[row["Status"]].append(a)
    got = {row["Status"]: row for row in r.iterative_sigma_clip_amounts(spark, data_dir).collect()}
    assert set(got) == set(values)
    for status, vals in values.items():
        initial, kept, rounds, mean, std = _clip(vals)
        row = got[status]
        assert (row["InitialCount"], row["KeptCount"], row["Iterations"]) == (initial, kept, rounds)
        assert math.isclose(row["ClippedMean"], mean, rel_tol=1e-9)
        assert math.isclose(row["ClippedStd"], std, rel_tol=1e-7)
