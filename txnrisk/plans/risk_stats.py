"""Statistical checks and estimates over silver and landing: consistency checks, sketches
for very large data, sampling, outliers and drift."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, BooleanType

from txnrisk.functions import known_status, score_band, utc_day
from txnrisk.functions.measures import SUM_DECIMAL, exact_sum_decimal, has_nan
from txnrisk.functions.random import hash_uniform
from txnrisk.operators.quantiles import approx_quantiles
from txnrisk.plans import sql_fragments as q
from txnrisk.sources.lakehouse import cut_lineage
from txnrisk.sources import tables


class ConsistencyError(AssertionError):
    """A gold consistency check did not pass."""


# ---------------------------------------------------------------------------------------
# Gold consistency

CHECK_SCHEMA = StructType([
    StructField("CheckName", StringType()),
    StructField("Expected", DoubleType()),
    StructField("Actual", DoubleType()),
    StructField("Passed", BooleanType()),
])


def gold_consistency_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Verify that gold built from silver accounts for every silver row, group and amount.

    Silver-side and gold-side figures come from two aggregates, each reduced to one row of
    scalars; the four checks are assembled from those. With ``fail`` a check that does not
    pass raises :class:`ConsistencyError` after the figures are computed."""
    silver = tables.silver_prior(spark, data_dir)
    return compare_totals(silver, group_totals(silver), fail)


def group_totals(silver: DataFrame) -> DataFrame:
    """Per gold group: rows (n), the unrounded total amount (s) and whether any amount is NaN."""
    return silver.groupBy("TransactionDate", "Status").agg(
        F.count(F.lit(1)).alias("n"), exact_sum_decimal("TransactionAmount").alias("s"),
        has_nan("TransactionAmount").alias("nan"))


def compare_totals(silver: DataFrame, gold: DataFrame, fail: bool = True) -> DataFrame:
    """One row per check of ``gold`` (as ``group_totals`` gives it) against ``silver``. A group
    with a NaN amount has a NaN total, not a null one; NaN amounts are left out of the sums."""
    spark, amount = silver.sparkSession, F.col("TransactionAmount")
    s = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("TransactionDate", "Status")).alias("groups"),
        exact_sum_decimal("TransactionAmount").alias("amount"),
    ).first()
    null_groups = silver.groupBy("TransactionDate", "Status").agg(F.count(amount).alias("k")).filter("k = 0").count()
    g = gold.agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"),
        F.sum("s").alias("amount"), F.count(F.when(F.col("s").isNull() & ~F.col("nan"), 1)).alias("null_groups"),
    ).first()

    def money(v):
        return None if v is None else float(v.quantize(Decimal("0.01"), ROUND_HALF_UP))

    checks = [
        ("rows", float(s["rows"]), float(g["rows"] or 0)),
        ("groups", float(s["groups"]), float(g["groups"])),
        ("amount", money(s["amount"]), money(g["amount"])),
        ("null_amount_groups", float(null_groups), float(g["null_groups"])),
    ]
    rows = [(name, e, a, e == a) for name, e, a in checks]
    result = spark.createDataFrame(rows, CHECK_SCHEMA)
    failed = [r[0] for r in rows if not r[3]]
    if fail and failed:
        raise ConsistencyError(f"gold consistency checks failed: {failed}")
    return result


# ---------------------------------------------------------------------------------------
# Sketches

def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per day with a DataSketches HLL sketch of 2^lgK
    buckets (about 1% standard error at lgK 14), merged map-side; the row count is exact.

    While a day has few distinct values the sketch still holds them as an exact list, so
    small counts come out exact."""
    df = tables.silver_prior(spark, data_dir).withColumn("TxnDay", utc_day("TransactionDate"))
    return df.groupBy("TxnDay").agg(
        F.count(F.lit(1)).alias("TxnCount"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_config_k)), F.lit(0))
        .cast("long").alias("DistinctCustomers"),
    )


def approx_amount_quantiles_by_status(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per status in one pass;
    rank error at most N / ``accuracy``."""
    df = tables.silver_prior(spark, data_dir).withColumn("Status", known_status("Status"))
    return approx_quantiles(df, ["Status"], "TransactionAmount", {"P50": 0.5, "P90": 0.9, "P99": 0.99},
                            accuracy=accuracy)


def heavy_hitter_customers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Customers accounting for at least ``share`` of all landed rows with a customer.

    One pass over the landing rows: a grouped count combined map-side, so the shuffle
    carries one partial count per customer and map task and the counts are exact. The
    per-customer counts (one row per customer) are materialised once; the total N is
    their sum, and the filter reads the same copy."""
    landing = tables.landing(spark, data_dir).filter(F.col("CustomerID").isNotNull())
    counts = cut_lineage(landing.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("EstimatedRows")))
    n = counts.agg(F.sum("EstimatedRows")).first()[0] or 0
    heavy = counts.filter(F.col("EstimatedRows") >= F.lit(share * n))
    return heavy.withColumn("Share", F.col("EstimatedRows") / F.lit(float(n)))


HEAVY_HITTER_CUSTOMERS_SQL = """
SELECT CustomerID, count(*) AS EstimatedRows,
       count(*)::DOUBLE / (SELECT count(CustomerID) FROM risk_landing) AS Share
FROM risk_landing WHERE CustomerID IS NOT NULL GROUP BY CustomerID
HAVING count(*) >= 0.01 * (SELECT count(CustomerID) FROM risk_landing)
"""


# ---------------------------------------------------------------------------------------
# Sampling

def audit_sample_by_status(spark: SparkSession, data_dir: str, seed: int = 7,
                           flagged_rate: float = 0.1, other_rate: float = 0.01) -> DataFrame:
    """A repeatable stratified audit sample: each row is drawn independently with chance
    ``flagged_rate`` when flagged for review and ``other_rate`` otherwise, decided by its
    TransactionID and the seed; SampleWeight is the inverse of the chance."""
    df = tables.silver_prior(spark, data_dir)
    flagged = F.coalesce(known_status("Status") == "Flagged_Review", F.lit(False))
    rate = F.when(flagged, F.lit(flagged_rate)).otherwise(F.lit(other_rate))
    sampled = df.filter(hash_uniform(seed, F.col("TransactionID")) < rate)
    return sampled.select(
        "TransactionID",
        F.when(flagged, "Flagged_Review").otherwise("other").alias("Stratum"),
        (F.lit(1.0) / rate).alias("SampleWeight"),
    )


# ---------------------------------------------------------------------------------------
# Outliers

def amount_anomaly_zscore(spark: SparkSession, data_dir: str, min_rows: int = 10,
                          threshold: float = 3.0) -> DataFrame:
    """Transactions whose amount lies more than ``threshold`` population standard
    deviations from their own customer's mean (customers with at least ``min_rows``).

    Per-customer statistics are aggregated once and stored. Spark broadcasts them when they
    are small; otherwise adaptive execution can split a busy customer's rows in the join."""
    amount = F.col("TransactionAmount")
    rows = tables.silver_prior(spark, data_dir).filter(
        F.col("CustomerID").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    stats = rows.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(amount).alias("Mean"), F.stddev_pop(amount).alias("Std"),
    ).filter((F.col("_n") >= min_rows) & (F.col("Std") > 0)).drop("_n")
    joined = rows.join(cut_lineage(stats), on="CustomerID", how="inner")
    z = (amount - F.col("Mean")) / F.col("Std")
    return joined.select("TransactionID", "CustomerID", "TransactionAmount", "Mean", "Std",
                         z.alias("ZScore")).filter(F.abs("ZScore") > threshold)


AMOUNT_ANOMALY_ZSCORE_SQL = """
WITH r AS (SELECT * FROM risk_silver_prior
           WHERE CustomerID IS NOT NULL AND TransactionAmount IS NOT NULL AND NOT isnan(TransactionAmount)),
s AS (SELECT CustomerID, avg(TransactionAmount) AS Mean, stddev_pop(TransactionAmount) AS Std
      FROM r GROUP BY CustomerID HAVING count(*) >= 10 AND stddev_pop(TransactionAmount) > 0)
SELECT TransactionID, CustomerID, TransactionAmount, Mean, Std, (TransactionAmount - Mean) / Std AS ZScore
FROM r JOIN s USING (CustomerID) WHERE abs((TransactionAmount - Mean) / Std) > 3
"""


def iterative_sigma_clip_amounts(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Robust typical amount per status: repeatedly drop amounts more than ``sigmas``
    population standard deviations from the mean of those kept, until a round drops none.

    Amounts are first reduced to (status, amount, count) and persisted, so each round is
    one small aggregate whose per-status bounds (one pair per status) drive the next
    round. Sums are exact decimals, so the bounds do not depend on partitioning."""
    amount = F.col("TransactionAmount")
    df = tables.silver_prior(spark, data_dir).withColumn("Status", known_status("Status"))
    groups = [r["Status"] for r in df.select("Status").distinct().collect()]
    values = (df.filter(amount.isNotNull() & ~F.isnan(amount))
                .groupBy("Status", "TransactionAmount").agg(F.count(F.lit(1)).alias("n")))
    values = cut_lineage(values)
    x = F.col("TransactionAmount").try_cast(SUM_DECIMAL)
    # Per status, the lowest and highest amount still kept: the tightest bounds of all rounds.
    bounds = {g: (-math.inf, math.inf) for g in groups}
    state = {g: {"rounds": 0, "done": False, "initial": 0, "kept": 0, "mean": None, "std": None} for g in groups}

    def kept_values():
        cond = None
        for g, (low, high) in bounds.items():
            term = F.col("Status").eqNullSafe(F.lit(g)) & amount.between(low, high)
            cond = term if cond is None else (cond | term)
        return values.filter(cond if cond is not None else F.lit(False))

    while active := [g for g in groups if not state[g]["done"]]:
        stats = kept_values().groupBy("Status").agg(
            F.sum("n").alias("k"), F.sum(x * F.col("n")).alias("s1"),
            F.sum(x * x * F.col("n")).alias("s2")).collect()
        by_group = {r["Status"]: r for r in stats}
        for g in active:
            st = state[g]
            r = by_group.get(g)
            k = int(r["k"]) if r else 0
            if st["rounds"] == 0:
                st["initial"] = k
                if k == 0:
                    st["done"] = True
                    continue
            elif k == st["kept"]:
                # The previous round removed nothing: it was the last one.
                st["done"] = True
                continue
            mean = r["s1"] / k
            var = max(r["s2"] / k - mean * mean, 0)
            std = math.sqrt(float(var))
            st.update(rounds=st["rounds"] + 1, kept=k, mean=float(mean), std=std)
            low, high = bounds[g]
            bounds[g] = max(low, float(mean) - sigmas * std), min(high, float(mean) + sigmas * std)
    rows = [(g, st["initial"], st["kept"], st["rounds"], st["mean"], st["std"]) for g, st in state.items()]
    schema = "Status string, InitialCount bigint, KeptCount bigint, Iterations int, ClippedMean double, ClippedStd double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------------------
# Drift

def risk_score_drift_by_day(spark: SparkSession, data_dir: str, baseline_start: str = "2026-03-01",
                            baseline_end: str = "2026-03-07", floor_share: float = 0.0001) -> DataFrame:
    """Daily mean risk score and population stability index of the score-band mix against
    a baseline week. Band counts per day come from one aggregate; the baseline's ten band
    shares are ten scalars."""
    score = F.col("RiskScore")
    df = tables.silver_prior(spark, data_dir).filter(
        F.col("TransactionDate").isNotNull() & score.isNotNull() & ~F.isnan(score) & (score >= 0) & (score <= 1))
    df = df.withColumn("TxnDay", utc_day("TransactionDate")).withColumn("_band", score_band("RiskScore"))
    band_counts = [F.count(F.when(F.col("_band") == i, 1)).alias(f"c{i}") for i in range(10)]
    base = df.filter((F.col("TxnDay") >= F.lit(baseline_start).cast("date")) &
                     (F.col("TxnDay") <= F.lit(baseline_end).cast("date"))).agg(
        F.count(F.lit(1)).alias("n"), *band_counts).first()
    base_n = base["n"] or 0
    expected = [max(base[f"c{i}"] / base_n, floor_share) if base_n else floor_share for i in range(10)]
    daily = df.groupBy("TxnDay").agg(F.count(F.lit(1)).alias("Rows"), F.avg("RiskScore").alias("MeanScore"),
                                     *band_counts)
    psi = None
    for i in range(10):
        share = F.col(f"c{i}") / F.col("Rows")
        a = F.when(share < floor_share, F.lit(floor_share)).otherwise(share)
        term = (a - F.lit(expected[i])) * F.log(a / F.lit(expected[i]))
        psi = term if psi is None else psi + term
    return daily.select("TxnDay", "Rows", "MeanScore", psi.alias("PSI"))


def _drift_sql() -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE band = {i}) AS c{i}" for i in range(10))
    base = ", ".join(f"greatest(count(*) FILTER (WHERE band = {i})::DOUBLE / count(*), 0.0001) AS e{i}"
                     for i in range(10))
    terms = " + ".join(f"(greatest(c{i}::DOUBLE / Rows, 0.0001) - (SELECT e{i} FROM base)) "
                       f"* ln(greatest(c{i}::DOUBLE / Rows, 0.0001) / (SELECT e{i} FROM base))"
                       for i in range(10))
    return f"""
WITH r AS (SELECT {q.utc_day('TransactionDate')} AS TxnDay, RiskScore,
                  least(floor(RiskScore * 10), 9)::INTEGER AS band
           FROM risk_silver_prior
           WHERE TransactionDate IS NOT NULL AND RiskScore IS NOT NULL AND NOT isnan(RiskScore)
             AND RiskScore >= 0 AND RiskScore <= 1),
base AS (SELECT {base} FROM r WHERE TxnDay BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'),
days AS (SELECT TxnDay, count(*) AS Rows, avg(RiskScore) AS MeanScore, {counts} FROM r GROUP BY TxnDay)
SELECT TxnDay, Rows, MeanScore, {terms} AS PSI FROM days
"""


RISK_SCORE_DRIFT_BY_DAY_SQL = _drift_sql()
