"""Risk reporting over the silver table: daily summaries, customer views, rankings and
per-customer sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import exact_mean, exact_sum, known_status, round_measure, score_band, utc_day
from txnrisk.functions.dates import hours_between
from txnrisk.functions.measures import SUM_DECIMAL, exact_sum_decimal
from txnrisk.operators import sequences
from txnrisk.operators.quantiles import nearest_rank_quantiles
from txnrisk.operators.summarize import merged_amount, merged_mean_score, merged_rows, partial_measures
from txnrisk.plans import sql_fragments as q
from txnrisk.sources import tables


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.silver_prior(spark, data_dir)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("TxnDay", utc_day("TransactionDate"))


def _rank_top(df: DataFrame, order, k: int, rank_name: str = "Rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1. The global sort with a limit is
    planned as a per-partition top-k followed by a merge, so only k rows per partition
    move; the numbering then runs over those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------------------------------
# Repeated payments

def find_repeated_payments(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Payments probably taken twice: each transaction whose customer paid the same amount
    under another ID at most ``window_hours`` earlier, with that earlier transaction.

    Rows are dealt by customer and amount, which also spreads a busy customer."""
    amount = F.col("TransactionAmount")
    payments = _silver(spark, data_dir).filter(
        F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull() & (amount > 0) & ~F.isnan(amount))
    same = Window.partitionBy("CustomerID", "TransactionAmount").orderBy("TransactionDate", "TransactionID")
    followed = payments.select(
        "TransactionID", "CustomerID", "TransactionAmount", "TransactionDate",
        F.lag("TransactionID").over(same).alias("PreviousID"), F.lag("TransactionDate").over(same).alias("PreviousDate"))
    return followed.filter(hours_between("TransactionDate", "PreviousDate") <= window_hours)


REPEATED_PAYMENTS_SQL = """
SELECT * FROM (
  SELECT TransactionID, CustomerID, TransactionAmount, TransactionDate,
         lag(TransactionID) OVER same AS PreviousID, lag(TransactionDate) OVER same AS PreviousDate
  FROM risk_silver_prior
  WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL AND TransactionAmount > 0 AND NOT isnan(TransactionAmount)
  WINDOW same AS (PARTITION BY CustomerID, TransactionAmount ORDER BY TransactionDate, TransactionID))
WHERE epoch_us(TransactionDate) - epoch_us(PreviousDate) <= 24 * 3600000000
"""


# ---------------------------------------------------------------------------------------
# Gold variants

def gold_rollup_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold with subtotals per day and a grand total (Level day_status, day, all)."""
    parts = partial_measures(_with_day(_silver(spark, data_dir)), ["TxnDay", "Status"])
    rolled = parts.rollup("TxnDay", "Status").agg(
        merged_amount().alias("TotalFinancialAmount"), merged_mean_score().alias("AverageRiskScore"),
        merged_rows().alias("TotalTransactionCount"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "day_status").when(F.col("_g") == 1, "day").otherwise("all")
    return rolled.select(level.alias("Level"), "TxnDay", "Status", "TotalFinancialAmount",
                         "AverageRiskScore", "TotalTransactionCount")


GOLD_ROLLUP_DAY_STATUS_SQL = f"""
SELECT CASE grouping(TxnDay, Status) WHEN 0 THEN 'day_status' WHEN 1 THEN 'day' ELSE 'all' END AS Level,
       TxnDay, Status, {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore, count(*) AS TotalTransactionCount
FROM (SELECT *, {q.utc_day('TransactionDate')} AS TxnDay FROM risk_silver_prior)
GROUP BY ROLLUP (TxnDay, Status)
"""


def gold_cube_day_status_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and totals for every combination of day, canonical status and score band,
    with all subtotals. GroupingId adds 4, 2, 1 when TxnDay, Status, ScoreBand are left out."""
    dims = _with_day(_silver(spark, data_dir)).select(
        "TxnDay", known_status("Status").alias("Status"), score_band("RiskScore").alias("ScoreBand"),
        "TransactionAmount", "TransactionID")
    parts = partial_measures(dims.withColumn("RiskScore", F.lit(None).cast("double")),
                             ["TxnDay", "Status", "ScoreBand"])
    cubed = parts.cube("TxnDay", "Status", "ScoreBand").agg(
        F.grouping_id().cast("int").alias("GroupingId"),
        merged_rows().alias("TxnCount"),
        merged_amount().alias("TotalAmount"))
    return cubed.select("GroupingId", "TxnDay", "Status", "ScoreBand", "TxnCount", "TotalAmount")


GOLD_CUBE_DAY_STATUS_BAND_SQL = f"""
SELECT grouping(TxnDay, Status, ScoreBand)::INTEGER AS GroupingId, TxnDay, Status, ScoreBand,
       count(*) AS TxnCount, {q.exact_sum('TransactionAmount')} AS TotalAmount
FROM (SELECT {q.utc_day('TransactionDate')} AS TxnDay, {q.known_status('Status')} AS Status,
             CASE WHEN RiskScore >= 0 AND RiskScore <= 1 THEN least(floor(RiskScore * 10), 9)::INTEGER END
             AS ScoreBand, TransactionAmount FROM risk_silver_prior)
GROUP BY CUBE (TxnDay, Status, ScoreBand)
"""


def status_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, transactions approved, pending, flagged and other, with the flagged share."""
    df = _with_day(_silver(spark, data_dir)).withColumn("_s", known_status("Status"))
    counts = df.groupBy("TxnDay").agg(
        F.count(F.when(F.col("_s") == "Approved", 1)).alias("Approved"),
        F.count(F.when(F.col("_s") == "Pending", 1)).alias("Pending"),
        F.count(F.when(F.col("_s") == "Flagged_Review", 1)).alias("FlaggedReview"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("Other"),
        F.count(F.lit(1)).alias("Total"),
    )
    return counts.withColumn("FlaggedShare", F.col("FlaggedReview") / F.col("Total"))


STATUS_MIX_BY_DAY_SQL = f"""
SELECT TxnDay, count(*) FILTER (WHERE s = 'Approved') AS Approved, count(*) FILTER (WHERE s = 'Pending') AS Pending,
       count(*) FILTER (WHERE s = 'Flagged_Review') AS FlaggedReview, count(*) FILTER (WHERE s IS NULL) AS Other,
       count(*) AS Total, (count(*) FILTER (WHERE s = 'Flagged_Review'))::DOUBLE / count(*) AS FlaggedShare
FROM (SELECT {q.utc_day('TransactionDate')} AS TxnDay, {q.known_status('Status')} AS s FROM risk_silver_prior)
GROUP BY TxnDay
"""


def risk_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions by risk-score band: count, exact total and mean amount."""
    return _silver(spark, data_dir).groupBy(score_band("RiskScore").alias("ScoreBand")).agg(
        F.count(F.lit(1)).alias("TxnCount"),
        exact_sum("TransactionAmount").alias("TotalAmount"),
        F.avg("TransactionAmount").alias("MeanAmount"),
    )


RISK_BAND_HISTOGRAM_SQL = f"""
SELECT CASE WHEN RiskScore >= 0 AND RiskScore <= 1 THEN least(floor(RiskScore * 10), 9)::INTEGER END AS ScoreBand,
       count(*) AS TxnCount, {q.exact_sum('TransactionAmount')} AS TotalAmount, avg(TransactionAmount) AS MeanAmount
FROM risk_silver_prior GROUP BY 1
"""


def expected_loss_by_day(spark: SparkSession, data_dir: str, high_risk: float = 0.7) -> DataFrame:
    """Risk-weighted exposure per day: sum of amount x score, and the amount held in
    transactions scoring at least ``high_risk``. Products are exact decimals."""
    df = _with_day(_silver(spark, data_dir))
    score, amount = F.col("RiskScore"), F.col("TransactionAmount")
    scored = score.isNotNull() & ~F.isnan(score) & (score >= 0) & (score <= 1) & amount.isNotNull()
    weighted = amount.try_cast(SUM_DECIMAL) * score.try_cast(SUM_DECIMAL)
    return df.groupBy("TxnDay").agg(
        round_measure(F.sum(F.when(scored, weighted)), 2).alias("ExpectedLoss"),
        F.coalesce(round_measure(F.sum(F.when(scored & (score >= high_risk), amount.try_cast(SUM_DECIMAL))), 2),
                   F.lit(0.0)).alias("HighRiskAmount"),
        F.count(F.when(scored, 1)).alias("ScoredRows"),
    )


EXPECTED_LOSS_BY_DAY_SQL = f"""
SELECT TxnDay,
       round(sum(CASE WHEN ok THEN TransactionAmount::DECIMAL(18,4) * RiskScore::DECIMAL(18,4) END), 2)::DOUBLE
         AS ExpectedLoss,
       coalesce(round(sum(CASE WHEN ok AND RiskScore >= 0.7 THEN TransactionAmount::DECIMAL(38,10) END), 2)::DOUBLE,
                0) AS HighRiskAmount,
       count(*) FILTER (WHERE ok) AS ScoredRows
FROM (SELECT *, {q.utc_day('TransactionDate')} AS TxnDay,
             coalesce(RiskScore >= 0 AND RiskScore <= 1 AND NOT isnan(RiskScore) AND TransactionAmount IS NOT NULL,
                      false) AS ok
      FROM risk_silver_prior)
GROUP BY TxnDay
"""


# ---------------------------------------------------------------------------------------
# Distributions per status

def _canonical_status(df: DataFrame) -> DataFrame:
    return df.withColumn("Status", known_status("Status"))


def amount_percentiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile (nearest rank) of amounts per status."""
    df = _canonical_status(_silver(spark, data_dir))
    return nearest_rank_quantiles(df, ["Status"], "TransactionAmount", {"P50": 0.5, "P90": 0.9, "P99": 0.99})


def _nearest_rank_sql(num: int, den: int) -> str:
    return f"min(a) FILTER (WHERE cum * {den} >= n * {num})"


AMOUNT_PERCENTILES_BY_STATUS_SQL = f"""
WITH v AS (SELECT {q.known_status('Status')} AS Status,
                  CASE WHEN NOT isnan(TransactionAmount) THEN TransactionAmount END AS a FROM risk_silver_prior),
c AS (SELECT Status, a, count(*) AS k FROM v WHERE a IS NOT NULL GROUP BY Status, a),
r AS (SELECT Status, a, sum(k) OVER (PARTITION BY Status ORDER BY a) AS cum,
             sum(k) OVER (PARTITION BY Status) AS n FROM c),
g AS (SELECT Status, max(n)::BIGINT AS N, {_nearest_rank_sql(1, 2)} AS P50, {_nearest_rank_sql(9, 10)} AS P90,
             {_nearest_rank_sql(99, 100)} AS P99 FROM r GROUP BY Status)
SELECT s.Status, coalesce(g.N, 0) AS N, g.P50, g.P90, g.P99
FROM (SELECT DISTINCT Status FROM v) s LEFT JOIN g ON s.Status IS NOT DISTINCT FROM g.Status
"""


def score_amount_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between risk score and amount per status."""
    df = _canonical_status(_silver(spark, data_dir))
    x, y = F.col("RiskScore"), F.col("TransactionAmount")
    pair = x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)
    px, py = F.when(pair, x), F.when(pair, y)
    agg = df.groupBy("Status").agg(
        F.count(F.when(pair, 1)).alias("PairCount"),
        F.corr(px, py).alias("_r"), F.var_pop(px).alias("_vx"), F.var_pop(py).alias("_vy"))
    defined = (F.col("PairCount") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("Status", "PairCount", F.when(defined, F.col("_r")).alias("Correlation"))


SCORE_AMOUNT_CORRELATION_SQL = f"""
SELECT Status, count(x) AS PairCount,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS Correlation
FROM (SELECT {q.known_status('Status')} AS Status,
             CASE WHEN NOT isnan(RiskScore) AND NOT isnan(TransactionAmount) THEN RiskScore END AS x,
             CASE WHEN NOT isnan(RiskScore) AND NOT isnan(TransactionAmount) THEN TransactionAmount END AS y
      FROM risk_silver_prior)
GROUP BY Status
"""


# ---------------------------------------------------------------------------------------
# Customers

def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: transactions, exact total, mean and highest risk score, flagged count,
    first and last transaction time. A grouped aggregate with map-side combining, so a
    customer holding a large share of rows is pre-aggregated before the shuffle."""
    df = _silver(spark, data_dir).filter(F.col("CustomerID").isNotNull())
    return df.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("TxnCount"),
        exact_sum("TransactionAmount").alias("TotalAmount"),
        exact_mean("RiskScore").alias("MeanRiskScore"),
        F.max("RiskScore").alias("MaxRiskScore"),
        F.count(F.when(known_status("Status") == "Flagged_Review", 1)).alias("FlaggedCount"),
        F.min("TransactionDate").alias("FirstTxnAt"),
        F.max("TransactionDate").alias("LastTxnAt"),
    )


CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT CustomerID, count(*) AS TxnCount, {q.exact_sum('TransactionAmount')} AS TotalAmount,
       {q.exact_mean('RiskScore')} AS MeanRiskScore, max(RiskScore) AS MaxRiskScore,
       count(*) FILTER (WHERE {q.known_status('Status')} = 'Flagged_Review') AS FlaggedCount,
       min(TransactionDate) AS FirstTxnAt, max(TransactionDate) AS LastTxnAt
FROM risk_silver_prior WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""


def top_customers_by_amount(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest exact total amount, ranked (ties: smaller ID)."""
    df = _silver(spark, data_dir).filter(F.col("CustomerID").isNotNull() & F.col("TransactionAmount").isNotNull())
    totals = df.groupBy("CustomerID").agg(exact_sum_decimal("TransactionAmount").alias("_total"),
                                          F.count(F.lit(1)).alias("TxnCount"))
    ranked = _rank_top(totals, [F.desc("_total"), F.asc("CustomerID")], k)
    return ranked.select("Rank", "CustomerID", round_measure("_total", 2).alias("TotalAmount"), "TxnCount")


TOP_CUSTOMERS_BY_AMOUNT_SQL = """
SELECT (row_number() OVER (ORDER BY t DESC, CustomerID))::INTEGER AS Rank, CustomerID,
       round(t, 2)::DOUBLE AS TotalAmount, TxnCount
FROM (SELECT CustomerID, sum(TransactionAmount::DECIMAL(38,10)) AS t, count(*) AS TxnCount
      FROM risk_silver_prior WHERE CustomerID IS NOT NULL AND TransactionAmount IS NOT NULL GROUP BY CustomerID)
ORDER BY t DESC, CustomerID LIMIT 100
"""


def customer_flag_rate_ranking(spark: SparkSession, data_dir: str, min_rows: int = 20, k: int = 50) -> DataFrame:
    """Customers with at least ``min_rows`` transactions ranked by their flagged share."""
    df = _silver(spark, data_dir).filter(F.col("CustomerID").isNotNull())
    per = df.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count(F.when(known_status("Status") == "Flagged_Review", 1)).alias("FlaggedRows"),
    ).filter(F.col("Rows") >= min_rows).withColumn("FlaggedShare", F.col("FlaggedRows") / F.col("Rows"))
    ranked = _rank_top(per, [F.desc("FlaggedShare"), F.desc("Rows"), F.asc("CustomerID")], k)
    return ranked.select("Rank", "CustomerID", "Rows", "FlaggedRows", "FlaggedShare")


CUSTOMER_FLAG_RATE_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY FlaggedShare DESC, Rows DESC, CustomerID))::INTEGER AS Rank, *
FROM (SELECT CustomerID, count(*) AS Rows,
             count(*) FILTER (WHERE {q.known_status('Status')} = 'Flagged_Review') AS FlaggedRows,
             (count(*) FILTER (WHERE {q.known_status('Status')} = 'Flagged_Review'))::DOUBLE / count(*) AS FlaggedShare
      FROM risk_silver_prior WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) >= 20)
ORDER BY FlaggedShare DESC, Rows DESC, CustomerID LIMIT 50
"""


# ---------------------------------------------------------------------------------------
# Per-customer sequences

def _dated_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir).filter(F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull())


def rolling_7day_customer_amount(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per customer and day: the day's exact amount and the trailing ``days``-day amount and
    count. Rows are first reduced to one per (customer, day), so the range window runs
    over at most one row per day of a customer however busy it is."""
    df = _with_day(_dated_customer_rows(spark, data_dir))
    per_day = df.groupBy("CustomerID", "TxnDay").agg(
        exact_sum_decimal("TransactionAmount").alias("_s"),
        F.count("TransactionAmount").alias("_k"),
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("CustomerID").orderBy(F.unix_date("TxnDay")).rangeBetween(-(days - 1), 0)
    return per_day.select(
        "CustomerID", "TxnDay",
        round_measure("_s", 2).alias("DayAmount"),
        F.when(F.sum("_k").over(w) > 0, round_measure(F.sum("_s").over(w), 2)).alias("Rolling7Amount"),
        F.sum("_n").over(w).alias("Rolling7Count"),
    )


ROLLING_7DAY_CUSTOMER_AMOUNT_SQL = f"""
WITH d AS (SELECT CustomerID, {q.utc_day('TransactionDate')} AS TxnDay,
                  sum(TransactionAmount::DECIMAL(38,10)) AS s, count(*) AS n
           FROM risk_silver_prior WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL GROUP BY 1, 2)
SELECT a.CustomerID, a.TxnDay, round(any_value(a.s), 2)::DOUBLE AS DayAmount,
       round(sum(b.s), 2)::DOUBLE AS Rolling7Amount, sum(b.n)::BIGINT AS Rolling7Count
FROM d a JOIN d b ON a.CustomerID = b.CustomerID AND b.TxnDay BETWEEN a.TxnDay - 6 AND a.TxnDay
GROUP BY a.CustomerID, a.TxnDay
"""


def running_total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and exact running amount of each customer's transactions in
    (TransactionDate, TransactionID) order."""
    df = _dated_customer_rows(spark, data_dir).select(
        "TransactionID", "CustomerID", "TransactionDate", "TransactionAmount")
    run = sequences.running_totals(df, "CustomerID", "TransactionDate", "TransactionID", "TransactionAmount")
    return run.select("TransactionID", "CustomerID", "TransactionDate", "RunningCount",
                      round_measure("_RunningSum", 2).alias("RunningAmount"))


RUNNING_TOTAL_BY_CUSTOMER_SQL = """
SELECT TransactionID, CustomerID, TransactionDate,
       row_number() OVER w AS RunningCount,
       round(sum(TransactionAmount::DECIMAL(38,10)) OVER w, 2)::DOUBLE AS RunningAmount
FROM risk_silver_prior WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL
WINDOW w AS (PARTITION BY CustomerID ORDER BY TransactionDate, TransactionID
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def customer_velocity_flags(spark: SparkSession, data_dir: str, window_minutes: int = 60,
                            threshold: int = 5) -> DataFrame:
    """Transactions made while their customer was transacting fast: at least ``threshold``
    of the customer's transactions in the ``window_minutes`` up to and including it."""
    df = _dated_customer_rows(spark, data_dir).select("TransactionID", "CustomerID", "TransactionDate")
    counted = sequences.trailing_count(df, "CustomerID", "TransactionDate", window_minutes * 60_000_000,
                                       "CountLastHour")
    return counted.filter(F.col("CountLastHour") >= threshold).select(
        "TransactionID", "CustomerID", "TransactionDate", "CountLastHour")


CUSTOMER_VELOCITY_FLAGS_SQL = """
SELECT * FROM (
  SELECT TransactionID, CustomerID, TransactionDate,
         count(*) OVER (PARTITION BY CustomerID ORDER BY epoch_us(TransactionDate)
                        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS CountLastHour
  FROM risk_silver_prior WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL)
WHERE CountLastHour >= 5
"""


def sessionize_customer_activity(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's transactions grouped into bursts separated by quiet gaps longer
    than ``gap_minutes``."""
    df = _dated_customer_rows(spark, data_dir)
    s = sequences.sessions(df, "CustomerID", "TransactionDate", gap_minutes * 60_000_000, "TransactionAmount")
    return s.select("CustomerID", "SessionStart", "SessionEnd", "TxnCount",
                    round_measure("_SessionSum", 2).alias("TotalAmount"))


SESSIONIZE_CUSTOMER_ACTIVITY_SQL = """
WITH r AS (SELECT CustomerID, TransactionDate, TransactionAmount,
                  CASE WHEN lag(TransactionDate) OVER w IS NULL
                         OR epoch_us(TransactionDate) - epoch_us(lag(TransactionDate) OVER w) > 1800000000
                       THEN 1 ELSE 0 END AS st
           FROM risk_silver_prior WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL
           WINDOW w AS (PARTITION BY CustomerID ORDER BY TransactionDate)),
s AS (SELECT *, sum(st) OVER (PARTITION BY CustomerID ORDER BY TransactionDate, st DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT CustomerID, min(TransactionDate) AS SessionStart, max(TransactionDate) AS SessionEnd, count(*) AS TxnCount,
       round(sum(TransactionAmount::DECIMAL(38,10)), 2)::DOUBLE AS TotalAmount
FROM s GROUP BY CustomerID, sid
"""


# ---------------------------------------------------------------------------------------
# Daily rankings and changes

def top_transactions_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest transactions of each day (ties: smaller ID). Spark limits each
    day to ``k`` rows per map task before the shuffle, so a busy day is never moved whole."""
    amount = F.col("TransactionAmount")
    df = _with_day(_silver(spark, data_dir)).filter(
        F.col("TransactionDate").isNotNull() & amount.isNotNull() & ~F.isnan(amount))
    w = Window.partitionBy("TxnDay").orderBy(F.desc("TransactionAmount"), F.asc("TransactionID"))
    ranked = df.withColumn("Rank", F.row_number().over(w)).filter(F.col("Rank") <= k)
    return ranked.select("TxnDay", F.col("Rank").cast("int"), "TransactionID", "CustomerID",
                         "TransactionAmount", "RiskScore", "Status")


TOP_TRANSACTIONS_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT {q.utc_day('TransactionDate')} AS TxnDay,
         (row_number() OVER (PARTITION BY {q.utc_day('TransactionDate')}
                             ORDER BY TransactionAmount DESC, TransactionID))::INTEGER AS Rank,
         TransactionID, CustomerID, TransactionAmount, RiskScore, Status
  FROM risk_silver_prior
  WHERE TransactionDate IS NOT NULL AND TransactionAmount IS NOT NULL AND NOT isnan(TransactionAmount))
WHERE Rank <= 10
"""


def day_over_day_status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exact amount per status beside the previous calendar day's, and the change."""
    df = _canonical_status(_with_day(_silver(spark, data_dir)).filter(F.col("TransactionDate").isNotNull()))
    daily = df.groupBy("Status", "TxnDay").agg(exact_sum_decimal("TransactionAmount").alias("_s"))
    prev = daily.select(F.col("Status").alias("_ps_status"), F.date_add("TxnDay", 1).alias("_ps_day"),
                        F.col("_s").alias("_ps"))
    joined = daily.join(prev, on=daily["Status"].eqNullSafe(prev["_ps_status"]) & (daily["TxnDay"] == prev["_ps_day"]),
                        how="left")
    return joined.select("Status", "TxnDay", round_measure("_s", 2).alias("DayTotal"),
                         round_measure("_ps", 2).alias("PrevDayTotal"),
                         round_measure(F.col("_s") - F.col("_ps"), 2).alias("Change"))


DAY_OVER_DAY_STATUS_CHANGE_SQL = f"""
WITH d AS (SELECT {q.known_status('Status')} AS Status, {q.utc_day('TransactionDate')} AS TxnDay,
                  sum(TransactionAmount::DECIMAL(38,10)) AS s
           FROM risk_silver_prior WHERE TransactionDate IS NOT NULL GROUP BY 1, 2)
SELECT a.Status, a.TxnDay, round(a.s, 2)::DOUBLE AS DayTotal, round(b.s, 2)::DOUBLE AS PrevDayTotal,
       round(a.s - b.s, 2)::DOUBLE AS Change
FROM d a LEFT JOIN d b ON a.Status IS NOT DISTINCT FROM b.Status AND b.TxnDay = a.TxnDay - 1
"""
