"""Jobs that build gold summaries from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import round_measure, utc_day
from txnrisk.functions.measures import SUM_DECIMAL
from txnrisk.operators.dedup import PARSED_DATE, latest_versions
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans.common import GOLD_DAILY_TABLE, GOLD_TABLE, job_lakehouse
from txnrisk.plans import sql_fragments as q
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse

# Expected gold rows, in DuckDB SQL.
GOLD_RISK_SUMMARY_SQL = f"""
SELECT TransactionDate, Status,
       {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore,
       count(TransactionID) AS TotalTransactionCount
FROM risk_silver_prior GROUP BY TransactionDate, Status
"""

GOLD_DAILY_RISK_SUMMARY_SQL = f"""
SELECT {q.utc_day('TransactionDate')} AS TxnDay, Status,
       {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore,
       count(*) AS TotalTransactionCount
FROM risk_silver_prior GROUP BY 1, 2
"""


def silver_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/risk_silver_prior.parquet"


def build_gold_risk_summary(spark: SparkSession, data_dir: str,
                            lakehouse: Lakehouse | None = None) -> DataFrame:
    """Gold risk summary: exact total amount (2 decimals), mean risk score (4 decimals) and
    transaction count per full transaction timestamp and exact status text. Reads silver
    by its location and overwrites the gold table."""
    lh = job_lakehouse(spark, "build_gold_risk_summary", lakehouse)
    silver = spark.read.parquet(silver_path(data_dir))
    return lh.overwrite_table(group_by_time_status(silver), GOLD_TABLE)


def gold_daily_risk_summary(spark: SparkSession, data_dir: str,
                            lakehouse: Lakehouse | None = None) -> DataFrame:
    """The gold risk summary at UTC day grain; overwrites the daily gold table."""
    lh = job_lakehouse(spark, "gold_daily_risk_summary", lakehouse)
    silver = spark.read.parquet(silver_path(data_dir))
    return lh.overwrite_table(group_by_time_status(silver, grain="day"), GOLD_DAILY_TABLE)


def gold_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How daily totals per status change once every landed row is merged into silver.

    A transaction counts in its old group and in its new one, so one that changes day or
    status revises both. AddedAmount comes from transactions that silver did not have. Old and
    new versions meet in one join on the transaction; days are summed from its rows."""
    def version(date: str):
        return F.struct(utc_day(date).alias("TxnDay"), "Status", F.col("TransactionAmount").try_cast(SUM_DECIMAL).alias("amount"))

    old = tables.silver_prior(spark, data_dir).select("TransactionID", version("TransactionDate").alias("old"))
    landed = latest_versions(tables.landing(spark, data_dir)).select("TransactionID", version(PARSED_DATE).alias("landed"))
    new = F.coalesce("landed", "old")
    sides = old.join(landed, "TransactionID", "full_outer").select(F.explode(F.filter(F.array(
        F.struct(F.lit("old").alias("side"), F.col("old").alias("row")),
        F.struct(F.when(F.col("old").isNull(), "added").otherwise("kept").alias("side"), new.alias("row")),
    ), lambda side: side["row"].isNotNull())).alias("s")).select("s.side", "s.row.*")
    is_old = F.col("side") == "old"

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0).cast(SUM_DECIMAL))

    totals = sides.groupBy("TxnDay", "Status").agg(
        F.count(F.when(is_old, 1)).alias("OldCount"), F.count(F.when(~is_old, 1)).alias("NewCount"),
        total(is_old).alias("o"), total(~is_old).alias("n"), total(F.col("side") == "added").alias("a"))
    return totals.select(
        "TxnDay", "Status", "OldCount", "NewCount", round_measure("o", 2).alias("OldAmount"),
        round_measure("n", 2).alias("NewAmount"), round_measure("a", 2).alias("AddedAmount"),
        round_measure(F.col("n") - F.col("o") - F.col("a"), 2).alias("RevisedAmount"))


GOLD_RESTATEMENT_SQL = f"""
WITH landed AS {q.latest_versions()},
old AS (SELECT TransactionID, {q.utc_day('TransactionDate')} AS TxnDay, Status,
               coalesce(try_cast(TransactionAmount AS DECIMAL(38,10)), 0) AS x FROM risk_silver_prior),
new AS (SELECT TransactionID, {q.utc_day('ParsedDate')} AS TxnDay, Status,
               coalesce(try_cast(TransactionAmount AS DECIMAL(38,10)), 0) AS x,
               TransactionID NOT IN (SELECT TransactionID FROM old) AS added FROM landed
        UNION ALL SELECT *, FALSE FROM old WHERE TransactionID NOT IN (SELECT TransactionID FROM landed)),
sides AS (SELECT TxnDay, Status, 1 AS o, 0 AS n, x AS ox, 0 AS nx, 0 AS ax FROM old
         UNION ALL SELECT TxnDay, Status, 0, 1, 0, x, CASE WHEN added THEN x ELSE 0 END FROM new)
SELECT TxnDay, Status, sum(o)::BIGINT AS OldCount, sum(n)::BIGINT AS NewCount, round(sum(ox), 2)::DOUBLE AS OldAmount,
       round(sum(nx), 2)::DOUBLE AS NewAmount, round(sum(ax), 2)::DOUBLE AS AddedAmount,
       round(sum(nx) - sum(ox) - sum(ax), 2)::DOUBLE AS RevisedAmount
FROM sides GROUP BY TxnDay, Status
"""
