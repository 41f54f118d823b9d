"""Corrections merged into silver that is stored by customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleanse import run_time
from txnrisk.plans.common import SILVER_TABLE, job_lakehouse
from txnrisk.schemas import SILVER
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse
from txnrisk.sources.parts import PartedTable

CUSTOMER_BUCKETS = 64

# One row per merge: how much it rewrote for how many changed rows.
MERGE_COSTS_TABLE = "silver_by_customer_merges"


def customer_bucket() -> Column:
    """The remainder of the customer's number, or one more bucket for rows without customer."""
    return F.coalesce(F.pmod("CustomerID", F.lit(CUSTOMER_BUCKETS)), F.lit(CUSTOMER_BUCKETS)).cast("int")


def silver_by_customer(lh: Lakehouse) -> PartedTable:
    return PartedTable(lh, f"{SILVER_TABLE}_by_customer", SILVER, customer_bucket().cast("string"))


def correction_rows(corrections: DataFrame, at: dt.datetime) -> DataFrame:
    """Delivered corrections as silver rows loaded at ``at``."""
    return corrections.withColumn("IngestionTimestamp", F.lit(at).cast("timestamp")) \
        .withColumn("SourceFileName", F.col("CorrectionFile")).select(SILVER.fieldNames())


def silver_by_customer_bucket_merge(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                                    at: dt.datetime | None = None) -> DataFrame:
    """Merge the delivered corrections into silver stored in customer buckets. Buckets that hold neither a
    corrected row nor its former version keep their files.

    Returns silver with each row's Bucket and whether the merge rewrote it. What the merge cost, rows and
    buckets rewritten against rows changed, is added to a table of its own."""
    lh = job_lakehouse(spark, "silver_by_customer_bucket_merge", lakehouse)
    silver, started = silver_by_customer(lh), at or run_time()
    if not silver.exists():
        silver.replace(tables.silver_prior(spark, data_dir))
    source = correction_rows(tables.read_table(spark, data_dir, "risk_corrections"), started)
    touched = silver.merge(source)
    cost = silver.read(touched).agg(F.count("*").alias("RowsRewritten"), F.count(F.when(
        F.col("IngestionTimestamp") == F.lit(started), 1)).alias("RowsChanged"))
    lh.append(cost.select(F.lit(started).cast("timestamp").alias("MergedAt"), F.lit(len(touched)).alias("BucketsRewritten"),
                          "RowsRewritten", "RowsChanged"), MERGE_COSTS_TABLE)
    return silver.read().withColumn("Bucket", customer_bucket()).withColumn(
        "Rewritten", F.col("Bucket").cast("string").isin(sorted(touched)))


# Silver after the corrections, without the time of loading, in DuckDB SQL.
CORRECTED_SILVER_SQL = """
WITH merged AS (
  SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, TransactionDate, Status, CorrectionFile AS SourceFileName FROM risk_corrections
  UNION ALL
  SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, TransactionDate, Status, SourceFileName FROM risk_silver_prior
  WHERE TransactionID NOT IN (SELECT TransactionID FROM risk_corrections)),
touched AS (
  SELECT coalesce(((CustomerID % 64) + 64) % 64, 64) AS Bucket FROM risk_corrections
  UNION
  SELECT coalesce(((CustomerID % 64) + 64) % 64, 64) FROM risk_silver_prior WHERE TransactionID IN (SELECT TransactionID FROM risk_corrections))
SELECT *, coalesce(((CustomerID % 64) + 64) % 64, 64)::INTEGER AS Bucket,
       coalesce(((CustomerID % 64) + 64) % 64, 64) IN (SELECT Bucket FROM touched) AS Rewritten
FROM merged
"""
