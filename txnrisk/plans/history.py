"""Every version that silver ever had, and silver as of any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.dedup import PARSED_DATE, keep_max, with_parsed_date
from txnrisk.plans import sql_fragments as q
from txnrisk.plans.common import job_lakehouse
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse

HISTORY_TABLE = "tbl_risk_transactions_silver_history"

_VALUES = ["CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status"]


def version_history(landing: DataFrame) -> DataFrame:
    """Each transaction's versions with the time they held: from their landing until that of the next
    version that differs, or null for the present one.

    Of rows landed at one time, the one with the latest date counts, then the larger amount, score, status and customer. A
    landing that changes no value makes no version; a value that returns later does. All steps share one
    shuffle by transaction."""
    rows = with_parsed_date(landing.where("TransactionID IS NOT NULL"))
    landed = keep_max(rows, ["TransactionID", "LandedAt"], [PARSED_DATE, "TransactionAmount", "RiskScore", "Status", "CustomerID"])
    versions = landed.withColumn("TransactionDate", F.col(PARSED_DATE)).withColumn("_values", F.struct(*_VALUES))
    in_order = Window.partitionBy("TransactionID").orderBy("LandedAt")
    changed = versions.withColumn("_before", F.lag("_values").over(in_order)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return changed.select("TransactionID", *_VALUES, F.col("LandedAt").alias("ValidFrom"),
                          F.lead("LandedAt").over(in_order).alias("ValidTo"))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that held at ``moment``, at most one per transaction."""
    at = F.lit(moment)
    return history.where((F.col("ValidFrom") <= at) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > at)))


def silver_version_history(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write the history of all landed versions as a table and return it."""
    lh = job_lakehouse(spark, "silver_version_history", lakehouse)
    return lh.overwrite_table(version_history(tables.landing(spark, data_dir)), HISTORY_TABLE)


SILVER_VERSION_HISTORY_SQL = f"""
WITH rows AS (SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, {q.parsed_date('TransactionDate')} AS TransactionDate, Status, LandedAt
              FROM risk_landing WHERE TransactionID IS NOT NULL),
landed AS (SELECT *, {{'a': CustomerID, 'b': RiskScore, 'c': TransactionAmount, 'd': TransactionDate, 'e': Status}} AS v FROM rows
           QUALIFY row_number() OVER (PARTITION BY TransactionID, LandedAt ORDER BY TransactionDate DESC NULLS LAST, TransactionAmount DESC NULLS LAST,
                                      RiskScore DESC NULLS LAST, Status DESC NULLS LAST, CustomerID DESC NULLS LAST) = 1),
changed AS (SELECT * FROM landed QUALIFY lag(v) OVER (PARTITION BY TransactionID ORDER BY LandedAt) IS DISTINCT FROM v)
SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, TransactionDate, Status, LandedAt AS ValidFrom,
       lead(LandedAt) OVER (PARTITION BY TransactionID ORDER BY LandedAt) AS ValidTo
FROM changed
"""
