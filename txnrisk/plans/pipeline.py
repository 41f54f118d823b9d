"""End-to-end refresh of the silver and gold layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleanse import run_time, silver_latest
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans.common import GOLD_TABLE, SILVER_TABLE, job_lakehouse
from txnrisk.schemas import SILVER_COLUMNS
from txnrisk.sources import tables
from txnrisk.plans import sql_fragments as q
from txnrisk.sources.lakehouse import Lakehouse, shared_root

# Expected gold rows after a refresh from the landing rows, in DuckDB SQL.
REFRESHED_GOLD_SQL = f"""
SELECT ParsedDate AS TransactionDate, Status,
       {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore,
       count(*) AS TotalTransactionCount
FROM {q.latest_versions()} GROUP BY 1, 2
"""

_COMPARED = ["CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status", "SourceFileName"]


def keep_unchanged_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """New silver rows, except that a row whose values equal the stored row's keeps the
    stored ingestion time, so refreshing unchanged input rewrites identical rows."""
    stored = old.select(
        "TransactionID",
        F.struct(*_COMPARED).alias("_stored"),
        F.col("IngestionTimestamp").alias("_stored_at"),
    )
    joined = new.join(stored, on="TransactionID", how="left")
    same = F.coalesce(joined["_stored"].eqNullSafe(F.struct(*_COMPARED)), F.lit(False))
    return joined.withColumn(
        "IngestionTimestamp", F.when(same, F.col("_stored_at")).otherwise(F.col("IngestionTimestamp"))
    ).select(SILVER_COLUMNS)


def refresh_layers(lakehouse: Lakehouse, landing: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Overwrite silver from the landing rows (latest version per ID), then gold from the
    silver just written, read back by its location. Rerunning on the same input leaves
    both tables' rows unchanged."""
    new = silver_latest(landing, at or run_time(), source_name=None)
    if lakehouse.exists(SILVER_TABLE):
        new = keep_unchanged_rows(lakehouse.read(SILVER_TABLE), new)
    lakehouse.overwrite_table(new, SILVER_TABLE)
    silver = lakehouse.read_version(lakehouse.location(SILVER_TABLE))
    return lakehouse.overwrite_table(group_by_time_status(silver), GOLD_TABLE)


def refresh_all_layers(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                       at: dt.datetime | None = None) -> DataFrame:
    """Refresh silver from the landing rows, then gold from that silver, in one lakehouse
    whose every path and table name derives from its root. Returns gold."""
    lh = job_lakehouse(spark, "refresh_all_layers", lakehouse)
    return refresh_layers(lh, tables.landing(spark, data_dir), at)


def convert_lakehouse_format(spark: SparkSession, data_dir: str, table_format: str = "orc", root: str | None = None) -> DataFrame:
    """Store silver in ``table_format`` in a lakehouse of its own, and gold built from what was stored there.
    Returns silver as read back: the same rows, columns and types. The tables read are left as they are, so
    a failed conversion loses nothing."""
    lh = Lakehouse(spark, root or shared_root(spark, "convert_lakehouse_format"), table_format=table_format)
    lh.overwrite_table(tables.silver_prior(spark, data_dir), SILVER_TABLE)
    silver = lh.read_version(lh.location(SILVER_TABLE))
    lh.overwrite_table(group_by_time_status(silver), GOLD_TABLE)
    return silver
