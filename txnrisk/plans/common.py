"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnrisk.sources.lakehouse import Lakehouse, shared_root

# Table names of the medallion layers.
SILVER_TABLE = "tbl_risk_transactions_silver"
GOLD_TABLE = "fact_risk_summary"
GOLD_DAILY_TABLE = "fact_risk_summary_daily"
QUARANTINE_TABLE = "tbl_risk_transactions_quarantine"
RUN_LOG_TABLE = "ingest_runs"

def job_lakehouse(spark: SparkSession, job: str, lakehouse: Lakehouse | None) -> Lakehouse:
    """The lakehouse a job writes to: the one given, else a new one for this run."""
    return lakehouse if lakehouse is not None else Lakehouse(spark, shared_root(spark, job))

