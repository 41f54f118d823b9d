"""Jobs that build the silver table from landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.cleanse import silver_any_version, silver_latest, DEFAULT_SOURCE_NAME
from txnrisk.plans.common import SILVER_TABLE, job_lakehouse
from txnrisk.sources import tables
from txnrisk.plans import sql_fragments as q
from txnrisk.sources.lakehouse import Lakehouse

# Business columns of latest-version silver with its lineage, in DuckDB SQL.
SILVER_LATEST_SQL = f"""
SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status,
       regexp_extract(LandingFile, '([^/]*)$', 1) AS SourceFileName
FROM {q.latest_versions()}
"""


def build_silver_transactions(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                              at: dt.datetime | None = None) -> DataFrame:
    """The basic silver build: drop rows without an ID, keep any one row
    per ID, parse the date, add the ingestion time and the constant source name, and
    overwrite the silver table (rejecting contents whose schema differs from it)."""
    lh = job_lakehouse(spark, "build_silver_transactions", lakehouse)
    silver = silver_any_version(tables.landing(spark, data_dir), at)
    return lh.overwrite_table(silver, SILVER_TABLE)


def build_silver_latest(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                        at: dt.datetime | None = None) -> DataFrame:
    """Silver keeping each ID's latest landed version, with the landing file's base name
    as lineage."""
    lh = job_lakehouse(spark, "build_silver_latest", lakehouse)
    silver = silver_latest(tables.landing(spark, data_dir), at, source_name=None)
    return lh.overwrite_table(silver, SILVER_TABLE)


def safe_overwrite_silver(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                          at: dt.datetime | None = None) -> DataFrame:
    """Replace an existing silver table (seeded from the prior snapshot) with latest-version
    silver of the landing rows, all or nothing.

    The schema is compared before writing, the new rows are staged in a version folder,
    and only a committed write becomes the table; a failed or incompatible write leaves
    the old rows in place."""
    lh = job_lakehouse(spark, "safe_overwrite_silver", lakehouse)
    if not lh.exists(SILVER_TABLE):
        lh.overwrite_table(tables.silver_prior(spark, data_dir), SILVER_TABLE)
    new = silver_latest(tables.landing(spark, data_dir), at, source_name=DEFAULT_SOURCE_NAME)
    return lh.overwrite_table(new, SILVER_TABLE, check=True)
