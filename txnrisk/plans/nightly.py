"""The nightly run: everything landed since the last one ends up in silver and gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import parse_transaction_date
from txnrisk.operators.cleanse import run_time, silver_latest
from txnrisk.plans import sql_fragments as q
from txnrisk.plans.common import QUARANTINE_TABLE, RUN_LOG_TABLE, job_lakehouse
from txnrisk.plans.daily_layers import merge_silver, refresh_gold, silver_by_day, start_silver
from txnrisk.plans.loads import pending_files, record_runs, start_run_log
from txnrisk.plans.status import canonical_codes, latest_update, recognised_updates
from txnrisk.schemas import SILVER_COLUMNS
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse, cut_lineage


def set_aside(lh: Lakehouse, rows: DataFrame) -> None:
    """Add ``rows`` to the quarantine table, but for files that an earlier, stopped run set aside."""
    if lh.exists(QUARANTINE_TABLE):
        rows = rows.join(lh.read(QUARANTINE_TABLE).select("LandingFile").distinct(), "LandingFile", "left_anti").select(rows.columns)
    lh.append(rows, QUARANTINE_TABLE)


def nightly_load_cycle(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                       at: dt.datetime | None = None) -> DataFrame:
    """Load every landed file without a successful run, set its unusable rows aside, apply status changes, and
    refresh gold; returns gold.

    Rows without ID or readable date are unusable. A transaction of a pending file takes its latest usable version from
    any file, so an old file that is loaded late undoes nothing newer. Files are logged last: a run that was stopped is
    repeated by the next one, and a run without anything new changes nothing."""
    lh, started = job_lakehouse(spark, "nightly_load_cycle", lakehouse), at or run_time()
    start_run_log(lh, tables.ingest_runs(spark, data_dir))
    start_silver(lh, tables.silver_prior(spark, data_dir))

    landing = tables.landing(spark, data_dir)
    usable = F.col("TransactionID").isNotNull() & parse_transaction_date("TransactionDate").isNotNull()
    pending = cut_lineage(pending_files(landing, lh.read(RUN_LOG_TABLE)).select(landing.columns))
    set_aside(lh, pending.where(~usable))
    waiting = pending.where(usable).select("TransactionID").distinct()
    loaded = cut_lineage(silver_latest(landing.where(usable).join(waiting, "TransactionID", "left_semi"), started))

    # Loaded rows and stored ones with an outdated status go into silver in one merge, as each merge rewrites the days it touches.
    codes = canonical_codes(spark, data_dir)
    applied = latest_update(recognised_updates(spark, data_dir, codes))
    current = F.coalesce("AppliedCode", "Status")
    outdated = silver_by_day(lh).read().join(loaded.select("TransactionID"), "TransactionID", "left_anti").join(
        applied, "TransactionID").where(~F.col("Status").eqNullSafe(current))
    merge_silver(lh, loaded.join(applied, "TransactionID", "left").unionByName(outdated).withColumn("Status", current).select(SILVER_COLUMNS))
    gold = refresh_gold(lh)
    record_runs(lh, pending, started)
    return gold


NIGHTLY_GOLD_SQL = f"""
WITH usable AS (SELECT * FROM risk_landing WHERE TransactionID IS NOT NULL AND {q.parsed_date('TransactionDate')} IS NOT NULL),
waiting AS (SELECT TransactionID FROM usable WHERE LandingFile NOT IN
            (SELECT LandingFile FROM ingest_runs WHERE Layer = 'silver' AND Outcome = 'succeeded' AND LandingFile IS NOT NULL)),
loaded AS (SELECT TransactionID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status
           FROM {q.latest_versions("(SELECT * FROM usable WHERE TransactionID IN (SELECT TransactionID FROM waiting))")}),
silver AS (SELECT * FROM loaded UNION ALL SELECT TransactionID, RiskScore, TransactionAmount, TransactionDate, Status
           FROM risk_silver_prior WHERE TransactionID NOT IN (SELECT TransactionID FROM loaded)),
applied AS (SELECT u.TransactionID, arg_max(c.Status, (u.UpdatedAt, c.Status)) AS Code FROM status_updates u
            JOIN status_codes c ON {q.status_key('u.Status')} = upper(c.Status) GROUP BY 1)
SELECT TransactionDate, coalesce(Code, Status) AS Status, {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore, count(*) AS TotalTransactionCount
FROM silver LEFT JOIN applied USING (TransactionID) GROUP BY 1, 2
"""
