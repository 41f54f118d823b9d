"""Loading silver from the landing zone beyond a full rebuild: upserts, incremental and
resumed loads with a run log, quarantine of invalid rows, per-environment tables, day
partitions, and an incremental gold refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import file_basename, known_status, parse_transaction_date, utc_day
from txnrisk.operators.cleanse import run_time, silver_latest
from txnrisk.operators.dedup import LATEST_VERSION_ORDER, PARSED_DATE, keep_max
from txnrisk.plans import sql_fragments as q
from txnrisk.plans.common import QUARANTINE_TABLE, RUN_LOG_TABLE, SILVER_TABLE, job_lakehouse
from txnrisk.plans.daily_layers import gold_by_day, merge_silver, refresh_gold, start_silver
from txnrisk.sources.lakehouse import cut_lineage
from txnrisk.plans.landing import landing_with_environment, rule_breaks
from txnrisk.schemas import INGEST_RUNS, SILVER_COLUMNS
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse

SILVER_BY_DAY_TABLE = "tbl_risk_transactions_silver_by_day"


def start_run_log(lh: Lakehouse, past_runs: DataFrame) -> None:
    """Start the lakehouse's run log from ``past_runs`` unless it exists."""
    if not lh.exists(RUN_LOG_TABLE):
        lh.overwrite_table(past_runs, RUN_LOG_TABLE)


# ---------------------------------------------------------------------------------------
# Upserts

def merge_landing_into_silver(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                              at: dt.datetime | None = None) -> DataFrame:
    """Upsert the landing rows into the existing silver table: each landed ID's latest
    version replaces its silver row or is inserted; other silver rows stay. The merged
    table is committed as a new version, so a failed merge leaves the old one readable
    and repeating the merge gives the same rows."""
    lh = job_lakehouse(spark, "merge_landing_into_silver", lakehouse)
    source = silver_latest(tables.landing(spark, data_dir), at or run_time(), source_name=None)
    return lh.merge_into(source, SILVER_TABLE, base=tables.silver_prior(spark, data_dir))


def _merged_silver_sql(landing_filter: str) -> str:
    return f"""
WITH src AS (SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status,
                    regexp_extract(LandingFile, '([^/]*)$', 1) AS SourceFileName
             FROM {q.latest_versions(f"(SELECT * FROM risk_landing WHERE {landing_filter})")})
SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, TransactionDate, Status, SourceFileName FROM src
UNION ALL
SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, TransactionDate, Status, SourceFileName
FROM risk_silver_prior WHERE TransactionID NOT IN (SELECT TransactionID FROM src)
"""


# Business columns and lineage after merging all landing rows into the prior silver.
MERGED_SILVER_SQL = _merged_silver_sql("TRUE")

_WATERMARK_SQL = ("(SELECT max(FinishedAt) FROM ingest_runs WHERE Layer = 'silver' AND Outcome = 'succeeded')")

# ... after merging only rows landed after the last successful silver load.
INCREMENTAL_SILVER_SQL = _merged_silver_sql(f"LandedAt > {_WATERMARK_SQL}")

# ... after merging the rows of files without a successful silver run.
RESUMED_SILVER_SQL = _merged_silver_sql(
    "LandingFile NOT IN (SELECT LandingFile FROM ingest_runs WHERE Layer = 'silver' AND Outcome = 'succeeded' "
    "AND LandingFile IS NOT NULL)")


# ---------------------------------------------------------------------------------------
# Run log

def silver_watermark(runs: DataFrame):
    """Latest FinishedAt of a succeeded silver run (one scalar), or None."""
    return runs.filter((F.col("Layer") == "silver") & (F.col("Outcome") == "succeeded")) \
        .agg(F.max("FinishedAt")).first()[0]


def _run_rows(spark: SparkSession, runs: DataFrame, files: DataFrame, started: dt.datetime,
              finished: dt.datetime) -> DataFrame:
    """One succeeded silver run per processed file, numbered after the log's last RunID."""
    first_id = (runs.agg(F.max("RunID")).first()[0] or 0) + 1
    from txnrisk.operators.ordering import global_row_number
    numbered = global_row_number(files.select("LandingFile").distinct(), [F.col("LandingFile")], "_n")
    return numbered.select(
        (F.lit(first_id - 1) + F.col("_n")).cast("long").alias("RunID"),
        F.lit("silver").alias("Layer"), "LandingFile",
        F.lit(started).cast("timestamp").alias("StartedAt"),
        F.lit(finished).cast("timestamp").alias("FinishedAt"),
        F.lit("succeeded").alias("Outcome"),
    ).select(INGEST_RUNS.fieldNames())


def record_runs(lh: Lakehouse, rows: DataFrame, started: dt.datetime) -> None:
    """Log one succeeded silver run per landed file of ``rows``."""
    lh.append(_run_rows(lh.spark, lh.read(RUN_LOG_TABLE), rows, started, run_time()), RUN_LOG_TABLE)


def load_files(lh: Lakehouse, rows: DataFrame, at: dt.datetime, prior: DataFrame) -> DataFrame:
    """Merge landing ``rows`` (latest version per ID) into silver by day, which starts from
    ``prior``, then record one succeeded run per landed file in the run log. The log is written
    only after the silver commit, so a stop in between leaves the files pending and a rerun
    merges the same rows again, which changes nothing."""
    start_silver(lh, prior)
    silver = merge_silver(lh, silver_latest(rows, at, source_name=None))
    record_runs(lh, rows, at)
    return silver


def incremental_silver_load(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                            at: dt.datetime | None = None) -> DataFrame:
    """Load into silver only the rows landed after the last successful silver load (the
    watermark), merging them by transaction ID; the watermark advances through the run
    log entries written after the merge commits."""
    lh = job_lakehouse(spark, "incremental_silver_load", lakehouse)
    start_run_log(lh, tables.ingest_runs(spark, data_dir))
    watermark = silver_watermark(lh.read(RUN_LOG_TABLE))
    landing = tables.landing(spark, data_dir)
    new = landing if watermark is None else landing.filter(F.col("LandedAt") > F.lit(watermark))
    return load_files(lh, new, at or run_time(), tables.silver_prior(spark, data_dir))


def pending_files(landing: DataFrame, runs: DataFrame) -> DataFrame:
    """Landing rows of files without a succeeded silver run (failed and stopped runs do not
    count)."""
    done = runs.filter((F.col("Layer") == "silver") & (F.col("Outcome") == "succeeded")) \
        .select("LandingFile").filter(F.col("LandingFile").isNotNull())
    return landing.join(done, on="LandingFile", how="left_anti")


def resume_silver_after_stop(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                             at: dt.datetime | None = None) -> DataFrame:
    """Process every landing file that has no successful silver run, so no file is lost or
    loaded twice; a second resume finds nothing pending and changes nothing."""
    lh = job_lakehouse(spark, "resume_silver_after_stop", lakehouse)
    start_run_log(lh, tables.ingest_runs(spark, data_dir))
    rows = pending_files(tables.landing(spark, data_dir), lh.read(RUN_LOG_TABLE))
    return load_files(lh, rows, at or run_time(), tables.silver_prior(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Quarantine

def build_silver_with_quarantine(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                                 at: dt.datetime | None = None) -> DataFrame:
    """Silver from valid landing rows only (latest valid version per ID, canonical status);
    every invalid row goes, unchanged, to a quarantine table with the rules it breaks."""
    lh = job_lakehouse(spark, "build_silver_with_quarantine", lakehouse)
    landing = tables.landing(spark, data_dir)
    parsed = landing.withColumn(PARSED_DATE, parse_transaction_date("TransactionDate"))
    checked = parsed.withColumn("Reasons", rule_breaks(parsed, PARSED_DATE))
    lh.overwrite_table(checked.filter(F.size("Reasons") > 0).drop(PARSED_DATE), QUARANTINE_TABLE, check=False)
    valid = checked.filter(F.size("Reasons") == 0).drop("Reasons").withColumn("Status", known_status("Status"))
    return lh.overwrite_table(silver_latest(valid, at or run_time(), source_name=None), SILVER_TABLE)


QUARANTINED_SILVER_SQL = f"""
SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status,
       regexp_extract(LandingFile, '([^/]*)$', 1) AS SourceFileName
FROM {q.latest_versions(f'''(SELECT * REPLACE ({q.known_status('Status')} AS Status) FROM risk_landing
    WHERE TransactionID IS NOT NULL AND {q.parsed_date('TransactionDate')} IS NOT NULL
      AND TransactionAmount IS NOT NULL AND NOT isnan(TransactionAmount)
      AND (RiskScore IS NULL OR (NOT isnan(RiskScore) AND RiskScore >= 0 AND RiskScore <= 1))
      AND {q.known_status('Status')} IS NOT NULL)''')}
"""


# ---------------------------------------------------------------------------------------
# Environments

def build_silver_per_environment(spark: SparkSession, data_dir: str, root: str | None = None,
                                 at: dt.datetime | None = None) -> DataFrame:
    """One silver table per environment, built only from that environment's landed files
    and written under that environment's own root. Returns all environments' rows.

    All environments are deduplicated in one grouped aggregate keyed by (Environment, ID),
    then each environment's slice is written to its own lakehouse."""
    from txnrisk.sources.lakehouse import shared_root
    base = (root or shared_root(spark, "build_silver_per_environment")).rstrip("/")
    rows = landing_with_environment(spark, data_dir).filter(F.col("TransactionID").isNotNull()) \
        .withColumn(PARSED_DATE, parse_transaction_date("TransactionDate"))
    latest = keep_max(rows, ["Environment", "TransactionID"], LATEST_VERSION_ORDER)
    shaped = cut_lineage(latest.select(
        "Environment", "TransactionID", "CustomerID", "RiskScore", "TransactionAmount",
        F.col(PARSED_DATE).alias("TransactionDate"), "Status",
        F.lit(at or run_time()).cast("timestamp").alias("IngestionTimestamp"),
        file_basename("LandingFile").alias("SourceFileName"),
    ))
    environments = [r[0] for r in shaped.select("Environment").distinct().collect()]
    for env in environments:
        lh = Lakehouse(spark, f"{base}/{env}")
        lh.overwrite_table(shaped.filter(F.col("Environment") == env).select(SILVER_COLUMNS), SILVER_TABLE,
                           check=False)
    return shaped.select("Environment", "TransactionID", "CustomerID", "RiskScore", "TransactionAmount",
                         "TransactionDate", "Status", "SourceFileName")


SILVER_PER_ENVIRONMENT_SQL = f"""
SELECT Environment, TransactionID, CustomerID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status,
       regexp_extract(LandingFile, '([^/]*)$', 1) AS SourceFileName
FROM (SELECT *, row_number() OVER (PARTITION BY Environment, TransactionID ORDER BY {q.LATEST_ORDER}) AS rn
      FROM (SELECT r.*, f.Environment, {q.parsed_date('r.TransactionDate')} AS ParsedDate
            FROM risk_landing r JOIN landing_files f USING (LandingFile) WHERE r.TransactionID IS NOT NULL))
WHERE rn = 1
"""


# ---------------------------------------------------------------------------------------
# Day partitions

def write_silver_partitioned_by_day(spark: SparkSession, data_dir: str,
                                    lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write silver with one folder per UTC transaction day (null dates in a partition of
    their own) so one day can be read or rewritten alone; returns the rows per partition
    as read back from the table."""
    lh = job_lakehouse(spark, "write_silver_partitioned_by_day", lakehouse)
    silver = tables.silver_prior(spark, data_dir).withColumn("TxnDay", utc_day("TransactionDate"))
    table = lh.create_partitioned(silver, SILVER_BY_DAY_TABLE, ["TxnDay"])
    return table.groupBy("TxnDay").agg(F.count(F.lit(1)).alias("RowCount"))


def rewrite_day(lh: Lakehouse, rows: DataFrame, day: dt.date) -> DataFrame:
    """Replace the silver rows of one transaction day; other days are untouched."""
    return lh.overwrite_partitions(rows.filter(F.col("TxnDay") == F.lit(day)), SILVER_BY_DAY_TABLE)


SILVER_ROWS_PER_DAY_SQL = f"""
SELECT {q.utc_day('TransactionDate')} AS TxnDay, count(*) AS RowCount FROM risk_silver_prior GROUP BY 1
"""


# ---------------------------------------------------------------------------------------
# Incremental gold

def incremental_gold_refresh(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None,
                             at: dt.datetime | None = None) -> DataFrame:
    """Load newly landed rows into silver, then refresh gold by recomputing only the groups
    that changed since gold was last built; the result equals a full rebuild of gold."""
    lh = job_lakehouse(spark, "incremental_gold_refresh", lakehouse)
    start_silver(lh, tables.silver_prior(spark, data_dir))
    if not gold_by_day(lh).exists():
        refresh_gold(lh)
    incremental_silver_load(spark, data_dir, lakehouse=lh, at=at)
    return refresh_gold(lh)


INCREMENTAL_GOLD_SQL = f"""
WITH s AS ({INCREMENTAL_SILVER_SQL})
SELECT TransactionDate, Status, {q.exact_sum('TransactionAmount')} AS TotalFinancialAmount,
       {q.exact_mean('RiskScore')} AS AverageRiskScore, count(*) AS TotalTransactionCount
FROM s GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------
# Change sets

# Business columns compared when classifying a change, in reporting order.
CHANGE_COLUMNS = ("CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status")


def change_set(old: DataFrame, new: DataFrame, key: str = "TransactionID",
               columns=CHANGE_COLUMNS) -> DataFrame:
    """Classify every key of ``old`` or ``new`` as inserted, deleted, updated or unchanged,
    listing the columns whose values differ (nulls equal nulls, text compared exactly).
    One full outer join on the key."""
    o = old.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns]).withColumn("_in_old", F.lit(True))
    n = new.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_in_new", F.lit(True))
    joined = o.join(n, on=key, how="full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in columns]))
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    kind = (F.when(~in_old, "inserted").when(~in_new, "deleted")
            .when(F.size(diffs) > 0, "updated").otherwise("unchanged"))
    return joined.select(key, kind.alias("ChangeType"),
                         F.when(in_old & in_new, diffs).otherwise(F.array().cast("array<string>"))
                         .alias("ChangedColumns"))


def silver_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the existing silver table with a fresh latest-version silver built from the
    landing rows: each transaction inserted, deleted, updated (with the changed columns)
    or unchanged."""
    new = silver_latest(tables.landing(spark, data_dir), run_time(), source_name=None)
    return change_set(tables.silver_prior(spark, data_dir), new)


SILVER_CHANGE_SET_SQL = f"""
WITH n AS (SELECT TransactionID, CustomerID, RiskScore, TransactionAmount, ParsedDate AS TransactionDate, Status
           FROM {q.latest_versions()}),
j AS (SELECT coalesce(o.TransactionID, n.TransactionID) AS TransactionID, o.TransactionID IS NOT NULL AS in_old,
             n.TransactionID IS NOT NULL AS in_new,
             list_filter([CASE WHEN o.CustomerID IS DISTINCT FROM n.CustomerID THEN 'CustomerID' END,
                          CASE WHEN o.RiskScore IS DISTINCT FROM n.RiskScore THEN 'RiskScore' END,
                          CASE WHEN o.TransactionAmount IS DISTINCT FROM n.TransactionAmount
                               THEN 'TransactionAmount' END,
                          CASE WHEN o.TransactionDate IS DISTINCT FROM n.TransactionDate THEN 'TransactionDate' END,
                          CASE WHEN o.Status IS DISTINCT FROM n.Status THEN 'Status' END], lambda x: x IS NOT NULL)
               AS d
      FROM risk_silver_prior o FULL OUTER JOIN n ON o.TransactionID = n.TransactionID)
SELECT TransactionID,
       CASE WHEN NOT in_old THEN 'inserted' WHEN NOT in_new THEN 'deleted' WHEN len(d) > 0 THEN 'updated'
            ELSE 'unchanged' END AS ChangeType,
       CASE WHEN in_old AND in_new THEN d ELSE []::VARCHAR[] END AS ChangedColumns
FROM j
"""
