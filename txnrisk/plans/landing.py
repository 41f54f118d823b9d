"""Data-quality diagnostics of the landing zone, run before or alongside loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import known_status, parse_transaction_date, status_key, utc_day
from txnrisk.functions.dates import MICROS_PER_DAY, hours_between
from txnrisk.operators.dedup import count_copies, in_small_partitions, latest_versions
from txnrisk.plans import sql_fragments as q
from txnrisk.schemas import BRONZE_HEADER, LANDING
from txnrisk.sources import tables

# ---------------------------------------------------------------------------------------
# Date texts


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct TransactionDate text parses into a UTC timestamp, with the number
    of landing rows carrying it. Counting happens before parsing, so each distinct text is
    parsed once."""
    counts = tables.landing(spark, data_dir).groupBy(F.col("TransactionDate").alias("RawText")).agg(
        F.count(F.lit(1)).alias("RowCount"))
    return counts.select("RawText", parse_transaction_date("RawText").alias("ParsedDate"), "RowCount")


PARSE_TRANSACTION_DATES_SQL = f"""
SELECT TransactionDate AS RawText, {q.parsed_date('TransactionDate')} AS ParsedDate, count(*) AS RowCount
FROM risk_landing GROUP BY TransactionDate
"""

# ---------------------------------------------------------------------------------------
# Row validation

# Validation rules in the order their names appear in Reasons.
RULES = ("null_id", "bad_date", "bad_amount", "bad_score", "bad_status")


def rule_breaks(df: DataFrame, parsed_date=None):
    """Column: the names of the rules a landing row breaks, in rule order. ``parsed_date``
    may name an already parsed TransactionDate column to avoid parsing twice."""
    amount, score = F.col("TransactionAmount"), F.col("RiskScore")
    parsed = F.col(parsed_date) if parsed_date else parse_transaction_date("TransactionDate")
    checks = {
        "null_id": F.col("TransactionID").isNull(),
        "bad_date": parsed.isNull(),
        "bad_amount": amount.isNull() | F.isnan(amount),
        "bad_score": score.isNotNull() & (F.isnan(score) | (score < 0) | (score > 1)),
        "bad_status": known_status("Status").isNull(),
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))


def validate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row that breaks a validation rule, unchanged, with the rules it breaks."""
    landing = tables.landing(spark, data_dir)
    flagged = landing.withColumn("Reasons", rule_breaks(landing))
    return flagged.filter(F.size("Reasons") > 0)


VALIDATE_LANDING_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN TransactionID IS NULL THEN 'null_id' END,
      CASE WHEN {q.parsed_date('TransactionDate')} IS NULL THEN 'bad_date' END,
      CASE WHEN TransactionAmount IS NULL OR isnan(TransactionAmount) THEN 'bad_amount' END,
      CASE WHEN RiskScore IS NOT NULL AND (isnan(RiskScore) OR RiskScore < 0 OR RiskScore > 1)
           THEN 'bad_score' END,
      CASE WHEN {q.known_status('Status')} IS NULL THEN 'bad_status' END], lambda x: x IS NOT NULL) AS Reasons
  FROM risk_landing) WHERE len(Reasons) > 0
"""

# ---------------------------------------------------------------------------------------
# File headers


def header_status(col):
    """Column: how a CSV header line compares with the expected bronze header."""
    expected = F.lit(BRONZE_HEADER)
    names = F.split(col, ",", -1)
    wanted = F.split(expected, ",", -1)
    return (
        F.when(col == expected, "ok")
        .when(F.array_sort(names) == F.array_sort(wanted), "reordered")
        .when(F.lower(col) == F.lower(expected), "case_differs")
        .when((F.size(F.array_except(wanted, names)) == 0) & (F.size(names) > F.size(wanted)),
              "extra_columns")
        .otherwise("missing_columns")
    )


def check_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header checked against the bronze columns, and whether the file
    holds any rows."""
    files = tables.landing_files(spark, data_dir)
    with_rows = (tables.landing(spark, data_dir).select("LandingFile").distinct()
                 .withColumn("HasRows", F.lit(True)))
    joined = files.join(with_rows, on="LandingFile", how="left")
    return joined.select(
        "LandingFile", "Environment", header_status(F.col("HeaderLine")).alias("HeaderStatus"),
        F.coalesce(F.col("HasRows"), F.lit(False)).alias("HasRows"),
    )


CHECK_LANDING_HEADERS_SQL = f"""
WITH h AS (SELECT *, string_split(HeaderLine, ',') AS names,
                  string_split('{BRONZE_HEADER}', ',') AS wanted FROM landing_files)
SELECT LandingFile, Environment,
  CASE WHEN HeaderLine = '{BRONZE_HEADER}' THEN 'ok'
       WHEN list_sort(names) = list_sort(wanted) THEN 'reordered'
       WHEN lower(HeaderLine) = lower('{BRONZE_HEADER}') THEN 'case_differs'
       WHEN len(list_filter(wanted, lambda w: NOT list_contains(names, w))) = 0 AND len(names) > 6
            THEN 'extra_columns'
       ELSE 'missing_columns' END AS HeaderStatus,
  LandingFile IN (SELECT LandingFile FROM risk_landing) AS HasRows
FROM h
"""

# ---------------------------------------------------------------------------------------
# Column profile


def _value_text(field):
    """A text form of a value under which equal values (NaN with NaN, 0.0 with -0.0) are
    equal and different values differ."""
    c = F.col(field.name)
    if field.dataType.typeName() == "double":
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if field.dataType.typeName() == "timestamp":
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct non-null values and NaNs of every column of ``df``.

    Columns are unpivoted into (column, value) pairs and counted by value first, so a
    frequent value moves once per partition and every column is profiled in the same pass.
    The values of a partition are held in memory, so partitions are small."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("ColumnName"), _value_text(f).alias("Value"),
                 (F.isnan(F.col(f.name)) if f.dataType.typeName() == "double" else F.lit(False))
                 .alias("IsNaN"))
        for f in df.schema.fields
    ])).alias("p")
    by_value = in_small_partitions(df).select(pairs).select("p.*").groupBy("ColumnName", "Value", "IsNaN").agg(
        F.count(F.lit(1)).alias("n"))
    return by_value.groupBy("ColumnName").agg(
        F.sum("n").alias("RowCount"),
        F.coalesce(F.sum(F.when(F.col("Value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("NullCount"),
        F.count("Value").alias("DistinctCount"),
        F.coalesce(F.sum(F.when(F.col("IsNaN"), F.col("n"))), F.lit(0)).cast("long").alias("NaNCount"),
    )


def profile_landing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and NaNs of each landing column."""
    return profile_columns(tables.landing(spark, data_dir))


PROFILE_LANDING_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{f.name}' AS ColumnName, count(*) AS RowCount, count(*) - count({f.name}) AS NullCount,
        count(DISTINCT {f.name}) AS DistinctCount,
        {f"count(*) FILTER (WHERE isnan({f.name}))" if f.dataType.typeName() == "double" else "0"}::BIGINT
        AS NaNCount FROM risk_landing"""
    for f in LANDING.fields
)

# ---------------------------------------------------------------------------------------
# Reconciliation


def reconcile_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows landed, rows without ID, exact repeats, and rows that end up in
    latest-version silver. The sum of SilverRows equals the number of distinct IDs."""
    landing = tables.landing(spark, data_dir)
    per_file = count_copies(landing).groupBy("LandingFile").agg(
        F.sum("Copies").alias("LandedRows"),
        F.coalesce(F.sum(F.when(F.col("TransactionID").isNull(), F.col("Copies"))), F.lit(0)).alias("NullIdRows"),
        (F.sum("Copies") - F.count(F.lit(1))).alias("RepeatedRows"),
    )
    silver_rows = latest_versions(landing).groupBy("LandingFile").agg(F.count(F.lit(1)).alias("SilverRows"))
    files = tables.landing_files(spark, data_dir).select("LandingFile")
    out = files.join(per_file, on="LandingFile", how="left").join(silver_rows, on="LandingFile", how="left")
    return out.select(
        "LandingFile",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("LandedRows", "NullIdRows", "RepeatedRows", "SilverRows")],
    )


RECONCILE_LANDING_TO_SILVER_SQL = f"""
WITH per_file AS (
  SELECT LandingFile, count(*) AS LandedRows, count(*) FILTER (WHERE TransactionID IS NULL) AS NullIdRows,
         count(*) - any_value(d.n) AS RepeatedRows
  FROM risk_landing JOIN (SELECT LandingFile, count(*) AS n FROM (SELECT DISTINCT * FROM risk_landing)
                          GROUP BY LandingFile) d USING (LandingFile)
  GROUP BY LandingFile),
silver AS (SELECT LandingFile, count(*) AS SilverRows FROM {q.latest_versions()} GROUP BY LandingFile)
SELECT f.LandingFile, coalesce(LandedRows, 0) AS LandedRows, coalesce(NullIdRows, 0) AS NullIdRows,
       coalesce(RepeatedRows, 0) AS RepeatedRows, coalesce(SilverRows, 0) AS SilverRows
FROM landing_files f LEFT JOIN per_file USING (LandingFile) LEFT JOIN silver USING (LandingFile)
"""

# ---------------------------------------------------------------------------------------
# Late arrivals


def detect_late_arrivals(spark: SparkSession, data_dir: str, lateness_days: float = 2.0) -> DataFrame:
    """Per UTC transaction day: rows with a readable date, those landing more than
    ``lateness_days`` after their transaction time, and the largest delay in hours."""
    landing = tables.landing(spark, data_dir)
    rows = landing.select("LandedAt", parse_transaction_date("TransactionDate").alias("t")).filter(
        F.col("t").isNotNull())
    delay = F.unix_micros("LandedAt") - F.unix_micros("t")
    return rows.groupBy(utc_day("t").alias("TxnDay")).agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.count(F.when(delay > F.lit(int(lateness_days * MICROS_PER_DAY)), 1)).alias("LateRows"),
        F.max(hours_between("LandedAt", "t")).alias("MaxLateHours"),
    )


DETECT_LATE_ARRIVALS_SQL = f"""
SELECT {q.utc_day('t')} AS TxnDay, count(*) AS TotalRows,
       count(*) FILTER (WHERE epoch_us(LandedAt) - epoch_us(t) > 2 * 86400000000) AS LateRows,
       max((epoch_us(LandedAt) - epoch_us(t)) / 3600000000.0) AS MaxLateHours
FROM (SELECT LandedAt, {q.parsed_date('TransactionDate')} AS t FROM risk_landing) WHERE t IS NOT NULL
GROUP BY 1
"""

# ---------------------------------------------------------------------------------------
# Duplicates


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows identical in every column collapsed to one, with their number of copies."""
    return count_copies(tables.landing(spark, data_dir))


DEDUP_EXACT_ROWS_SQL = """
SELECT *, count(*) AS Copies FROM risk_landing GROUP BY ALL
"""


def find_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs that landed with more than one set of business values (corrections,
    re-sent rows), with how many versions, rows and files, and when they landed."""
    # Rows are dealt by ID once. All further steps stay within an ID, so none moves rows again.
    landing = tables.landing(spark, data_dir).filter(F.col("TransactionID").isNotNull()).repartition("TransactionID")
    business = ["CustomerID", "RiskScore", "TransactionAmount", "TransactionDate", "Status"]
    first_of = lambda *columns: F.row_number().over(Window.partitionBy("TransactionID", *columns).orderBy("LandedAt")) == 1
    marked = landing.withColumn("_version", first_of(*business)).withColumn("_file", first_of("LandingFile"))
    per_id = marked.groupBy("TransactionID").agg(
        F.count_if("_version").alias("Versions"),
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(F.col("_file") & F.col("LandingFile").isNotNull()).alias("Files"),
        F.min("LandedAt").alias("FirstLandedAt"),
        F.max("LandedAt").alias("LastLandedAt"),
    )
    return per_id.filter(F.col("Versions") >= 2)


FIND_CONFLICTING_DUPLICATES_SQL = """
SELECT TransactionID,
       count(DISTINCT (CustomerID, RiskScore, TransactionAmount, TransactionDate, Status)) AS Versions,
       count(*) AS Rows, count(DISTINCT LandingFile) AS Files,
       min(LandedAt) AS FirstLandedAt, max(LandedAt) AS LastLandedAt
FROM risk_landing WHERE TransactionID IS NOT NULL GROUP BY TransactionID
HAVING count(DISTINCT (CustomerID, RiskScore, TransactionAmount, TransactionDate, Status)) >= 2
"""

# ---------------------------------------------------------------------------------------
# Status spellings


def normalize_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw Status text of the landing rows mapped to a known status code (case and
    surrounding spaces ignored, a space read as an underscore), with its row count."""
    counts = tables.landing(spark, data_dir).groupBy(F.col("Status").alias("RawStatus")).agg(
        F.count(F.lit(1)).alias("RowCount"))
    codes = tables.status_codes(spark, data_dir).select(
        F.upper("Status").alias("_key"), F.col("Status").alias("CanonicalStatus"))
    joined = counts.join(codes, on=status_key("RawStatus") == codes["_key"], how="left")
    return joined.select("RawStatus", "CanonicalStatus", "RowCount")


NORMALIZE_STATUS_VALUES_SQL = f"""
SELECT c.RawStatus, s.Status AS CanonicalStatus, c.RowCount
FROM (SELECT Status AS RawStatus, count(*) AS RowCount FROM risk_landing GROUP BY Status) c
LEFT JOIN status_codes s ON {q.status_key('c.RawStatus')} = upper(s.Status)
"""

# ---------------------------------------------------------------------------------------
# Environments and files


def landing_with_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the Environment of their file; rows of unlisted files drop out."""
    files = tables.landing_files(spark, data_dir).select("LandingFile", "Environment")
    return tables.landing(spark, data_dir).join(files, on="LandingFile", how="inner")


def ids_in_several_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs landed in files of more than one environment, a sign that
    environments share or cross-read data."""
    rows = landing_with_environment(spark, data_dir).filter(F.col("TransactionID").isNotNull())
    per_env = rows.groupBy("TransactionID", "Environment").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_env.groupBy("TransactionID").agg(
        F.array_sort(F.collect_list("Environment")).alias("Environments"),
        F.sum("n").alias("Rows"),
    )
    return per_id.filter(F.size("Environments") >= 2)


IDS_IN_SEVERAL_ENVIRONMENTS_SQL = """
SELECT TransactionID, list_sort(list_distinct(list(Environment))) AS Environments, count(*) AS Rows
FROM risk_landing JOIN landing_files USING (LandingFile)
WHERE TransactionID IS NOT NULL GROUP BY TransactionID
HAVING count(DISTINCT Environment) >= 2
"""


def find_unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that no silver run has loaded successfully, with the number of attempts
    and how the last one ended, so an operator can restart them."""
    runs = tables.ingest_runs(spark, data_dir).filter(F.col("Layer") == "silver")
    per_file = runs.groupBy("LandingFile").agg(
        F.count(F.lit(1)).alias("Attempts"),
        F.max(F.col("Outcome") == "succeeded").alias("_done"),
        F.max_by("Outcome", F.struct("StartedAt", "RunID")).alias("_last"),
    )
    files = tables.landing_files(spark, data_dir).select("LandingFile", "Environment", "LandedAt")
    joined = files.join(per_file, on="LandingFile", how="left").filter(~F.coalesce(F.col("_done"), F.lit(False)))
    last = (F.when(F.col("Attempts").isNull(), "never_run")
            .when(F.col("_last") == "failed", "failed")
            .when(F.col("_last").isNull(), "stopped")
            .otherwise(F.col("_last")))
    return joined.select("LandingFile", "Environment", "LandedAt",
                         F.coalesce(F.col("Attempts"), F.lit(0)).alias("Attempts"), last.alias("LastOutcome"))


FIND_UNPROCESSED_FILES_SQL = """
WITH runs AS (SELECT * FROM ingest_runs WHERE Layer = 'silver'),
per_file AS (
  SELECT LandingFile, count(*) AS Attempts, bool_or(coalesce(Outcome = 'succeeded', false)) AS done,
         arg_max(coalesce(Outcome, '<null>'), (StartedAt, RunID)) AS last
  FROM runs GROUP BY LandingFile)
SELECT f.LandingFile, f.Environment, f.LandedAt, coalesce(p.Attempts, 0) AS Attempts,
       CASE WHEN p.Attempts IS NULL THEN 'never_run' WHEN p.last = 'failed' THEN 'failed'
            WHEN p.last = '<null>' THEN 'stopped' ELSE p.last END AS LastOutcome
FROM landing_files f LEFT JOIN per_file p USING (LandingFile)
WHERE NOT coalesce(p.done, false)
"""
