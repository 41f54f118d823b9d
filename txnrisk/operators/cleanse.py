"""Silver cleansing steps: drop rows without a key, parse dates, add audit columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import file_basename, parse_transaction_date
from txnrisk.operators.dedup import PARSED_DATE, dedup_by_key, latest_versions
from txnrisk.schemas import BRONZE, SILVER_COLUMNS

# Source name the silver table records when no real file name is carried.
DEFAULT_SOURCE_NAME = "mock_risk_transactions.csv"


def run_time() -> dt.datetime:
    """The current time, read once per run so every row of a run carries the same value."""
    return dt.datetime.now(dt.timezone.utc)


def drop_null_keys(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Drop rows whose key is null, silently; other nulls pass."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def parse_timestamp(df: DataFrame, column: str = "TransactionDate", on_error: str = "null") -> DataFrame:
    """Replace a text column by its parsed UTC timestamp.

    ``on_error='null'`` turns unreadable text into null; ``'fail'`` raises on the first
    value that is not null and does not parse.
    """
    parsed = parse_transaction_date(column)
    if on_error == "fail":
        parsed = F.when(F.col(column).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparseable date: "), F.col(column)))
        )
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    return df.withColumn(column, parsed)


def add_ingestion_time(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append ``IngestionTimestamp``, one value for every row (the run's time by default)."""
    return df.withColumn("IngestionTimestamp", F.lit(at or run_time()).cast("timestamp"))


def add_source_name(df: DataFrame, name: str | None = DEFAULT_SOURCE_NAME,
                    file_column: str = "LandingFile") -> DataFrame:
    """Append ``SourceFileName``: a constant, or with ``name=None`` the base name of each
    row's own landing file."""
    value = file_basename(file_column) if name is None else F.lit(name)
    return df.withColumn("SourceFileName", value)


def to_silver_rows(latest: DataFrame, at: dt.datetime, source_name: str | None) -> DataFrame:
    """Shape rows chosen by :func:`latest_versions` into the silver schema."""
    source = file_basename("LandingFile") if source_name is None else F.lit(source_name)
    return latest.select(
        "TransactionID", "CustomerID", "RiskScore", "TransactionAmount",
        F.col(PARSED_DATE).alias("TransactionDate"), "Status",
        F.lit(at).cast("timestamp").alias("IngestionTimestamp"),
        source.alias("SourceFileName"),
    ).select(SILVER_COLUMNS)


def silver_any_version(landing: DataFrame, at: dt.datetime | None = None,
                       source_name: str | None = DEFAULT_SOURCE_NAME) -> DataFrame:
    """The basic silver build: any one landed row per ID survives."""
    keep = BRONZE.fieldNames() + (["LandingFile"] if source_name is None else [])
    df = drop_null_keys(landing.select(*keep), "TransactionID")
    df = parse_timestamp(df, "TransactionDate")
    df = dedup_by_key(df, "TransactionID")
    df = add_ingestion_time(df, at)
    df = add_source_name(df, source_name)
    return df.select(SILVER_COLUMNS)


def silver_latest(landing: DataFrame, at: dt.datetime | None = None,
                  source_name: str | None = None) -> DataFrame:
    """Silver keeping each ID's latest landed version; by default the lineage is the real
    landing file's base name."""
    return to_silver_rows(latest_versions(landing), at or run_time(), source_name)
