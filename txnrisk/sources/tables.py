"""Reading the lakehouse's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows as landed, one row per CSV line, with their file and landing time."""
    return read_table(spark, data_dir, "risk_landing")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of landed files."""
    return read_table(spark, data_dir, "landing_files")


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of past load runs."""
    return read_table(spark, data_dir, "ingest_runs")


def silver_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table as written by an earlier load."""
    return read_table(spark, data_dir, "risk_silver_prior")


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes recorded after landing."""
    return read_table(spark, data_dir, "status_updates")


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known statuses (a small, fixed lookup table)."""
    return read_table(spark, data_dir, "status_codes")


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a table by its location (another layer's table)."""
    return spark.read.format(fmt).load(path)
