"""Erasing customers from every table that knows them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans.common import GOLD_TABLE, job_lakehouse
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse, cut_lineage

TABLES_WITH_CUSTOMER = ("risk_landing", "risk_silver_prior", "risk_corrections")
ERASED_TABLES = (*TABLES_WITH_CUSTOMER, "status_updates")

# Folders of earlier runs that may still hold erased rows.
OLD_COPIES_TABLE = "copies_to_remove_after_erasure"


def erase_customers_everywhere(spark: SparkSession, data_dir: str, customers: Sequence[int] = (50017, 50123),
                               lakehouse: Lakehouse | None = None) -> DataFrame:
    """Erase ``customers`` from landed rows, silver, corrections and status changes, and rebuild gold.

    A transaction is theirs if any table ever names one of them for it; all its rows go, also those that name
    another customer or none. The four tables are stored anew in the lakehouse, from where a later run
    takes them. Former versions of these tables and of gold that this run wrote are removed. Those of earlier runs are
    listed in a table of their own, to be removed once no reader needs them.

    Returns the rows before, erased and kept per table."""
    lh = job_lakehouse(spark, "erase_customers_everywhere", lakehouse)
    # By location: the table may be given new contents while this is read.
    stored = {name: lh.read_version(lh.location(name)) if lh.exists(name) else tables.read_table(spark, data_dir, name) for name in ERASED_TABLES}
    named = F.col("CustomerID").isin(list(customers))
    theirs = cut_lineage(reduce(DataFrame.union, [stored[name].where(named).select("TransactionID") for name in TABLES_WITH_CUSTOMER])
                         .where("TransactionID IS NOT NULL").distinct())

    counts = []
    for name, rows in stored.items():
        kept = rows.join(theirs, "TransactionID", "left_anti").select(rows.columns)
        if name in TABLES_WITH_CUSTOMER:
            kept = kept.where(~F.coalesce(named, F.lit(False)))
        before, after = rows.count(), lh.overwrite_table(kept, name).count()
        counts.append((name, before, before - after, after))
    lh.overwrite_table(group_by_time_status(lh.read("risk_silver_prior")), GOLD_TABLE)

    left = [(folder,) for name in (*ERASED_TABLES, GOLD_TABLE) for folder in lh.remove_former_versions(name)]
    lh.overwrite_table(spark.createDataFrame(left, "Folder string"), OLD_COPIES_TABLE)
    return spark.createDataFrame(counts, "TableName string, RowsBefore long, RowsErased long, RowsKept long")


ERASED_CUSTOMERS_SQL = """
WITH theirs AS (SELECT TransactionID FROM risk_landing WHERE CustomerID IN (50017, 50123)
                UNION SELECT TransactionID FROM risk_silver_prior WHERE CustomerID IN (50017, 50123)
                UNION SELECT TransactionID FROM risk_corrections WHERE CustomerID IN (50017, 50123)),
rows AS (SELECT 'risk_landing' AS TableName, TransactionID, CustomerID FROM risk_landing
         UNION ALL SELECT 'risk_silver_prior', TransactionID, CustomerID FROM risk_silver_prior
         UNION ALL SELECT 'risk_corrections', TransactionID, CustomerID FROM risk_corrections
         UNION ALL SELECT 'status_updates', TransactionID, NULL FROM status_updates),
marked AS (SELECT TableName, coalesce(CustomerID IN (50017, 50123), FALSE)
                  OR coalesce(TransactionID IN (SELECT TransactionID FROM theirs WHERE TransactionID IS NOT NULL), FALSE) AS erased FROM rows)
SELECT TableName, count(*) AS RowsBefore, count(*) FILTER (WHERE erased) AS RowsErased, count(*) FILTER (WHERE NOT erased) AS RowsKept
FROM marked GROUP BY TableName
"""
