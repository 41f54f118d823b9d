"""Silver kept as appended deliveries.

A delivery is written as it comes and leaves stored files alone. Readers pick each transaction's last
version. Now and then deliveries are compacted: several become one, without superseded versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from txnrisk.operators.cleanse import to_silver_rows
from txnrisk.operators.dedup import keep_max, latest_versions
from txnrisk.schemas import SILVER
from txnrisk.sources.lakehouse import Lakehouse
from txnrisk.sources.parts import PartedTable

APPENDED_SILVER_TABLE = "tbl_risk_transactions_silver_appended"

# What tells versions of a transaction apart: the delivery's turn, then, within one turn, landing order.
SCHEMA = StructType([*SILVER.fields, StructField("Turn", IntegerType()), StructField("LandedAt", TimestampType()),
                     StructField("LandingFile", StringType()), StructField("Delivery", StringType())])
VERSION_ORDER = ["Turn", "LandedAt", "TransactionDate", "TransactionAmount", "RiskScore", "Status", "CustomerID", "LandingFile"]

# Deliveries that readers have to merge before some are compacted.
MOST_DELIVERIES = 16


class AppendedSilver:
    def __init__(self, lakehouse: Lakehouse, name: str = APPENDED_SILVER_TABLE, most_deliveries: int = MOST_DELIVERIES):
        self.table = PartedTable(lakehouse, name, SCHEMA, F.col("Delivery"))
        self.most_deliveries = most_deliveries
        if not self.table.exists():
            self.table.replace(lakehouse.spark.createDataFrame([], SCHEMA))

    def append(self, delivery: str, rows: DataFrame, turn: int) -> None:
        """Add silver ``rows`` as ``delivery`` (letters, digits, - and _), unless one of that name was added before.
        Rows of a later ``turn`` win over those of earlier ones; within a turn landing order decides, if
        ``rows`` have LandedAt and LandingFile. Rows without TransactionID are left out."""
        applied = self.table.lakehouse.read(self._applied) if self.table.lakehouse.exists(self._applied) else None
        if delivery in self.table.folders() or applied is not None and not applied.where(F.col("Delivery") == delivery).isEmpty():
            return
        for column, kind in (("LandedAt", "timestamp"), ("LandingFile", "string")):
            if column not in rows.columns:
                rows = rows.withColumn(column, F.lit(None).cast(kind))
        rows = rows.where("TransactionID IS NOT NULL").withColumn("Turn", F.lit(turn)).withColumn("Delivery", F.lit(delivery))
        self.table.replace(rows.select(SCHEMA.fieldNames()), [delivery])
        if len(self.table.folders()) > self.most_deliveries:
            self.compact()

    def append_landed(self, delivery: str, landed: DataFrame, at: dt.datetime, turn: int) -> None:
        """Add landing rows, each transaction in its latest version among them."""
        latest = latest_versions(landed)
        files = latest.select("TransactionID", "LandedAt", "LandingFile")
        self.append(delivery, to_silver_rows(latest, at, source_name=None).join(files, "TransactionID"), turn)

    def read(self) -> DataFrame:
        """One row per transaction: its last version."""
        return keep_max(self.table.read(), "TransactionID", VERSION_ORDER).select(SILVER.fieldNames())

    @property
    def _applied(self) -> str:
        return f"{self.table.name}_compacted"

    def compact(self, everything: bool = False) -> None:
        """Turn deliveries into one that holds only the last versions among them.

        Taken are the smallest ones, as long as the next is at most twice as large as all before it together. So
        a row is rewritten about as often as the table doubles, however small deliveries are."""
        sizes = self.table.read().groupBy("Delivery").count().orderBy("count", "Delivery").collect()
        taken, rows = [], 0
        for delivery, count in sizes:
            if everything or len(taken) < 2 or count <= 2 * rows:
                taken.append(delivery)
                rows += count
            else:
                break
        if len(taken) < 2:
            return
        # The names stay known, so that a delivery repeated after a restart is not added again.
        lh = self.table.lakehouse
        lh.append(lh.spark.createDataFrame([(name,) for name in taken], "Delivery string"), self._applied)
        last = keep_max(self.table.read(taken), "TransactionID", VERSION_ORDER)
        self.table.replace(last.withColumn("Delivery", F.lit(taken[-1])), taken)
