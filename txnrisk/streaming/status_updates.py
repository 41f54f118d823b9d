"""Current status per transaction maintained from the stream of status changes.

The source is a folder receiving files of status changes in delivery order, which need
not be time order: a late or repeated message must never undo a newer change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import status_key
from txnrisk.operators.dedup import keep_max
from txnrisk.schemas import STATUS_UPDATES
from txnrisk.sources.lakehouse import Lakehouse
from txnrisk.streaming.sinks import exactly_once, run_until_caught_up, start

CURRENT_STATUS_TABLE = "transaction_current_status"

# Precedence among competing updates of one transaction: later time, then the
# alphabetically last status, then the greater reviewer (a null reviewer loses).
UPDATE_ORDER = ("StatusUpdatedAt", "CurrentStatus", "Reviewer")


def status_update_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(STATUS_UPDATES)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(source))


def stream_status_updates_upsert(spark: SparkSession, source: str, status_codes: DataFrame,
                                 lakehouse: Lakehouse, files_per_batch: int = 1) -> DataFrame:
    """Maintain each transaction's current status from the stream of status changes.

    Each batch keeps its recognised changes (status read trimmed, case ignored, a space as
    an underscore, matching a known code), picks the winner per transaction, and upserts
    it only where it beats the stored one, so older messages never overwrite newer ones."""
    out = CURRENT_STATUS_TABLE
    codes = status_codes.select(F.upper("Status").alias("_key"), F.col("Status").alias("_code"))
    updates = status_update_stream(spark, source, files_per_batch)
    recognised = updates.join(codes, status_key("Status") == codes["_key"], "inner").select(
        "TransactionID", F.col("_code").alias("CurrentStatus"), F.col("UpdatedAt").alias("StatusUpdatedAt"),
        "Reviewer")

    def write(batch: DataFrame, batch_id: int, at: dt.datetime) -> None:
        incoming = keep_max(batch, "TransactionID", UPDATE_ORDER)
        if not lakehouse.exists(out):
            lakehouse.overwrite_table(incoming, out)
            return
        stored = lakehouse.read(out).join(incoming.select("TransactionID"), "TransactionID", "left_semi")
        winners = keep_max(stored.unionByName(incoming), "TransactionID", UPDATE_ORDER)
        lakehouse.merge_into(winners, out)

    handle = exactly_once(lakehouse, out, write)
    run_until_caught_up(start(recognised, handle, lakehouse.path("checkpoints", out)))
    return lakehouse.read(out).select("TransactionID", "CurrentStatus", "StatusUpdatedAt", "Reviewer")
