"""What was known, and what was open, at a given moment in the past.

Both jobs turn transactions and status changes into small changes dated to the moment they take
effect, and add them up in time order. Ranges of time are spread over tasks, so neither a busy
customer nor a long history ends up in one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import known_status, round_measure, utc_day
from txnrisk.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from txnrisk.functions.measures import SUM_DECIMAL
from txnrisk.operators.sequences import running_sums
from txnrisk.plans import sql_fragments as q
from txnrisk.plans.status import canonical_codes, recognised_updates, with_canonical
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import cut_lineage

# ---------------------------------------------------------------------------------------
# Features for risk models

KNOWN = ["rows", "amount", "decided", "declined", "dated"]


def decision_changes(updates: DataFrame) -> DataFrame:
    """When each transaction was first decided or its decision turned: TransactionID, UpdatedAt,
    decided (1 for the first decision, else 0) and declined (1, 0 or -1, what it adds to the
    number of declined transactions). Of decisions made at one moment, Declined counts."""
    status = known_status("Status", ("Approved", "Declined"))
    decisions = updates.where(status.isNotNull()).groupBy("TransactionID", "UpdatedAt").agg(
        F.max((status == "Declined").cast("long")).alias("_declined"))
    before = F.lag("_declined").over(Window.partitionBy("TransactionID").orderBy("UpdatedAt"))
    return decisions.select(
        "TransactionID", "UpdatedAt", before.isNull().cast("long").alias("decided"),
        (F.col("_declined") - F.coalesce(before, F.lit(0))).alias("declined")).where("decided <> 0 OR declined <> 0")


def features_known_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, what its customer's earlier transactions had shown by then.

    Nothing dated at or after the transaction counts, and a decision counts only once it was made,
    so a model trained on these columns sees what it will see in use. Transactions without
    customer or date are left out; amounts that are null or NaN add nothing to PriorAmount.
    """
    rows = tables.silver_prior(spark, data_dir).where("CustomerID IS NOT NULL AND TransactionDate IS NOT NULL").select(
        "TransactionID", "CustomerID", "TransactionDate", F.unix_micros("TransactionDate").alias("at"),
        F.col("TransactionAmount").try_cast(SUM_DECIMAL).alias("amount"))
    none = F.lit(0).cast("long")
    transactions = rows.groupBy("CustomerID", "at").agg(F.count("*").alias("rows"), F.sum("amount").alias("amount")).select(
        "CustomerID", "at", "rows", "amount", none.alias("decided"), none.alias("declined"), F.lit(1).cast("long").alias("dated"))
    decisions = rows.join(decision_changes(tables.status_updates(spark, data_dir)), "TransactionID").select(
        "CustomerID", F.greatest("at", F.unix_micros("UpdatedAt")).alias("at"), none.alias("rows"),
        F.lit(None).cast(SUM_DECIMAL).alias("amount"), "decided", "declined", none.alias("dated"))
    changes = transactions.unionByName(decisions).groupBy("CustomerID", "at").agg(*[F.sum(c).alias(c) for c in KNOWN])
    # A marker one day before each transaction, ahead of what happened at that very moment.
    markers = transactions.select("CustomerID", F.col("at") - MICROS_PER_DAY, *[F.lit(0).alias(c) for c in KNOWN], F.lit(0))
    summed = cut_lineage(running_sums(changes.withColumn("_real", F.lit(1)).union(markers), ["CustomerID"],
                                      ["at", "_real"], KNOWN))

    def until(name: str):
        return F.coalesce(f"_cum_{name}", F.lit(0)) - F.coalesce(name, F.lit(0))

    moments = summed.where("_real = 1 AND dated = 1")
    known = moments.select("CustomerID", "at", "_cum_dated", *[until(c).alias(f"_prior_{c}") for c in KNOWN[:4]])
    day_before = summed.where("_real = 0").select(
        "CustomerID", (F.col("at") + MICROS_PER_DAY).alias("at"), F.col("_cum_rows").alias("_older"))
    previous = moments.select("CustomerID", (F.col("_cum_dated") + 1).alias("_cum_dated"), F.col("at").alias("_last"))
    known = known.join(day_before, ["CustomerID", "at"]).join(previous, ["CustomerID", "_cum_dated"], "left")
    return rows.drop("amount").join(known, ["CustomerID", "at"]).select(
        "TransactionID", "CustomerID", "TransactionDate", F.col("_prior_rows").alias("PriorCount"),
        round_measure("_prior_amount", 2).alias("PriorAmount"),
        (F.col("_prior_rows") - F.col("_older")).alias("LastDayCount"),
        ((F.col("at") - F.col("_last")) / float(MICROS_PER_HOUR)).alias("HoursSinceLast"),
        F.col("_prior_decided").alias("PriorDecided"), F.col("_prior_declined").alias("PriorDeclined"))


FEATURES_KNOWN_AT_TRANSACTION_SQL = """
WITH dated AS (SELECT TransactionID, CustomerID, TransactionDate, TransactionAmount FROM risk_silver_prior
               WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL),
decisions AS (SELECT TransactionID, UpdatedAt, max(upper(trim(Status))) AS Decision FROM status_updates
              WHERE upper(trim(Status)) IN ('APPROVED', 'DECLINED') GROUP BY ALL),
earlier AS (SELECT x.TransactionID AS ID, x.TransactionDate AS t, e.* FROM dated x
            JOIN dated e ON e.CustomerID = x.CustomerID AND e.TransactionDate < x.TransactionDate),
known AS (SELECT earlier.*, Decision FROM earlier ASOF LEFT JOIN decisions d
          ON d.TransactionID = earlier.TransactionID AND d.UpdatedAt < earlier.t)
SELECT x.TransactionID, x.CustomerID, x.TransactionDate, count(k.ID) AS PriorCount,
  coalesce(round(sum(try_cast(k.TransactionAmount AS DECIMAL(38,10))), 2), 0)::DOUBLE AS PriorAmount,
  count(k.ID) FILTER (k.TransactionDate >= k.t - INTERVAL 24 HOURS) AS LastDayCount,
  (epoch_us(x.TransactionDate) - epoch_us(max(k.TransactionDate))) / 3600000000.0::DOUBLE AS HoursSinceLast,
  count(k.Decision) AS PriorDecided, count(*) FILTER (k.Decision = 'DECLINED') AS PriorDeclined
FROM dated x LEFT JOIN known k ON k.ID = x.TransactionID GROUP BY x.TransactionID, x.CustomerID, x.TransactionDate
"""

# ---------------------------------------------------------------------------------------
# Exposure to open transactions


def open_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opening (n = 1) and closing (n = -1) of a transaction: at (microseconds), n and the
    amount it adds to what is open. A transaction is open while its status, by the latest
    recognised change or else as landed, is not final."""
    codes = canonical_codes(spark, data_dir)
    landed = with_canonical(tables.silver_prior(spark, data_dir), codes, "Status", "Code", "IsFinal").select(
        "TransactionID", F.unix_micros("TransactionDate").alias("_from"),
        F.col("TransactionAmount").try_cast(SUM_DECIMAL).alias("amount"), "Code", "IsFinal",
    ).where("_from IS NOT NULL AND amount IS NOT NULL")
    updates = recognised_updates(spark, data_dir, codes).select(
        "TransactionID", F.unix_micros("UpdatedAt").alias("_updated"), "Code", "IsFinal")
    statuses = landed.withColumn("_updated", F.lit(-(1 << 63))).unionByName(
        landed.drop("Code", "IsFinal").join(updates, "TransactionID"))
    held = statuses.groupBy("TransactionID", "amount", F.greatest("_from", "_updated").alias("at")).agg(
        F.max(F.struct("_updated", "Code", "IsFinal"))["IsFinal"].alias("_final"))
    is_open = F.coalesce(~F.col("_final"), F.lit(False)).cast("long")
    before = F.lag(is_open, 1, 0).over(Window.partitionBy("TransactionID").orderBy("at"))
    changes = held.select("at", (is_open - before).alias("n"), "amount").where("n <> 0")
    return changes.withColumn("amount", F.when(F.col("n") > 0, F.col("amount")).otherwise(-F.col("amount")))


def peak_open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's largest total amount awaiting a decision at one moment, when that was first
    reached, and how many transactions were open then.

    Covers every UTC day from the first to the last on which a transaction opened or closed.
    What is open at midnight counts for the new day too.
    """
    changes = cut_lineage(open_changes(spark, data_dir))
    day = utc_day(F.timestamp_micros("at"))
    days = changes.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(F.unix_date("day").cast("long") * MICROS_PER_DAY, F.lit(0).cast("long"), F.lit(0).cast(SUM_DECIMAL))
    moments = changes.union(midnights).groupBy("at").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    peak = F.max(F.struct("_cum_amount", -F.col("at"), "_cum_n"))
    return running_sums(moments, [], ["at"], ["n", "amount"]).groupBy(day.alias("ExposureDay")).agg(peak.alias("_peak")).select(
        "ExposureDay", round_measure("_peak._cum_amount", 2).alias("PeakAmount"),
        F.timestamp_micros(-F.col("_peak")["col2"]).alias("PeakAt"), F.col("_peak._cum_n").alias("OpenCount"))


PEAK_OPEN_EXPOSURE_SQL = f"""
WITH landed AS (SELECT TransactionID, TransactionDate, try_cast(TransactionAmount AS DECIMAL(38,10)) AS amount, Status
                FROM risk_silver_prior WHERE TransactionDate IS NOT NULL AND try_cast(TransactionAmount AS DECIMAL(38,10)) IS NOT NULL),
statuses AS (SELECT TransactionID, amount, TransactionDate AS since, NULL AS updated, Status FROM landed
  UNION ALL SELECT TransactionID, amount, greatest(TransactionDate, UpdatedAt), UpdatedAt, u.Status
  FROM landed JOIN status_updates u USING (TransactionID)),
held AS (SELECT s.*, c.IsFinal FROM statuses s JOIN status_codes c ON upper(c.Status) = {q.status_key('s.Status')}
  QUALIFY row_number() OVER (PARTITION BY TransactionID, since ORDER BY updated DESC NULLS LAST, c.Status DESC) = 1),
changes AS (SELECT since, amount, (NOT IsFinal)::INT - lag((NOT IsFinal)::INT, 1, 0) OVER (PARTITION BY TransactionID ORDER BY since) AS n
  FROM held),
real AS (SELECT since, n, n * amount AS amount FROM changes WHERE n <> 0),
days AS (SELECT unnest(generate_series(min({q.utc_day('since')})::TIMESTAMP, max({q.utc_day('since')})::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM real),
moments AS (SELECT * FROM real UNION ALL SELECT timezone('UTC', d), 0, 0 FROM days),
exposure AS (SELECT since, sum(amount) OVER w AS amount, sum(n) OVER w AS n FROM moments WINDOW w AS (ORDER BY since))
SELECT {q.utc_day('since')} AS ExposureDay, round(amount, 2)::DOUBLE AS PeakAmount, since AS PeakAt, n::BIGINT AS OpenCount FROM exposure
QUALIFY row_number() OVER (PARTITION BY ExposureDay ORDER BY amount DESC, since) = 1
"""
