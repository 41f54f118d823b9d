"""Gold per transaction hour: when an hour closes, which rows came too late for it, and its totals
rebuilt from all landed rows.

The clock is the latest transaction time landed so far. An hour closes once the clock is far enough past
its end. Dates well after their own landing can't be real and don't move the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import exact_sum, parse_transaction_date, utc_hour_start
from txnrisk.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from txnrisk.operators.summarize import gold_measures
from txnrisk.plans.common import job_lakehouse
from txnrisk.sources import tables
from txnrisk.sources.lakehouse import Lakehouse

HOURLY_GOLD_TABLE = "fact_risk_summary_hourly"
LATENESS_HOURS = 48
MAX_CLOCK_SKEW_DAYS = 1


def is_possible(event_time: str = "EventTime") -> Column:
    """Whether a row's transaction time is at most a day after its landing; null without a time."""
    return F.unix_micros(event_time) <= F.unix_micros("LandedAt") + F.lit(MAX_CLOCK_SKEW_DAYS * MICROS_PER_DAY)


def hour_end(hour_start: str = "HourStart") -> Column:
    return F.timestamp_micros(F.unix_micros(hour_start) + F.lit(MICROS_PER_HOUR))


def closing_times(rows: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """HourStart and ClosedAt for every hour that ``rows`` (EventTime, LandedAt) fall in: the landing that
    moved the clock far enough, or null while the hour is open.

    That landing is the first one with a transaction late enough, so it is a running minimum over later hours. The rows are
    first reduced to one per hour, whose number only the calendar bounds, before they are put in order."""
    first = F.min(F.when(is_possible(), F.col("LandedAt")))
    hours = rows.groupBy(utc_hour_start("EventTime").alias("HourStart")).agg(first.alias("FirstLanded"))
    number = (F.unix_micros("HourStart") / MICROS_PER_HOUR).cast("long")
    late_enough = Window.orderBy("_hour").rangeBetween(lateness_hours + 1, Window.unboundedFollowing)
    return hours.withColumn("_hour", number).select("HourStart", F.min("FirstLanded").over(late_enough).alias("ClosedAt"))


def hourly_comparison(landing: DataFrame) -> DataFrame:
    """Per closed hour and status: the measures of gold over all rows, their number and amount (Batch...), and those
    of the rows that landed no later than the hour closed (Stream...)."""
    rows = landing.withColumn("EventTime", parse_transaction_date("TransactionDate")).where("EventTime IS NOT NULL")
    closed = closing_times(rows).where("ClosedAt IS NOT NULL")
    amount = F.when(~F.isnan("TransactionAmount"), F.col("TransactionAmount"))
    in_time = is_possible() & (F.col("LandedAt") <= F.col("ClosedAt"))
    return rows.withColumn("HourStart", utc_hour_start("EventTime")).join(closed, "HourStart").groupBy("HourStart", "Status").agg(
        *gold_measures()[:2], F.count("*").alias("BatchCount"), exact_sum(amount, 2).alias("BatchAmount"),
        F.count(F.when(in_time, 1)).alias("StreamCount"), exact_sum(F.when(in_time, amount), 2).alias("StreamAmount"))


def gold_hourly_backfill(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Rebuild the closed hours of hourly gold from all landed rows, those included that came too late for the
    stream, and compare both totals. Open hours of the table stay as they are."""
    lh = job_lakehouse(spark, "gold_hourly_backfill", lakehouse)
    compared = lh.overwrite_table(hourly_comparison(tables.landing(spark, data_dir)), f"{HOURLY_GOLD_TABLE}_comparison", check=False)
    gold = compared.select("HourStart", hour_end().alias("HourEnd"), "Status", "TotalFinancialAmount", "AverageRiskScore",
                           F.col("BatchCount").alias("TotalTransactionCount"))
    if lh.exists(HOURLY_GOLD_TABLE):
        still_open = lh.read(HOURLY_GOLD_TABLE).join(compared.select("HourStart").distinct(), "HourStart", "left_anti")
        gold = still_open.unionByName(gold, allowMissingColumns=True)
    lh.overwrite_table(gold, HOURLY_GOLD_TABLE)
    return compared.select("HourStart", "Status", "BatchCount", "BatchAmount", "StreamCount", "StreamAmount")


def rows_left_out(landing: DataFrame, gold: DataFrame) -> DataFrame:
    """The landing rows that the hourly stream did not count, with a Reason: ``unreadable date``, ``date after
    landing`` or ``late``.

    ``gold`` has, per closed hour and status, LastLandedAt, the landing of the last row counted. Rows of an hour that land
    after it came too late; so did all rows of an hour before the last closed one that gold doesn't have."""
    rows = landing.withColumn("EventTime", parse_transaction_date("TransactionDate")).withColumn("HourStart", utc_hour_start("EventTime"))
    hours = gold.groupBy("HourStart").agg(F.max("LastLandedAt").alias("LastLandedAt"))
    newest = gold.agg(F.max("HourStart")).first()[0]
    late = (F.col("HourStart") <= F.lit(newest)) & (F.col("LastLandedAt").isNull() | (F.col("LandedAt") > F.col("LastLandedAt")))
    reason = (F.when(F.col("EventTime").isNull(), "unreadable date").when(~is_possible(), "date after landing").when(late, "late"))
    return rows.join(hours, "HourStart", "left").select(*landing.columns, reason.alias("Reason")).where("Reason IS NOT NULL")
