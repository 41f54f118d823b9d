"""Synthetic risk transactions of any size, generated on the cluster.

Each value is drawn from a seed, a stream name and the row's TransactionID, so the same
arguments give the same rows on any cluster and with any number of partitions. One
``select`` over ``spark.range``: no shuffle, no driver-side data.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.dates import format_timestamp
from txnrisk.functions.random import choice, hash_uniform, uniform_int, uniform_rounded
from txnrisk.functions.status import BRONZE_STATUSES

# Value ranges of generated transactions.
FIRST_ID = 1000
CUSTOMER_RANGE = (50000, 99999)
SCORE_RANGE = (0.0, 1.0)
AMOUNT_RANGE = (10.0, 5000.0)
MAX_DAYS_BACK = 30


def gen_sequence_id(spark: SparkSession, n: int = 1000, start: int = FIRST_ID,
                    partitions: int | None = None) -> DataFrame:
    """Consecutive unique IDs ``start .. start + n - 1`` as column TransactionID."""
    return spark.range(start, start + n, numPartitions=partitions).withColumnRenamed("id", "TransactionID")


def gen_uniform_int(u: Column, lo: int = CUSTOMER_RANGE[0], hi: int = CUSTOMER_RANGE[1]) -> Column:
    """A uniform integer in [lo, hi], both ends included, from a uniform ``u`` in [0, 1)."""
    return uniform_int(u, lo, hi)


def gen_uniform_rounded(u: Column, lo: float, hi: float, scale: int = 2) -> Column:
    """A uniform real in [lo, hi] rounded to ``scale`` decimals; each end gets half weight."""
    return uniform_rounded(u, lo, hi, scale)


def gen_choice(u: Column, values=BRONZE_STATUSES) -> Column:
    """One of ``values``, equally likely."""
    return choice(u, values)


def gen_recent_timestamp(u: Column, as_of: dt.datetime | None = None, max_days: int = MAX_DAYS_BACK) -> Column:
    """``as_of`` (the current time, read once, when not given) minus 0 to ``max_days``
    whole days; the time of day is kept."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    k = uniform_int(u, 0, max_days).cast("int")
    return F.timestamp_add("DAY", -k, F.lit(as_of).cast("timestamp"))


def gen_transactions(spark: SparkSession, n: int = 1000, seed: int | None = None,
                     as_of: dt.datetime | None = None, start: int = FIRST_ID,
                     partitions: int | None = None) -> DataFrame:
    """``n`` bronze transaction rows: TransactionID, CustomerID, RiskScore,
    TransactionAmount, TransactionDate (``yyyy-MM-dd HH:mm:ss`` text) and Status.

    The same ``seed`` gives the same rows; ``seed=None`` draws a fresh one, so runs differ.
    ``as_of`` is the clock the dates count back from; it is read once when not given."""
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    ids = gen_sequence_id(spark, n, start, partitions)
    tid = F.col("TransactionID")

    def u(stream: str) -> Column:
        return hash_uniform(seed, F.lit(stream), tid)

    return ids.select(
        tid,
        gen_uniform_int(u("CustomerID"), *CUSTOMER_RANGE).alias("CustomerID"),
        gen_uniform_rounded(u("RiskScore"), *SCORE_RANGE).alias("RiskScore"),
        gen_uniform_rounded(u("TransactionAmount"), *AMOUNT_RANGE).alias("TransactionAmount"),
        format_timestamp(gen_recent_timestamp(u("TransactionDate"), as_of)).alias("TransactionDate"),
        gen_choice(u("Status"), BRONZE_STATUSES).alias("Status"),
    )
