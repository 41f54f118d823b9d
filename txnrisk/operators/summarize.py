"""Gold measures and groupings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import exact_mean, exact_sum, round_measure, utc_day
from txnrisk.functions.util import as_col
from txnrisk.operators.dedup import in_small_partitions


def total_amount(column="TransactionAmount", scale: int = 2, exact: bool = True) -> Column:
    """Signed sum, rounded once; null if all null; NaN if any NaN.

    ``exact`` sums decimals, so the result does not depend on the order rows are added in;
    ``exact=False`` rounds a double sum, whose last digit can vary with partitioning."""
    if not exact:
        return F.round(F.sum(as_col(column)), scale)
    return exact_sum(column, scale)


def average_risk(column="RiskScore", scale: int = 4, exact: bool = True) -> Column:
    """Mean of the non-null values, rounded; null if all null; NaN if any NaN.
    ``exact=False`` rounds a double mean instead."""
    if not exact:
        return F.round(F.avg(as_col(column)), scale)
    return exact_mean(column, scale)


def transaction_count(column="TransactionID") -> Column:
    """Number of non-null values of ``column``."""
    return F.count(as_col(column))


def gold_measures() -> list[Column]:
    return [
        total_amount().alias("TotalFinancialAmount"),
        average_risk().alias("AverageRiskScore"),
        transaction_count().alias("TotalTransactionCount"),
    ]


def group_by_time_status(df: DataFrame, grain: str | None = None,
                         measures: Sequence[Column] | None = None) -> DataFrame:
    """Gold risk totals per transaction time and exact Status text.

    ``grain=None`` groups by the full timestamp; ``grain='day'`` by the UTC calendar day
    (column ``TxnDay``). Null keys form groups of their own.

    Most full timestamps have one or two rows, so the groups of a whole input split would be
    held in memory at once. Rows are dealt to small partitions first and partly summed there;
    dealing by ID as well spreads a frequent timestamp, such as midnight, over all of them.
    """
    measures = list(measures) if measures is not None else gold_measures()
    if grain is None:
        dealt_by = [c for c in ("TransactionDate", "Status", "TransactionID") if c in df.columns]
        return in_small_partitions(df, *dealt_by).groupBy("TransactionDate", "Status").agg(*measures)
    if grain == "day":
        return df.groupBy(utc_day("TransactionDate").alias("TxnDay"), "Status").agg(*measures)
    raise ValueError("grain must be None or 'day'")


# ---------------------------------------------------------------------------------------
# Two-level gold: partial measures per finest group, then any coarser grouping
#
# Rollups and cubes expand every input row once per grouping set before aggregating.
# Reducing rows to one partial row per finest group first makes that expansion run over
# the (small) set of groups instead of the whole table; the measures are decomposable:
# counts add, exact decimal sums add, and a NaN anywhere is a flag that ORs.

def partial_measures(df: DataFrame, keys: Sequence, amount="TransactionAmount", score="RiskScore",
                     key_column="TransactionID") -> DataFrame:
    """One row per value of ``keys`` with partial, mergeable measures."""
    from txnrisk.functions.measures import MEAN_DECIMAL, SUM_DECIMAL, has_nan
    a, s = as_col(amount), as_col(score)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(as_col(key_column)).alias("_ids"),
        F.sum(a.try_cast(SUM_DECIMAL)).alias("_amt"),
        has_nan(amount).alias("_amt_nan"),
        F.sum(s.try_cast(MEAN_DECIMAL)).alias("_score"),
        F.count(F.when(~F.isnan(s), s)).alias("_scored"),
        has_nan(score).alias("_score_nan"),
    )


def merged_amount(scale: int = 2) -> Column:
    """Aggregate over partial rows: exact total amount, rounded; NaN if any part had NaN."""
    from txnrisk.functions.measures import NAN
    return F.when(F.max("_amt_nan"), F.lit(NAN)).otherwise(round_measure(F.sum("_amt"), scale))


def merged_mean_score(scale: int = 4) -> Column:
    """Aggregate over partial rows: exact mean score, rounded; NaN if any part had NaN."""
    from txnrisk.functions.measures import NAN
    scored = F.sum("_scored")
    mean = F.sum("_score") / scored.cast("decimal(20,0)")  # without decimals here, the quotient keeps 18
    return F.when(F.max("_score_nan"), F.lit(NAN)).otherwise(
        F.when(scored > 0, round_measure(mean, scale)))


def merged_rows() -> Column:
    return F.sum("_rows").cast("long")
