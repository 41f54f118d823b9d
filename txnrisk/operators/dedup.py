"""Keeping one row per key.

Picking a version is ``row_number() == 1`` over the key in version order. Most keys have one
or two rows, so sorting them before they move would remove little and hold a whole input split
in memory. Rows are therefore dealt by key first and sorted once; a key with very many rows
spills to disk while it is sorted. The number of partitions follows the number of rows, up to
MOST_PARTITIONS.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import parse_transaction_date
from txnrisk.functions.util import as_col

PARSED_DATE = "_ParsedDate"

# Rows that a task groups at once; a few hundred bytes each.
ROWS_PER_PARTITION = 250_000
# Landed rows that a task sorts at once. What it keeps is often written as one file, so not fewer.
ROWS_PER_SORT = 1_000_000
# Up to this many partitions, Spark writes each row straight to its partition's file (the default of
# spark.shuffle.sort.bypassMergeThreshold). With more, a task first gathers its input split in memory.
MOST_PARTITIONS = 200


def _keep_first(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column], partitions: int | None) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return dealt.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def keep_max(df: DataFrame, keys: Sequence[str] | str, order: Sequence, partitions: int | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` values are largest, compared in turn.

    A null loses every comparison; NaN counts as the largest double. Columns keep their
    names and order. Rows are sorted in ``partitions`` partitions, by default as many as Spark chooses.
    """
    return _keep_first(df, keys, [as_col(c).desc_nulls_last() for c in order], partitions)


def keep_min(df: DataFrame, keys: Sequence[str] | str, order: Sequence, partitions: int | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` values are smallest, compared in turn.

    A null loses every comparison (it is not taken as the smallest value).
    """
    return _keep_first(df, keys, [as_col(c).asc_nulls_last() for c in order], partitions)


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence | None = None) -> DataFrame:
    """One row per key. Without ``order_by`` any one row survives (all its columns
    together); with it, the row with the largest ``order_by`` values. Null keys count as
    one key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    return keep_max(df, keys, order_by)


def with_parsed_date(df: DataFrame, column: str = "TransactionDate") -> DataFrame:
    """Add the parsed transaction time as a helper column for ordering versions (kept when
    the rows already carry it)."""
    if PARSED_DATE in df.columns:
        return df
    return df.withColumn(PARSED_DATE, parse_transaction_date(column))


# Version order of landed rows: latest landing first, then the later transaction time,
# then larger amount, score, status and customer. The file name and the raw date text only
# separate rows that tie on everything else, so the result never depends on partitioning.
LATEST_VERSION_ORDER = (
    "LandedAt", PARSED_DATE, "TransactionAmount", "RiskScore", "Status", "CustomerID", "LandingFile",
    "TransactionDate",
)


def _partitions_for(df: DataFrame, rows_each: int) -> int:
    """The number of partitions to deal ``df`` to, with about ``rows_each`` rows in each. Beyond
    MOST_PARTITIONS times as many rows, partitions grow instead."""
    return min(df.count() // rows_each + 1, MOST_PARTITIONS)


def _partitions_to_sort(df: DataFrame) -> int | None:
    """The number of partitions to sort ``df`` in, at least one per core; None for a small table,
    where Spark's own choice is enough."""
    needed = _partitions_for(df, ROWS_PER_SORT)
    if needed == 1:
        return None
    return max(needed, min(df.sparkSession.sparkContext.defaultParallelism, MOST_PARTITIONS))


def latest_versions(landing: DataFrame) -> DataFrame:
    """Each non-null TransactionID's latest landed version, with ``_ParsedDate`` added."""
    rows = with_parsed_date(landing.filter(F.col("TransactionID").isNotNull()))
    return keep_max(rows, "TransactionID", LATEST_VERSION_ORDER, _partitions_to_sort(landing))


def first_versions(landing: DataFrame) -> DataFrame:
    """Each non-null TransactionID's first landed version (earliest on every comparison,
    nulls losing), with ``_ParsedDate`` added."""
    rows = with_parsed_date(landing.filter(F.col("TransactionID").isNotNull()))
    return keep_min(rows, "TransactionID", LATEST_VERSION_ORDER, _partitions_to_sort(landing))


def in_small_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt to partitions of about ROWS_PER_PARTITION rows, rows with equal ``keys`` to
    the same one; without keys, equal rows.

    Grouping nearly distinct rows keeps all rows of a task in memory, and an input split can
    have millions. Counting the rows of a stored table reads only its files' footers.
    """
    # Equal doubles can differ in their bits (0.0 and -0.0), so they don't decide.
    exact = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("double", "float")]
    return df.repartition(_partitions_for(df, ROWS_PER_PARTITION), *(keys or exact))


def count_copies(df: DataFrame, name: str = "Copies") -> DataFrame:
    """Distinct rows over all columns with the number of copies of each.

    Nulls equal nulls and NaN equals NaN (Spark's grouping semantics). Rows move once; copies
    of one row are counted as they arrive, so even very many take no memory.
    """
    return in_small_partitions(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
