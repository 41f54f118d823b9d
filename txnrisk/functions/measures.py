"""Exact, rounded money and score measures.

Doubles summed in different orders give different last bits, and rounding a double that
sits near a half goes either way. Money is therefore summed as decimals, which is exact
and independent of partitioning, and rounded once at the end with halves going away from
zero. A NaN anywhere in a group turns that group's result into NaN, as a double sum would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from txnrisk.functions.util import as_col

# Decimal used to sum amounts exactly: 28 integer digits, 10 fractional.
SUM_DECIMAL = DecimalType(38, 10)
# Decimal used to average scores exactly: 20 integer digits, 18 fractional.
MEAN_DECIMAL = DecimalType(38, 18)

NAN = float("nan")


def has_nan(col) -> Column:
    """Aggregate: true when any value of the group is NaN."""
    return F.coalesce(F.max(F.isnan(as_col(col))), F.lit(False))


def exact_sum_decimal(col) -> Column:
    """Aggregate: exact decimal sum of the non-NaN, non-null values (null if none)."""
    return F.sum(as_col(col).try_cast(SUM_DECIMAL))


def round_measure(col, scale: int) -> Column:
    """Round halves away from zero (Spark's ``round``, not banker's ``bround``) to a double."""
    return F.round(as_col(col), scale).cast("double")


def exact_sum(col, scale: int = 2) -> Column:
    """Aggregate: exact sum of the non-null values, rounded once to ``scale`` decimals.

    Negative values net off; null when every value is null; NaN when any value is NaN.
    """
    return F.when(has_nan(col), F.lit(NAN)).otherwise(round_measure(exact_sum_decimal(col), scale))


def exact_mean(col, scale: int = 4) -> Column:
    """Aggregate: mean of the non-null values, computed exactly and rounded to ``scale``.

    Null when every value is null; NaN when any value is NaN.
    """
    mean = F.avg(as_col(col).try_cast(MEAN_DECIMAL))
    return F.when(has_nan(col), F.lit(NAN)).otherwise(round_measure(mean, scale))
