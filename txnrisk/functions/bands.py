"""Risk-score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.util import as_col


def score_band(col, bands: int = 10) -> Column:
    """Band 0..bands-1 of a score in [0, 1]: the whole part of score * bands, 1.0 in the top band.

    Null, NaN and out-of-range scores give null.
    """
    c = as_col(col)
    in_range = c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1)
    return F.when(in_range, F.least(F.floor(c * bands), F.lit(bands - 1)).cast("int"))
