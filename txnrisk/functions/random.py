"""Repeatable pseudo-random values derived from a seed and row keys.

Spark's ``rand(seed)`` depends on how rows are partitioned; these depend only on the seed,
a stream name and the row's key, so any cluster and partition count gives the same data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.util import as_col

_TWO_53 = 1 << 53


def hash_uniform(seed: int, *cols) -> Column:
    """A uniform value in [0, 1) from a seed and the given columns (53 bits of their
    64-bit xxHash)."""
    h = F.xxhash64(F.lit(seed), *[as_col(c) for c in cols])
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


def uniform_rounded(u: Column, lo: float, hi: float, scale: int = 2) -> Column:
    """A uniform real in [lo, hi] rounded half up to ``scale`` decimals (each end point gets
    half the weight of an inner value)."""
    factor = 10 ** scale
    return F.floor((F.lit(lo) + u * F.lit(hi - lo)) * F.lit(factor) + F.lit(0.5)) / F.lit(float(factor))


def choice(u: Column, values) -> Column:
    """One of ``values``, each equally likely."""
    k = uniform_int(u, 0, len(values) - 1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), (k + 1).cast("int"))
