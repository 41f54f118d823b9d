"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.sequences import running_sums


def nearest_rank_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                           probabilities: dict[str, float], count_name: str = "N",
                           with_summary: bool = False) -> DataFrame:
    """Exact quantiles: for each p, the smallest value v of the group such that at least
    p * N of the group's values are at most v (a value actually present). Null and NaN
    values are left out; all quantiles are null for a group with no values.

    Rows are first counted per (group, value), so only distinct values move further;
    their running counts come from :func:`~txnrisk.operators.sequences.running_sums`,
    which spreads even a single large group over many tasks. The test
    ``count * den >= num * N`` is done in integers, free of rounding.

    With ``with_summary`` the result also has ``_rows`` (all rows of the group, null
    values included) and ``_max`` (largest value), taken from the same counts."""
    groups = list(groups)
    v = F.col(value)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    usable = counts.filter(v.isNotNull() & ~F.isnan(v))
    cum = running_sums(usable, groups, [F.col(value)], ["_n"], with_totals=True)
    picks = []
    for name, p in probabilities.items():
        frac = Fraction(str(p))
        reached = F.col("_cum__n") * frac.denominator >= F.col("_total__n") * frac.numerator
        picks.append(F.min(F.when(reached, F.col(value))).alias(name))
    per_group = cum.groupBy(*groups).agg(F.max("_total__n").alias(count_name), *picks)
    # Every group gets a row, with N = 0 and null quantiles when it has no usable value.
    summary = [F.sum("_n").alias("_rows"), F.max(F.when(~F.isnan(v), v)).alias("_max")] if with_summary else []
    all_groups = counts.groupBy(*groups).agg(*summary) if summary else counts.select(*groups).distinct()
    found = per_group.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
                             count_name, *probabilities)
    cond = None
    for i, g in enumerate(groups):
        c = all_groups[g].eqNullSafe(found[f"_k{i}"])
        cond = c if cond is None else cond & c
    out = all_groups.join(found, on=cond, how="left")
    extra = ["_rows", "_max"] if with_summary else []
    return out.select(*groups, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                      *probabilities, *extra)


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                     probabilities: dict[str, float], accuracy: int = 10_000,
                     count_name: str = "N") -> DataFrame:
    """Approximate quantiles in one pass with Spark's Greenwald-Khanna sketch.

    The rank of each returned value is within ``N / accuracy`` of ``p * N`` and each is a
    value of the group. The sketch merges map-side, so no group is gathered in one place.
    """
    v = F.col(value)
    usable = F.when(v.isNotNull() & ~F.isnan(v), v)
    names = list(probabilities)
    probs = [float(probabilities[n]) for n in names]
    agg = df.groupBy(*groups).agg(
        F.count(usable).alias(count_name),
        F.percentile_approx(usable, probs, accuracy).alias("_q"),
    )
    return agg.select(*groups, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
