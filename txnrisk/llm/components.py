"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (columns a and b).

    Alternates two steps until nothing changes: every node's larger neighbours link to its
    smallest neighbour, then every node and its smaller neighbours link to the smallest of
    them. Links end up as stars around the smallest nodes; the number of steps grows with the
    logarithm of the longest path. Works for any orderable type of node without nulls.
    ``store`` keeps the tables between steps.
    """
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = store(both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = store(large.groupBy("u").agg(F.min("v").alias("m")))
        edges = store(
            large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
