"""Candidate pairs inside groups of texts that look alike, without comparing all of a group.

Copies of one original share nearly all of their shingles, so these tell nothing about which two
copies are closest. What tells them apart is how each departs from the group: the shingles it has
and most do not, and those it lacks and most have. Two sets differ in as many shingles as their
departures do, so similar sets need departures that largely agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored


def departures(members: DataFrame) -> DataFrame:
    """``members`` (group, key, hashes) with n, the set's size, and ``departure``: the hashes in which
    it differs from what over half of its group has, then a null that all members share."""
    size = members.groupBy("group").agg(F.count("*").alias("members"))
    held = (members.select("group", F.explode("hashes").alias("hash")).groupBy("group", "hash").agg(F.count("*").alias("holders"))
            .where("holders > 1"))
    # At most twice as many as an average set of the group has.
    usual = held.join(size, "group").where(2 * F.col("holders") > F.col("members")).groupBy("group").agg(F.collect_list("hash").alias("usual"))
    common = F.coalesce("usual", F.array().cast("array<long>"))
    return members.join(usual, "group", "left").select(
        "group", "key", F.size("hashes").alias("n"),
        F.concat(F.array_except("hashes", common), F.array_except(common, "hashes"), F.array(F.lit(None).cast("long"))).alias("departure"))


def most_typical(departing: DataFrame) -> DataFrame:
    """group and center: the member that departs least from each group."""
    return departing.groupBy("group").agg(F.min(F.struct(F.size("departure"), "key"))["key"].alias("center"))


def pairs_with_like_departures(departing: DataFrame, settled: DataFrame, percent: int,
                               store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """Pairs of keys a, b of one group among which are all with a similarity of ``percent`` %, but for
    pairs of two ``settled`` keys.

    A set of n shingles and a similar one differ in at most (100 - percent) / percent * n shingles.
    Of one more than that, taken from the rarest of its departure on, at least one is therefore in the
    other's departure too, and the rarest that both have is among these for both. Its places in the
    two departures then limit how much of them can agree.
    """
    each = departing.select("group", "key", "n", F.size("departure").alias("size"), F.explode("departure").alias("hash"))
    holders = each.groupBy("group", "hash").agg(F.count("*").alias("holders")).where("holders > 1").select(
        F.col("group").alias("of"), F.col("hash").alias("held"), "holders")
    found = each.join(holders, (F.col("group") == F.col("of")) & F.col("hash").eqNullSafe(F.col("held"))).groupBy("group", "key", "n", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "hash"))).alias("rarest"))
    # Hashes that no other departure has come first and are left out, but count as places.
    alone = F.col("size") - F.size("rarest")
    reach = F.floor((100 - percent) * F.col("n") / percent).cast("int") + 1
    placed = found.where(reach > alone).select("group", "key", "n", "size", alone.alias("alone"), F.posexplode(F.slice("rarest", 1, reach - alone)))
    settled = settled.select(F.col("key").alias("settled")).distinct()
    placed = store(placed.join(settled, F.col("key") == F.col("settled"), "left").select(
        "group", "key", "n", "size", (F.col("size") - F.col("alone") - F.col("pos")).alias("left"), F.col("col")["hash"].alias("hash"),
        F.col("settled").isNotNull().alias("settled")))

    side = lambda name: placed.select(*[F.col(c).alias(f"{c}_{name}") for c in placed.columns])
    differing = F.col("size_a") + F.col("size_b") - 2 * F.least("left_a", "left_b")
    return side("a").where("NOT settled_a").join(
        side("b"), (F.col("group_a") == F.col("group_b")) & F.col("hash_a").eqNullSafe(F.col("hash_b"))
        & (F.col("settled_b") | (F.col("key_a") < F.col("key_b")))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))).select(
        F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
