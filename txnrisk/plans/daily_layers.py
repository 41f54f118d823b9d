"""Silver and gold kept in one part per transaction day, so that loads cost what they touch.

Every merge into silver notes the gold groups whose rows it changes, before readers see the merge. A
refresh of gold recomputes the groups noted since the last one, from the silver days they lie in. A group noted
by a merge that then failed is only recomputed in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import utc_day
from txnrisk.operators.summarize import group_by_time_status
from txnrisk.plans.common import GOLD_TABLE, SILVER_TABLE
from txnrisk.schemas import GOLD, SILVER
from txnrisk.sources.lakehouse import Lakehouse, cut_lineage
from txnrisk.sources.parts import PartedTable

GOLD_KEYS = ["TransactionDate", "Status"]
# Columns of a silver row that gold depends on.
_GOLD_READS = [*GOLD_KEYS, "TransactionAmount", "RiskScore"]

# Gold groups changed by each merge, numbered in order, and the last merge that gold includes.
CHANGED_GROUPS_TABLE = "silver_changed_groups"
GOLD_INCLUDES_TABLE = "gold_includes_merge"


def transaction_day() -> Column:
    """A row's part: its UTC transaction day, or ``none``."""
    return F.coalesce(utc_day("TransactionDate").cast("string"), F.lit("none"))


def silver_by_day(lh: Lakehouse) -> PartedTable:
    return PartedTable(lh, f"{SILVER_TABLE}_by_day", SILVER, transaction_day())


def gold_by_day(lh: Lakehouse) -> PartedTable:
    return PartedTable(lh, f"{GOLD_TABLE}_by_day", GOLD, transaction_day())


def start_silver(lh: Lakehouse, prior: DataFrame) -> PartedTable:
    """The lakehouse's silver by day. If it has none yet, it starts from the silver table that other
    jobs left there, else from ``prior``."""
    silver = silver_by_day(lh)
    if not silver.exists():
        silver.replace((lh.read(SILVER_TABLE) if lh.exists(SILVER_TABLE) else prior).select(SILVER.fieldNames()))
    return silver


def _last_merge(lh: Lakehouse) -> int:
    if not lh.exists(CHANGED_GROUPS_TABLE):
        return 0
    return lh.read(CHANGED_GROUPS_TABLE).agg(F.max("MergeNumber")).first()[0] or 0


def changed_groups(replaced: DataFrame, source: DataFrame) -> DataFrame:
    """The gold groups that change when the rows ``replaced`` give way to ``source``."""
    side = lambda rows, name: rows.select("TransactionID", F.struct(*_GOLD_READS).alias(name))
    both = side(source, "new").join(side(replaced, "old"), "TransactionID", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    groups = both.select(F.explode(F.array("new", "old")).alias("row")).where("row IS NOT NULL")
    return groups.select("row.TransactionDate", "row.Status").distinct()


def merge_silver(lh: Lakehouse, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into silver by transaction ID, rewriting only the days it touches, and note the
    gold groups it changes. Returns silver."""
    silver = silver_by_day(lh)

    def note(replaced: DataFrame, new: DataFrame) -> None:
        number = F.lit(_last_merge(lh) + 1).cast("long").alias("MergeNumber")
        lh.append(changed_groups(replaced, new).select(number, *GOLD_KEYS), CHANGED_GROUPS_TABLE)

    silver.merge(source, before_commit=note)
    return silver.read()


def _same_group(left: str, right: str) -> list[Column]:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in GOLD_KEYS]


def refresh_gold(lh: Lakehouse) -> DataFrame:
    """Bring gold up to date with silver, however many merges came in between; returns gold.

    Only days with changed groups are read and rewritten, and in them only those groups are
    recomputed. Groups left without rows disappear. Without gold, all of it is built. A refresh that was stopped
    is repeated by the next one.
    """
    silver, gold, last = silver_by_day(lh), gold_by_day(lh), _last_merge(lh)
    included = lh.read(GOLD_INCLUDES_TABLE).first()[0] if gold.exists() and lh.exists(GOLD_INCLUDES_TABLE) else None
    if included is None:
        gold.replace(group_by_time_status(silver.read()))
    elif included < last:
        groups = cut_lineage(lh.read(CHANGED_GROUPS_TABLE).where(F.col("MergeNumber") > included).select(*GOLD_KEYS).distinct())
        days = gold.parts_of(groups)
        fresh = group_by_time_status(silver.read(days).alias("s").join(groups.alias("g"), _same_group("s", "g"), "left_semi"))
        kept = gold.read(days).alias("s").join(groups.alias("g"), _same_group("s", "g"), "left_anti")
        gold.replace(kept.unionByName(fresh), days)
    if included != last:
        lh.overwrite_table(lh.spark.createDataFrame([(last,)], "MergeNumber long"), GOLD_INCLUDES_TABLE)
    return gold.read()
