"""Exact deduplication by merging sorted digest runs in a tree.

Every input partition reduces its rows to a run: one entry per text digest with the group's
surviving identifier and size. Runs then merge a few at a time, level by level, until one run
is left per digest. Copies collapse at each level, so even a text that makes up a third of the
corpus reaches the last merge as a handful of entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import ascii_lower, read_table, stored

RUNS = 1024
FAN_IN = 32


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text with A-Z lower-cased (null text: empty), and two further
    fingerprints of that text by which merges verify that equal digests mean equal texts."""
    normal = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("normal"))
    return normal.select(
        "doc_id",
        F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.xxhash64("normal").alias("check"),
        F.octet_length("normal").cast("long").alias("n_bytes"),
    )


def merge_runs(digests: DataFrame, keep: str = "largest", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per digest: keep_id (largest or smallest doc_id) and group_size.

    Level 0 has up to ``runs`` runs, one or more input partitions each; every level merges
    ``fan_in`` of them and passes one entry per digest and merged run on to the next. A merge that meets two different texts under one digest fails instead of dropping one.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    level = digests.select(
        "digest", (F.spark_partition_id() % runs).alias("run"), "doc_id", F.lit(1).cast("long").alias("size"),
        F.col("check").alias("check_low"), F.col("check").alias("check_high"),
        F.col("n_bytes").alias("bytes_low"), F.col("n_bytes").alias("bytes_high"),
    )
    while runs > 1:
        runs = -(-runs // fan_in)
        level = level.groupBy("digest", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
            pick("doc_id").alias("doc_id"), F.sum("size").alias("size"),
            F.min("check_low").alias("check_low"), F.max("check_high").alias("check_high"),
            F.min("bytes_low").alias("bytes_low"), F.max("bytes_high").alias("bytes_high"),
        )
    same = (F.col("check_low") == F.col("check_high")) & (F.col("bytes_low") == F.col("bytes_high"))
    return level.select(
        "digest", F.col("doc_id").alias("keep_id"),
        F.when(same, F.col("size")).otherwise(F.raise_error(F.lit("different texts share a digest")).cast("long")).alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For each row of ``docs``, the row that stays of all rows with the same text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal when identical
    after lower-casing A-Z; a null text counts as empty. Rows that repeat the surviving doc_id
    are all kept. Rows without doc_id count in their group; a group without any doc_id has a
    null keep_id and keeps its rows. Other columns of ``docs`` are ignored.
    """
    groups = stored(merge_runs(text_digests(docs), keep).where("group_size > 1"))
    rows = text_digests(docs).select("doc_id", "digest")
    joined = rows.join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the documents with equal texts, the one with the largest doc_id stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DUPLICATE_DOCUMENTS_SQL = """
WITH normal AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
), sizes AS (
  SELECT t, max(doc_id) AS keep_id, count(*) AS group_size FROM normal GROUP BY t
)
SELECT n.doc_id, s.keep_id, s.group_size, n.doc_id = s.keep_id AS kept, sha256(n.t) AS text_sha256
FROM normal n JOIN sizes s ON n.t = s.t
"""
