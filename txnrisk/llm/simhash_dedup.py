"""Near-duplicate detection by SimHash fingerprints and chains of equal segments.

A fingerprint has 64 bits, each the majority vote of all three-word shingles of a text. Texts with
equal fingerprints form a class, and classes whose fingerprints differ in few bits are linked.

Cut into eight segments on a ring, two such fingerprints have a segment from which every chain of
n segments differs in at most n / 8 of the bits allowed in all. Candidates must share such a chain: its
first two segments are equal, and of the next three at most one differs, by one bit.

Very many fingerprints can share a chain. A crowded bucket is therefore not compared pair by pair but
split again: of four parts of the bits that vary in it, a link leaves at least one equal. The fewer bits
vary, the fewer fingerprints fit a bucket, so this ends and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.tables import read_table, stored

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERING_BITS = 3

SEGMENTS, SEGMENT_BITS = 8, 8
# Fingerprints that are compared pair by pair within one bucket; at least as many as three bits can tell apart.
CROWDED = 64
BLOCK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of ``text``: a bit is 1 if it is set in over half the hashes of its shingles,
    repeated ones included. Words are what lies between ASCII white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        shingles = zip(*[words[at + i:min(at + BLOCK, n) + i] for i in range(width)])
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def _covering(segments: list[int]) -> int:
    """The bits of the given segments of the ring, as a signed number."""
    bits = sum(((1 << SEGMENT_BITS) - 1) << SEGMENT_BITS * (s % SEGMENTS) for s in segments)
    return bits - (1 << 64) if bits >> 63 else bits


def chains() -> list[tuple[int, int]]:
    """Every way in which a chain of five segments can keep to its budget: the chain's bits, and those
    that are equal when one segment after the second differs."""
    return [(_covering([*range(start, start + 5)]), _covering([s for s in range(start, start + 5) if s != differing]))
            for start in range(SEGMENTS) for differing in range(start + 2, start + 5)]


def _parts(bits: Column) -> Column:
    """The ones of ``bits`` dealt out to four masks."""
    ones = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(bits, bit) == 1)
    one = F.lit(1).cast("long")
    return F.array(*[F.aggregate(F.filter(ones, lambda _, i: i % (MAX_DIFFERING_BITS + 1) == part), F.lit(0).cast("long"),
                                 lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit)))
                     for part in range(MAX_DIFFERING_BITS + 1)])


def similar_fingerprints(classes: DataFrame) -> DataFrame:
    """Pairs a, b of the distinct numbers in column bits that differ in at most three bits."""
    ways = F.array(*[F.struct(F.lit(chain).alias("chain"), F.lit(equal).alias("equal")) for chain, equal in chains()])
    placed = classes.select("bits", F.inline(ways))
    found = []
    while True:
        placed = placed.withColumn("value", F.col("bits").bitwiseAND(F.col("equal")))
        bucket = ["chain", "equal", "value"]
        open_bits = F.bit_or("bits").bitwiseXOR(F.bit_and("bits"))
        buckets = placed.groupBy(*bucket).agg(F.count("*").alias("n"), open_bits.alias("open")).where("n > 1")
        members = stored(placed.join(buckets, bucket))

        few = members.where(F.col("n") <= CROWDED).select(*bucket, "bits")
        differing = F.col("bits").bitwiseXOR(F.col("other"))
        pairs = few.join(few.withColumnRenamed("bits", "other"), bucket).where(
            (F.col("bits") < F.col("other")) & (F.bit_count(differing.bitwiseAND(F.col("chain"))) <= 1)
            & (F.bit_count(differing) <= MAX_DIFFERING_BITS))
        found.append(stored(pairs.select(F.col("bits").alias("a"), F.col("other").alias("b")).distinct()))

        crowded = members.where(F.col("n") > CROWDED)
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        placed = crowded.select("bits", "chain", "equal", F.explode(_parts(F.col("open"))).alias("part")).select(
            "bits", "chain", F.col("equal").bitwiseOR(F.col("part")).alias("equal")).distinct()


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Texts are linked when their fingerprints differ in at most three bits. component_id is the smallest
    doc_id that links reach, the row's own included. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Rows without doc_id take part; where a component has no doc_id at all,
    component_id is null. Repeated rows are all returned. Other columns are ignored. An empty table gives an
    empty result.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, bits long"))
    classes = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    component = connected_components(similar_fingerprints(classes))
    named = stored(classes.join(component, F.col("bits") == F.col("node"), "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = stored(named.join(smallest, "component").select("bits", "component_id"))
    return rows.join(by_class, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those that are nearly alike."""
    return simhash_duplicates(read_table(spark, data_dir, "documents"))
