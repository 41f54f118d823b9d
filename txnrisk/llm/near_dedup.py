"""Near-duplicate detection with MinHash bands and odd sketches.

Texts with equal shingle sets form a class; one member stands for it. Classes that share a band
of MinHash samples are candidates. Their odd sketches, 256 bytes each, show by the ones in
their XOR whether they can be similar enough, and what remains is compared on full sets.

A band can be shared by very many classes, and comparing all of them with each other would grow
with the square of their number. Classes that bands join, directly or by way of others, form a group.
All of a group are compared with one member, and if some are not similar to it, with the most
typical one. Any two similar to that are in one component, whatever links them. Of the remaining
pairs, only those are compared that depart from their group in a like way, so no link that
matters is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.group_differences import departures, most_typical, pairs_with_like_departures
from txnrisk.llm.shingles import MinHash, Shingler, band_hashes, odd_sketch
from txnrisk.llm.tables import read_table, stored, stored_for_now
from txnrisk.llm.vocabularies import once_per_process

SHINGLE_WORDS = 3
MIN_SIMILARITY_PERCENT = 85

ROWS = 5
SKETCH_SAMPLES, SKETCH_BITS = 1000, 2048
# Chance that a pair just similar enough shares no band.
MISSED = 5e-7


def bands_for(percent: int) -> int:
    """Bands of ROWS samples that leave at most MISSED of the pairs with a similarity of
    ``percent`` % without a common one."""
    apart = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log(max(apart, MISSED)))


def most_differing_bits(percent: int) -> int:
    """Bits in which the sketches of a pair with a similarity of ``percent`` % differ when seven
    standard deviations more samples differ than on average."""
    similarity = percent / 100
    samples = SKETCH_SAMPLES * (1 - similarity) + 7 * math.sqrt(SKETCH_SAMPLES * similarity * (1 - similarity))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * samples / SKETCH_BITS)))


def set_key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def banded_sets(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """doc_id, number of shingles, key of the shingle set and its ``bands`` bands. Texts without words
    have no key and no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = once_per_process(("shingles", width), lambda: Shingler(width))
        minhash = MinHash(bands * ROWS)
        for batch in batches:
            sets = [shingler.hashes(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(hashes) for hashes in sets], pa.int64()),
                "key": pa.array([set_key(hashes) if len(hashes) else None for hashes in sets], pa.binary()),
                "bands": pa.array([band_hashes(minhash.samples(hashes), ROWS) if len(hashes) else None for hashes in sets],
                                  pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, key binary, bands array<long>")


def sketched_sets(docs: DataFrame, width: int) -> DataFrame:
    """Key, full set of shingle hashes and odd sketch of each text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = once_per_process(("shingles", width), lambda: Shingler(width))
        minhash = MinHash(SKETCH_SAMPLES, seed=2)
        for batch in batches:
            sets = [hashes for text in batch["text"] if len(hashes := shingler.hashes(text.as_py()))]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([set_key(hashes) for hashes in sets], pa.binary()),
                "hashes": pa.array([hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())),
                "odd": pa.array([odd_sketch(minhash.samples(hashes), SKETCH_BITS) for hashes in sets], pa.list_(pa.int64()))})

    return docs.select("text").mapInArrow(run, "key binary, hashes array<long>, odd array<long>")


SKETCH_COLUMNS = [f"odd_{i}" for i in range(SKETCH_BITS // 64)]


def _may_be_similar(percent: int) -> Column:
    """Whether the sketches and set sizes of sides a and b allow a similarity of ``percent``."""
    differing = F.lit(0)
    for c in SKETCH_COLUMNS:
        differing = differing + F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b")))
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (differing <= most_differing_bits(percent))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of keys a, b whose full sets have 100 * intersection >= percent * union."""
    of = lambda side: sets.select(F.col("key").alias(side), F.col("hashes").alias(f"set_{side}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b")
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * common >= percent * (both - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT,
                    store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id and kept.

    Texts are linked when at least ``percent`` % of the shingles that either has are in both.
    component_id is the smallest doc_id that links reach, the row's own included; the row that
    has it is kept. Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without doc_id take part and get their component's smallest doc_id; with none in it,
    component_id is null and the rows are kept. Rows repeating a kept doc_id are kept. Other
    columns are ignored. ``store`` keeps intermediate tables, which the result still reads.
    """
    rows = store(banded_sets(docs, width, bands_for(percent)))
    classes = store(rows.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))

    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = store(banded.groupBy("band").agg(F.min("key").alias("center"), F.count("*").alias("n")).where("n > 1"))
    meetings = banded.join(shared, "band").where("key <> center").select(F.col("center").alias("a"), F.col("key").alias("b"))
    members = store(connected_components(meetings, store).select(F.col("component").alias("group"), F.col("node").alias("key")))

    # The texts of these classes are read again, for their full sets and sketches.
    involved = rows.join(members.select("key"), "key", "left_semi").select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(involved, docs["doc_id"].eqNullSafe(involved["doc_id"]), "left_semi")
    sets = store(sketched_sets(texts, width).dropDuplicates(["key"]))
    sketches = store(sets.select("key", F.size("hashes").alias("n"), *[F.col("odd")[i].alias(c) for i, c in enumerate(SKETCH_COLUMNS)]))
    side = lambda name: sketches.select(*[F.col(c).alias(f"{c}_{name}") for c in ("key", "n", *SKETCH_COLUMNS)])

    def links_among(pairs: DataFrame) -> DataFrame:
        possible = (pairs.join(side("a"), F.col("a") == F.col("key_a")).join(side("b"), F.col("b") == F.col("key_b"))
                    .where(_may_be_similar(percent)).select("a", "b"))
        return store(confirmed(store(possible), sets, percent))

    first = links_among(members.where("key <> group").select(F.col("group").alias("a"), F.col("key").alias("b")))
    unsettled = (members.join(first, F.col("key") == F.col("b"), "left").groupBy("group").agg(F.count("*").alias("n"), F.count("b").alias("linked"))
                 .where("n > 2 AND linked < n - 1"))
    departing = store(departures(store(members.join(unsettled, "group", "left_semi").join(sets.select("key", "hashes"), "key"))))
    centers = store(most_typical(departing))
    second = links_among(departing.join(centers, "group").where("key <> center").select(F.col("center").alias("a"), F.col("key").alias("b")))
    settled = second.select(F.col("b").alias("key")).unionByName(centers.select(F.col("center").alias("key")))
    third = links_among(pairs_with_like_departures(departing, settled, percent, store))
    component = store(connected_components(first.unionByName(second).unionByName(third), store))

    # The smallest doc_id of each component, by way of its classes.
    named = store(classes.join(component, F.col("key") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("component")))
    smallest = store(named.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    by_class = store(named.join(smallest, "component").select("key", "component_id"))
    component_id = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "key").join(by_class, "key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents; the smallest doc_id of each group stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """One row of each group that ``near_duplicates`` finds, with all its columns: the one with the
    smallest doc_id. Of rows repeating a doc_id, one stays. Rows without doc_id are told apart by
    their texts."""
    # Numbers from 2**62 on, so that rows with an ordinary doc_id come first.
    by_text = F.xxhash64(docs["text"]).bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs["doc_id"], by_text).alias("doc_id"))
    with stored_for_now(docs.sparkSession) as store:
        groups = stored(near_duplicates(rows.select("doc_id", F.col("row")["text"].alias("text")), width, percent, store))
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return rows.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select("row.*")
