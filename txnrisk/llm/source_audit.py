"""How the sources of a corpus differ in their use of words.

Per language, a first pass over the texts finds the terms that enough documents have. They are dealt
into shards, each with a perfect hash. A second pass counts them: tasks get the shards by broadcast and
add to one array of slots per group of documents, so rare terms never leave the task that read them.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.perfect_hash import PerfectHash
from txnrisk.llm.tables import read_table, stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000

SHARD_TERMS = 1 << 16
# Terms broadcast at once, some 100 MB. A larger vocabulary takes further passes over the texts.
BROADCAST_TERMS = 1 << 22
# Terms whose shares in all sources are compared by one call.
COMPARED_TERMS = 1 << 10
# Different terms, and slots, that a task holds before it hands on its counts.
HELD_TERMS, HELD_SLOTS = 1 << 20, 1 << 23

# Terms are runs of ASCII letters and other than ASCII characters; A-Z count as a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_LETTERS).split()


def frequent_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """lang and term (binary) of the terms in at least ``least_documents`` documents of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}

        def counted() -> Iterable[pa.RecordBatch]:
            for lang, counts in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()),
                                                  pa.array(list(counts.values()), pa.int64())], ["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, Counter()).update(set(terms(text.as_py())))
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    found = docs.select("lang", "text").mapInArrow(run, "lang string, term binary, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term")


def hashed_shards(kept: DataFrame) -> DataFrame:
    """The terms of each language dealt into ``shards`` shards: lang, shards, shard, slots (the pickled
    perfect hash) and terms in the order of their slots."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        table = PerfectHash(rows["term"].to_pylist())
        lang, shards, shard = (value.as_py() for value in key)
        return pa.table({"lang": [lang], "shards": [shards], "shard": [shard], "slots": [pickle.dumps(table)],
                         "terms": pa.array([table.keys.to_pylist()], pa.list_(pa.binary()))})

    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("long").alias("shards"))
    dealt = kept.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    return dealt.groupBy("lang", "shards", "shard").applyInArrow(
        build, "lang string, shards long, shard long, slots binary, terms array<binary>")


def _slot_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """lang, source, shard, slot and n for the terms of ``shards``, summed per task."""
    tables, number = {}, {}
    for r in shards.select("lang", "shards", "shard", "slots").collect():
        tables[r["lang"], r["shard"]] = pickle.loads(r["slots"])
        number[r["lang"]] = r["shards"]
    known = docs.sparkSession.sparkContext.broadcast((tables, number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, number = known.value
        held, slots = {}, {}

        def placed() -> None:
            for (lang, source), counts in held.items():
                words, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                hashes = np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in words), np.uint64, len(words)).view(np.int64)
                shard_of = hashes % number[lang]
                for shard in np.unique(shard_of):
                    if (table := tables.get((lang, shard))) is not None:
                        here = np.flatnonzero(shard_of == shard)
                        slot = table.numbers([words[i] for i in here])
                        group = slots.setdefault((lang, source, int(shard)), np.zeros(len(table), np.int64))
                        group[slot[slot >= 0]] += n[here[slot >= 0]]
            held.clear()

        def summed() -> Iterable[pa.RecordBatch]:
            for (lang, source, shard), counts in slots.items():
                used = np.flatnonzero(counts)
                same = lambda value, kind: pa.array([value] * len(used), kind)
                yield pa.RecordBatch.from_arrays(
                    [same(lang, pa.string()), same(source, pa.string()), same(shard, pa.int64()), pa.array(used), pa.array(counts[used])],
                    ["lang", "source", "shard", "slot", "n"])
            slots.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in number:
                    held.setdefault((lang, source), Counter()).update(terms(text.as_py()))
            if sum(map(len, held.values())) > HELD_TERMS:
                placed()
            if sum(map(len, slots.values())) > HELD_SLOTS:
                yield from summed()
        placed()
        yield from summed()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, shard long, slot long, n long")


def term_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """lang, source, shard, slot and n, the number of times a source has a term, where it has it at all."""
    total = shards.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = math.ceil(total / BROADCAST_TERMS)
    of_pass = F.pmod(F.xxhash64("lang", "shard"), F.lit(max(passes, 1)))
    # Without frequent terms there is one pass, over no shards.
    parts = [_slot_counts(docs, shards.where(of_pass == i)) for i in range(max(passes, 1))]
    return reduce(DataFrame.unionByName, parts).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(UNIT * (counts + 2) / (total + 2 * n_terms)), three decimal digits at a time so that
    64 bits do for any corpus."""
    of = total + 2 * n_terms
    share, rest = np.divmod(counts + 2, of)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, of)
        share = share * 1000 + digits
    return 1 + share


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top_terms: int):
    """Compares all sources of a language over some of its terms. ``rows`` holds one row per source (n: its
    total), one per term, and one per source and term that it has."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lang = rows["lang"].iloc[0]
        sources = rows[rows["slot"].isna()].sort_values("source")
        words = rows[rows["term"].notna()].sort_values("term")
        used = rows[rows["source"].notna() & rows["slot"].notna()]
        counts = np.zeros((len(sources), len(words)), np.int64)
        counts[pd.Index(sources["source"]).get_indexer(used["source"]), pd.Index(words["slot"]).get_indexer(used["slot"])] = used["n"]

        names, totals, n_terms = sources["source"].to_numpy(), sources["n"].to_numpy(np.int64), int(sources["n_terms"].iloc[0])
        p, q = [np.zeros_like(counts)] * 2
        if len(words):
            p = shares(counts, totals[:, None], n_terms)
            q = shares(counts.sum(axis=0), totals.sum(), n_terms)
        found = []
        for i, source in enumerate(names):
            others = np.arange(len(names)) != i
            found.append(pd.DataFrame({"source": source, "part": "pair", "item": names[others], "value": distance(p[i], p[others]).sum(axis=1) if len(words) else 0}))
            if len(words):
                more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                value = distance(p[i], q)[more]
                best = np.argsort(-value, kind="stable")[:top_terms]
                found.append(pd.DataFrame({"source": source, "part": "term", "item": [t.decode() for t in words["term"].iloc[more[best]]], "value": value[best]}))
        return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    return run


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the language's other sources, and in which terms.

    Counted are terms in at least ``least_documents`` documents of the language. A term's share in a source is
    smoothed by two occurrences and measured in billionths; all arithmetic is exact. Part ``pair`` has the distance
    to every other source, summed over all terms (0 without terms). Part ``term`` has the ``top_terms`` terms that
    most exceed their share in the language. Columns: lang, source, part, item, value, rank (from 1 per source and
    part, by falling value, ties by item).

    Null texts, languages and sources count as empty text. Repeated rows all count, other columns are ignored. A language with
    one source has no pairs; an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = stored(hashed_shards(stored(frequent_terms(docs, least_documents))))
    counts = stored(term_counts(docs, shards))

    piece = F.floor(F.col("slot") / COMPARED_TERMS).alias("piece")
    words = stored(shards.select("lang", "shard", F.posexplode("terms").alias("slot", "term")))
    pieces = words.groupBy("lang", "shard", piece).agg(F.count("*").alias("n"))
    n_terms = pieces.groupBy("lang").agg(F.sum("n").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left").na.fill(0)
    rows = (sources.join(pieces.drop("n"), "lang", "left")
            .unionByName(words.select("lang", "shard", piece, "slot", "term"), allowMissingColumns=True)
            .unionByName(counts.select("lang", "source", "shard", piece, "slot", "n"), allowMissingColumns=True))

    found = rows.groupBy("lang", "shard", "piece").applyInPandas(_compare(top_terms), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
