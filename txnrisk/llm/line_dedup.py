"""Removing boilerplate lines by how common they are on their own site.

A menu or footer stands on a large share of a site's pages, ordinary text does not. A line goes
when a lower confidence bound on its share of its host's pages exceeds a limit, so large and small
sites are held to one measure.

Near copies of a page share nearly all lines without any being boilerplate, so a group of them
counts as about one page: each page weighs one divided by the number of pages like it. That number
comes from bands of MinHash samples. A band's frequency on the host tells how many pages have it,
and near copies have most of their bands in common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.shingles import MinHash, Shingler, band_hashes
from txnrisk.llm.tables import let, read_table, stored, stored_for_now
from txnrisk.llm.vocabularies import once_per_process

# Common short lines of ordinary text stand on somewhat less of a site's pages.
MAX_SHARE = 0.04
# Standard deviations by which a line must exceed the limit; luck does that in 2.5 % of cases.
DEVIATIONS = 1.96

SHINGLE_WORDS = 5
BANDS, ROWS = 64, 3
# Pages with a similarity of 0.7 have this many bands in common on average. Near copies, from 0.8
# on, hardly ever have fewer.
COMMON_BANDS = math.ceil(BANDS * 0.7 ** ROWS)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _surely_above(max_share: float, n: Column, pages: Column) -> Column:
    """Whether a line on ``n`` of ``pages`` pages has a true share above ``max_share``, by the
    likelihood ratio. The page on which a line is first seen says nothing of its share and is left
    out; half a page more corrects for counts being whole numbers."""
    others, of = n - 1.5, pages - 1
    without = of - others
    # ln is null up to 0, which leaves out lines of a single page.
    evidence = others * (F.ln(others) - F.ln(of) - math.log(max_share)) + F.when(
        without > 0, without * (F.ln(without) - F.ln(of) - math.log(1 - max_share))).otherwise(0)
    return (others > max_share * of) & (evidence > DEVIATIONS ** 2 / 2)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = once_per_process(("shingles", SHINGLE_WORDS), lambda: Shingler(SHINGLE_WORDS))
    minhash = MinHash(BANDS * ROWS)
    for batch in batches:
        sets = [shingler.hashes(text.as_py()) for text in batch["text"]]
        bands = [band_hashes(minhash.samples(hashes), ROWS) if len(hashes) else [] for hashes in sets]
        yield pa.RecordBatch.from_arrays([batch["host"], batch["page"], batch["lines"], pa.array(bands, pa.list_(pa.int64()))],
                                         ["host", "page", "lines", "bands"])


def weighted_pages(docs: DataFrame, host: str = "source", store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """host, lines (hashes of the distinct ones that are not blank) and weight of every different
    page of a host. The weights of a group of near copies add up to about one."""
    lines = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda line: F.trim(line) != ""), lambda line: F.xxhash64(line)))
    page = docs.select(F.xxhash64(F.coalesce(host, F.lit(""))).alias("host"), F.xxhash64("text").alias("page"), lines.alias("lines"), "text")
    pages = store(page.mapInArrow(_banded, "host long, page long, lines array<long>, bands array<long>").dropDuplicates(["host", "page"]))

    bands = pages.select("host", "page", F.explode("bands").alias("band"))
    shared = store(bands.groupBy("host", "band").agg(F.count("*").alias("n")).where("n > 1"))
    alike = bands.join(shared, ["host", "band"]).groupBy("host", "page").agg(F.sort_array(F.collect_list("n"), asc=False).alias("n")).where(
        F.size("n") >= COMMON_BANDS).select("host", "page", F.col("n")[COMMON_BANDS - 1].alias("alike"))
    return store(pages.drop("bands").join(alike, ["host", "page"], "left").select("host", "lines", (1 / F.coalesce("alike", F.lit(1))).alias("weight")))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE) -> DataFrame:
    """Per host, the hashes of lines that surely stand on more than ``max_share`` of its pages.

    Pages of a host with the same text, and near copies, count once, so that a text is not taken
    for boilerplate because it was fetched or changed often. A host has at most (mean lines a
    page / max_share) such lines.
    """
    with stored_for_now(docs.sparkSession) as store:
        pages = weighted_pages(docs, host, store)
        totals = pages.groupBy("host").agg(F.sum("weight").alias("pages"))
        lines = pages.select("host", "weight", F.explode("lines").alias("line"))
        frequent = lines.groupBy("host", "line").agg(F.sum("weight").alias("n")).where("n > 1")
        return stored(
            frequent.join(totals, "host").where(_surely_above(max_share, F.col("n"), F.col("pages")))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def _without_boilerplate(docs: DataFrame, found: DataFrame, host: str) -> DataFrame:
    """``docs`` as struct column row, with the hashes of its host's boilerplate lines."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(F.coalesce(docs[host], F.lit(""))).alias("host"))
    return rows.join(found, "host", "left")


def _kept(text: Column, boilerplate: Column) -> Column:
    return F.filter(_lines(text), lambda line: ~F.array_contains(boilerplate, F.xxhash64(line)))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` with boilerplate lines taken out of column text; all rows and columns stay.

    Null texts stay null, texts that lose all their lines become empty, and column n_chars, if
    there is one, is counted anew. Rows without a host form one host. Blank lines stay.
    """
    found = boilerplate_lines(docs, host, max_share)
    row, boilerplate = F.col("row"), F.col("boilerplate")
    text = F.when(row["text"].isNull() | boilerplate.isNull(), row["text"]).otherwise(
        F.array_join(_kept(row["text"], boilerplate), "\n"))
    rows = _without_boilerplate(docs, found, host).select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*[new.get(c, row[c]).alias(c) for c in docs.columns])


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate: doc_id, text, n_lines and n_removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = boilerplate_lines(docs)
    row, boilerplate = F.col("row"), F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    counted = lambda lines, kept: F.struct(F.array_join(kept, "\n").alias("text"), F.size(lines).alias("n_lines"),
                                           (F.size(lines) - F.size(kept)).alias("n_removed"))
    result = let(_lines(row["text"]), lambda lines: let(_kept(row["text"], boilerplate), lambda kept: counted(lines, kept)))
    return _without_boilerplate(docs, found, "source").select(row["doc_id"].alias("doc_id"), result.alias("r")).select("doc_id", "r.*")
