"""Removing passages that stand earlier in the corpus, byte for byte.

Every 100-byte window has a marker: the smallest hash of its 32-byte substrings. Equal windows
have equal markers, and consecutive windows mostly share one, so a text falls into stretches of
windows with one marker each. Stretches whose marker is unique in the corpus repeat nothing,
unless their text is periodic.
Of the others, equal stretches are recognised by a hash, and what differs only in part goes
into run-length indexes, one per group of markers, that find the windows met before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.run_index import repeated_windows
from txnrisk.llm.shingles import mixed
from txnrisk.llm.tables import read_table, stored, stored_for_now

WINDOW = 100
MARKER = 32
PER_WINDOW = WINDOW - MARKER + 1
BLOCK = 1 << 20
# Bytes of short texts that are worked through at once; with the last one they stay below a block.
TOGETHER = 1 << 17
STRETCHES_PER_INDEX = 4000
# A marker with more different stretches than one index takes has them compared window by
# window, by hashes, which spreads them over all tasks.
LARGE_GROUP = 4000

_rng = np.random.default_rng(5)
_BYTE_VALUES = _rng.integers(0, 1 << 64, 256, np.uint64)
_FACTORS = _rng.integers(0, 1 << 64, 8, np.uint64) | np.uint64(1)
_BASE = int(_FACTORS[7])
_POWERS = np.cumprod(np.full(BLOCK, _BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))


def _stretches(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, marker, hash of the bytes, start, number of windows and possible periodicity of each
    stretch of ``block``, which holds one text after another from ``starts`` to ``ends``."""
    hashes, size, step = _BYTE_VALUES[block], 1, 0
    while size < MARKER:
        hashes = hashes[:-size] * _FACTORS[step] + hashes[size:]
        size, step = 2 * size, step + 1
    hashes = mixed(hashes)
    least, size = hashes, 1
    while 2 * size <= PER_WINDOW:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < PER_WINDOW:
        least = np.minimum(least[:size - PER_WINDOW], least[PER_WINDOW - size:])
    changes = np.concatenate([[True], least[1:] != least[:-1], [True]])
    changes[starts[starts < len(least)]] = True
    changes[ends[ends >= WINDOW] - (WINDOW - 1)] = True
    change = np.flatnonzero(changes)
    text = np.searchsorted(starts, change[:-1], "right") - 1
    inside = change[:-1] + WINDOW <= ends[text]  # other windows run into the next text
    text, first, last = text[inside], change[:-1][inside], change[1:][inside]
    parts = -(-(last - first) // PER_WINDOW)  # periodic text can hold one marker for long
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + part * PER_WINDOW
    end = np.minimum(start + PER_WINDOW, np.repeat(last, parts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _POWERS[:len(hashes)])])
    content = mixed((sums[end + PER_WINDOW - 1] - sums[start]) * _INVERSE_POWERS[start])
    return np.repeat(text, parts), least[start], content, start, end - start, _periodic(hashes, start, end)


def _periodic(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a stretch may hold one window twice. That takes PER_WINDOW substrings in a row
    which all return after the same short distance, so every 64th tells."""
    padded = np.concatenate([hashes, np.zeros(PER_WINDOW, np.uint64)])
    following = np.lib.stride_tricks.sliding_window_view(padded, PER_WINDOW + 1)[:len(hashes):64]
    returns = np.flatnonzero((following[:, 1:] == following[:, :1]).any(axis=1)) * 64
    return np.searchsorted(returns, end + PER_WINDOW) > np.searchsorted(returns, start)


def _stretches_of_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, marker, content, start, windows and periodicity of all stretches, for many short texts at a time."""

    def found(rows: list[int], pieces: list[bytes], at: int = 0) -> tuple[np.ndarray, ...]:
        ends = np.cumsum([len(piece) for piece in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        text, marker, content, start, windows, periodic = _stretches(np.frombuffer(b"".join(pieces), np.uint8), starts, ends)
        return np.array(rows)[text], marker.view(np.int64), content.view(np.int64), start - starts[text] + at, windows, periodic

    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        if len(data) > TOGETHER:
            for at in range(0, len(data) - WINDOW + 1, BLOCK - WINDOW + 1):
                yield found([row], [data[at:at + BLOCK]], at)
        elif len(data) >= WINDOW:
            rows.append(row)
            pieces.append(data)
            size += len(data)
            if size > TOGETHER:
                yield found(rows, pieces)
                rows, pieces, size = [], [], 0
    if rows:
        yield found(rows, pieces)


def _markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marker of each stretch, twice for periodic ones, as they may repeat themselves."""
    for batch in batches:
        for _, marker, *_, periodic in _stretches_of_texts(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([marker, marker[periodic]]))], ["marker"])


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, marker, content, start, windows, periodic in _stretches_of_texts(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(marker), pa.array(content), batch["doc"].take(pa.array(row)), batch["version"].take(pa.array(row)),
                 pa.array(start), pa.array(windows.astype(np.int32)), pa.array(periodic)],
                ["marker", "content", "doc", "version", "start", "windows", "periodic"])


STRETCH = "marker long, content long, doc long, version int, start long, windows int, periodic boolean"


def _identified(docs: DataFrame) -> DataFrame:
    """doc (order of the texts), version (tells rows with one doc_id apart) and text."""
    return docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.hash("text"), F.lit(0)).alias("version"), "text")


def _later_copies(found: DataFrame, keys: list[str], store: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Of rows equal in ``keys``: the first by doc, version and start, and all later ones. ``store`` keeps what both need."""
    place = F.struct("doc", "version", "start")
    groups = store(found.groupBy(*keys, "windows").agg(F.min(place).alias("first"), F.max("periodic").alias("periodic"), F.count("*").alias("copies")))
    firsts = groups.select(*keys, "windows", "periodic", "first.*")
    again = found.join(groups.where("copies > 1").select(*keys, "windows", "first"), [*keys, "windows"]).where(place != F.col("first"))
    return firsts, again.select("doc", "version", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end"))


def _cut_out(single_windows: bool):
    """Bytes of the listed stretches of each text, or a hash of the bytes of every window in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text, stretches in zip(batch["doc"].to_pylist(), batch["version"].to_pylist(), batch["text"], batch["stretches"]):
                data, rows = text.as_py().encode(), []
                for s in stretches.as_py():
                    marker, start, windows = s["marker"], s["start"], s["windows"]
                    if single_windows:
                        rows += [(marker, p, 1, xxhash.xxh3_64_digest(data[p:p + WINDOW])) for p in range(start, start + windows)]
                    else:
                        rows.append((marker, start, windows, data[start:start + windows + WINDOW - 1]))
                if rows:
                    key, start, windows, content = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, pa.int64()), pa.array([doc] * len(rows), pa.int64()), pa.array([version] * len(rows), pa.int32()),
                         pa.array(start, pa.int64()), pa.array(windows, pa.int32()), pa.array(content, pa.binary())],
                        ["marker", "doc", "version", "start", "windows", "bytes"])

    return run


CUT_OUT = "marker long, doc long, version int, start long, windows int, bytes binary"


def _index(table: pa.Table) -> pa.Table:
    """Spans of the windows in a group of stretches that stand earlier in the group."""
    table = table.sort_by([("doc", "ascending"), ("version", "ascending"), ("start", "ascending")])
    found = repeated_windows(table["bytes"].to_pylist(), WINDOW)
    row = np.repeat(np.arange(len(found)), [len(starts) for starts in found])
    start = table["start"].to_numpy()[row] + np.concatenate(found)
    return pa.table({"doc": table["doc"].take(row), "version": table["version"].take(row),
                     "start": pa.array(start), "end": pa.array(start + WINDOW)})


SPAN = "doc long, version int, start long, end long"


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, starts_ends in zip(batch["text"], batch["spans"]):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            listed = starts_ends.values
            np.add.at(change, listed.field("start").to_numpy(), 1)
            np.add.at(change, listed.field("end").to_numpy(), -1)
            covered = np.cumsum(change) > 0
            removed.append(int(covered.sum()))
            spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
            kept.append(data[~covered[:-1]].tobytes())
        yield pa.RecordBatch.from_pydict({
            "doc": batch["doc"], "version": batch["version"], "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            "kept_text": pa.array([data.decode("utf-8", "ignore") for data in kept], pa.string())})


def stripped_texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """doc, version and ``columns`` of every text that loses something. They can use n_removed, n_spans, kept
    (bytes) and kept_text; what they don't use is not stored. Intermediate tables, which hold most texts
    again, are removed before the result is used."""
    with stored_for_now(docs.sparkSession) as store:
        return stored(_stripped(_identified(docs), store).select("doc", "version", *columns))


def _stripped(texts: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """doc, version and what ``_strip`` gives for every text that loses something."""
    repeated = store(texts.select("text").mapInArrow(_markers, "marker long").groupBy("marker").count().where("count > 1").select("marker"))
    # Markers are short and evenly spread, so they can be looked up where sorting all stretches would cost more.
    found = store(texts.mapInArrow(_all_stretches, STRETCH).join(repeated.hint("shuffle_hash"), "marker"))
    firsts, copies = _later_copies(found, ["marker", "content"], store)
    copies = store(copies)

    groups = store(firsts.groupBy("marker").agg(F.count("*").alias("different"), F.max("periodic").alias("periodic"))
                   .where("different > 1 OR periodic").drop("periodic"))
    partly = firsts.join(groups, "marker").groupBy("doc", "version").agg(
        F.collect_list(F.when(F.col("different") <= LARGE_GROUP, F.struct("marker", "start", "windows"))).alias("small"),
        F.collect_list(F.when(F.col("different") > LARGE_GROUP, F.struct("marker", "start", "windows"))).alias("large"))
    affected = copies.select("doc", "version").distinct().join(store(partly), ["doc", "version"], "full")
    affected = store(texts.join(affected, ["doc", "version"]).dropDuplicates(["doc", "version"]))

    lists = lambda name: affected.where(F.size(name) > 0).select("doc", "version", "text", F.col(name).alias("stretches"))
    small = store(lists("small").mapInArrow(_cut_out(False), CUT_OUT))
    indexes = max(1, small.count() // STRETCHES_PER_INDEX)
    by_index = small.withColumn("index", F.pmod(F.xxhash64("marker"), F.lit(indexes))).groupBy("index").applyInArrow(_index, SPAN)
    windows = lists("large").mapInArrow(_cut_out(True), CUT_OUT).withColumn("periodic", F.lit(False))
    _, by_window = _later_copies(store(windows), ["marker", "bytes"], store)

    spans = copies.unionByName(by_index).unionByName(by_window).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return affected.select("doc", "version", "text").join(spans, ["doc", "version"]).mapInArrow(
        _strip, "doc long, version int, n_removed long, n_spans long, kept binary, kept_text string")


def strip_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Removes every byte that lies in a WINDOW-byte string which also starts earlier: in a text
    with a smaller doc_id, or further up in the same text. Null and empty texts lose nothing.
    Rows without doc_id come first; rows repeating a doc_id and its text are one text, and with
    another text they are compared in a fixed order. Other columns are ignored.
    """
    stripped = stripped_texts(docs, "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    whole = _identified(docs).select("doc", "version", F.when(F.col("doc") != F.lit(-(1 << 63)), F.col("doc")).alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                     F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole_sha"))
    return whole.join(stripped, ["doc", "version"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("sha", "whole_sha").alias("kept_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without those bytes in column text; all rows and columns stay.

    Characters cut in half are dropped whole, and column n_chars, if there is one, is counted
    anew. Texts that repeat nothing, null ones included, stay as they are.
    """
    stripped = stripped_texts(docs, "kept_text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[
        column.alias(name) for name, column in (
            ("doc", F.coalesce(docs["doc_id"], F.lit(-(1 << 63)))),
            ("version", F.coalesce(F.hash(docs["text"]), F.lit(0))))])
    text = F.coalesce("kept_text", F.col("row")["text"])
    new = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.join(stripped, ["doc", "version"], "left").select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def strip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip every document of passages that earlier documents, or itself, already have."""
    return strip_repeats(read_table(spark, data_dir, "documents"))
