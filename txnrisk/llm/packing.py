"""Packing tokenised documents into fixed-length training sequences.

Partitions of documents are packed by best-fit decreasing. Dual feasible functions give a lower
bound on the sequences that any packing needs, which certifies the count of each partition and of
all together. While all together exceed their bound, the documents of sequences with room left are
exchanged between partitions and packed again.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table, stored
from txnrisk.llm.vocabularies import Memory, byte_symbols, once_per_process, tokenizer_file

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PIECES_PER_PARTITION = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, filled long, certified boolean"


class WordTokenizer:
    """Ids of whole texts by a vocabulary whose words never cross white space, as packed
    little-endian 32-bit numbers."""

    LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
    # Characters that Python takes for white space and the vocabulary's library does not.
    SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = Memory(self._encode_word)
        self._lower_words = Memory(self._encode_letters)

    def _encode_letters(self, word: str) -> bytes:
        return self._packed([token.id for token in self._tokenizer.model.tokenize(byte_symbols(word))])

    def _encode_word(self, word: str) -> bytes:
        if plain := self.LETTERS.fullmatch(word):
            letters, mark = plain.groups()
            return self._lower_words[letters.lower()] + (self._words_of(mark) if mark else b"")
        return self._words_of(word)

    def _words_of(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(c in text for c in self.SEPARATORS):
            return self._words_of(text)
        return b"".join(map(self._words.__getitem__, text.split()))


def tokenised_pieces(docs: DataFrame, definition: bytes, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The ids of each text plus an end mark, cut into pieces of at most ``length`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end_mark = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = once_per_process(("packing", hash(shared.value)), lambda: WordTokenizer(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode(text.as_py() or "") + end_mark
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can undercut.

    For a threshold t up to half the capacity, lengths above capacity - t count as a whole
    sequence and lengths under t as nothing; each t gives a valid bound.
    """
    totals, rows = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    np.add.at(totals, lengths, lengths * counts)
    np.add.at(rows, lengths, counts)
    total_up_to, rows_up_to = np.cumsum(totals), np.cumsum(rows)
    t = np.arange(1, capacity // 2 + 1)
    whole = rows_up_to[-1] - rows_up_to[capacity - t]
    between = total_up_to[capacity - t] - total_up_to[t - 1]
    return int(max(-(-total_up_to[-1] // capacity), np.max(whole + -(-between // capacity))))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, and how far each sequence is filled."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms is set while a sequence with r tokens of room is open
    filled: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, n = capacity, n, n + 1
            filled.append(0)
        sequence[i], offset[i] = number, capacity - room
        filled[number] += length
        open_by_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return sequence, offset, np.array(filled, np.int64)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, partition_rows: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` with sequence_id, offset, filled (tokens in the sequence) and certified (whether
    the pieces packed together with this one provably need as many sequences as they got).

    Each round deals the open pieces to partitions at random. Full sequences are settled. Those
    with any room left, in whichever partition, are opened again for the next round, unless they
    are provably as few as possible or all fitted in one partition. A round that saves no
    sequence is the last, and its pieces stay where they were before it.
    """

    def pack_partition(number: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            sequence, offset, filled = best_fit_decreasing(lengths, capacity)
            certified = len(filled) <= fewest_sequences(lengths, np.ones(len(lengths), np.int64), capacity)
            first = (number << 56) + (key[0].as_py() << 24)
            columns = {"sequence_id": first + sequence, "offset": offset, "filled": filled[sequence],
                       "certified": np.full(len(lengths), certified)}
            table = table.drop_columns(["part"])
            for name, values in columns.items():
                table = table.append_column(name, pa.array(values))
            return table
        return run

    settled, open_pieces, roomy, before = [], pieces, None, math.inf
    for number in itertools.count():
        partitions = max(1, round(open_pieces.count() / partition_rows))
        part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)), F.lit(partitions)).alias("part")
        packed = stored(open_pieces.select("*", part).groupBy("part").applyInArrow(pack_partition(number), PACKED))
        if packed.where("offset = 0").count() >= before:
            settled.append(roomy)
            break
        settled.append(packed.where(F.col("filled") == capacity))
        roomy = packed.where(F.col("filled") < capacity)
        histogram = roomy.groupBy("length").agg(
            F.count("*").alias("n"), F.count(F.when(F.col("offset") == 0, 1)).alias("sequences")).toPandas()
        before = int(histogram["sequences"].sum())
        bound = fewest_sequences(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), capacity)
        if partitions == 1 or before <= bound:
            settled.append(roomy)
            break
        open_pieces = roomy.select(*pieces.columns)
    return functools.reduce(DataFrame.unionByName, settled)


def pack_texts(docs: DataFrame, definition: bytes) -> DataFrame:
    """Tokenise the texts of ``docs`` and pack them.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset,
    filled and certified. Null and empty texts are a lone end mark. Repeated rows and rows without doc_id are
    packed like any other; further columns are ignored.
    """
    return pack(stored(tokenised_pieces(docs, definition)))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into training sequences of 4096 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
