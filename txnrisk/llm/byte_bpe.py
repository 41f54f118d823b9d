"""Byte-level BPE as a streaming transducer, and back.

Text enters in blocks and token ids leave as soon as no later text can change them. How much
later text can matter follows from the merge list: a merge is only ever held off by merges
ranked before it, so the farthest reach is found by one pass over the list. The encoder
therefore holds one block and that lookahead, however long a text or a single word is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.tables import read_table
from txnrisk.llm.vocabularies import SYMBOL_BYTES, Memory, byte_symbols, once_per_process, tokenizer_file

BLOCK = 1 << 16
# How the vocabulary's library splits text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A stretch of text ends where white space follows something else; no word crosses that line.
STRETCHES = re.compile(r"\s*\S+|\s+")
# Characters that Python takes for white space and the vocabulary's library does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols after a token's end that can still decide whether it stands.

    reach[t] is that number for token t given the merges read so far. t is used up by a merge
    (t, v) only if v forms, which takes the length and the reach of v; merges come in rank
    order and only earlier ones can interfere, so one pass is enough.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        of_left, of_right = reach.get(left, 0), reach.get(right, 0)
        formed = max(of_right, of_left - len(right))
        reach[left] = max(of_left, len(right) + of_right)
        reach[right] = max(reach.get(right, 0), of_left - len(right))  # right can be left itself
        reach[left + right] = max(reach.get(left + right, 0), formed)
    return max(reach.values(), default=0)


class StreamingBpe:
    """Encodes and decodes with a byte-level BPE vocabulary in the tokenizers library's format."""

    def __init__(self, definition: bytes, block: int = BLOCK):
        self._model = tokenizers.Tokenizer.from_str(definition.decode()).model
        content = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        # A window must hold any one token and its lookahead, or no token of it would be stable.
        self._block = max(block, max(map(len, content["model"]["vocab"])))
        self._special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self._special)) or r"(?!)")
        self._bytes = {i: bytes(SYMBOL_BYTES[c] for c in token) for token, i in content["model"]["vocab"].items()
                       if token not in self._special}
        self._bytes |= {i: token.encode() for token, i in self._special.items()}
        self._bytes_by_number = {str(i): value for i, value in self._bytes.items()}
        self._stretches = Memory(self._encode_stretch)

    def _stream_word(self, symbols: str) -> Iterator[int]:
        """Ids of one word, a window at a time."""
        start = 0
        while start < len(symbols):
            window = symbols[start:start + self._block + self.lookahead]
            last = start + len(window) == len(symbols)
            stable = len(window) if last else len(window) - self.lookahead
            end = 0
            for token in self._model.tokenize(window):
                if end + len(token.value) > stable:
                    break
                end += len(token.value)
                yield token.id
            start += end

    def _encode_stretch(self, text: str) -> str:
        """Ids of ``text`` as decimal numbers joined by commas."""
        ids = []
        for word in WORDS.findall(text):
            symbols = byte_symbols(word)
            if len(symbols) <= self._block:
                ids += [str(token.id) for token in self._model.tokenize(symbols)]
            else:
                ids += map(str, self._stream_word(symbols))
        return ",".join(ids)

    def _plain_blocks(self, text: str) -> Iterator[str]:
        """``text`` in blocks that end where white space follows something else."""
        start = 0
        while start < len(text):
            end = start + self._block
            while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
                end += 1
            yield text[start:end]
            start = end

    def encode_stream(self, text: str) -> Iterator[str]:
        """The ids of ``text`` block by block, as decimal numbers joined by commas."""
        start = 0
        for special in [*self._special_pattern.finditer(text), None]:
            plain = text[start:special.start() if special else len(text)]
            if any(c in plain for c in SEPARATORS):
                yield self._encode_stretch(plain)  # the words of such a text may end elsewhere
            else:
                for block in self._plain_blocks(plain):
                    yield ",".join(map(self._stretches.__getitem__, STRETCHES.findall(block)))
            if special:
                yield str(self._special[special.group()])
                start = special.end()

    def encode(self, text: str) -> list[int]:
        return [int(i) for block in self.encode_stream(text) if block for i in block.split(",")]

    def decode_stream(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """Text of token bytes arriving piece by piece. A character split between tokens waits
        for its last byte; bytes that form no character become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for piece in pieces:
            yield decoder.decode(piece)
        yield decoder.decode(b"", final=True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.decode_stream(self._bytes[i] for i in ids))

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the ids and SHA-256 of the text decoded from them."""
        n_tokens, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

        def pieces() -> Iterator[bytes]:
            nonlocal n_tokens
            for block in filter(None, self.encode_stream(text)):
                of_ids.update(f"{',' if n_tokens else ''}{block}".encode())
                numbers = block.split(",")
                n_tokens += len(numbers)
                yield b"".join(map(self._bytes_by_number.__getitem__, numbers))

        for decoded in self.decode_stream(pieces()):
            of_text.update(decoded.encode())
        return n_tokens, of_ids.hexdigest(), of_text.hexdigest()


def encode_and_decode(docs: DataFrame, definition: bytes) -> DataFrame:
    """For each row of ``docs``: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the text decoded from them).

    A null text counts as empty: no tokens, hashes of the empty string. Repeated rows and rows
    without doc_id are encoded like any other; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = once_per_process(("byte bpe", hash(shared.value)), lambda: StreamingBpe(shared.value))
        for batch in batches:
            rows = [bpe.round_trip(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([row[0] for row in rows], pa.int64()),
                "ids_sha256": pa.array([row[1] for row in rows], pa.string()),
                "decoded_sha256": pa.array([row[2] for row in rows], pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of both results."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
