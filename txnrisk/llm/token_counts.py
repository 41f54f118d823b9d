"""Token counts with a whole-token shortcut.

Most words of a text are in the vocabulary as they are. Before any text is read, each
vocabulary string is encoded by itself; those that give exactly one token are known to count
as one. Words of a text that match such a string are counted directly, and only the rest is
merged by the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.tables import read_table
from txnrisk.llm.vocabularies import Memory, once_per_process, tokenizer_file

SPACE_SYMBOL = "▁"
CONTEXT_LENGTH = 4096


class TokenCounter:
    """Counts a SentencePiece BPE model's tokens of whole texts, without begin or end tokens.

    Spaces start words: where no vocabulary piece has a space after another character and
    none joins a line feed to anything, merges never cross into the next word or line, and a
    text's count is the sum over its words. The constructor checks this on the vocabulary;
    other models, and texts with runs of spaces, are encoded whole.
    """

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._by_word = (
            not any(SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces)
            and not any("\n" in piece for piece in pieces)
            and self._model.encode("a  \n a", out_type=str)[0] == SPACE_SYMBOL + "a"
        )
        words = [piece[1:] for piece in pieces if piece.startswith(SPACE_SYMBOL) and piece.strip(SPACE_SYMBOL)]
        self.whole_tokens = {word for word, ids in zip(words, self._model.encode(words)) if len(ids) == 1}
        self._counts = Memory(self._merged)

    def _merged(self, word: str) -> int:
        """Tokens of a word after a space, or of a line feed and the word after it."""
        if word in self.whole_tokens:
            return 1
        return len(self._model.encode(word)) - word.startswith("\n")

    def count(self, text: str) -> int:
        if not text:
            return 0
        spaced = text.replace("\n", " \n")
        if not self._by_word or "  " in spaced or text[0] in " \n" or text[-1] == " " or SPACE_SYMBOL in text:
            return len(self._model.encode(text))
        return sum(map(self._counts.__getitem__, spaced.split(" ")))


def count_tokens(docs: DataFrame, model: bytes, limit: int = CONTEXT_LENGTH) -> DataFrame:
    """For each row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens).

    Null and empty texts have no tokens. Repeated rows and rows without doc_id are counted like
    any other; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_process(("token counts", hash(shared.value)), lambda: TokenCounter(shared.value))
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            tokens = [counter.count(text) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document and mark those longer than the context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
