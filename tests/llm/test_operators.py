"""The corpus operators on small built tables, against brute force or an exact statement."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import (byte_bpe, exact_dedup, host_reputation, line_dedup, near_dedup, packing,
                         quality_rules, repeated_passages, run_index, token_counts)
from txnrisk.llm.shingles import MinHash, band_hashes, odd_sketch
from txnrisk.llm.vocabularies import tokenizer_file

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


# Made-up texts: ordinary, copied, edited, empty, null, odd white space, periodic and long.
BASE = prose(1, 200)
TEXTS = [BASE, BASE.upper(), BASE + " knoll", None, "", " \n ", "one", "a\x1cb  c\n\nd", "ab" * 300, prose(2, 9000),
         "Über straße 😀 " * 20, prose(3, 150) + "\n" + prose(1, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one repeated row, one row without doc_id, and columns named like results."""
    rows = [(i, text, "src0", 7, True) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no identifier", None, None, None)],
                                 "doc_id long, text string, source string, component_id int, kept boolean")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, no_docs):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found[0]["keep_id"] == 1 and found[0]["group_size"] == 3 and not found[0]["kept"] and found[1]["kept"]
    assert found[3]["keep_id"] == 4 and found[None]["kept"]
    assert found[1]["text_sha256"] == hashlib.sha256(BASE.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_near_duplicates(docs, no_docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == [0, 0, 0, *range(3, len(TEXTS))]
    assert found[3]["n_shingles"] == found[5]["n_shingles"] == 0 and found[6]["n_shingles"] == 1
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_the_pipeline(spark):
    copy = f"{BASE} {' '.join(f'new{i}' for i in range(40))}"  # 196 of 236 five-word shingles are in both
    table = spark.createDataFrame([(1, BASE), (2, copy), (3, prose(5, 200))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, table, "").collect()} == {1, 3}


def test_rows_without_doc_id_are_told_apart_by_text(spark):
    rows = [(1, BASE), (None, BASE + " knoll"), (None, prose(5, 200)), (None, prose(6, 200)), (None, prose(6, 200))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.keep_one_of_each(table).collect()
    assert sorted(r["text"] for r in kept) == sorted([BASE, prose(5, 200), prose(6, 200)]) and [r["doc_id"] for r in kept].count(None) == 2


@pytest.mark.parametrize("percent", [70, 80, 85])
def test_pairs_just_similar_enough_become_candidates(percent):
    rng = np.random.default_rng(7)
    bands, sketch = MinHash(near_dedup.bands_for(percent) * near_dedup.ROWS), MinHash(near_dedup.SKETCH_SAMPLES, seed=2)
    for _ in range(100):
        union, own = rng.integers(0, 1 << 64, 200, np.uint64), 100 - percent
        a, b = np.sort(union[own:]), np.sort(union[:-own])
        assert set(band_hashes(bands.samples(a), near_dedup.ROWS)) & set(band_hashes(bands.samples(b), near_dedup.ROWS))
        differing = odd_sketch(sketch.samples(a), near_dedup.SKETCH_BITS) ^ odd_sketch(sketch.samples(b), near_dedup.SKETCH_BITS)
        assert np.unpackbits(differing.view(np.uint8)).sum() <= near_dedup.most_differing_bits(percent)


def test_token_counts_match_the_library(docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model).collect()}
    assert all(found[i] == len(library.encode(text or "")) for i, text in enumerate(TEXTS))


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_streaming_encoder_matches_the_library(block):
    definition = tokenizer_file("byte_bpe_50k.json")
    library, ours = tokenizers.Tokenizer.from_str(definition.decode()), byte_bpe.StreamingBpe(definition, block)
    for text in [text or "" for text in TEXTS] + ["x" * 3000, "don't<|endoftext|> stop", "  a \t b  "]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids and ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_streaming_encoder_with_a_token_merged_with_itself():
    library = tokenizers.Tokenizer(tokenizers.models.BPE({"a": 0, "aa": 1}, [("a", "a")]))
    ours = byte_bpe.StreamingBpe(library.to_str().encode(), block=7)
    assert ours.encode("a" * 31) == library.encode("a" * 31).ids == [1] * 15 + [0]


def test_packing(docs, no_docs):
    definition = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_str(definition.decode())
    rows = packing.pack_texts(docs, definition).collect()
    assert sum(r["length"] for r in rows if r["doc_id"] == 9) == len(library.encode(TEXTS[9], add_special_tokens=False).ids) + 1
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096 and len(sequences) == -(-sum(sequences.values()) // 4096)
    assert packing.pack_texts(no_docs, definition).count() == 0


def library_pieces(definition: bytes, doc_id: int, text: str | None) -> set[tuple]:
    ids = tokenizers.Tokenizer.from_str(definition.decode()).encode(text or "", add_special_tokens=False).ids + [1]
    cut = [(piece, at, ids[at:at + 4096]) for piece, at in enumerate(range(0, len(ids), 4096))]
    return {(doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for piece, at, part in cut}


def test_pieces_match_the_library(docs):
    definition = tokenizer_file("word_bpe_49k.json")
    found = {tuple(r) for r in packing.tokenised_pieces(docs.where("doc_id IS NOT NULL"), definition).collect()}
    assert found == set().union(*(library_pieces(definition, i, text) for i, text in enumerate(TEXTS)))


@pytest.mark.parametrize("lengths", [
    [98] * 700 + [2] * 700,  # every small piece is needed to fill a gap, wherever it was dealt
    [int(n) for n in np.random.default_rng(3).geometric(0.07, 2000).clip(1, 100)],
], ids=["small gaps", "mostly short"])
def test_partitions_together_need_no_more_sequences_than_the_bound(spark, lengths):
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack(pieces, capacity=100, partition_rows=200).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(filled[r["sequence_id"]] == r["filled"] <= 100 for r in rows)
    assert len(filled) == packing.fewest_sequences(np.array(lengths), np.ones(len(lengths), np.int64), 100)


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths = rng.integers(1, 101, 60)
        filled = packing.best_fit_decreasing(lengths, 100)[2]
        assert packing.fewest_sequences(lengths, np.ones(60, np.int64), 100) <= len(filled) and filled.max() <= 100


def test_boilerplate_lines(spark):
    rows = [(i, f"menu\n{prose(i, 8)}", "site") for i in range(30)] + [(30, "menu", "other"), (31, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(table, max_share=0.5).collect()}
    assert found[4] == prose(4, 8) and found[30] == "menu" and found[31] is None and len(found) == 32


def test_boilerplate_of_small_and_large_hosts(spark):
    rows = [(host * 1000 + i, ("menu\n" if i % 5 < 4 else "") + prose(host * 1000 + i, 30), f"host{host}") for host, pages in enumerate((6, 60, 600)) for i in range(pages)]
    rows += [(9000 + i, f"once\n{prose(9000 + i, 30)}", f"single{i}") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = [r["text"] for r in line_dedup.drop_boilerplate(table).collect()]
    assert not any(text.startswith("menu") for text in texts) and sum(text.startswith("once") for text in texts) == 3


def test_near_copies_are_no_boilerplate(spark):
    # Made-up pages: an article of ten lines, changed in one word at a time, among others with a menu.
    article = [prose(i, 30) for i in range(10)]
    copies = ["\n".join([*article[:i % 10], f"{article[i % 10]} change{i}", *article[i % 10 + 1:]]) for i in range(40)]
    rows = [(i, text, host) for host in ("mixed", "copies") for i, text in enumerate(copies)]
    rows += [(100 + i, f"menu\n{prose(100 + i, 60)}", "mixed") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = [r["text"] for r in line_dedup.drop_boilerplate(table).collect()]
    assert sorted(texts) == sorted([*copies, *copies, *(prose(100 + i, 60) for i in range(60))])


def test_quality_rules(docs, no_docs):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert found[0]["kept"] and not any(found[i]["kept"] for i in (3, 4, 5, 6))
    left = quality_rules.drop_poor_texts(docs)
    assert sorted(left.select("doc_id").collect()) == sorted(quality_rules.judge(docs).where("kept").select("doc_id").collect())
    assert quality_rules.judge(no_docs).count() == 0 and left.columns == docs.columns


def test_repeated_words(spark):
    text = "a b c d e f a b c d e g"  # the window a b c d e stands twice
    stats = spark.createDataFrame([(text,)], "text string").select(quality_rules.text_stats(quality_rules.F.col("text")).alias("s")).first()["s"]
    assert stats["n_words"] == 12 and stats["n_repeat_words"] == 10


def test_url_rules(spark):
    urls = ["http://A.example.org/es/1?x", "https://a.b/c#d", None, "no scheme", "http://x.com/de/", "http://x.com", "http://y.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[1:5] for r in host_reputation.judge_urls(pages).orderBy("page_id").collect()]
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and found[1][:3] == ("a.b", "/c", None)
    assert found[2][:3] == found[3][:3] == ("", "", None) and found[4][2:] == ("com/de/", "block") and found[6][3] == "allow"


def test_repeated_passages(docs, no_docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            covered[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        expected[i] = (int(covered.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~covered].tobytes()).hexdigest())
    found = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in repeated_passages.strip_repeats(docs).collect()}
    assert {i: found[i] for i in expected} == expected
    assert repeated_passages.strip_repeats(no_docs).count() == 0


def test_run_index_finds_every_repeated_window():
    rng = np.random.default_rng(6)
    for _ in range(100):
        strings = [rng.choice(list(b"ab\x00"), rng.integers(4, 20)).astype(np.uint8).tobytes() for _ in range(6)]
        seen, expected = set(), []
        for string in strings:
            expected.append([])
            for p in range(len(string) - 3):
                if string[p:p + 4] in seen:
                    expected[-1].append(p)
                seen.add(string[p:p + 4])
        assert [found.tolist() for found in run_index.repeated_windows(strings, 4)] == expected
