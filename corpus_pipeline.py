"""Turns raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import line_dedup, near_dedup, packing, quality_rules, repeated_passages
from txnrisk.llm.tables import read_table, stored
from txnrisk.llm.vocabularies import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_poor_texts(docs)


def boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand on much of their source's documents."""
    return line_dedup.drop_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return near_dedup.keep_one_of_each(docs, width=5, percent=80)


def repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long passages that earlier documents have."""
    return repeated_passages.drop_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", boilerplate),
    ("near dedup", near_duplicates),
    ("repeated passages", repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to what the one before kept."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
