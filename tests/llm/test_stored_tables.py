"""Intermediate tables of the corpus stages don't pile up in the shared folder."""

from __future__ import annotations

import glob

import pytest

import corpus_pipeline
from txnrisk.sources.lakehouse import shared_folder


@pytest.mark.parametrize("stage", ["boilerplate", "near_duplicates", "repeats"])
def test_stage_keeps_only_what_its_result_reads(spark, stage):
    tables = lambda: set(glob.glob(f"{shared_folder(spark).removeprefix('file:')}/txnrisk/corpus/*/*"))
    # Made-up texts; the second and third share a long passage.
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(0, "Nothing like the others.", "a"), (1, f"One. {passage}", "a"), (2, f"{passage} Two.", "b")],
                                 "doc_id long, text string, source string")
    before = tables()
    result = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert len(tables() - before) <= 1
    assert result.where("text LIKE 'Nothing%'").count() == 1
