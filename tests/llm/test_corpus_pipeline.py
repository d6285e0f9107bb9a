"""The corpus pipeline from raw documents to packed sequences."""

import os
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from tillwise import session
from tillwise.llm import packing


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages(spark):
    folder = data_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    kept = {r["doc_id"] for r in rows}
    assert kept < ids and len(kept) > len(ids) / 3
    sequences = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_only_the_last_stage_stays_stored(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("first", lambda spark, docs, folder: docs.filter("doc_id % 2 = 0")),
        ("second", lambda spark, docs, folder: session.materialize(docs.filter("doc_id % 3 = 0"), "aside"))])
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: scratch)
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, data_dir("sf0.001")).select("doc_id").collect()}
    assert ids and all(i % 6 == 0 for i in ids)
    assert {name: len(os.listdir(f"{scratch}/{name}")) for name in os.listdir(scratch)} == {
        "first": 0, "second": 1, "aside": 0}
