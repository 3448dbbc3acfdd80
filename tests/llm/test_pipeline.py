"""The corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import by_id, frame, odd_documents, sentence


def test_every_stage_acts_on_what_the_one_before_kept(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).cache()
        left = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and left and left <= ids, name
        assert (left == ids) == (name == "source mixing"), name
        ids = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert encoded.count() == docs.count() and encoded.filter("size(ids) = 0 and text != ''").count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, tiny):
    passages = "\n".join(sentence(k, 15) for k in range(20))
    rows = [*odd_documents(), *((k, passages + sentence(k, 30), "en", None, 1) for k in (50, 51, 52))]
    for documents in (frame(spark, rows), frame(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, documents, tiny)
            assert set(documents.columns) <= set(out.columns)
            assert (out.count() == 0) == documents.isEmpty() or stage is corpus_pipeline.keep_good
    kept = by_id(corpus_pipeline.keep_one_of_each_group(spark, frame(spark, rows), tiny))
    assert {None, 1, 4, 5, 6} <= kept.keys() and 2 not in kept
