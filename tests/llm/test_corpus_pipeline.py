"""The pipeline on a small corpus: what goes, what stays, and in which form."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_on_dirty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.store(stage(spark, docs, odd), "test-pipeline")
        assert after.dtypes == docs.dtypes, name
        assert 0 < after.count() <= count
        assert after.join(docs, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
        docs, count = after, after.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == count and tokens.where("not exact").isEmpty()


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_stages_hand_little_text_to_python_at_once(spark, sf0001, monkeypatch):
    given, write = [], corpus_pipeline.store
    monkeypatch.setattr(corpus_pipeline, "store", lambda frame, purpose, size: given.append(size) or write(frame, purpose, size))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(20)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert given == [2 << 20] * len(corpus_pipeline.STAGES)
