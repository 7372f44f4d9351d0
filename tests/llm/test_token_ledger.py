"""Totals kept by deltas against a count over the documents as they stand."""

import os
from collections import Counter

import pytest

from paylens.llm import queries, token_ledger
from paylens.llm.token_ledger import TokenLedger, byte_pair_counter, repeated_documents
from paylens.sources.store import TableStore

COLUMNS = "doc_id long, source string, lang string, text string"
words = lambda texts: [len(t.split()) for t in texts]
letters = lambda texts: [len(t) for t in texts]


def totals(ledger):
    return {tuple(r)[:3]: tuple(r)[3:] for r in ledger.totals().collect()}


def test_inserts_deletes_and_revisions(spark, scratch):
    ledger, state, want = TokenLedger(TableStore(spark, scratch)), {}, {}
    batches = [
        ("b1", "v1", words, [(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, None, "de", ""), (None, "a", "en", "no id"), (4, "b", "fr", "x " * 50_000)]),
        ("b2", "v1", words, [(1, "a", "en", None), (2, "b", "en", "three four"), (9, "a", "en", None), (5, "a", "en", "new"), (5, "a", "en", "new")]),
        ("b3", "v2", letters, [(2, "b", "en", "three four"), (1, "a", "de", "back")]),
    ]
    for name, version, count, rows in batches:
        ledger.apply(name, spark.createDataFrame(rows, COLUMNS), version, count)
        for doc_id, source, lang, text in rows:
            state.pop(doc_id, None)
            if text is not None:
                state[doc_id] = (source, lang, version, count([text])[0])
        want = Counter(), Counter()
        for *group, tokens in state.values():
            want[0][tuple(group)] += 1
            want[1][tuple(group)] += tokens
        want = {g: (n, want[1][g]) for g, n in want[0].items()}
        assert totals(ledger) == want
    ledger.apply("b2", spark.createDataFrame(batches[1][3], COLUMNS), "v1", words)  # delivered again
    assert totals(ledger) == want


def test_rows_without_an_id_each_count(spark, scratch):
    ledger = TokenLedger(TableStore(spark, scratch))
    rows = [(None, "a", "en", "one"), (None, "a", "en", "one two"), (None, "b", None, "x y z"), (None, "a", "en", None), (1, "a", "en", "four")]
    ledger.apply("b1", spark.createDataFrame(rows, COLUMNS), "v1", words)
    assert totals(ledger) == {("a", "en", "v1"): (3, 4), ("b", None, "v1"): (1, 3)}
    ledger.apply("b2", spark.createDataFrame([(None, "a", "en", "new"), (None, "b", None, None), (1, "a", "en", None)], COLUMNS), "v1", words)
    assert totals(ledger) == {("a", "en", "v1"): (3, 4), ("b", None, "v1"): (1, 3)}


def test_a_batch_that_stopped_half_way_is_finished(spark, scratch):
    ledger = TokenLedger(TableStore(spark, scratch))
    rows = spark.createDataFrame([(1, "a", "en", "one two")], COLUMNS)
    ledger.store.write(ledger._entries("b1", rows, "v1", words), "entries", "b1")
    assert totals(ledger) == {}
    ledger.apply("b1", rows, "v1", words)
    assert totals(ledger) == {("a", "en", "v1"): (1, 2)}
    ledger.apply("b2", rows.limit(0), "v1", words)
    assert totals(ledger) == {("a", "en", "v1"): (1, 2)}


def test_a_batch_out_of_order_is_refused(spark, scratch):
    ledger = TokenLedger(TableStore(spark, scratch))
    rows = spark.createDataFrame([(1, "a", "en", "one two")], COLUMNS)
    ledger.apply("b2", rows, "v1", words)
    with pytest.raises(ValueError, match="b1"):
        ledger.apply("b1", rows, "v1", words)
    ledger.apply("b2", rows, "v1", words)
    assert totals(ledger) == {("a", "en", "v1"): (1, 2)}


def test_repeated_documents(spark):
    docs = spark.createDataFrame([(3, "x"), (1, "x"), (2, "y"), (4, None), (5, None), (7, "x")], "doc_id long, text string")
    assert sorted(map(tuple, repeated_documents(docs).collect())) == [(3, None, None, None), (7, None, None, None)]


def test_totals_cover_the_whole_table(spark, scratch, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    monkeypatch.setattr(token_ledger, "byte_pair_counter", lambda ranks_file: words)
    rows = [(1, "a", "en", "one two"), (2, "b", "en", "one two"), (3, "a", "en", "x " * 5000), (4, "a", "en", "x " * 5000), (5, "a", "en", None), (None, "b", "en", "no id")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r)[:2]: tuple(r)[3:] for r in queries.token_totals(spark, scratch).collect()}
    assert found == {("a", "en"): (3, 10_002), ("b", "en"): (2, 4)}


def test_byte_pair_counts(spark):
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(ranks):
        pytest.skip("TOKENIZER_DIR names no folder with the ranks")
    assert byte_pair_counter(ranks)(["Hello world", "", "<|endoftext|>"]) == [2, 0, 7]
