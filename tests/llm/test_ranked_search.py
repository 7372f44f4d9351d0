"""Ranked search against scores worked out for every document and query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from paylens.llm import ranked_search
from paylens.llm.ranked_search import rank_documents

TERM = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lowered)


def plain_ranking(docs, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in docs if key is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    ranked = []
    for item, text in queries:
        scored = []
        for key, c in counts:
            m = 10 + (90 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text))
                if c[t]
            )
            if score > 0:
                scored.append((-score, key))
        ranked += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(ranked, key=str)


@pytest.mark.parametrize("first_read,shard", [(1, 50), (3, 10**6), (1000, 400)])
def test_ranking_equals_all_scores(spark, monkeypatch, first_read, shard):
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "SHARD_COUNTS", shard)
    draw = np.random.default_rng(first_read)
    words = [f"w{int(i)}" for i in np.minimum(draw.zipf(1.3, 20000), 300)]
    docs, at = [], 0
    for key in range(400):
        size = int(draw.integers(0, 60))
        docs.append((key, " ".join(words[at : at + size])))
        at += size
    docs += [(1000 + i, "W1 w2,W3 été Été") for i in range(15)]  # ties
    docs += [(2000, None), (2001, ""), (None, "w1 w2"), (3, "w2 w250"), (3, "w2 w250")]
    queries = [(1, "w1 w2 w3"), (2, "w250 w2 w2 w17 été"), (3, "unknown"), (4, None), (5, ""), (None, "w9 w10"), (1, "w7")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"), k=10
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries, 10)


def test_queries_in_several_blocks_and_empty_tables(spark):
    docs = [(i, f"a b{i % 3} c{i % 5}") for i in range(30)]
    queries = [(i, f"b{i % 3} c{i % 7}") for i in range(20)]
    d, q = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, rank_documents(d, q, k=4, query_bytes=40).collect()), key=str) == plain_ranking(docs, queries, 4)
    assert rank_documents(d.limit(0), q).collect() == [] == rank_documents(d, q.limit(0)).collect()
