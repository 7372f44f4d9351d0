"""Top inner products against a full product."""

import numpy as np
import pytest

from paylens.llm import bit_sliced
from paylens.llm.bit_sliced import BitSlices, quantise, top_products


def expected(ids, matrix, query_id, query, k):
    scores = matrix @ query
    rows = sorted((-int(s), int(i)) for i, s in zip(ids, scores) if i != query_id)
    return [(i, -s) for s, i in rows[:k]]


@pytest.mark.parametrize("n,dims,low,high", [(1, 1, 0, 1), (63, 3, -2, 3), (64, 5, -1, 1), (500, 8, -70, 70), (130, 2, -(10**9), 10**9)])
def test_slices_equal_the_product(n, dims, low, high):
    draw = np.random.default_rng(n)
    ids, matrix = draw.permutation(n * 3)[:n], draw.integers(low, high, (n, dims))
    slices = BitSlices.of(ids, matrix)
    for query_id, query in zip(ids[:20], matrix[:20]):
        for k in (1, 7, n, n + 5):
            near, scores = slices.top(query, k, query_id)
            assert sorted(zip((-scores).tolist(), near.tolist())) == [(-s, i) for i, s in expected(ids, matrix, query_id, query, k)]


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "INDEX_ROWS", 100)
    monkeypatch.setattr(bit_sliced, "QUERY_ROWS", 7)
    draw = np.random.default_rng(0)
    values = draw.normal(0, 0.3, (350, 6)).astype(np.float32)
    values[100:200] = values[0]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.1, None], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (None, [1.0] * 6, 1)]
    frame = quantise(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int"))
    found = top_products(frame, frame.where("vec_id % 20 = 0 or vec_id > 340"), 20).collect()
    whole = np.floor(values.astype(np.float64) * 64).astype(np.int64)
    want = [
        (q, rank + 1, i, s)
        for q in range(350)
        if q % 20 == 0 or q > 340
        for rank, (i, s) in enumerate(expected(range(350), whole, q, whole[q], 20))
    ]
    assert sorted(map(tuple, found)) == want


def test_short_vectors_and_empty_tables(spark):
    frame = quantise(spark.createDataFrame([(1, [1.0]), (2, [1.0, 5.0]), (3, []), (3, [1.0])], "vec_id long, embedding array<double>"))
    found = top_products(frame, frame.where("vec_id = 2"), 5)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1, 4096), (2, 2, 3, 4096), (2, 3, 3, 0)]
    assert top_products(frame.limit(0), frame, 5).count() == 0
    assert top_products(frame, frame.limit(0), 5).count() == 0
