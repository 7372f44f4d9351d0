"""Importance resampling on made-up good and bad text, with held-out accuracy."""

import random

import numpy as np

from paylens.llm.importance import kth_largest, labelled_sample, resample, sampled_documents


def make_docs(n=600):
    draw = random.Random(1)
    good, bad = [f"word{k}" for k in range(40)], [f"spam{k}!!" for k in range(40)]
    rows = []
    for i in range(n):
        fine = draw.random() < 0.7
        rows.append((i, " ".join(draw.choice(good if fine else bad) for _ in range(draw.randint(30, 90))), fine))
    return rows


def test_bad_documents_go_and_good_ones_stay(spark):
    rows = make_docs()
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, key string").repartition(4)
    labels = spark.createDataFrame([(i, int(g), 0) for i, _, g in rows[:300]], "doc_id long, quality int, toxic int")
    kept = resample(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    held_out = rows[300:]
    assert sum(i in ids for i, _, g in held_out if g) >= 0.97 * sum(g for *_, g in held_out)
    assert sum(i in ids for i, _, g in held_out if not g) <= 0.05 * sum(not g for *_, g in held_out)
    assert ids == {r["doc_id"] for r in sampled_documents(docs, labels).collect()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "a b"), (3, "a b"), (4, "w " * 50_000)], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample(docs, no_labels).count() == 6
    odd_labels = spark.createDataFrame([(None, 1, 0), (3, None, 0), (4, 1, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    assert resample(docs, odd_labels).count() <= 6
    assert resample(docs.limit(0), odd_labels).count() == 0
    assert labelled_sample(odd_labels) == {4: (True, labelled_sample(odd_labels)[4][1]), 9: (False, labelled_sample(odd_labels)[9][1])}


def test_kth_largest_is_exact(spark):
    draw = np.random.default_rng(2)
    values = [*draw.normal(size=3000), *draw.normal(1e9, 1, size=100), *[0.5] * 700, -1e300]
    frame = spark.createDataFrame([(float(v),) for v in values], "x double")
    ordered = sorted(values, reverse=True)
    for k in (1, 99, 100, 101, 900, 1000, 1500, 3799, 3800):
        assert kth_largest(frame, "x", k, collect=50) == ordered[k - 1]
    assert kth_largest(frame, "x", 0) == np.inf and kth_largest(frame, "x", 3801) == -np.inf
