"""Estimates against brute-force exact answers within their allowed error."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylens.plans import approx, risk
from paylens.plans.facts import transactions_flat_query
from paylens.sources.tables import read_devices, read_transactions


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_cards_per_store(spark, sf001):
    got = {r.store_id: r.distinct_cards_estimate for r in approx.approx_distinct_cards_per_store_query(spark, sf001).collect()}
    t = read_transactions(spark, sf001).where(F.col("card_number").isNotNull())
    d = read_devices(spark, sf001).select(F.col("id").alias("device_id"), "store_id")
    exact = {r.store_id: r.n for r in t.join(d, "device_id", "left").groupBy("store_id").agg(F.countDistinct("card_number").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[k], exact[k]) for k in exact)


def test_distinct_skus_by_country(spark, odd):
    got = {r.store_country: (r.accepted_rows, r.distinct_skus_estimate) for r in approx.approx_distinct_skus_by_country_query(spark, odd).collect()}
    rows = transactions_flat_query(spark, odd).where((F.col("transaction_status") == "accepted") & F.col("product_sku").isNotNull())
    exact = {r.store_country: (r.n, r.d) for r in rows.groupBy("store_country").agg(F.count("*").alias("n"), F.countDistinct("product_sku").alias("d")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] and _close(got[k][1], exact[k][1]) for k in exact)


def test_quantiles_are_within_one_percent_rank(spark, sf001):
    got = approx.approx_amount_quantiles_by_segment_query(spark, sf001).collect()
    rows = transactions_flat_query(spark, sf001).where(
        (F.col("transaction_status") == "accepted") & F.col("transaction_amount").isNotNull()
    )
    amounts = {}
    for r in rows.select("store_type", "store_country", "transaction_amount").collect():
        amounts.setdefault((r.store_type, r.store_country), []).append(r.transaction_amount)
    assert len(got) == len(amounts)
    for r in got:
        vals = amounts[(r.store_type, r.store_country)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * r.n
            assert sum(x < v for x in vals) <= (q + 0.01) * r.n


def test_top_products_estimate(spark, sf001):
    got = approx.approx_top_products_query(spark, sf001).collect()
    rows = transactions_flat_query(spark, sf001).where(F.col("transaction_status") == "accepted")
    exact = {r.product_sku: r.n for r in rows.groupBy("product_sku").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    returned = {r.product_sku for r in got}
    assert len(got) == 10
    assert all(abs(r.num_sold_estimate - exact[r.product_sku]) <= 0.001 * n for r in got)
    assert all(s in returned for s, c in exact.items() if c > c10 + 0.002 * n)
    assert not any(exact[s] < c10 - 0.002 * n for s in returned)


def test_refusal_model_beats_chance_on_held_out_rows(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = risk.refusal_risk_model_query(spark, sf001)
    fact = transactions_flat_query(spark, sf001).where(F.col("transaction_status").isin("accepted", "refused"))
    held = fact.where(F.col("transaction_id") % 5 == 0).select(
        "transaction_id", (F.col("transaction_status") == "refused").cast("double").alias("label")
    )
    joined = held.join(scores, "transaction_id", "left")
    assert joined.where(F.col("refusal_score").isNull()).count() == 0
    assert joined.where((F.col("refusal_score") < 0) | (F.col("refusal_score") > 1)).count() == 0
    assert scores.count() == held.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="refusal_score", labelCol="label").evaluate(joined)
    assert auc >= 0.58, auc


def test_refusal_features_are_joined_once(spark):
    fact = spark.range(1, 201).select(  # made-up payments
        F.col("id").alias("transaction_id"),
        *[(F.col("id") % n).alias(c) for n, c in ((7, "device_id"), (5, "store_id"), (3, "customer_id"))],
        (F.col("id") % 4).cast("string").alias("product_sku"),
        (F.col("id") * 37 % 101).cast("int").alias("transaction_amount"),
        F.timestamp_seconds(F.col("id") * 5000).cast("timestamp_ntz").alias("transaction_happened_at"),
        F.when(F.col("id") % 3 == 0, "refused").otherwise("accepted").alias("transaction_status"),
    )
    scores = risk.refusal_scores(fact)
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.transaction_id for r in scores.collect()) == list(range(5, 201, 5))
