"""Invariants: input order and partitioning never change a result; counts add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.plans import metrics, milestones
from paylens.plans.facts import transactions_flat
from paylens.sources.tables import read_extracts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "model",
    [metrics.top_stores, metrics.top_products, metrics.avg_amount_by_segment, metrics.device_share, milestones.store_milestones],
)
def test_order_and_partitioning_do_not_change_results(spark, odd, model):
    e = read_extracts(spark, odd)
    base = transactions_flat(e.transactions, e.devices, e.stores)
    shuffled = transactions_flat(
        e.transactions.orderBy(F.rand(7)).repartition(13), e.devices.repartition(3), e.stores.coalesce(1)
    )
    assert _rows(model(shuffled)) == _rows(model(base))


def test_enrichment_keeps_every_transaction_and_shares_add_up(spark, sf001):
    e = read_extracts(spark, sf001)
    fact = transactions_flat(e.transactions, e.devices, e.stores)
    assert fact.count() == e.transactions.count()
    shares = metrics.device_share(fact).collect()
    assert sum(r.num_transactions for r in shares) == shares[0].total_transactions
    assert shares[0].total_transactions == fact.where(F.col("transaction_status") == "accepted").count()
