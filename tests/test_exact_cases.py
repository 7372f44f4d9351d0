"""Small inputs with answers worked out by hand from the rules of each question."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paylens import schemas
from paylens.plans import metrics, milestones
from paylens.plans.facts import transactions_flat

D = Decimal


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def fact(spark):
    stores = spark.createDataFrame(
        [(1, None, None, None, "Peru", None, "Hotel", 10), (2, None, None, None, "Peru", None, "Hotel", 10),
         (3, None, None, None, "Chile", None, "Press", 20)],
        schemas.STORES,
    )
    devices = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 1, 3), (4, 3, 99)], schemas.DEVICES)
    rows = [
        (1, 1, "A", 10, "refused", "2024-01-01 01:00:00"),
        (2, 1, "A", 10, "accepted", "2024-01-01 02:00:00"),
        (3, 1, "A", 20, "accepted", "2024-01-01 02:00:00"),
        (4, 1, "B", 30, "accepted", "2024-01-02 00:00:00"),
        (5, 1, "B", None, "accepted", "2024-01-03 00:00:00"),
        (6, 2, "A", 5, "accepted", "2024-01-01 01:00:00"),
        (7, 2, "A", 5, "accepted", "2024-01-02 00:00:00"),
        (8, 2, "C", 50, "cancelled", "2024-01-02 12:00:00"),
        (9, 2, "C", 1, "accepted", "2024-01-03 00:00:00"),
        (10, 2, "C", 50, "refused", "2024-01-04 00:00:00"),
        (11, 3, "B", 7, "accepted", "2024-01-05 00:00:00"),
        (12, 4, "C", None, "accepted", "2024-01-05 00:00:00"),
        (13, 9, None, 100, "accepted", "2024-01-05 00:00:00"),
    ]
    t = spark.createDataFrame(
        [(i, dev, None, sku, None, amt, st, None, None, None, _ts(at)) for i, dev, sku, amt, st, at in rows],
        schemas.TRANSACTIONS,
    )
    return transactions_flat(t, devices, stores)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_stores_null_sum_ranks_first(fact):
    assert _rows(metrics.top_stores(fact)) == [(99, None), (None, 100), (1, 60), (2, 11), (3, 7)]


def test_top_products_count_rows_with_null_amounts(fact):
    assert _rows(metrics.top_products(fact)) == [("A", 4), ("B", 3), ("C", 2), (None, 1)]


def test_mean_amount_leaves_nulls_out_of_the_denominator(fact):
    got = sorted(_rows(metrics.avg_amount_by_segment(fact)), key=str)
    assert got == sorted([("Hotel", "Peru", D("11.83")), ("Press", "Chile", D("7.00")), (None, None, D("100.00"))], key=str)


def test_device_share_is_a_fraction(fact):
    got = sorted(_rows(metrics.device_share(fact)), key=str)
    assert got == sorted([(1, 5, 10, D("0.50")), (2, 3, 10, D("0.30")), (3, 1, 10, D("0.10")), (None, 1, 10, D("0.10"))], key=str)


def test_milestones_count_every_status_in_whole_days(fact):
    m = milestones.store_milestones(fact)
    assert sorted((r.store_id, r.days_to_5_transactions) for r in m.collect()) == [(1, 1), (2, 2)]
    assert _rows(milestones.avg_days_to_nth(m)) == [(10, 2, 2)]
    assert _rows(milestones.avg_days_to_nth_truncated(m)) == [(10, 2, 1)]


def _simple_fact(spark, rows):
    """Fact rows (transaction_id, store_id, customer_id, device_type, amount, status, happened_at)."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        rows,
        "transaction_id long, store_id long, customer_id long, device_type int, transaction_amount int, "
        "transaction_status string, transaction_happened_at timestamp_ntz",
    )
    for c in ("store_type", "store_country", "product_sku"):
        df = df.withColumn(c, F.lit("x"))
    return df


def test_empty_or_no_accepted_rows_give_no_rows(spark):
    f = _simple_fact(spark, [(1, 1, 1, 1, 5, "refused", None)])
    for fn in (metrics.top_stores, metrics.top_products, metrics.avg_amount_by_segment, metrics.device_share):
        assert fn(f).count() == 0
        assert fn(f.limit(0)).count() == 0


def test_rounding_is_exact_and_half_away_from_zero(spark):
    one_in_201 = _simple_fact(spark, [(1, 1, 1, 1, 1, "accepted", None)] + [(i, 1, 1, 1, 0, "accepted", None) for i in range(2, 202)])
    assert metrics.avg_amount_by_segment(one_in_201).first().avg_amount == D("0.00")
    share = _simple_fact(spark, [(i, 1, 1, 1 if i <= 29 else 2, 1, "accepted", None) for i in range(1, 201)])
    got = {r.device_type: r.percent_transactions for r in metrics.device_share(share).collect()}
    assert got == {1: D("0.15"), 2: D("0.86")}


def test_ties_keep_the_ten_lowest_ids(spark):
    f = _simple_fact(spark, [(i, 12 - i, 1, 1, 5, "accepted", None) for i in range(1, 12)])
    assert [r.store_id for r in metrics.top_stores(f).collect()] == list(range(1, 11))


def test_fourth_fifth_and_sixth_transactions(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for store, n in ((1, 4), (2, 5), (3, 6)):
        rows += [(store * 100 + k, store, 7, 1, 1, "refused", t0 + dt.timedelta(days=k)) for k in range(n)]
    rows += [(400 + k, 4, 7, 1, 1, "accepted", t0) for k in range(5)]  # five at one instant
    m = {r.store_id: r.days_to_5_transactions for r in milestones.store_milestones(_simple_fact(spark, rows)).collect()}
    assert m == {2: 4, 3: 4, 4: 0}


def test_daylight_saving_gap_does_not_change_days(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start, end = dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 3, 0)
        rows = [(k, 1, 1, 1, 1, "accepted", start) for k in range(4)] + [(9, 1, 1, 1, 1, "accepted", end)]
        assert milestones.store_milestones(_simple_fact(spark, rows)).first().days_to_5_transactions == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_transactions_on_unknown_devices_make_no_milestone(spark):
    rows = [(k, None, None, None, 1, "accepted", dt.datetime(2024, 1, 1)) for k in range(5)]
    assert milestones.store_milestones(_simple_fact(spark, rows)).count() == 0


def test_scalar_building_blocks(spark):
    from paylens.functions import (
        coalesce_default,
        exact_ratio,
        null_if_zero,
        parse_typed_timestamp,
        round_half_up,
    )

    df = spark.createDataFrame([(29, 200, "3/24/2023 4:52:21"), (1, 0, "2023-03-24 04:52:21"), (None, 3, None)], "a long, b long, t string")
    got = df.select(
        round_half_up(exact_ratio("a", "b"), 2).alias("r"),
        null_if_zero("b").alias("nz"),
        coalesce_default("a", 0).alias("c"),
        parse_typed_timestamp("t").alias("ts"),
    ).collect()
    assert [r.r for r in got] == [D("0.15"), None, None]
    assert [r.nz for r in got] == [200, None, 3]
    assert [r.c for r in got] == [29, 1, 0]
    assert [r.ts for r in got] == [dt.datetime(2023, 3, 24, 4, 52, 21)] * 2 + [None]
