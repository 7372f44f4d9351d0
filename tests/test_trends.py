"""Trend reports against reference SQL, on ordinary and dirty tables, and their sum rules."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from paylens import schemas
from paylens.plans import reconcile, silence, streaks, trends

QUERIES = {
    "refusal_rate_trend": (trends.refusal_rate_trend_query, trends.REFUSAL_RATE_TREND_SQL),
    "store_cohort_activity": (trends.store_cohort_activity_query, trends.STORE_COHORT_ACTIVITY_SQL),
    "owner_store_churn": (trends.owner_store_churn_query, trends.OWNER_STORE_CHURN_SQL),
    "restated_owner_amounts": (trends.restated_owner_amounts_query, trends.RESTATED_OWNER_AMOUNTS_SQL),
    "returning_shoppers": (trends.returning_shoppers_query, trends.RETURNING_SHOPPERS_SQL),
    "refusal_streaks": (streaks.refusal_streaks_query, streaks.REFUSAL_STREAKS_SQL),
    "reconcile_facts": (reconcile.reconcile_facts_query, reconcile.RECONCILE_FACTS_SQL),
    "quiet_devices": (silence.quiet_devices_query, silence.QUIET_DEVICES_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_its_reference_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    query, sql = QUERIES[name]
    assert_same(query(spark, root), root, sql)


def test_restated_amounts_add_up(spark, odd):
    rows = trends.restated_owner_amounts_query(spark, odd)
    assert rows.where("current_amount != first_amount + added_amount + corrected_amount").count() == 0 < rows.count()


def test_stores_held_follow_from_gains_and_losses(spark, sf001):
    from paylens.plans.history import store_history_query

    history = store_history_query(spark, sf001)
    churn = trends.owner_store_churn(history).groupBy("customer_id").agg(F.sum("stores_gained").alias("g"), F.sum("stores_lost").alias("l"))
    before = history.where("valid_from is null").groupBy("customer_id").agg(F.count("*").alias("before"))
    after = history.where("is_current").groupBy("customer_id").agg(F.count("*").alias("after"))
    all_owners = before.join(after, "customer_id", "full").join(churn, "customer_id", "full").where("customer_id is not null").na.fill(0)
    assert all_owners.where("before + g - l != after").count() == 0 < all_owners.where("g > 0").count()


def test_trend_window_spans_days_without_payments(spark):
    # made-up payments of one device on days 0, 6, 7 and 20
    start = dt.datetime(2024, 2, 25, 23, 59)
    rows = [
        (i, 1, None, None, None, 1, status, None, None, None, start + dt.timedelta(days=day))
        for i, (day, status) in enumerate([(0, "refused"), (6, "accepted"), (7, None), (20, "cancelled")])
    ]
    found = trends.refusal_rate_trend(spark.createDataFrame(rows, schemas.TRANSACTIONS), spark.createDataFrame([(1, 1, 5)], schemas.DEVICES))
    assert [tuple(r)[2:] for r in found.orderBy("day").collect()] == [(1, 1, 1.0), (2, 1, 0.5), (2, 0, 0.0), (1, 1, 1.0)]


def test_streaks_run_on_over_days(spark):
    # made-up payments: id, device, day, status
    rows = [(1, 1, 0, "accepted"), (2, 1, 0, "refused"), (3, 1, 1, "cancelled"), (4, 1, 3, "refused"), (5, 1, 3, None), (6, 1, 3, "Refused"), (7, 1, 9, "refused")]
    rows += [(8, 2, 0, "refused"), (9, 2, 1, "accepted"), (10, 2, 2, "refused"), (11, 2, 3, "rejected"), (12, None, 3, "refused"), (13, 3, 5, "refused")]
    start = dt.datetime(2024, 2, 27, 12)
    payments = [(i, device, None, None, None, i if i != 13 else None, status, None, None, None, start + dt.timedelta(days=day, seconds=i)) for i, device, day, status in rows]
    found = streaks.refusal_streaks(spark.createDataFrame(payments, schemas.TRANSACTIONS)).orderBy("first_transaction_id")
    columns = ("first_transaction_id", "num_failed", "failed_amount", "ongoing")
    assert [tuple(r) for r in found.select(*columns).collect()] == [(2, 3, 9, False), (7, 1, 7, True), (8, 1, 8, False), (10, 1, 10, False), (13, 1, None, True)]
