"""Each mart and model against its DuckDB reference SQL, on a scale sample and on dirty rows."""

from __future__ import annotations

import pytest
from oracle import assert_same

from paylens.plans import facts, metrics, milestones

CASES = {
    "transactions_flat": (facts.transactions_flat_query, facts.TRANSACTIONS_FLAT_SQL),
    "fact_transactions_keys": (facts.fact_transactions_keys_query, facts.FACT_TRANSACTIONS_KEYS_SQL),
    "top_stores": (metrics.top_stores_query, metrics.TOP_STORES_SQL),
    "top_products": (metrics.top_products_query, metrics.TOP_PRODUCTS_SQL),
    "avg_amount_by_segment": (metrics.avg_amount_by_segment_query, metrics.AVG_AMOUNT_BY_SEGMENT_SQL),
    "device_share": (metrics.device_share_query, metrics.DEVICE_SHARE_SQL),
    "top_stores_by_status": (metrics.top_stores_by_status_query, metrics.TOP_STORES_BY_STATUS_SQL),
    "top_products_by_status": (metrics.top_products_by_status_query, metrics.TOP_PRODUCTS_BY_STATUS_SQL),
    "device_share_by_status": (metrics.device_share_by_status_query, metrics.DEVICE_SHARE_BY_STATUS_SQL),
    "device_share_by_country": (metrics.device_share_by_country_query, metrics.DEVICE_SHARE_BY_COUNTRY_SQL),
    "avg_amount_by_segment_and_status": (
        metrics.avg_amount_by_segment_and_status_query,
        metrics.AVG_AMOUNT_BY_SEGMENT_AND_STATUS_SQL,
    ),
    "avg_store_total_by_segment": (metrics.avg_store_total_by_segment_query, metrics.AVG_STORE_TOTAL_BY_SEGMENT_SQL),
    "top_owners": (metrics.top_owners_query, metrics.TOP_OWNERS_SQL),
    "top_stores_per_country": (metrics.top_stores_per_country_query, metrics.TOP_STORES_PER_COUNTRY_SQL),
    "top_products_per_store_type": (metrics.top_products_per_store_type_query, metrics.TOP_PRODUCTS_PER_STORE_TYPE_SQL),
    "daily_store_totals": (metrics.daily_store_totals_query, metrics.DAILY_STORE_TOTALS_SQL),
    "monthly_segment_amounts": (metrics.monthly_segment_amounts_query, metrics.MONTHLY_SEGMENT_AMOUNTS_SQL),
    "owner_performance": (metrics.owner_performance_query, metrics.OWNER_PERFORMANCE_SQL),
    "store_performance": (metrics.store_performance_query, metrics.STORE_PERFORMANCE_SQL),
    "abnormal_refusal_devices": (metrics.abnormal_refusal_devices_query, metrics.ABNORMAL_REFUSAL_DEVICES_SQL),
    "abnormal_refusal_stores": (metrics.abnormal_refusal_stores_query, metrics.ABNORMAL_REFUSAL_STORES_SQL),
    "abnormal_refusal_owners": (metrics.abnormal_refusal_owners_query, metrics.ABNORMAL_REFUSAL_OWNERS_SQL),
    "store_milestones": (milestones.store_milestones_query, milestones.STORE_MILESTONES_SQL),
    "time_to_nth_by_created": (milestones.time_to_nth_by_created_query, milestones.TIME_TO_NTH_BY_CREATED_SQL),
    "avg_days_to_nth_truncated": (
        milestones.avg_days_to_nth_truncated_query,
        milestones.AVG_DAYS_TO_NTH_TRUNCATED_SQL,
    ),
    "days_to_first_transaction": (
        milestones.days_to_first_transaction_query,
        milestones.DAYS_TO_FIRST_TRANSACTION_SQL,
    ),
    "dim_stores": (facts.dim_stores_query, facts.DIM_STORES_SQL),
    "dim_devices": (facts.dim_devices_query, facts.DIM_DEVICES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), sf001, sql)


ODD_SAFE = sorted(n for n in CASES if not n.startswith("dim_"))


@pytest.mark.parametrize("name", ODD_SAFE)
def test_matches_reference_sql_on_dirty_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), odd, sql)


def test_dimension_load_is_refused_on_a_repeated_key(spark, scratch):
    import pytest

    from paylens import schemas
    from paylens.plans.facts import KeyViolationError, dim_stores, publish_dimension
    from paylens.sources.store import TableStore

    stores = spark.createDataFrame([(1, "a", None, None, None, None, None, 1), (1, "b", None, None, None, None, None, 2)], schemas.STORES)
    with pytest.raises(KeyViolationError):
        publish_dimension(spark, dim_stores(stores), "store_id", "dim_stores", scratch)
    assert TableStore(spark, scratch).versions("dim_stores") == []
