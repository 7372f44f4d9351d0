"""Data checks against DuckDB reference SQL, on a scale sample and on dirty rows."""

from __future__ import annotations

import pytest
from oracle import assert_same

from paylens.plans import quality

CASES = {
    "key_violations": (quality.key_violations_query, quality.KEY_VIOLATIONS_SQL),
    "orphan_transactions": (quality.orphan_transactions_query, quality.ORPHAN_TRANSACTIONS_SQL),
    "late_transactions": (quality.late_transactions_query, quality.LATE_TRANSACTIONS_SQL),
    "repeated_batch_rows": (quality.repeated_batch_rows_query, quality.REPEATED_BATCH_ROWS_SQL),
    "inactive_stores": (quality.inactive_stores_query, quality.INACTIVE_STORES_SQL),
    "idle_devices": (quality.idle_devices_query, quality.IDLE_DEVICES_SQL),
    "sku_name_conflicts": (quality.sku_name_conflicts_query, quality.SKU_NAME_CONFLICTS_SQL),
    "sku_canonical_names": (quality.sku_canonical_names_query, quality.SKU_CANONICAL_NAMES_SQL),
    "parse_store_timestamps": (quality.parse_store_timestamps_query, quality.PARSE_STORE_TIMESTAMPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), odd, sql)


def test_parsed_text_round_trips_to_the_second(spark, sf001):
    from pyspark.sql import functions as F

    from paylens.sources.tables import read_stores

    stores = read_stores(spark, sf001).select(F.col("id").alias("store_id"), "created_at")
    got = quality.parse_store_timestamps_query(spark, sf001).join(stores, "store_id")
    bad = got.where(~F.col("parsed_at").eqNullSafe(F.date_trunc("second", "created_at").cast("timestamp_ntz")))
    assert bad.count() == 0
