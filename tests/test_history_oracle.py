"""Store history and the as-of join against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from paylens import schemas
from paylens.plans import history

CASES = {
    "store_history": (history.store_history_query, history.STORE_HISTORY_SQL),
    "transactions_store_as_of": (history.transactions_store_as_of_query, history.TRANSACTIONS_STORE_AS_OF_SQL),
    "store_owner_changes": (history.store_owner_changes_query, history.STORE_OWNER_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), odd, sql)


def test_revision_undoing_a_change_and_repeats(spark):
    t = dt.datetime
    base = (1, "A", "addr", "c", "Peru", t(2023, 1, 1), "Hotel", 10)
    stores = spark.createDataFrame([base], schemas.STORES)
    revs = spark.createDataFrame(
        [
            (*base, t(2023, 2, 1)),  # no change: dropped
            (1, "B", "addr", "c", "Peru", t(2023, 1, 1), "Hotel", 11, t(2023, 3, 1)),
            (1, "B", "addr", "c", "Peru", t(2023, 1, 1), "Hotel", 11, t(2023, 3, 1)),  # exact repeat
            (*base, t(2023, 4, 1)),  # undoes the change: kept
            (2, "Z", None, None, None, None, None, None, t(2023, 5, 1)),  # store absent from the extract
        ],
        schemas.STORE_REVISIONS,
    )
    h = history.store_history(stores, revs).orderBy("store_id", "version").collect()
    assert [(r.store_id, r.version, r.valid_from, r.valid_to, r.is_current, r.customer_id) for r in h] == [
        (1, 1, None, t(2023, 3, 1), False, 10),
        (1, 2, t(2023, 3, 1), t(2023, 4, 1), False, 11),
        (1, 3, t(2023, 4, 1), None, True, 10),
        (2, 1, t(2023, 5, 1), None, True, None),
    ]
    changes = history.store_owner_changes(history.store_history(stores, revs)).orderBy("changed_at").collect()
    assert [(r.changed_at, r.old_customer_id, r.new_customer_id) for r in changes] == [
        (t(2023, 3, 1), 10, 11),
        (t(2023, 4, 1), 11, 10),
    ]
