"""Backfill of rejected batches and running card counts."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, duck_rows
from pyspark.sql import functions as F
from test_jobs import _inputs, _sorted, _tx

from paylens import schemas
from paylens.jobs import backfill, card_counts
from paylens.jobs.incremental import incremental_refresh
from paylens.sources.store import TableStore


def test_all_outcomes_and_a_second_run(spark, scratch):
    extract, batches, devices, stores = _inputs(spark)
    broken = dt.date(2024, 2, 2)
    # made-up rows beside the repeated id 8 and the NULL id that break the batch
    more = [_tx(60, 1, 6, "accepted", 50)] * 2 + [_tx(1, 1, 99, "accepted", 1), _tx(5, 2, 8, "refused", 3), _tx(6, 3, 1, "accepted", 4)]
    batches = batches.unionByName(spark.createDataFrame([(*row, broken) for row in more], schemas.BATCHES))
    job = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/wh")
    assert job.fact().where("transaction_id = 60").count() == 0
    found = {(r.transaction_id, r.outcome, r.copies) for r in backfill.backfill_rejected(job, batches).collect()}
    assert found == {
        (None, "null_id", 1), (8, "conflict", 1), (60, "inserted", 2), (1, "superseded", 1), (5, "updated", 1), (6, "unchanged", 1)
    }
    quarantine = job.store.read_appended(backfill.QUARANTINE_TABLE, backfill.JUDGED)
    assert quarantine.count() == 3 and "card_number" not in quarantine.columns
    facts, runs = _sorted(job.fact()), job.runs().count()
    assert {r[0]: r[11] for r in facts}[5] == 8
    backfill.backfill_rejected(job, batches)
    job.apply_batches(batches)
    assert _sorted(job.fact()) == facts and job.runs().count() == runs


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_backfill_matches_its_reference_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(backfill.backfill_rejected_batches_query(spark, root), root, backfill.BACKFILL_REJECTED_BATCHES_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_card_counts_stay_close_in_steps(spark, request, scratch, tables):
    root = request.getfixturevalue(tables)
    store, cards = TableStore(spark, scratch), card_counts.inserted_cards(spark, root).persist()
    for upto in (1, 20, 20, 100):  # a repeated call counts nothing twice
        card_counts.add_runs(store, cards.where(F.col("run_seq") <= upto))
    found = {(r[0], r[1]): r[2] for r in card_counts.cards_per_store(store).collect()}
    exact = {(day, key): n for day, key, n in duck_rows(root, card_counts.EXACT_CARDS_PER_STORE_SQL)}
    assert found.keys() == exact.keys() and len(found) == card_counts.cards_per_store(store).count()
    assert all(abs(found[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())
