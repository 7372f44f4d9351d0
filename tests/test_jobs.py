"""The two jobs on small batches built here: rerun and resume safety, rejection, and
agreement with the one-pass history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylens import schemas
from paylens.jobs.full_refresh import full_refresh
from paylens.jobs.incremental import IncrementalRefresh, incremental_refresh
from paylens.sources.tables import Extracts

T0 = dt.datetime(2024, 1, 1)


def _tx(i, device, amount, status, hours, created_shift=0):
    # Made-up payment rows for the test; card numbers are not real.
    happened = T0 + dt.timedelta(hours=hours)
    k = i or 0
    return (i, device, f"name{k % 3}", f"SKU-{k % 4}", None, amount, status, "TEST-0000", 0,
            happened + dt.timedelta(seconds=created_shift), happened)


def _inputs(spark):
    stores = spark.createDataFrame(
        [(1, "S1", "a", "c", "Peru", T0, "Hotel", 10), (2, "S2", "b", "c", "Chile", T0, "Press", 20)], schemas.STORES
    )
    devices = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 1, 99)], schemas.DEVICES)
    extract = spark.createDataFrame(
        [_tx(i, 1, 10 * i, "accepted", i) for i in range(1, 5)] + [_tx(5, 2, 7, "refused", 3), _tx(6, 3, 1, "accepted", 4)],
        schemas.TRANSACTIONS,
    )
    day = [dt.date(2024, 2, d) for d in (1, 2, 3)]
    b1 = [_tx(7, 1, 70, "accepted", 100), _tx(2, 1, 21, "accepted", 2)]  # a new row; a changed amount
    b2 = [_tx(8, 1, 5, "accepted", 200), _tx(8, 1, 5, "cancelled", 200), _tx(None, 2, 1, "accepted", 1)]  # broken
    b3 = [_tx(3, 1, None, "cancelled", 3), _tx(4, 1, 40, "accepted", 4), _tx(1, 1, 10, "accepted", 1, created_shift=60)]
    rows = [(*r, day[0]) for r in b1] + [(*r, day[1]) for r in b2] + [(*r, day[2]) for r in b3]
    batches = spark.createDataFrame(rows, schemas.BATCHES)
    return extract, batches, devices, stores


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_job_resumes_after_a_stop_midway(spark, scratch):
    import pytest

    extract, batches, devices, stores = _inputs(spark)
    clean = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/clean")
    job = IncrementalRefresh(spark, f"{scratch}/resumed", devices, stores)
    job.ensure_tables()
    job.apply(None, extract)

    def stop(*args):
        raise RuntimeError("stopped after staging")

    # A run that stops after staging its batch, before the upsert.
    job._upsert = stop
    day = dt.date(2024, 2, 1)
    with pytest.raises(RuntimeError):
        job.apply(day, batches.where(F.col("batch_date") == F.lit(day)))
    resumed = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/resumed")
    assert _sorted(resumed.fact()) == _sorted(clean.fact())
    assert _sorted(resumed.milestones()) == _sorted(clean.milestones())
    assert _sorted(resumed.runs()) == _sorted(clean.runs())
    assert _sorted(resumed.mart("top_10_products")) == _sorted(clean.mart("top_10_products"))


def test_full_refresh_writes_fact_and_answers_without_card_data(spark, scratch):
    extract, _, devices, stores = _inputs(spark)
    store = full_refresh(spark, Extracts(extract, devices, stores), f"{scratch}/fr")
    fact = store.read("transactions", schemas.FACT_PUBLIC)
    assert fact.count() == 6
    for table in ("transactions", "top_10_stores", "top_10_products", "avg_transaction_amount",
                  "transactions_per_device", "avg_time_to_5_transactions"):
        cols = spark.read.parquet(store.latest_version(table)[1]).columns
        assert "card_number" not in cols and "cvv" not in cols
    first = _sorted(spark.read.parquet(store.latest_version("top_10_stores")[1]))
    again = full_refresh(spark, Extracts(extract, devices, stores), f"{scratch}/fr")
    assert _sorted(spark.read.parquet(again.latest_version("top_10_stores")[1])) == first
    assert first[0] == (1, 100)


def _one_run_at_a_time(spark, extract, batches, devices, stores, warehouse):
    job = IncrementalRefresh(spark, warehouse, devices, stores, bucket_width=3)
    job.ensure_tables()
    job.apply(None, extract)
    for d in sorted({r.batch_date for r in batches.select("batch_date").collect()}):
        job.apply(d, batches.where(F.col("batch_date") == F.lit(d)))
    return job


def test_catch_up_equals_one_run_at_a_time(spark, scratch):
    extract, batches, devices, stores = _inputs(spark)
    single = _one_run_at_a_time(spark, extract, batches, devices, stores, f"{scratch}/single")
    together = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/together", bucket_width=2)
    assert together.store.versions("staging_batches"), "the batches were applied as one catch-up"
    assert _sorted(together.fact()) == _sorted(single.fact())
    assert _sorted(together.milestones()) == _sorted(single.milestones())
    assert _sorted(together.runs()) == _sorted(single.runs())
    for mart in ("top_10_stores", "top_10_products", "avg_transaction_amount", "transactions_per_device",
                 "avg_time_to_5_transactions"):
        assert _sorted(together.mart(mart)) == _sorted(single.mart(mart))


def test_catch_up_resumes_from_its_staged_plan(spark, scratch):
    import pytest

    extract, batches, devices, stores = _inputs(spark)
    clean = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/clean")
    job = IncrementalRefresh(spark, f"{scratch}/stopped", devices, stores)
    job.ensure_tables()
    job.apply(None, extract)

    def stop(version):
        raise RuntimeError("stopped after staging")

    job._finish_catch_up = stop
    dates = sorted({r.batch_date for r in batches.select("batch_date").collect()})
    with pytest.raises(RuntimeError):
        job.catch_up(dates, batches)
    resumed = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/stopped")
    assert _sorted(resumed.fact()) == _sorted(clean.fact())
    assert _sorted(resumed.milestones()) == _sorted(clean.milestones())
    assert _sorted(resumed.runs()) == _sorted(clean.runs())


def test_a_run_rewrites_only_the_buckets_it_touches(spark, scratch):
    extract, batches, devices, stores = _inputs(spark)
    job = IncrementalRefresh(spark, f"{scratch}/b", devices, stores, bucket_width=3)
    job.ensure_tables()
    job.apply(None, extract)
    first = dt.date(2024, 2, 1)
    job.apply(first, batches.where(F.col("batch_date") == F.lit(first)))
    version_path = job.store.versions("transactions")[-1][1]
    written = sorted(job.store._children(version_path))
    # The batch holds ids 7 (bucket 2) and 2 (bucket 0); bucket 1 (ids 3 to 5) is untouched.
    assert written == ["id_bucket=0", "id_bucket=2"]
    assert sorted(r.transaction_id for r in job.fact().collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_marts_from_rollups_equal_marts_from_the_whole_fact(spark, scratch):
    from paylens.plans import metrics, milestones

    extract, batches, devices, stores = _inputs(spark)
    job = _one_run_at_a_time(spark, extract, batches, devices, stores, f"{scratch}/m")
    fact = job.fact()
    assert _sorted(job.mart("top_10_stores")) == _sorted(metrics.top_stores(fact))
    assert _sorted(job.mart("top_10_products")) == _sorted(metrics.top_products(fact))
    assert _sorted(job.mart("avg_transaction_amount")) == _sorted(metrics.avg_amount_by_segment(fact))
    assert _sorted(job.mart("transactions_per_device")) == _sorted(metrics.device_share(fact))
    assert _sorted(job.mart("avg_time_to_5_transactions")) == _sorted(milestones.avg_days_to_nth(job.milestones()))


def _versions(stores, changed=""):
    """Made-up store versions: store 1 changes hands between the two good batches."""
    later = stores.where("id = 1").withColumn("customer_id", F.lit(77).cast("long")).withColumn("name", F.concat("name", F.lit(changed)))
    moved = F.lit(dt.datetime(2024, 2, 2))
    open_end = F.lit(None).cast(schemas.TS)
    first = stores.withColumn("valid_from", open_end).withColumn("valid_to", F.when(F.col("id") == 1, moved).cast(schemas.TS))
    return first.unionByName(later.withColumn("valid_from", moved.cast(schemas.TS)).withColumn("valid_to", open_end))


def test_rows_keep_the_store_version_of_their_run(spark, scratch):
    extract, batches, devices, stores = _inputs(spark)
    new = spark.createDataFrame([(*_tx(9, 1, 1, "accepted", 300), dt.date(2024, 2, 3))], schemas.BATCHES)
    job = incremental_refresh(spark, extract, batches.unionByName(new), devices, _versions(stores), f"{scratch}/wh")
    owners = {r.transaction_id: r.customer_id for r in job.fact().collect()}
    assert owners[1] == owners[3] == owners[7] == 10 and owners[9] == 77 and owners[6] is None


def test_later_rows_of_a_date_are_applied(spark, scratch):
    extract, batches, devices, stores = _inputs(spark)
    job = incremental_refresh(spark, extract, batches, devices, stores, f"{scratch}/wh")
    day = dt.date(2024, 2, 1)
    more = batches.unionByName(spark.createDataFrame([(*_tx(50, 2, 5, "accepted", 9), day)], schemas.BATCHES))
    job.apply_batches(more)
    assert job.fact().where("transaction_id = 50").count() == 1 and job.runs().count() == 5
    job.apply_batches(more)
    job.apply(day, more.where(F.col("batch_date") == F.lit(day)))
    assert job.runs().count() == 5


def test_a_stop_before_any_write_changes_nothing_in_the_end(spark, scratch, monkeypatch):
    """Streamed batches, stopped before each write in turn, while the stores change."""
    import shutil

    from paylens.sources.store import TableStore
    from paylens.streaming.milestones import continuous_refresh
    from paylens.streaming.sources import file_stream

    extract, batches, devices, stores = _inputs(spark)
    new = spark.createDataFrame([(*_tx(9, 1, 1, "accepted", 300), dt.date(2024, 2, 3))], schemas.BATCHES)
    batches.unionByName(new).coalesce(1).write.parquet(f"{scratch}/inbox")
    IncrementalRefresh(spark, f"{scratch}/run/wh", devices, _versions(stores)).apply(None, extract)

    def refresh(folder, changed=""):
        job = IncrementalRefresh(spark, f"{folder}/wh", devices, _versions(stores, changed))
        continuous_refresh(spark, file_stream(spark, f"{scratch}/inbox", schemas.BATCHES), job, f"{folder}/stream")
        return _sorted(job.fact()), _sorted(job.runs()), _sorted(job.milestones())

    wrote = []

    def keep_state(original):
        def run(self, df, table, *args):
            shutil.copytree(f"{scratch}/run", f"{scratch}/stop{len(wrote)}")  # what a stop would leave
            wrote.append(table)
            return original(self, df, table, *args)

        return run

    shutil.copytree(f"{scratch}/run", f"{scratch}/changed")
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", keep_state(TableStore.write))
        patched.setattr(TableStore, "write_buckets", keep_state(TableStore.write_buckets))
        unbroken = refresh(f"{scratch}/run")
    changed = refresh(f"{scratch}/changed", "new")
    assert unbroken != changed and len(wrote) > 10
    assert refresh(f"{scratch}/run", "new") == unbroken
    begun = wrote.index("staging_batches")
    for stop, table in enumerate(wrote):
        assert refresh(f"{scratch}/stop{stop}", "new") == (unbroken if stop > begun else changed), f"stopped before {table}"


def test_refresh_with_store_changes_matches_its_reference_sql(spark, sf001):
    from oracle import assert_same

    from paylens.jobs.incremental import DAILY_REFRESH_ALL_SOURCES_SQL, daily_refresh_all_sources_query

    assert_same(daily_refresh_all_sources_query(spark, sf001), sf001, DAILY_REFRESH_ALL_SOURCES_SQL)


def test_ids_are_selected_by_bitmaps_as_by_a_join(spark):
    from paylens.operators.keys import BITMAP_IDS, select_ids

    numbers = [None, -40000, -1, 0, 1, 7, 8, 32768, 32769, 65536, 1 << 40]
    rows = spark.createDataFrame([(n,) for n in numbers], "transaction_id long")
    ids = spark.createDataFrame([(n,) for n in (None, -1, 1, 1, 8, 32768, 65537, 1 << 40)], "transaction_id long")
    for span in (1, BITMAP_IDS + 1):
        found = {held: _sorted(select_ids(rows, "transaction_id", ids, span, held)) for held in (True, False)}
        assert [r[0] for r in found[True]] == sorted([-1, 1, 8, 32768, 1 << 40], key=str)
        assert {r[0] for r in found[False]} == set(numbers) - {-1, 1, 8, 32768, 1 << 40}


def test_a_catch_up_moves_only_new_and_resent_rows(spark, scratch, monkeypatch):
    extract, batches, devices, stores = _inputs(spark)
    job = IncrementalRefresh(spark, f"{scratch}/wh", devices, stores)
    job.apply(None, extract)
    moved, write = [], IncrementalRefresh._write_fact

    def watch(self, rows, v, in_place=None):
        moved.extend(r.transaction_id for r in rows.collect())
        write(self, rows, v, in_place)

    monkeypatch.setattr(IncrementalRefresh, "_write_fact", watch)
    job.apply_batches(batches)
    assert sorted(moved) == [1, 2, 3, 4, 7]
    assert sorted(r.transaction_id for r in job.fact().collect()) == [1, 2, 3, 4, 5, 6, 7]
