"""Streams over files split into several micro-batches, against the batch results."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from paylens import schemas
from paylens.plans import metrics, milestones
from paylens.plans.facts import enrich, transactions_flat_query
from paylens.sources.tables import read_devices, read_stores, read_transactions
from paylens.streaming import marts
from paylens.streaming.milestones import stream_milestones
from paylens.streaming.sources import file_stream


def _split_stream(spark, root, scratch, pieces=4, ordered=False):
    t = read_transactions(spark, root)
    if ordered:
        # The file source takes files in modification-time order, so the pieces are
        # written one after another, earliest payments first.
        from pyspark.sql import Window

        w = Window.orderBy(F.col("happened_at").asc_nulls_last(), "id")
        t = t.withColumn("_piece", F.ntile(pieces).over(w))
        for i in range(1, pieces + 1):
            t.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            time.sleep(1.1)
    else:
        t.repartition(pieces).write.parquet(f"{scratch}/in")
    stream = file_stream(spark, f"{scratch}/in", schemas.TRANSACTIONS, glob="*.parquet", max_files_per_trigger=1)
    return enrich(stream, read_devices(spark, root), read_stores(spark, root))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_top_stores_equals_batch(spark, odd, scratch):
    got = marts.stream_top_stores(spark, _split_stream(spark, odd, scratch), f"{scratch}/w")
    assert _rows(got) == _rows(metrics.top_stores_query(spark, odd))


def test_stream_device_share_equals_batch(spark, sf001, scratch):
    got = marts.stream_device_share(spark, _split_stream(spark, sf001, scratch), f"{scratch}/w")
    assert _rows(got) == _rows(metrics.device_share_query(spark, sf001))


def test_stream_daily_totals_keep_late_rows(spark, odd, scratch):
    got = marts.stream_daily_store_totals(spark, _split_stream(spark, odd, scratch), f"{scratch}/w")
    assert _rows(got) == _rows(metrics.daily_store_totals_query(spark, odd))


def test_stream_milestones_cover_the_same_stores(spark, sf001, scratch):
    got = stream_milestones(spark, _split_stream(spark, sf001, scratch), f"{scratch}/w")
    want = milestones.store_milestones_query(spark, sf001)
    assert _rows(got.select("store_id")) == _rows(want.select("store_id"))
    assert got.where((F.col("days_to_5_transactions") < 0) | (F.col("fifth_transaction_at") < F.col("first_transaction_at"))).count() == 0
    assert got.groupBy("store_id").count().where("count > 1").count() == 0


def test_stream_milestones_equal_batch_when_rows_arrive_in_time_order(spark, sf001, scratch):
    got = stream_milestones(spark, _split_stream(spark, sf001, scratch, ordered=True), f"{scratch}/w")
    assert _rows(got) == _rows(milestones.store_milestones(transactions_flat_query(spark, sf001)))


def test_single_file_stream_milestones_match_the_batch_sql(spark, sf001):
    from oracle import assert_same

    from paylens.plans.milestones import STORE_MILESTONES_SQL
    from paylens.streaming.milestones import stream_milestones_query

    # One file arrives as one micro-batch, so the result is the from-scratch milestones.
    assert_same(stream_milestones_query(spark, sf001), sf001, STORE_MILESTONES_SQL)


def test_a_folder_of_part_files_streams_like_one_file(spark, sf0001, scratch):
    from paylens.streaming.sources import table_stream

    whole = read_transactions(spark, sf0001)
    whole.repartition(3).write.parquet(f"{scratch}/staging_transactions.parquet")
    for root in (sf0001, scratch):
        stream = table_stream(spark, root, "staging_transactions", schemas.TRANSACTIONS)
        name = f"rows_{abs(hash(root))}"
        stream.groupBy().count().writeStream.format("memory").queryName(name).outputMode("complete").trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).first()[0] == whole.count()
