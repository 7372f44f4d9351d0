"""Marts kept current while transactions arrive as a stream.

Transactions stream in as files and are enriched by stream-static left joins with the
device and store extracts, exactly as the batch fact build does.

Totals and counts are Structured Streaming aggregations in update mode: the state store
holds one running aggregate per group and each micro-batch emits only the groups it
changed. There is no watermark, because no row may be dropped for arriving late; the
state therefore holds every group (stores, device types, or store-days), which is the
size of the result itself. Each micro-batch's changed groups are written by
`foreachBatch` as a version named by the epoch; a replayed epoch finds its version
committed and writes nothing, so the sink is exactly-once. The current table is the
latest value of each group across versions; the top-k or shares are then computed on it
exactly as in the batch marts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions.columns import ACCEPTED, has_status, ratio_half_up
from paylens.operators.topk import measure_order, top_k
from paylens.plans.facts import enrich
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import empty_table, read_devices, read_stores
from paylens.streaming.sources import table_stream


def epoch_version(epoch_id: int) -> str:
    return f"e={epoch_id:012d}"


def run_grouped_stream(
    spark: SparkSession,
    rows: DataFrame,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    work: str,
) -> DataFrame:
    """Run a streaming group-by to the end of the available input; the current groups."""
    store = TableStore(spark, f"{work}/groups")
    grouped = rows.groupBy(*keys).agg(*aggs)
    names = grouped.columns
    key_names = names[: len(keys)]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_version(epoch_id)
        if not store.has("changes", version):
            store.write(batch.withColumn("_epoch", F.lit(epoch_id)), "changes", version)

    query = (
        grouped.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    versions = [p for _, p in store.versions("changes")]
    if not versions:
        return empty_table(spark, grouped.schema)
    changes = spark.read.parquet(*versions)
    values = [c for c in names if c not in key_names]
    latest = changes.groupBy(*key_names).agg(F.max_by(F.struct(*values), "_epoch").alias("_v"))
    return latest.select(*key_names, *[F.col(f"_v.{c}").alias(c) for c in values])


def _stream_fact(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = table_stream(spark, root, "staging_transactions", schemas.TRANSACTIONS, max_files_per_trigger=max_files_per_trigger)
    return enrich(stream, read_devices(spark, root), read_stores(spark, root))


def stream_top_stores(spark: SparkSession, fact_stream: DataFrame, work: str, k: int = 10, status: str = ACCEPTED) -> DataFrame:
    rows = fact_stream.where(has_status("transaction_status", status))
    totals = run_grouped_stream(spark, rows, ["store_id"], [F.sum("transaction_amount").alias("total_amount")], work)
    return top_k(totals, measure_order("total_amount", ["store_id"]), k)


def stream_device_share(spark: SparkSession, fact_stream: DataFrame, work: str, status: str = ACCEPTED) -> DataFrame:
    rows = fact_stream.where(has_status("transaction_status", status))
    counts = run_grouped_stream(spark, rows, ["device_type"], [F.count(F.lit(1)).alias("num_transactions")], work)
    total = counts.agg(F.sum("num_transactions")).scalar()
    return counts.select(
        "device_type",
        "num_transactions",
        total.alias("total_transactions"),
    ).withColumn("percent_transactions", ratio_half_up("num_transactions", "total_transactions", 2, 3))


def stream_daily_store_totals(spark: SparkSession, fact_stream: DataFrame, work: str, status: str = ACCEPTED) -> DataFrame:
    rows = fact_stream.where(has_status("transaction_status", status) & F.col("transaction_happened_at").isNotNull())
    return run_grouped_stream(
        spark,
        rows,
        ["store_id", F.to_date("transaction_happened_at").alias("day")],
        [F.count(F.lit(1)).alias("num_transactions"), F.sum("transaction_amount").alias("total_amount")],
        work,
    )


def stream_top_stores_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_top_stores(spark, _stream_fact(spark, root), fresh_dir(spark, "stream_top_stores"))


def stream_device_share_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_device_share(spark, _stream_fact(spark, root), fresh_dir(spark, "stream_device_share"))


def stream_daily_store_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_store_totals(spark, _stream_fact(spark, root), fresh_dir(spark, "stream_daily_store_totals"))
