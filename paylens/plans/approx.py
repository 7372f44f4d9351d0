"""Estimates over large data: distinct counts, quantiles and the most frequent SKUs.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) with a 1% relative standard
deviation, so the partial sketches merged at the shuffle are a few kilobytes per group
whatever the group's size. Quantiles use Spark's Greenwald-Khanna summaries
(`percentile_approx`) at an accuracy of 1/10000, far inside a 1% rank error, and return
amounts that occur in the group.

The ten most frequent SKUs come from a partial/final hash count: each task pre-counts its
SKUs before the shuffle, so a hot SKU costs one counter per task, and the counts (hence
the estimates) are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.columns import ACCEPTED
from paylens.plans.facts import transactions_flat_query
from paylens.plans.metrics import accepted_rows, sales_rows, top_products
from paylens.sources.tables import read_devices, read_transactions

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_per_store(transactions: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimated distinct card numbers (exact text) per store; the store comes from the device."""
    d = devices.select(F.col("id").alias("_device_key"), "store_id")
    t = transactions.where(F.col("card_number").isNotNull()).select("device_id", "card_number")
    j = t.join(d, t["device_id"] == d["_device_key"], "left")
    return j.groupBy("store_id").agg(
        F.approx_count_distinct("card_number", DISTINCT_RSD).alias("distinct_cards_estimate")
    )


def approx_top_products(fact: DataFrame, k: int = 10, status: str = ACCEPTED) -> DataFrame:
    """The k SKUs sold most often among accepted rows, with their counts."""
    return top_products(fact, k, status).select("product_sku", F.col("num_sold").alias("num_sold_estimate"))


def approx_amount_quantiles_by_segment(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Median, 90th and 99th percentile accepted amounts per store type and country."""
    rows = accepted_rows(fact, status).where(F.col("transaction_amount").isNotNull())
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = rows.groupBy("store_type", "store_country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "store_type",
        "store_country",
        "n",
        *[F.col("_q")[i].cast(T.IntegerType()).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_skus_by_country(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    rows = accepted_rows(fact, status).where(F.col("product_sku").isNotNull())
    return rows.groupBy("store_country").agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        F.approx_count_distinct("product_sku", DISTINCT_RSD).alias("distinct_skus_estimate"),
    )


def approx_distinct_cards_per_store_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_cards_per_store(read_transactions(spark, root), read_devices(spark, root))


def approx_top_products_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(sales_rows(spark, root))


def approx_amount_quantiles_by_segment_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles_by_segment(transactions_flat_query(spark, root))


def approx_distinct_skus_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_skus_by_country(transactions_flat_query(spark, root))
