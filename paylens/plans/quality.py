"""Data checks on the extracts and batches: keys, orphans, late rows, repeats, SKU names.

These guard the joins and the upsert: the fact build keeps orphans as NULL groups, the
upsert skips a batch with a bad key, and product reports need one label per SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.functions.columns import ACCEPTED, format_month_first, has_status, parse_month_first, whole_seconds
from paylens.operators.keys import key_violations
from paylens.plans.facts import fact_transactions_keys
from paylens.sources.tables import read_batches, read_devices, read_stores, read_transactions


def key_violation_report(stores: DataFrame, devices: DataFrame, transactions: DataFrame, batches: DataFrame) -> DataFrame:
    """NULL or repeated ids per extract, and per batch date within the batches."""
    no_date = F.lit(None).cast(T.DateType()).alias("batch_date")

    def extract(df: DataFrame, name: str) -> DataFrame:
        return key_violations(df, "id").select(F.lit(name).alias("table_name"), no_date, "key_id", "occurrences")

    per_batch = key_violations(batches, "id", ["batch_date"]).select(
        F.lit("transaction_batches").alias("table_name"), "batch_date", "key_id", "occurrences"
    )
    return (
        extract(stores, "staging_stores")
        .unionByName(extract(devices, "staging_devices"))
        .unionByName(extract(transactions, "staging_transactions"))
        .unionByName(per_batch)
    )


def orphan_transactions(transactions: DataFrame, devices: DataFrame, stores: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Transactions whose device or store is missing, counted by kind.

    Kinds, at most one per row: null_device, unknown_device, device_without_store and
    unknown_store. Device rows join as in the fact build; store ids are only probed.
    """
    d = devices.select(F.col("id").alias("_device_key"), "store_id", F.lit(True).alias("_device_found"))
    known_stores = (
        stores.select(F.col("id").alias("_store_key")).where(F.col("_store_key").isNotNull()).distinct()
        .withColumn("_store_found", F.lit(True))
    )
    t = transactions.select("device_id", "amount", "status")
    j = t.join(d, t["device_id"] == d["_device_key"], "left").join(
        known_stores, F.col("store_id") == F.col("_store_key"), "left"
    )
    kind = (
        F.when(F.col("device_id").isNull(), F.lit("null_device"))
        .when(F.col("_device_found").isNull(), F.lit("unknown_device"))
        .when(F.col("store_id").isNull(), F.lit("device_without_store"))
        .when(F.col("_store_found").isNull(), F.lit("unknown_store"))
    )
    return (
        j.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.when(has_status("status", status), F.col("amount"))).alias("accepted_amount"),
        )
    )


def late_transactions(transactions: DataFrame, batches: DataFrame, min_delay_hours: int = 24) -> DataFrame:
    """Rows recorded more than a day after the payment happened, repeats kept."""
    extract = transactions.select(
        F.lit("extract").alias("source"), F.lit(None).cast(T.DateType()).alias("batch_date"), "id", "happened_at", "created_at"
    )
    batch = batches.select(F.lit("batch").alias("source"), "batch_date", "id", "happened_at", "created_at")
    rows = extract.unionByName(batch).where(F.col("created_at").isNotNull() & F.col("happened_at").isNotNull())
    limit = F.make_dt_interval(F.lit(0), F.lit(min_delay_hours))
    return rows.where(F.col("created_at") > F.col("happened_at") + limit).select(
        "source",
        "batch_date",
        F.col("id").alias("transaction_id"),
        "happened_at",
        "created_at",
        whole_seconds("happened_at", "created_at").alias("delay_seconds"),
    )


def repeated_batch_rows(batches: DataFrame) -> DataFrame:
    """Rows a batch delivers more than once, identical in every column (NULL equals NULL)."""
    cols = schemas.column_names(schemas.BATCHES)
    return batches.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def inactive_stores(fact_store_ids: DataFrame, stores: DataFrame, devices: DataFrame) -> DataFrame:
    """Stores that never took a payment, and whether any device sits in them."""
    paid = fact_store_ids.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    with_device = devices.select("store_id").where(F.col("store_id").isNotNull()).distinct().withColumn("_dev", F.lit(True))
    s = stores.select(F.col("id").alias("store_id"), "customer_id")
    return (
        s.join(paid, "store_id", "left_anti")
        .join(with_device, "store_id", "left")
        .select("store_id", "customer_id", F.coalesce(F.col("_dev"), F.lit(False)).alias("has_device"))
    )


def idle_devices(devices: DataFrame, transactions: DataFrame) -> DataFrame:
    """Devices that never recorded a transaction."""
    used = transactions.select(F.col("device_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return devices.join(used, "id", "left_anti").select(
        F.col("id").alias("device_id"), F.col("type").alias("device_type"), "store_id"
    )


def sku_name_conflicts(transactions: DataFrame) -> DataFrame:
    """SKUs carrying more than one product name, with the distinct names, sorted.

    Names are deduplicated per SKU before they are collected, so a hot SKU sends one row
    per distinct name through the shuffle rather than one per transaction.
    """
    rows = transactions.where(F.col("product_sku").isNotNull())
    n = rows.groupBy("product_sku").agg(F.count(F.lit(1)).alias("num_rows"))

    def names(col: str, alias: str) -> DataFrame:
        distinct = rows.select("product_sku", col).where(F.col(col).isNotNull()).distinct()
        return distinct.groupBy("product_sku").agg(F.sort_array(F.collect_list(col)).alias(alias))

    empty = F.array().cast(T.ArrayType(T.StringType()))
    joined = n.join(names("product_name1", "names1"), "product_sku", "left").join(
        names("product_name2", "names2"), "product_sku", "left"
    )
    return (
        joined.select(
            "product_sku",
            F.coalesce("names1", empty).alias("names1"),
            F.coalesce("names2", empty).alias("names2"),
            "num_rows",
        )
        .where((F.size("names1") > 1) | (F.size("names2") > 1))
    )


def sku_canonical_names(transactions: DataFrame) -> DataFrame:
    """For each SKU, its most frequent first product name (ties: smallest in binary order)."""
    rows = transactions.where(F.col("product_sku").isNotNull())
    n = rows.groupBy("product_sku").agg(F.count(F.lit(1)).alias("num_rows"))
    per_name = (
        rows.where(F.col("product_name1").isNotNull())
        .groupBy("product_sku", "product_name1")
        .agg(F.count(F.lit(1)).alias("name_rows"))
    )
    w = Window.partitionBy("product_sku").orderBy(F.col("name_rows").desc(), F.col("product_name1").asc())
    best = per_name.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return n.join(best, "product_sku", "left").select(
        "product_sku",
        "num_rows",
        F.col("product_name1").alias("canonical_name"),
        F.coalesce(F.col("name_rows"), F.lit(0).cast(T.LongType())).alias("name_rows"),
    )


def store_timestamp_text(stores: DataFrame) -> DataFrame:
    """Month-first text of each store's creation time, parsed back (zone-free)."""
    text = stores.select(F.col("id").alias("store_id"), format_month_first("created_at").alias("created_text"))
    return text.withColumn("parsed_at", parse_month_first("created_text"))


def key_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return key_violation_report(
        read_stores(spark, root), read_devices(spark, root), read_transactions(spark, root), read_batches(spark, root)
    )


def orphan_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return orphan_transactions(read_transactions(spark, root), read_devices(spark, root), read_stores(spark, root))


def late_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return late_transactions(read_transactions(spark, root), read_batches(spark, root))


def repeated_batch_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_batch_rows(read_batches(spark, root))


def inactive_stores_query(spark: SparkSession, root: str) -> DataFrame:
    fact = fact_transactions_keys(read_transactions(spark, root), read_devices(spark, root))
    return inactive_stores(fact, read_stores(spark, root), read_devices(spark, root))


def idle_devices_query(spark: SparkSession, root: str) -> DataFrame:
    return idle_devices(read_devices(spark, root), read_transactions(spark, root))


def sku_name_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return sku_name_conflicts(read_transactions(spark, root))


def sku_canonical_names_query(spark: SparkSession, root: str) -> DataFrame:
    return sku_canonical_names(read_transactions(spark, root))


def parse_store_timestamps_query(spark: SparkSession, root: str) -> DataFrame:
    return store_timestamp_text(read_stores(spark, root))


# Reference SQL (DuckDB).

KEY_VIOLATIONS_SQL = """
SELECT 'staging_stores' AS table_name, CAST(NULL AS DATE) AS batch_date, id AS key_id, count(*) AS occurrences
FROM staging_stores GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'staging_devices', NULL, id, count(*) FROM staging_devices GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'staging_transactions', NULL, id, count(*) FROM staging_transactions GROUP BY id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'transaction_batches', batch_date, id, count(*) FROM transaction_batches GROUP BY batch_date, id
HAVING id IS NULL OR count(*) > 1
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT kind, count(*) AS transactions,
       CAST(sum(amount) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted_amount
FROM (
  SELECT t.amount, t.status,
         CASE WHEN t.device_id IS NULL THEN 'null_device'
              WHEN d.id IS NULL THEN 'unknown_device'
              WHEN d.store_id IS NULL THEN 'device_without_store'
              WHEN NOT EXISTS (SELECT 1 FROM staging_stores s WHERE s.id = d.store_id) THEN 'unknown_store'
         END AS kind
  FROM staging_transactions t LEFT JOIN staging_devices d ON t.device_id = d.id
) WHERE kind IS NOT NULL
GROUP BY kind
"""

LATE_TRANSACTIONS_SQL = """
SELECT source, batch_date, id AS transaction_id, happened_at, created_at,
       CAST(floor((epoch_us(created_at) - epoch_us(happened_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (
  SELECT 'extract' AS source, CAST(NULL AS DATE) AS batch_date, id, happened_at, created_at FROM staging_transactions
  UNION ALL
  SELECT 'batch', batch_date, id, happened_at, created_at FROM transaction_batches
)
WHERE created_at IS NOT NULL AND happened_at IS NOT NULL AND created_at > happened_at + INTERVAL 24 HOUR
"""

REPEATED_BATCH_ROWS_SQL = """
SELECT id, device_id, product_name1, product_sku, product_name2, amount, status, card_number, cvv,
       created_at, happened_at, batch_date, count(*) AS copies
FROM transaction_batches
GROUP BY ALL HAVING count(*) > 1
"""

INACTIVE_STORES_SQL = """
SELECT s.id AS store_id, s.customer_id,
       EXISTS (SELECT 1 FROM staging_devices d WHERE d.store_id = s.id) AS has_device
FROM staging_stores s
WHERE s.id IS NULL OR NOT EXISTS (
  SELECT 1 FROM staging_transactions t JOIN staging_devices d ON t.device_id = d.id WHERE d.store_id = s.id)
"""

IDLE_DEVICES_SQL = """
SELECT d.id AS device_id, d.type AS device_type, d.store_id
FROM staging_devices d
WHERE d.id IS NULL OR NOT EXISTS (SELECT 1 FROM staging_transactions t WHERE t.device_id = d.id)
"""

SKU_NAME_CONFLICTS_SQL = """
SELECT product_sku,
       coalesce(list_sort(list_distinct(list(product_name1) FILTER (WHERE product_name1 IS NOT NULL))), []) AS names1,
       coalesce(list_sort(list_distinct(list(product_name2) FILTER (WHERE product_name2 IS NOT NULL))), []) AS names2,
       count(*) AS num_rows
FROM staging_transactions WHERE product_sku IS NOT NULL
GROUP BY product_sku
HAVING count(DISTINCT product_name1) > 1 OR count(DISTINCT product_name2) > 1
"""

SKU_CANONICAL_NAMES_SQL = """
WITH n AS (SELECT product_sku, count(*) AS num_rows FROM staging_transactions
           WHERE product_sku IS NOT NULL GROUP BY product_sku),
c AS (SELECT product_sku, product_name1, count(*) AS name_rows,
             row_number() OVER (PARTITION BY product_sku ORDER BY count(*) DESC, product_name1 ASC) AS r
      FROM staging_transactions WHERE product_sku IS NOT NULL AND product_name1 IS NOT NULL
      GROUP BY product_sku, product_name1)
SELECT n.product_sku, n.num_rows, c.product_name1 AS canonical_name, coalesce(c.name_rows, 0) AS name_rows
FROM n LEFT JOIN c ON c.product_sku = n.product_sku AND c.r = 1
"""

PARSE_STORE_TIMESTAMPS_SQL = """
SELECT id AS store_id,
       CASE WHEN created_at IS NULL THEN NULL ELSE
         printf('%d/%d/%04d %d:%02d:%02d', month(created_at), day(created_at), year(created_at),
                hour(created_at), minute(created_at), second(created_at)) END AS created_text,
       date_trunc('second', created_at) AS parsed_at
FROM staging_stores
"""
