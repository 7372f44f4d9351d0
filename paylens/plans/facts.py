"""The fact table: each transaction enriched with its device and store.

Transactions whose device or store is unknown are kept (left joins) and form NULL
groups downstream; `store_id` comes from the device, so it stays set when only the store
is unknown. Values are copied unchanged: no trimming, case change or filling.

Plan shape: devices are joined to stores first (a dimension-to-dimension join), and the
transactions are joined once to that device context. Left joins are associative here, so
the result equals two chained left joins while the large side is shuffled at most once.
Catalyst broadcasts the context when its measured size is below the broadcast threshold;
otherwise a sort-merge join runs and adaptive execution splits a hot device's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.operators.keys import has_key_violation
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import read_devices, read_extracts, read_stores, read_transactions


class KeyViolationError(ValueError):
    """A table that must be keyed holds a NULL or repeated key."""


def device_context(devices: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per device (and matching store): the columns a transaction inherits."""
    d = devices.select(F.col("id").alias("_device_key"), F.col("type").alias("device_type"), "store_id")
    s = stores.select(
        F.col("id").alias("_store_key"),
        "customer_id",
        F.col("name").alias("store_name"),
        F.col("typology").alias("store_type"),
        F.col("country").alias("store_country"),
        F.col("created_at").alias("store_created_at"),
    )
    return d.join(s, d["store_id"] == s["_store_key"], "left").drop("_store_key")


def enrich(transactions: DataFrame, devices: DataFrame, stores: DataFrame, keep_sensitive: bool = False) -> DataFrame:
    """Transactions (extract columns, any extra columns kept in front) as fact rows."""
    ctx = device_context(devices, stores)
    extra = [c for c in transactions.columns if c not in schemas.column_names(schemas.TRANSACTIONS)]
    t = transactions.alias("t")
    joined = t.join(ctx, F.col("t.device_id") == ctx["_device_key"], "left")
    cols = [
        F.col("t.id").alias("transaction_id"),
        F.col("t.device_id").alias("device_id"),
        ctx["store_id"],
        ctx["customer_id"],
        ctx["device_type"],
        ctx["store_name"],
        ctx["store_type"],
        ctx["store_country"],
        ctx["store_created_at"],
        F.col("t.created_at").alias("transaction_created_at"),
        F.col("t.happened_at").alias("transaction_happened_at"),
        F.col("t.amount").alias("transaction_amount"),
        F.col("t.status").alias("transaction_status"),
    ]
    if keep_sensitive:
        cols += [F.col("t.card_number").alias("card_number"), F.col("t.cvv").alias("cvv")]
    cols += [
        F.col("t.product_sku").alias("product_sku"),
        F.col("t.product_name1").alias("product_name1"),
        F.col("t.product_name2").alias("product_name2"),
    ]
    return joined.select(*[F.col(f"t.{c}") for c in extra], *cols)


def enrich_as_of(transactions: DataFrame, devices: DataFrame, versions: DataFrame, day: str) -> DataFrame:
    """Fact rows whose store columns are those of the store's last version before 00:00 of date `day`.

    `versions` are store rows with `valid_from` and `valid_to`. A store without a version from
    before that day is unknown: its id stays, its other columns are NULL. Columns that the
    extracts don't have, `day` included, are kept in front.
    """
    extra = [c for c in transactions.columns if c not in schemas.column_names(schemas.TRANSACTIONS)]
    known = devices.select(F.col("id").alias("_device_key"), F.col("type").alias("device_type"), "store_id")
    stores = versions.select(
        F.col("id").alias("_store_key"),
        "customer_id",
        F.col("name").alias("store_name"),
        F.col("typology").alias("store_type"),
        F.col("country").alias("store_country"),
        F.col("created_at").alias("store_created_at"),
        "valid_from",
        "valid_to",
    )
    renamed = {"id": "transaction_id", "created_at": "transaction_created_at", "happened_at": "transaction_happened_at"}
    renamed |= {"amount": "transaction_amount", "status": "transaction_status"}
    rows = transactions.withColumnsRenamed(renamed)
    with_device = rows.join(known, F.col("device_id") == F.col("_device_key"), "left")
    same_store = F.col("store_id") == F.col("_store_key")
    joined = with_device.join(stores, same_store & valid_before(F.col(day)), "left")
    return joined.select(*extra, *schemas.column_names(schemas.FACT_PUBLIC))


def valid_before(day: Column) -> Column:
    """Whether a version (`valid_from`, `valid_to`) was the last one from before 00:00 of the day."""
    midnight = day.cast(schemas.TS)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") < midnight)
    return begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))


def transactions_flat(transactions: DataFrame, devices: DataFrame, stores: DataFrame) -> DataFrame:
    """The 16-column fact table built from scratch; card number and CVV are left out."""
    return enrich(transactions, devices, stores, keep_sensitive=False)


def transactions_flat_query(spark: SparkSession, root: str) -> DataFrame:
    """Fact table from the three extracts in `root`."""
    e = read_extracts(spark, root)
    return transactions_flat(e.transactions, e.devices, e.stores)


def fact_transactions_keys(transactions: DataFrame, devices: DataFrame) -> DataFrame:
    """Narrow fact: keys and measures only, joined later to the store and device dimensions."""
    d = devices.select(F.col("id").alias("_device_key"), "store_id")
    t = transactions.alias("t")
    return t.join(d, F.col("t.device_id") == d["_device_key"], "left").select(
        F.col("t.id").alias("transaction_id"),
        F.col("t.device_id").alias("device_id"),
        d["store_id"],
        F.col("t.created_at").alias("transaction_created_at"),
        F.col("t.happened_at").alias("transaction_happened_at"),
        F.col("t.amount").alias("transaction_amount"),
        F.col("t.status").alias("transaction_status"),
        F.col("t.product_sku").alias("product_sku"),
    )


def fact_transactions_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return fact_transactions_keys(read_transactions(spark, root), read_devices(spark, root))


def dim_stores(stores: DataFrame) -> DataFrame:
    """Store dimension keyed by store id; address and city are left out."""
    return stores.select(
        F.col("id").alias("store_id"),
        F.col("name").alias("store_name"),
        F.col("typology").alias("store_type"),
        F.col("country").alias("store_country"),
        F.col("created_at").alias("store_created_at"),
        "customer_id",
    )


def dim_devices(devices: DataFrame, stores: DataFrame) -> DataFrame:
    """Device dimension keyed by device id, with `store_known` for a store that exists."""
    known = stores.select(F.col("id").alias("store_id")).where(F.col("store_id").isNotNull()).distinct()
    flagged = devices.join(known.withColumn("_known", F.lit(True)), "store_id", "left")
    return flagged.select(
        F.col("id").alias("device_id"),
        F.col("type").alias("device_type"),
        "store_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("store_known"),
    )


def checked_dimension(dim: DataFrame, key: str, table: str) -> DataFrame:
    """`dim` unchanged, after refusing it when `key` is NULL or repeated anywhere."""
    if has_key_violation(dim, key):
        raise KeyViolationError(f"{table}: NULL or repeated {key}; the load is refused")
    return dim


def publish_dimension(spark: SparkSession, dim: DataFrame, key: str, table: str, out_root: str) -> DataFrame:
    """Check the key, then write the dimension as a new version under `out_root`.

    Nothing is written when the key check fails. The new version replaces the previous
    one for readers; the written copy is returned.
    """
    store = TableStore(spark, out_root)
    checked = checked_dimension(dim, key, table)
    version = "v=" + _utc_stamp()
    return store.read_path(store.write(checked, table, version), dim.schema)


def _utc_stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def dim_stores_query(spark: SparkSession, root: str) -> DataFrame:
    dim = dim_stores(read_stores(spark, root))
    return publish_dimension(spark, dim, "store_id", "dim_stores", fresh_dir(spark, "dimensions"))


def dim_devices_query(spark: SparkSession, root: str) -> DataFrame:
    dim = dim_devices(read_devices(spark, root), read_stores(spark, root))
    return publish_dimension(spark, dim, "device_id", "dim_devices", fresh_dir(spark, "dimensions"))


# Reference SQL (DuckDB) over the extracts registered as views under their table names.
TRANSACTIONS_FLAT_SQL = """
SELECT t.id AS transaction_id, t.device_id, d.store_id, s.customer_id, d.type AS device_type,
       s.name AS store_name, s.typology AS store_type, s.country AS store_country,
       s.created_at AS store_created_at, t.created_at AS transaction_created_at,
       t.happened_at AS transaction_happened_at, t.amount AS transaction_amount,
       t.status AS transaction_status, t.product_sku, t.product_name1, t.product_name2
FROM staging_transactions t
LEFT JOIN staging_devices d ON t.device_id = d.id
LEFT JOIN staging_stores s ON d.store_id = s.id
"""

FACT_TRANSACTIONS_KEYS_SQL = """
SELECT t.id AS transaction_id, t.device_id, d.store_id, t.created_at AS transaction_created_at,
       t.happened_at AS transaction_happened_at, t.amount AS transaction_amount,
       t.status AS transaction_status, t.product_sku
FROM staging_transactions t LEFT JOIN staging_devices d ON t.device_id = d.id
"""

DIM_STORES_SQL = """
SELECT id AS store_id, name AS store_name, typology AS store_type, country AS store_country,
       created_at AS store_created_at, customer_id
FROM staging_stores
"""

DIM_DEVICES_SQL = """
SELECT d.id AS device_id, d.type AS device_type, d.store_id,
       EXISTS (SELECT 1 FROM staging_stores s WHERE s.id = d.store_id) AS store_known
FROM staging_devices d
"""
