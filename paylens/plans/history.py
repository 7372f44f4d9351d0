"""Versioned store history and the store version valid when each payment happened.

Version 1 of a store is its row in the store extract (open start). Later revisions come
in ascending `revised_at`; exact repeats are removed, and a revision equal to the version
kept before it in all eight store columns (NULL equal to NULL) is dropped. Dropping a
revision equal to the kept version is the same as dropping one equal to its immediate
predecessor, since a dropped row equals the kept one, so a `lag` over the ordered
revisions decides it without any sequential state.

The as-of join is an equi-join on store id plus a validity-range predicate. A store has
a handful of versions, so the join stays an ordinary hash or sort-merge join on the key;
Catalyst broadcasts the history when its measured size allows, and adaptive execution
splits the partition of a hot store otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.plans.facts import TRANSACTIONS_FLAT_SQL, transactions_flat_query
from paylens.sources.tables import read_store_revisions, read_stores

STORE_COLUMNS = schemas.column_names(schemas.STORES)


def store_history(stores: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per kept store version with valid_from, valid_to and is_current."""
    base = stores.select(*STORE_COLUMNS, F.lit(None).cast(schemas.TS).alias("valid_from"))
    revs = revisions.select(*STORE_COLUMNS, F.col("revised_at").alias("valid_from")).distinct()
    versions = base.unionByName(revs)
    order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    same_as_previous = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in STORE_COLUMNS])
    is_first = F.row_number().over(order) == 1
    kept = versions.withColumn("_keep", is_first | ~same_as_previous).where("_keep").drop("_keep")
    numbered = kept.withColumn("version", F.row_number().over(order).cast(T.IntegerType())).withColumn(
        "valid_to", F.lead("valid_from").over(order)
    )
    return numbered.select(
        F.col("id").alias("store_id"),
        "version",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "name",
        "address",
        "city",
        "country",
        "created_at",
        "typology",
        "customer_id",
    )


def store_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each timed fact row of a known store, with the store version valid at payment time."""
    t = fact.where(F.col("store_id").isNotNull() & F.col("transaction_happened_at").isNotNull()).select(
        "transaction_id", "store_id", "transaction_happened_at"
    )
    h = history.select(
        F.col("store_id").alias("_h_store"),
        F.col("version").alias("store_version"),
        "valid_from",
        "valid_to",
        F.col("name").alias("store_name"),
        F.col("typology").alias("store_type"),
        F.col("country").alias("store_country"),
        "customer_id",
    )
    ts = F.col("transaction_happened_at")
    cond = (
        (t["store_id"] == h["_h_store"])
        & (h["valid_from"].isNull() | (h["valid_from"] <= ts))
        & (h["valid_to"].isNull() | (ts < h["valid_to"]))
    )
    return t.join(h, cond, "left").select(
        "transaction_id", "store_id", "store_version", "store_name", "store_type", "store_country", "customer_id"
    )


def store_owner_changes(history: DataFrame) -> DataFrame:
    """Consecutive versions whose owner differs (a change to or from NULL counts)."""
    order = Window.partitionBy("store_id").orderBy("version")
    prev = F.lag("customer_id").over(order)
    return (
        history.select("store_id", "version", "valid_from", "customer_id", prev.alias("old_customer_id"))
        .where((F.col("version") > 1) & ~F.col("customer_id").eqNullSafe(F.col("old_customer_id")))
        .select(
            "store_id",
            F.col("valid_from").alias("changed_at"),
            "old_customer_id",
            F.col("customer_id").alias("new_customer_id"),
        )
    )


def _history(spark: SparkSession, root: str) -> DataFrame:
    return store_history(read_stores(spark, root), read_store_revisions(spark, root))


def store_versions_query(spark: SparkSession, root: str) -> DataFrame:
    """The store history as store rows with the time for which each held (`schemas.STORE_VERSIONS`)."""
    history = _history(spark, root).withColumnRenamed("store_id", "id")
    return history.select(*schemas.column_names(schemas.STORE_VERSIONS))


def store_history_query(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root)


def transactions_store_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return store_as_of(transactions_flat_query(spark, root), _history(spark, root))


def store_owner_changes_query(spark: SparkSession, root: str) -> DataFrame:
    return store_owner_changes(_history(spark, root))


# Reference SQL (DuckDB).

_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in STORE_COLUMNS)

STORE_HISTORY_CTE = f"""
versions AS (
  SELECT {", ".join(STORE_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS valid_from FROM staging_stores
  UNION ALL
  SELECT DISTINCT {", ".join(STORE_COLUMNS)}, revised_at FROM store_revisions
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR NOT ({_SAME}) AS keep
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
),
history AS (
  SELECT id AS store_id,
         CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
         lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
         name, address, city, country, created_at, typology, customer_id
  FROM marked WHERE keep
  WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
"""

STORE_HISTORY_SQL = f"WITH {STORE_HISTORY_CTE} SELECT * FROM history"

TRANSACTIONS_STORE_AS_OF_SQL = f"""
WITH flat AS ({TRANSACTIONS_FLAT_SQL}), {STORE_HISTORY_CTE}
SELECT f.transaction_id, f.store_id, h.version AS store_version, h.name AS store_name,
       h.typology AS store_type, h.country AS store_country, h.customer_id
FROM flat f LEFT JOIN history h
  ON h.store_id = f.store_id
 AND (h.valid_from IS NULL OR h.valid_from <= f.transaction_happened_at)
 AND (h.valid_to IS NULL OR f.transaction_happened_at < h.valid_to)
WHERE f.store_id IS NOT NULL AND f.transaction_happened_at IS NOT NULL
"""

STORE_OWNER_CHANGES_SQL = f"""
WITH {STORE_HISTORY_CTE}
SELECT store_id, valid_from AS changed_at, old_customer_id, customer_id AS new_customer_id FROM (
  SELECT store_id, version, valid_from, customer_id,
         lag(customer_id) OVER (PARTITION BY store_id ORDER BY version) AS old_customer_id
  FROM history)
WHERE version > 1 AND customer_id IS DISTINCT FROM old_customer_id
"""
