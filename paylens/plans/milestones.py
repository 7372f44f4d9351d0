"""Question 5: how long a store takes from its first transaction to its fifth.

Every status counts here. A store's transactions are ordered by event time (NULL last),
ties by transaction id; a store whose fifth row has a time gets a milestone row, and
later rows are ignored. Days are whole elapsed 24-hour periods, so 1 day 23 hours is 1.

Plan shape: `row_number() <= n` over a window partitioned by store lets Catalyst put a
WindowGroupLimit on each input partition before the shuffle, so even a store holding a
third of all rows ships at most n rows per task. The per-store aggregate that follows
reuses the window's partitioning and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.columns import mean_floor, ratio_half_up, whole_days
from paylens.operators.topk import top_k_per_group
from paylens.plans.facts import TRANSACTIONS_FLAT_SQL, transactions_flat
from paylens.sources.tables import read_devices, read_stores, read_transactions

MILESTONE_N = 5


def first_rows_per_store(fact: DataFrame, clock: str, n: int = MILESTONE_N) -> DataFrame:
    """The first n rows of each known store by `clock` (NULL last), ties by transaction id."""
    w = Window.partitionBy("store_id").orderBy(F.col(clock).asc_nulls_last(), F.col("transaction_id").asc_nulls_last())
    rows = fact.where(F.col("store_id").isNotNull()).select("store_id", "customer_id", "transaction_id", clock)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)


def first_rows_per_device(transactions: DataFrame, clock: str, n: int = MILESTONE_N, by: tuple[str, ...] = ()) -> DataFrame:
    """The first n transactions (extract columns) of each device by `clock`, within each group of `by`.

    A store's first n are among them, so only these need to be joined to their stores.
    """
    order = [F.col(clock).asc_nulls_last(), F.col("id").asc_nulls_last()]
    return top_k_per_group(transactions.where(F.col("device_id").isNotNull()), ["device_id", *by], order, n)


def milestones_from_ranked(
    ranked: DataFrame,
    clock: str,
    n: int = MILESTONE_N,
    first_name: str = "first_transaction_at",
    nth_name: str = "fifth_transaction_at",
) -> DataFrame:
    """One row per store whose n-th ranked row has a time; the owner is read from row 1."""
    per_store = ranked.groupBy("store_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("customer_id"))).alias("customer_id"),
        F.max(F.when(F.col("_rn") == 1, F.col(clock))).alias(first_name),
        F.max(F.when(F.col("_rn") == n, F.col(clock))).alias(nth_name),
    )
    return per_store.where(F.col(nth_name).isNotNull()).select(
        "customer_id",
        "store_id",
        first_name,
        nth_name,
        whole_days(first_name, nth_name).cast(T.IntegerType()).alias(f"days_to_{n}_transactions"),
    )


def store_milestones(fact: DataFrame, n: int = MILESTONE_N, clock: str = "transaction_happened_at") -> DataFrame:
    """Per store, first and fifth event times and the whole days between, from scratch."""
    return milestones_from_ranked(first_rows_per_store(fact, clock, n), clock, n)


def time_to_nth_by_created(fact: DataFrame, n: int = MILESTONE_N) -> DataFrame:
    """As `store_milestones`, with the record creation time as the clock."""
    clock = "transaction_created_at"
    return milestones_from_ranked(
        first_rows_per_store(fact, clock, n), clock, n, first_name="first_created_at", nth_name="fifth_created_at"
    )


def avg_days_to_nth(milestones: DataFrame, n: int = MILESTONE_N) -> DataFrame:
    """Question 5, pipeline form: per owner, milestone stores and the rounded mean days."""
    days = f"days_to_{n}_transactions"
    return milestones.groupBy("customer_id").agg(
        F.count_distinct("store_id").alias("num_stores"),
        ratio_half_up(F.sum(days), F.count(days), 0, 10).cast(T.IntegerType()).alias(f"avg_days_to_{n}_transactions"),
    )


def avg_days_to_nth_truncated(milestones: DataFrame, n: int = MILESTONE_N) -> DataFrame:
    """Question 5, prototype form: the mean of whole days, rounded down.

    This is the day field of a mean interval whose surplus hours are not carried into
    days, which equals the floor of the mean of the whole-day counts.
    """
    days = f"days_to_{n}_transactions"
    return milestones.groupBy("customer_id").agg(
        F.count_distinct("store_id").alias("num_stores"),
        mean_floor(days).cast(T.IntegerType()).alias(f"avg_days_to_{n}_transactions"),
    )


def mean_interval(milestones: DataFrame) -> DataFrame:
    """Per owner, Spark's own mean of the first-to-fifth intervals (a day-time interval).

    The duration is exact; its day field can be one more than the truncated form,
    because Spark normalises surplus hours into days.
    """
    gap = F.col("fifth_transaction_at") - F.col("first_transaction_at")
    return milestones.groupBy("customer_id").agg(F.avg(gap).alias("mean_time_to_5_transactions"))


def days_to_first_transaction(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store row: how long after its creation it took its first payment (any status)."""
    first = (
        fact.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.min("transaction_happened_at").alias("first_transaction_at"))
    )
    s = stores.select(F.col("id").alias("store_id"), F.col("created_at").alias("store_created_at"))
    return s.join(first, "store_id", "left").select(
        "store_id",
        "store_created_at",
        "first_transaction_at",
        whole_days("store_created_at", "first_transaction_at").cast(T.IntegerType()).alias("days_to_first"),
    )


def _first_rows(spark: SparkSession, root: str, clock: str, n: int = MILESTONE_N) -> DataFrame:
    """Fact rows of the transactions that can decide a store's milestone."""
    first = first_rows_per_device(read_transactions(spark, root), clock, n)
    return transactions_flat(first, read_devices(spark, root), read_stores(spark, root))


def store_milestones_query(spark: SparkSession, root: str) -> DataFrame:
    return store_milestones(_first_rows(spark, root, "happened_at"))


def time_to_nth_by_created_query(spark: SparkSession, root: str) -> DataFrame:
    return time_to_nth_by_created(_first_rows(spark, root, "created_at"))


def avg_days_to_nth_truncated_query(spark: SparkSession, root: str) -> DataFrame:
    return avg_days_to_nth_truncated(store_milestones_query(spark, root))


def mean_interval_query(spark: SparkSession, root: str) -> DataFrame:
    return mean_interval(store_milestones_query(spark, root))


def days_to_first_transaction_query(spark: SparkSession, root: str) -> DataFrame:
    return days_to_first_transaction(_first_rows(spark, root, "happened_at", 1), read_stores(spark, root))


# Reference SQL (DuckDB). Whole days come from epoch microseconds, truncated toward zero.


def sql_whole_days(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)"


def milestones_sql(source: str, clock: str, first_name: str, nth_name: str, n: int = MILESTONE_N) -> str:
    """Milestones over the relation named `source` (fact columns)."""
    return f"""
SELECT max(customer_id) FILTER (WHERE rn = 1) AS customer_id, store_id,
       max(ts) FILTER (WHERE rn = 1) AS {first_name}, max(ts) FILTER (WHERE rn = {n}) AS {nth_name},
       {sql_whole_days(f"max(ts) FILTER (WHERE rn = 1)", f"max(ts) FILTER (WHERE rn = {n})")} AS days_to_{n}_transactions
FROM (
  SELECT store_id, customer_id, {clock} AS ts,
         row_number() OVER (PARTITION BY store_id ORDER BY {clock} ASC NULLS LAST, transaction_id ASC NULLS LAST) AS rn
  FROM {source} WHERE store_id IS NOT NULL
) WHERE rn <= {n}
GROUP BY store_id
HAVING max(ts) FILTER (WHERE rn = {n}) IS NOT NULL
"""


STORE_MILESTONES_SQL = f"WITH flat AS ({TRANSACTIONS_FLAT_SQL})\n" + milestones_sql(
    "flat", "transaction_happened_at", "first_transaction_at", "fifth_transaction_at"
)

TIME_TO_NTH_BY_CREATED_SQL = f"WITH flat AS ({TRANSACTIONS_FLAT_SQL})\n" + milestones_sql(
    "flat", "transaction_created_at", "first_created_at", "fifth_created_at"
)

AVG_DAYS_TO_NTH_TRUNCATED_SQL = f"""
WITH flat AS ({TRANSACTIONS_FLAT_SQL}), m AS ({milestones_sql("flat", "transaction_happened_at", "first_transaction_at", "fifth_transaction_at")})
SELECT customer_id, count(DISTINCT store_id) AS num_stores,
       CAST(floor(sum(days_to_5_transactions) / count(days_to_5_transactions)) AS INTEGER) AS avg_days_to_5_transactions
FROM m GROUP BY customer_id
"""

DAYS_TO_FIRST_TRANSACTION_SQL = f"""
WITH flat AS ({TRANSACTIONS_FLAT_SQL}),
first AS (SELECT store_id, min(transaction_happened_at) AS first_transaction_at FROM flat
          WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT s.id AS store_id, s.created_at AS store_created_at, f.first_transaction_at,
       {sql_whole_days("s.created_at", "f.first_transaction_at")} AS days_to_first
FROM staging_stores s LEFT JOIN first f ON f.store_id = s.id
"""
