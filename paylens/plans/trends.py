"""How stores and merchants develop: refusal shares day by day, store cohorts, stores gained
and lost, returning shoppers, and amounts restated after they were first reported.

Transactions are added up per device first and only then joined to their stores, so the join
sees a row per device and day or month, not one per payment, and a busy device is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.columns import ACCEPTED, has_status, in_statuses
from paylens.plans.facts import TRANSACTIONS_FLAT_SQL
from paylens.plans.history import STORE_HISTORY_CTE, store_history_query
from paylens.plans.replay import REPLAY_SQL, Replay, history_of
from paylens.sources.tables import read_devices, read_stores, read_transactions


def month_of(time: str | Column) -> Column:
    """First day of the calendar month, as written, whatever the session's zone."""
    return F.trunc(F.to_date(time), "month")


def _by_store(per_device: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows per device with the device's store; those without a store are left out."""
    known = devices.select(F.col("id").alias("device_id"), "store_id").where(F.col("store_id").isNotNull())
    return per_device.join(known, "device_id")


def refusal_rate_trend(transactions: DataFrame, devices: DataFrame, days: int = 7) -> DataFrame:
    """Per store and day with payments, the refused or cancelled share over the last `days` calendar days.

    Every status counts, NULL included. Days without payments give no row but do use up the
    window, which runs over daily counts.
    """
    refused = F.count_if(in_statuses("status")).alias("refused")
    timed = transactions.where(F.col("happened_at").isNotNull())
    per_device = timed.groupBy("device_id", F.to_date("happened_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), refused)
    daily = _by_store(per_device, devices).groupBy("store_id", "day").agg(F.sum("n").alias("n"), F.sum("refused").alias("refused"))
    window = Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    counted = daily.select(
        "store_id", "day", F.sum("n").over(window).alias("num_transactions"), F.sum("refused").over(window).alias("refused_or_cancelled")
    )
    return counted.withColumn("refusal_rate", F.col("refused_or_cancelled").cast("double") / F.col("num_transactions"))


def store_cohort_activity(transactions: DataFrame, devices: DataFrame) -> DataFrame:
    """Stores grouped by the month of their first payment: how many are active, and what they take, in each later month.

    Every status makes a store active; only accepted amounts are added up.
    """
    amount = F.sum(F.when(has_status("status", ACCEPTED), F.col("amount"))).alias("amount")
    timed = transactions.where(F.col("happened_at").isNotNull())
    per_device = timed.groupBy("device_id", month_of("happened_at").alias("month")).agg(amount)
    monthly = _by_store(per_device, devices).groupBy("store_id", "month").agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("store_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_stores"), F.sum("amount").alias("accepted_amount"))
    )
    # all stores of a cohort are active in its first month; a cohort has one row per month
    size = F.max("active_stores").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_stores"),
        "active_stores",
        (F.col("active_stores").cast("double") / size).alias("active_share"),
        "accepted_amount",
    )


def owner_store_churn(history: DataFrame) -> DataFrame:
    """Per owner and month, the stores gained and lost, from the store history.

    Versions in a row with one owner are one holding. Where a holding begins its owner gains a
    store, where it ends the owner loses one; open ends and versions without an owner are neither.
    """
    before = F.lag("customer_id").over(Window.partitionBy("store_id").orderBy("version"))
    moved = history.withColumn("_before", before).where(
        F.col("valid_from").isNotNull() & ~F.col("customer_id").eqNullSafe(F.col("_before"))
    )

    def side(owner: str, gained: int) -> Column:
        return F.struct(F.col(owner).alias("customer_id"), F.lit(gained).alias("gained"), F.lit(1 - gained).alias("lost"))

    sides = moved.select(month_of("valid_from").alias("month"), F.inline(F.array(side("customer_id", 1), side("_before", 0))))
    return (
        sides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(F.sum("gained").alias("stores_gained"), F.sum("lost").alias("stores_lost"))
    )


def restated_owner_amounts(history: Replay, devices: DataFrame, stores: DataFrame) -> DataFrame:
    """Per owner and month, the accepted amount first reported and what has changed it since.

    Both states of a transaction come out of one fold over its versions. `added_amount` comes
    from transactions that the first extract didn't have, `corrected_amount` from changes to
    those it had. Needs a history that carries `device_id` and `happened_at`.
    """
    first, state = F.col("first"), F.col("state")

    def counted(version: Column) -> Column:
        amount = F.when(version["status"] == ACCEPTED, F.coalesce(version["amount"], F.lit(0))).otherwise(F.lit(0))
        return amount.cast(T.LongType())

    known, none = first["run_seq"] == 1, F.lit(0).cast(T.LongType())
    amounts = {
        "first_amount": F.when(known, counted(first)).otherwise(none),
        "added_amount": F.when(known, none).otherwise(counted(state)),
        "corrected_amount": F.when(known, counted(state) - counted(first)).otherwise(none),
        "current_amount": counted(state),
    }
    timed = history.folded.where(first["happened_at"].isNotNull())
    rows = timed.select(first["device_id"].alias("device_id"), month_of(first["happened_at"]).alias("month"), *[a.alias(n) for n, a in amounts.items()])
    sums = [F.sum(name).alias(name) for name in amounts]
    owners = devices.join(stores.select(F.col("id").alias("store_id"), "customer_id"), "store_id", "left")
    per_device = rows.groupBy("device_id", "month").agg(*sums)
    named = per_device.join(owners.select(F.col("id").alias("device_id"), "customer_id"), "device_id", "left")
    return named.groupBy("customer_id", "month").agg(*sums)


def returning_shoppers(transactions: DataFrame, devices: DataFrame, stores: DataFrame) -> DataFrame:
    """Per merchant and month, the shoppers, those seen in an earlier month, and the accepted amounts of both.

    A shopper is a card number, in which spaces don't count. One who paid at any store of the
    merchant before returns. Only accepted payments count.
    """
    paid = transactions.where(has_status("status", ACCEPTED) & F.col("card_number").isNotNull() & F.col("happened_at").isNotNull())
    shopper = F.replace("card_number", F.lit(" "), F.lit("")).alias("shopper")
    per_device = paid.groupBy("device_id", shopper, month_of("happened_at").alias("month")).agg(F.sum("amount").alias("amount"))
    owners = stores.where(F.col("customer_id").isNotNull()).select(F.col("id").alias("store_id"), "customer_id")
    merchants = devices.join(owners, "store_id").select(F.col("id").alias("device_id"), "customer_id")
    # one shuffle serves both the months of a shopper and the first of them
    visits = per_device.join(merchants, "device_id").repartition("customer_id", "shopper")
    monthly = visits.groupBy("customer_id", "shopper", "month").agg(F.sum("amount").alias("amount"))
    returns = F.col("month") > F.min("month").over(Window.partitionBy("customer_id", "shopper"))
    nothing = F.lit(0).cast(T.LongType())
    return (
        monthly.withColumn("returns", returns)
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("shoppers"),
            F.count_if("returns").alias("returning_shoppers"),
            F.coalesce(F.sum("amount"), nothing).alias("accepted_amount"),
            F.coalesce(F.sum(F.when(F.col("returns"), F.col("amount"))), nothing).alias("returning_amount"),
        )
    )


def refusal_rate_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return refusal_rate_trend(read_transactions(spark, root), read_devices(spark, root))


def store_cohort_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return store_cohort_activity(read_transactions(spark, root), read_devices(spark, root))


def owner_store_churn_query(spark: SparkSession, root: str) -> DataFrame:
    return owner_store_churn(store_history_query(spark, root))


def returning_shoppers_query(spark: SparkSession, root: str) -> DataFrame:
    return returning_shoppers(read_transactions(spark, root), read_devices(spark, root), read_stores(spark, root))


def restated_owner_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    history = history_of(spark, root, carried=("device_id", "happened_at"))
    return restated_owner_amounts(history, read_devices(spark, root), read_stores(spark, root))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB).

REFUSAL_RATE_TREND_SQL = f"""
WITH rows AS (
  SELECT store_id, CAST(transaction_happened_at AS DATE) AS day,
         coalesce(transaction_status IN ('refused', 'cancelled'), false) AS bad
  FROM ({TRANSACTIONS_FLAT_SQL}) WHERE store_id IS NOT NULL AND transaction_happened_at IS NOT NULL
)
SELECT d.store_id, d.day, count(*) AS num_transactions, count(*) FILTER (WHERE r.bad) AS refused_or_cancelled,
       count(*) FILTER (WHERE r.bad) / CAST(count(*) AS DOUBLE) AS refusal_rate
FROM (SELECT DISTINCT store_id, day FROM rows) d
JOIN rows r ON r.store_id = d.store_id AND r.day BETWEEN d.day - 6 AND d.day
GROUP BY d.store_id, d.day
"""

STORE_COHORT_ACTIVITY_SQL = f"""
WITH rows AS (
  SELECT store_id, date_trunc('month', transaction_happened_at) AS month,
         CASE WHEN transaction_status = 'accepted' THEN transaction_amount END AS amount
  FROM ({TRANSACTIONS_FLAT_SQL}) WHERE store_id IS NOT NULL AND transaction_happened_at IS NOT NULL
), cohorts AS (SELECT store_id, min(month) AS cohort FROM rows GROUP BY store_id),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, r.month) AS INTEGER) AS months_since,
       any_value(s.n) AS cohort_stores, count(DISTINCT r.store_id) AS active_stores,
       count(DISTINCT r.store_id) / CAST(any_value(s.n) AS DOUBLE) AS active_share, CAST(sum(r.amount) AS BIGINT) AS accepted_amount
FROM rows r JOIN cohorts c ON c.store_id = r.store_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, r.month
"""

OWNER_STORE_CHURN_SQL = f"""
WITH {STORE_HISTORY_CTE}, runs AS (
  SELECT *, version - row_number() OVER (PARTITION BY store_id, customer_id ORDER BY version) AS run FROM history
), holdings AS (
  SELECT customer_id, CASE WHEN bool_or(valid_from IS NULL) THEN NULL ELSE min(valid_from) END AS gained_at,
         CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS lost_at
  FROM runs WHERE customer_id IS NOT NULL GROUP BY store_id, customer_id, run
), events AS (
  SELECT customer_id, gained_at AS moved_at, 1 AS gained, 0 AS lost FROM holdings WHERE gained_at IS NOT NULL
  UNION ALL SELECT customer_id, lost_at, 0, 1 FROM holdings WHERE lost_at IS NOT NULL
)
SELECT customer_id, CAST(date_trunc('month', moved_at) AS DATE) AS month,
       CAST(sum(gained) AS BIGINT) AS stores_gained, CAST(sum(lost) AS BIGINT) AS stores_lost
FROM events GROUP BY customer_id, date_trunc('month', moved_at)
"""

RETURNING_SHOPPERS_SQL = """
WITH visits AS (
  SELECT s.customer_id, date_trunc('month', t.happened_at) AS month, replace(t.card_number, ' ', '') AS shopper, t.amount
  FROM staging_transactions t JOIN staging_devices d ON d.id = t.device_id JOIN staging_stores s ON s.id = d.store_id
  WHERE t.status = 'accepted' AND s.customer_id IS NOT NULL AND t.card_number IS NOT NULL AND t.happened_at IS NOT NULL
), known AS (
  SELECT *, EXISTS (SELECT 1 FROM visits e WHERE e.customer_id = v.customer_id AND e.shopper = v.shopper AND e.month < v.month) AS back
  FROM visits v
)
SELECT customer_id, CAST(month AS DATE) AS month, count(DISTINCT shopper) AS shoppers,
       count(DISTINCT shopper) FILTER (WHERE back) AS returning_shoppers, CAST(coalesce(sum(amount), 0) AS BIGINT) AS accepted_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE back), 0) AS BIGINT) AS returning_amount
FROM known GROUP BY customer_id, month
"""

RESTATED_OWNER_AMOUNTS_SQL = REPLAY_SQL + """
, amounts AS (
  SELECT f.customer_id, CAST(date_trunc('month', f.transaction_happened_at) AS DATE) AS month,
         CASE WHEN t.status = 'accepted' THEN coalesce(t.amount, 0) ELSE 0 END AS before, f.insert_run = 1 AS known,
         CASE WHEN f.transaction_status = 'accepted' THEN coalesce(f.transaction_amount, 0) ELSE 0 END AS now
  FROM fact f LEFT JOIN staging_transactions t ON t.id = f.transaction_id AND f.insert_run = 1
  WHERE f.transaction_happened_at IS NOT NULL
)
SELECT customer_id, month, CAST(sum(before) AS BIGINT) AS first_amount,
       CAST(sum(CASE WHEN known THEN 0 ELSE now END) AS BIGINT) AS added_amount,
       CAST(sum(CASE WHEN known THEN now - before ELSE 0 END) AS BIGINT) AS corrected_amount,
       CAST(sum(now) AS BIGINT) AS current_amount
FROM amounts GROUP BY customer_id, month
"""
