"""The marts over the fact table: questions 1 to 4 and their variants.

Questions 1 to 4 count only rows whose status is exactly `accepted` (case and spaces
count). Groups keep their keys exactly as stored, and a NULL key is one group.

Every model takes fact rows, or rows that each sum up many (`summed_by_device`). The queries add
transactions up per device before they join stores: the join then sees a few rows per device,
and a terminal that holds a tenth of all payments is no larger than any other. Grand totals
are added up from the groups, so the transactions are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.columns import ACCEPTED, REFUSAL_STATUSES, has_status, in_statuses, ratio_half_up
from paylens.operators.topk import measure_order, top_k, top_k_per_group
from paylens.plans.facts import TRANSACTIONS_FLAT_SQL, device_context
from paylens.schemas import TS
from paylens.sources.tables import read_devices, read_stores, read_transactions


def _sums(amount: Column, time: Column) -> dict[str, Column]:
    """What a row needs to stand for many: its share in counts, sums, means and first and last times."""
    return {
        "num_rows": F.lit(1).cast(T.LongType()),
        "amount_sum": amount.cast(T.LongType()),
        "num_amounts": amount.isNotNull().cast(T.LongType()),
        "first_at": time,
        "last_at": time,
    }


def summed_by_device(transactions: DataFrame, *by: str, per_day: bool = False) -> DataFrame:
    """Transactions (extract columns) added up per device, status, the columns `by` and, if asked, day.

    Columns are named as in the fact table. Of the times only the first and last are kept, and
    with `per_day` the day as `transaction_happened_at`.
    """
    keys = {"device_id": F.col("device_id"), "transaction_status": F.col("status")} | {c: F.col(c) for c in by}
    if per_day:
        keys["transaction_happened_at"] = F.to_date("happened_at").cast(TS)
    sums = _sums(F.col("amount"), F.col("happened_at"))
    added = [(F.min if n == "first_at" else F.max if n == "last_at" else F.sum)(c).alias(n) for n, c in sums.items()]
    return transactions.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(*added)


def with_store(per_device: DataFrame, devices: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows per device with the fact table's columns on the device and its store."""
    context = device_context(devices, stores)
    return per_device.join(context, per_device["device_id"] == context["_device_key"], "left").drop("_device_key")


def summed_rows(fact: DataFrame) -> DataFrame:
    """Rows with the columns of `_sums`; a plain fact row stands for itself."""
    if "num_rows" in fact.columns:
        return fact
    return fact.withColumns(_sums(F.col("transaction_amount"), F.col("transaction_happened_at")))


def accepted_rows(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    return fact.where(has_status("transaction_status", status))


def _count(name: str = "num_transactions") -> Column:
    return F.sum("num_rows").alias(name)


def _sum_amount() -> Column:
    # Skips NULLs; NULL when every amount of the group is NULL.
    return F.sum("amount_sum").alias("total_amount")


def _mean_amount() -> Column:
    return ratio_half_up(F.sum(F.col("amount_sum").cast(T.DecimalType(38, 0))), F.sum("num_amounts"), 2, 12).alias("avg_amount")


def top_stores(fact: DataFrame, k: int = 10, status: str = ACCEPTED) -> DataFrame:
    """Question 1: stores with the largest accepted total (NULL totals rank first)."""
    totals = accepted_rows(summed_rows(fact), status).groupBy("store_id").agg(_sum_amount())
    return top_k(totals, measure_order("total_amount", ["store_id"]), k)


def top_products(fact: DataFrame, k: int = 10, status: str = ACCEPTED) -> DataFrame:
    """Question 2: SKUs sold most often; rows with a NULL amount still count."""
    counts = accepted_rows(summed_rows(fact), status).groupBy("product_sku").agg(_count("num_sold"))
    return top_k(counts, measure_order("num_sold", ["product_sku"]), k)


def avg_amount_by_segment(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Question 3: exact mean amount per transaction, per store type and country."""
    return (
        accepted_rows(summed_rows(fact), status)
        .groupBy("store_type", "store_country")
        .agg(_mean_amount())
    )


def _share(num: str, den: str) -> Column:
    return ratio_half_up(num, den, 2, 3).alias("percent_transactions")


def device_share(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Question 4: each device type's share of accepted rows, a fraction from 0 to 1."""
    rows = accepted_rows(summed_rows(fact), status)
    counts = rows.groupBy("device_type").agg(_count())
    total = F.sum("num_transactions").over(Window.partitionBy())  # over one row per device type
    return counts.withColumn("total_transactions", total).select("device_type", "num_transactions", "total_transactions", _share("num_transactions", "total_transactions"))


def top_stores_by_status(fact: DataFrame, k: int = 10) -> DataFrame:
    """Question 1 for every status value as stored, NULL status included."""
    totals = summed_rows(fact).groupBy("transaction_status", "store_id").agg(_sum_amount())
    return top_k_per_group(totals, ["transaction_status"], measure_order("total_amount", ["store_id"]), k)


def top_products_by_status(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = summed_rows(fact).groupBy("transaction_status", "product_sku").agg(_count("num_sold"))
    return top_k_per_group(counts, ["transaction_status"], measure_order("num_sold", ["product_sku"]), k)


def _shares_within(counts: DataFrame, scope: str) -> DataFrame:
    """Add the scope's total and each group's share of it.

    The window runs over the aggregated groups (one row per scope and device type), not
    over transactions, so a busy scope holds only a handful of rows.
    """
    total = F.sum("num_transactions").over(Window.partitionBy(scope))
    return counts.withColumn("total_transactions", total).withColumn(
        "percent_transactions", ratio_half_up("num_transactions", "total_transactions", 2, 3)
    )


def device_share_by_status(fact: DataFrame) -> DataFrame:
    """Device-type shares within each status value as stored (NULL status included)."""
    counts = summed_rows(fact).groupBy("transaction_status", "device_type").agg(_count())
    return _shares_within(counts, "transaction_status")


def device_share_by_country(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Device-type shares of accepted rows within each store country."""
    rows = accepted_rows(summed_rows(fact), status)
    counts = rows.groupBy("store_country", "device_type").agg(_count())
    return _shares_within(counts, "store_country")


def avg_amount_by_segment_and_status(fact: DataFrame) -> DataFrame:
    return summed_rows(fact).groupBy("transaction_status", "store_type", "store_country").agg(
        _count(),
        _mean_amount(),
    )


def avg_store_total_by_segment(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Mean of store totals (not of transactions) per store type and country."""
    per_store = (
        accepted_rows(summed_rows(fact), status)
        .groupBy("store_type", "store_country", "store_id")
        .agg(F.sum("amount_sum").alias("store_total"))
        .where(F.col("store_total").isNotNull())
    )
    return per_store.groupBy("store_type", "store_country").agg(
        F.count(F.lit(1)).alias("num_stores"),
        ratio_half_up(F.sum(F.col("store_total").cast(T.DecimalType(38, 0))), F.count("store_total"), 2, 22).alias("avg_store_total"),
    )


def top_owners(fact: DataFrame, k: int = 10, status: str = ACCEPTED) -> DataFrame:
    totals = (
        accepted_rows(summed_rows(fact), status)
        .groupBy("customer_id")
        .agg(_sum_amount(), F.count_distinct("store_id").alias("num_stores"))
    )
    return top_k(totals, measure_order("total_amount", ["customer_id"]), k)


def top_stores_per_country(fact: DataFrame, k: int = 3, status: str = ACCEPTED) -> DataFrame:
    totals = accepted_rows(summed_rows(fact), status).groupBy("store_country", "store_id").agg(_sum_amount())
    ranked = top_k_per_group(totals, ["store_country"], measure_order("total_amount", ["store_id"]), k, "rank")
    return ranked.select("store_country", "rank", "store_id", "total_amount")


def top_products_per_store_type(fact: DataFrame, k: int = 5, status: str = ACCEPTED) -> DataFrame:
    counts = accepted_rows(summed_rows(fact), status).groupBy("store_type", "product_sku").agg(_count("num_sold"))
    ranked = top_k_per_group(counts, ["store_type"], measure_order("num_sold", ["product_sku"]), k, "rank")
    return ranked.select("store_type", "rank", "product_sku", "num_sold")


def daily_store_totals(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Accepted count and amount per store and calendar day of the payment (as written)."""
    rows = accepted_rows(summed_rows(fact), status).where(F.col("transaction_happened_at").isNotNull())
    return rows.groupBy("store_id", F.to_date("transaction_happened_at").alias("day")).agg(
        _count(), _sum_amount()
    )


def monthly_segment_amounts(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    rows = accepted_rows(summed_rows(fact), status).where(F.col("transaction_happened_at").isNotNull())
    month = F.trunc(F.to_date("transaction_happened_at"), "month").alias("month")
    return rows.groupBy("store_type", "store_country", month).agg(
        _count(), _sum_amount()
    )


def _performance_measures(status: str) -> list[Column]:
    accepted = has_status("transaction_status", status)
    return [
        _count(),
        F.sum(F.when(accepted, F.col("num_rows")).otherwise(0)).alias("accepted_transactions"),
        F.sum(F.when(accepted, F.col("amount_sum"))).alias("accepted_amount"),
        F.sum(F.when(in_statuses("transaction_status", REFUSAL_STATUSES), F.col("num_rows")).otherwise(0)).alias("refused_or_cancelled"),
    ]


def owner_performance(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    """Per merchant: stores, devices, volumes, accepted amount and refusals."""
    return summed_rows(fact).groupBy("customer_id").agg(
        F.count_distinct("store_id").alias("num_stores"),
        F.count_distinct("device_id").alias("num_devices"),
        *_performance_measures(status),
    )


def store_performance(fact: DataFrame, status: str = ACCEPTED) -> DataFrame:
    return summed_rows(fact).groupBy("store_id").agg(
        F.count_distinct("device_id").alias("num_devices"),
        *_performance_measures(status),
        F.min("first_at").alias("first_happened_at"),
        F.max("last_at").alias("last_happened_at"),
    )


def abnormal_refusals(
    fact: DataFrame,
    key: str,
    min_rows: int = 20,
    min_z: float = 3.0,
    statuses: tuple[str, ...] = REFUSAL_STATUSES,
) -> DataFrame:
    """Groups of `key` whose refusal share is abnormally high against the overall share.

    Per group, n rows and `bad` refused-or-cancelled rows; p is the overall share over
    rows with a non-NULL key. z = (bad - n p) / sqrt(n p (1 - p)) is the binomial
    z-score; groups with n >= min_rows and z >= min_z are reported. The overall share is
    added up from the groups, whose shuffle it reuses; no row is reported when p is 0 or 1.
    """
    rows = summed_rows(fact).where(F.col(key).isNotNull())
    bad = F.when(in_statuses("transaction_status", statuses), F.col("num_rows")).otherwise(0)
    groups = rows.groupBy(key).agg(_count("n"), F.sum(bad).alias("bad"))
    p = groups.agg(F.try_divide(F.sum("bad").cast(T.DoubleType()), F.sum("n")).alias("p")).scalar()
    n = F.col("n").cast(T.DoubleType())
    z = (F.col("bad") - n * p) / F.sqrt(n * p * (F.lit(1.0) - p))
    return (
        groups.withColumn("_p", p)
        .where((F.col("_p") > 0) & (F.col("_p") < 1) & (F.col("n") >= min_rows))
        .select(key, "n", "bad", (F.col("bad") / n).alias("bad_rate"), z.alias("z"))
        .where(F.col("z") >= min_z)
    )


def _summed(spark: SparkSession, root: str, *by: str, per_day: bool = False) -> DataFrame:
    summed = summed_by_device(read_transactions(spark, root), *by, per_day=per_day)
    return with_store(summed, read_devices(spark, root), read_stores(spark, root))


def sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """What product reports need of the fact table; no join gives any of it."""
    sold = {"status": "transaction_status", "amount": "transaction_amount", "happened_at": "transaction_happened_at"}
    return read_transactions(spark, root).withColumnsRenamed(sold)


def top_stores_query(spark: SparkSession, root: str) -> DataFrame:
    return top_stores(_summed(spark, root))


def top_products_query(spark: SparkSession, root: str) -> DataFrame:
    return top_products(sales_rows(spark, root))


def avg_amount_by_segment_query(spark: SparkSession, root: str) -> DataFrame:
    return avg_amount_by_segment(_summed(spark, root))


def device_share_query(spark: SparkSession, root: str) -> DataFrame:
    return device_share(_summed(spark, root))


def top_stores_by_status_query(spark: SparkSession, root: str) -> DataFrame:
    return top_stores_by_status(_summed(spark, root))


def top_products_by_status_query(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_status(sales_rows(spark, root))


def device_share_by_status_query(spark: SparkSession, root: str) -> DataFrame:
    return device_share_by_status(_summed(spark, root))


def device_share_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    return device_share_by_country(_summed(spark, root))


def avg_amount_by_segment_and_status_query(spark: SparkSession, root: str) -> DataFrame:
    return avg_amount_by_segment_and_status(_summed(spark, root))


def avg_store_total_by_segment_query(spark: SparkSession, root: str) -> DataFrame:
    return avg_store_total_by_segment(_summed(spark, root))


def top_owners_query(spark: SparkSession, root: str) -> DataFrame:
    return top_owners(_summed(spark, root))


def top_stores_per_country_query(spark: SparkSession, root: str) -> DataFrame:
    return top_stores_per_country(_summed(spark, root))


def top_products_per_store_type_query(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_store_type(_summed(spark, root, "product_sku"))


def daily_store_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_store_totals(_summed(spark, root, per_day=True))


def monthly_segment_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_segment_amounts(_summed(spark, root, per_day=True))


def owner_performance_query(spark: SparkSession, root: str) -> DataFrame:
    return owner_performance(_summed(spark, root))


def store_performance_query(spark: SparkSession, root: str) -> DataFrame:
    return store_performance(_summed(spark, root))


def abnormal_refusal_devices_query(spark: SparkSession, root: str) -> DataFrame:
    return abnormal_refusals(summed_by_device(read_transactions(spark, root)), "device_id")


def abnormal_refusal_stores_query(spark: SparkSession, root: str) -> DataFrame:
    return abnormal_refusals(_summed(spark, root), "store_id")


def abnormal_refusal_owners_query(spark: SparkSession, root: str) -> DataFrame:
    return abnormal_refusals(_summed(spark, root), "customer_id")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB). `flat` is the fact table; rounding uses integer arithmetic
# because DuckDB's decimal division returns a double.


def sql_round_ratio(num: str, den: str, places: int, precision: int) -> str:
    """DuckDB text for num / den rounded half away from zero (integers, den > 0)."""
    scale = 10**places
    q = f"(sign({num}) * ((2 * {scale} * abs({num}) + {den}) // (2 * {den})))"
    if places == 0:
        value = f"CAST({q} AS DECIMAL({precision},0))"
    else:
        value = f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({1 / scale} AS DECIMAL(38,{places})) AS DECIMAL({precision},{places}))"
    return f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE {value} END)"


def with_flat(body: str) -> str:
    return f"WITH flat AS ({TRANSACTIONS_FLAT_SQL})\n{body}"


TOP_STORES_SQL = with_flat("""
SELECT store_id, CAST(sum(transaction_amount) AS BIGINT) AS total_amount
FROM flat WHERE transaction_status = 'accepted'
GROUP BY store_id
ORDER BY total_amount DESC NULLS FIRST, store_id ASC NULLS LAST
LIMIT 10
""")

TOP_PRODUCTS_SQL = with_flat("""
SELECT product_sku, count(*) AS num_sold
FROM flat WHERE transaction_status = 'accepted'
GROUP BY product_sku
ORDER BY num_sold DESC, product_sku ASC NULLS LAST
LIMIT 10
""")

AVG_AMOUNT_BY_SEGMENT_SQL = with_flat(f"""
SELECT store_type, store_country,
       {sql_round_ratio("sum(transaction_amount)", "count(transaction_amount)", 2, 12)} AS avg_amount
FROM flat WHERE transaction_status = 'accepted'
GROUP BY store_type, store_country
""")

DEVICE_SHARE_SQL = with_flat(f"""
SELECT device_type, num_transactions, total_transactions,
       {sql_round_ratio("num_transactions", "total_transactions", 2, 3)} AS percent_transactions
FROM (
  SELECT device_type, count(*) AS num_transactions,
         (SELECT count(*) FROM flat WHERE transaction_status = 'accepted') AS total_transactions
  FROM flat WHERE transaction_status = 'accepted' GROUP BY device_type
)
ORDER BY num_transactions DESC
""")

TOP_STORES_BY_STATUS_SQL = with_flat("""
SELECT transaction_status, store_id, total_amount FROM (
  SELECT transaction_status, store_id, CAST(sum(transaction_amount) AS BIGINT) AS total_amount,
         row_number() OVER (PARTITION BY transaction_status
                            ORDER BY sum(transaction_amount) DESC NULLS FIRST, store_id ASC NULLS LAST) AS rn
  FROM flat GROUP BY transaction_status, store_id
) WHERE rn <= 10
""")

TOP_PRODUCTS_BY_STATUS_SQL = with_flat("""
SELECT transaction_status, product_sku, num_sold FROM (
  SELECT transaction_status, product_sku, count(*) AS num_sold,
         row_number() OVER (PARTITION BY transaction_status
                            ORDER BY count(*) DESC, product_sku ASC NULLS LAST) AS rn
  FROM flat GROUP BY transaction_status, product_sku
) WHERE rn <= 10
""")

DEVICE_SHARE_BY_STATUS_SQL = with_flat(f"""
SELECT transaction_status, device_type, num_transactions, total_transactions,
       {sql_round_ratio("num_transactions", "total_transactions", 2, 3)} AS percent_transactions
FROM (
  SELECT transaction_status, device_type, count(*) AS num_transactions,
         CAST(sum(count(*)) OVER (PARTITION BY transaction_status) AS BIGINT) AS total_transactions
  FROM flat GROUP BY transaction_status, device_type
)
""")

DEVICE_SHARE_BY_COUNTRY_SQL = with_flat(f"""
SELECT store_country, device_type, num_transactions, total_transactions,
       {sql_round_ratio("num_transactions", "total_transactions", 2, 3)} AS percent_transactions
FROM (
  SELECT store_country, device_type, count(*) AS num_transactions,
         CAST(sum(count(*)) OVER (PARTITION BY store_country) AS BIGINT) AS total_transactions
  FROM flat WHERE transaction_status = 'accepted' GROUP BY store_country, device_type
)
""")

AVG_AMOUNT_BY_SEGMENT_AND_STATUS_SQL = with_flat(f"""
SELECT transaction_status, store_type, store_country, count(*) AS num_transactions,
       {sql_round_ratio("sum(transaction_amount)", "count(transaction_amount)", 2, 12)} AS avg_amount
FROM flat GROUP BY transaction_status, store_type, store_country
""")

AVG_STORE_TOTAL_BY_SEGMENT_SQL = with_flat(f"""
SELECT store_type, store_country, count(*) AS num_stores,
       {sql_round_ratio("sum(store_total)", "count(store_total)", 2, 22)} AS avg_store_total
FROM (
  SELECT store_type, store_country, store_id, sum(transaction_amount) AS store_total
  FROM flat WHERE transaction_status = 'accepted'
  GROUP BY store_type, store_country, store_id
) WHERE store_total IS NOT NULL
GROUP BY store_type, store_country
""")

TOP_OWNERS_SQL = with_flat("""
SELECT customer_id, CAST(sum(transaction_amount) AS BIGINT) AS total_amount,
       count(DISTINCT store_id) AS num_stores
FROM flat WHERE transaction_status = 'accepted'
GROUP BY customer_id
ORDER BY total_amount DESC NULLS FIRST, customer_id ASC NULLS LAST
LIMIT 10
""")

TOP_STORES_PER_COUNTRY_SQL = with_flat("""
SELECT store_country, CAST(rn AS INTEGER) AS rank, store_id, total_amount FROM (
  SELECT store_country, store_id, CAST(sum(transaction_amount) AS BIGINT) AS total_amount,
         row_number() OVER (PARTITION BY store_country
                            ORDER BY sum(transaction_amount) DESC NULLS FIRST, store_id ASC NULLS LAST) AS rn
  FROM flat WHERE transaction_status = 'accepted' GROUP BY store_country, store_id
) WHERE rn <= 3
""")

TOP_PRODUCTS_PER_STORE_TYPE_SQL = with_flat("""
SELECT store_type, CAST(rn AS INTEGER) AS rank, product_sku, num_sold FROM (
  SELECT store_type, product_sku, count(*) AS num_sold,
         row_number() OVER (PARTITION BY store_type
                            ORDER BY count(*) DESC, product_sku ASC NULLS LAST) AS rn
  FROM flat WHERE transaction_status = 'accepted' GROUP BY store_type, product_sku
) WHERE rn <= 5
""")

DAILY_STORE_TOTALS_SQL = with_flat("""
SELECT store_id, CAST(transaction_happened_at AS DATE) AS day, count(*) AS num_transactions,
       CAST(sum(transaction_amount) AS BIGINT) AS total_amount
FROM flat WHERE transaction_status = 'accepted' AND transaction_happened_at IS NOT NULL
GROUP BY store_id, CAST(transaction_happened_at AS DATE)
""")

MONTHLY_SEGMENT_AMOUNTS_SQL = with_flat("""
SELECT store_type, store_country, CAST(date_trunc('month', transaction_happened_at) AS DATE) AS month,
       count(*) AS num_transactions, CAST(sum(transaction_amount) AS BIGINT) AS total_amount
FROM flat WHERE transaction_status = 'accepted' AND transaction_happened_at IS NOT NULL
GROUP BY store_type, store_country, CAST(date_trunc('month', transaction_happened_at) AS DATE)
""")

_PERFORMANCE_SQL = """
       count(*) AS num_transactions,
       count(*) FILTER (WHERE transaction_status = 'accepted') AS accepted_transactions,
       CAST(sum(transaction_amount) FILTER (WHERE transaction_status = 'accepted') AS BIGINT) AS accepted_amount,
       count(*) FILTER (WHERE transaction_status IN ('refused', 'cancelled')) AS refused_or_cancelled"""

OWNER_PERFORMANCE_SQL = with_flat(f"""
SELECT customer_id, count(DISTINCT store_id) AS num_stores, count(DISTINCT device_id) AS num_devices,
{_PERFORMANCE_SQL}
FROM flat GROUP BY customer_id
""")

STORE_PERFORMANCE_SQL = with_flat(f"""
SELECT store_id, count(DISTINCT device_id) AS num_devices,
{_PERFORMANCE_SQL},
       min(transaction_happened_at) AS first_happened_at, max(transaction_happened_at) AS last_happened_at
FROM flat GROUP BY store_id
""")


def abnormal_refusals_sql(key: str) -> str:
    return with_flat(f"""
, g AS (
  SELECT {key}, count(*) AS n,
         count(*) FILTER (WHERE transaction_status IN ('refused', 'cancelled')) AS bad
  FROM flat WHERE {key} IS NOT NULL GROUP BY {key}
), p AS (SELECT CAST(sum(bad) AS DOUBLE) / sum(n) AS p FROM g)
SELECT {key}, n, bad, CAST(bad AS DOUBLE) / n AS bad_rate,
       (bad - n * p) / sqrt(n * p * (1 - p)) AS z
FROM g, p
WHERE p > 0 AND p < 1 AND n >= 20 AND (bad - n * p) / sqrt(n * p * (1 - p)) >= 3
""")


ABNORMAL_REFUSAL_DEVICES_SQL = abnormal_refusals_sql("device_id")
ABNORMAL_REFUSAL_STORES_SQL = abnormal_refusals_sql("store_id")
ABNORMAL_REFUSAL_OWNERS_SQL = abnormal_refusals_sql("customer_id")


# ---------------------------------------------------------------------------------
# Additive rollups: the accepted-row measures behind questions 1 to 4, kept per group so
# a job can update them from changed rows instead of rescanning the fact table.

ROLLUP_KEYS = {
    "store_totals": ("store_id",),
    "sku_counts": ("product_sku",),
    "segment_sums": ("store_type", "store_country"),
    "device_counts": ("device_type",),
}


def accepted_contributions(fact: DataFrame, sign: int, status: str = ACCEPTED) -> DataFrame:
    """Each accepted row's contribution to the rollups, signed (+1 to add, -1 to remove)."""
    keys = sorted({k for ks in ROLLUP_KEYS.values() for k in ks})
    amount = F.col("transaction_amount").cast(T.DecimalType(38, 0))
    return accepted_rows(fact, status).select(
        *keys,
        F.lit(sign).cast(T.LongType()).alias("rows"),
        (amount * F.lit(sign)).cast(T.DecimalType(38, 0)).alias("amount_sum"),
        F.when(amount.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast(T.LongType()).alias("amounts"),
    )


def merge_rollup(current: DataFrame, contributions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rollup after adding signed contributions; groups left with no rows disappear."""
    measures = [
        F.sum("rows").cast(T.LongType()).alias("rows"),
        F.sum("amount_sum").cast(T.DecimalType(38, 0)).alias("amount_sum"),
        F.sum("amounts").cast(T.LongType()).alias("amounts"),
    ]
    delta = contributions.groupBy(*keys).agg(*measures)
    return current.select(*keys, "rows", "amount_sum", "amounts").unionByName(delta).groupBy(*keys).agg(*measures).where(
        F.col("rows") != 0
    )


def _rollup_total() -> Column:
    # NULL when the group has no non-NULL amount, as a SUM over the rows would be.
    return F.when(F.col("amounts") > 0, F.col("amount_sum").cast(T.LongType())).alias("total_amount")


def top_stores_from_rollup(store_totals: DataFrame, k: int = 10) -> DataFrame:
    return top_k(store_totals.select("store_id", _rollup_total()), measure_order("total_amount", ["store_id"]), k)


def top_products_from_rollup(sku_counts: DataFrame, k: int = 10) -> DataFrame:
    counts = sku_counts.select("product_sku", F.col("rows").alias("num_sold"))
    return top_k(counts, measure_order("num_sold", ["product_sku"]), k)


def avg_amount_from_rollup(segment_sums: DataFrame) -> DataFrame:
    return segment_sums.select(
        "store_type", "store_country", ratio_half_up("amount_sum", "amounts", 2, 12).alias("avg_amount")
    )


def device_share_from_rollup(device_counts: DataFrame) -> DataFrame:
    counts = device_counts.select("device_type", F.col("rows").alias("num_transactions"))
    total = counts.agg(F.sum("num_transactions")).scalar()
    return counts.select("device_type", "num_transactions", total.alias("total_transactions")).withColumn(
        "percent_transactions", ratio_half_up("num_transactions", "total_transactions", 2, 3)
    )
