"""Stretches in which a device's payments failed one after another.

All rows of a streak have the same number of other rows of their device before them, so that
number names the streak. It is the sum of a count within the day and one over the device's earlier
days, which a table of one row per device and day gives. No task ever holds a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import in_statuses
from paylens.sources.tables import read_transactions


def refusal_streaks(transactions: DataFrame) -> DataFrame:
    """One row per longest run of refused or cancelled payments of a device, also for a single one.

    Payments go by their time and then by id; those without a device or a time don't count. Any
    other status ends a streak, NULL included. `ongoing` streaks end with the device's last payment.
    """
    timed = transactions.where(F.col("device_id").isNotNull() & F.col("happened_at").isNotNull()).select(
        "id", "device_id", "happened_at", "amount", F.to_date("happened_at").alias("day"), in_statuses("status").alias("failed")
    )
    within = Window.partitionBy("device_id", "day").orderBy("happened_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        timed.withColumn("passed", F.count_if(~F.col("failed")).over(within))
        .where("failed")
        .groupBy("device_id", "day", "passed")
        .agg(
            F.min(F.struct("happened_at", "id")).alias("first"),
            F.max("happened_at").alias("ended_at"),
            F.count(F.lit(1)).alias("num_failed"),
            F.sum("amount").alias("failed_amount"),
        )
    )
    device = Window.partitionBy("device_id")
    sofar = F.sum("passed_in_day").over(device.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    days = timed.groupBy("device_id", "day").agg(F.count_if(~F.col("failed")).alias("passed_in_day"))
    days = days.select("device_id", "day", (sofar - F.col("passed_in_day")).alias("earlier"), F.sum("passed_in_day").over(device).alias("all_passed"))
    streaks = (
        pieces.join(days, ["device_id", "day"])
        .groupBy("device_id", (F.col("earlier") + F.col("passed")).alias("before"), "all_passed")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("num_failed").alias("num_failed"),
            F.sum("failed_amount").alias("failed_amount"),
        )
    )
    return streaks.select(
        "device_id",
        F.col("first.id").alias("first_transaction_id"),
        F.col("first.happened_at").alias("started_at"),
        "ended_at",
        "num_failed",
        "failed_amount",
        (F.col("before") == F.col("all_passed")).alias("ongoing"),
    )


def refusal_streaks_query(spark: SparkSession, root: str) -> DataFrame:
    return refusal_streaks(read_transactions(spark, root))


# Reference SQL (DuckDB): windows over each whole device.
REFUSAL_STREAKS_SQL = """
WITH rows AS (
  SELECT *, coalesce(status IN ('refused', 'cancelled'), false) AS failed,
         row_number() OVER (PARTITION BY device_id ORDER BY happened_at, id) AS n,
         count(*) OVER (PARTITION BY device_id) AS last_n
  FROM staging_transactions WHERE device_id IS NOT NULL AND happened_at IS NOT NULL
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY device_id, failed ORDER BY n) AS run FROM rows
)
SELECT device_id, arg_min(id, n) AS first_transaction_id, min(happened_at) AS started_at, max(happened_at) AS ended_at,
       count(*) AS num_failed, CAST(sum(amount) AS BIGINT) AS failed_amount, max(n) = any_value(last_n) AS ongoing
FROM runs WHERE failed GROUP BY device_id, run
"""
