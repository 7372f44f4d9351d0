"""How long devices stay quiet between payments.

A device's payments are a sequence, and one always-on terminal may hold a tenth of all rows. So
the sequence is cut by day: within a day the next payment is the next row, and a day's last
payment is followed by the first one of the device's next day with payments, which a table of
one row per device and day gives. No task ever holds a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import whole_seconds
from paylens.sources.tables import read_transactions


def quiet_devices(transactions: DataFrame) -> DataFrame:
    """Per payment with a device and a time, when the device's next one came and the whole seconds until then.

    Payments at one time are in order of their ids. A device's last payment is still quiet: its
    seconds run to the latest payment of all.
    """
    timed = transactions.where(F.col("device_id").isNotNull() & F.col("happened_at").isNotNull()).select(
        F.col("id").alias("transaction_id"), "device_id", F.col("happened_at").alias("quiet_from"), F.to_date("happened_at").alias("_day")
    )
    days = timed.groupBy("device_id", "_day").agg(F.min("quiet_from").alias("_opens"))
    next_day = F.lead("_opens").over(Window.partitionBy("device_id").orderBy("_day"))
    days = days.select("device_id", "_day", next_day.alias("_next_day"))
    within = F.lead("quiet_from").over(Window.partitionBy("device_id", "_day").orderBy("quiet_from", "transaction_id"))
    rows = timed.withColumn("_within", within).join(days, ["device_id", "_day"])
    latest = timed.agg(F.max("quiet_from")).scalar()
    found = rows.withColumn("quiet_until", F.coalesce("_within", "_next_day")).withColumn("_latest", latest)
    return found.select(
        "transaction_id",
        "device_id",
        "quiet_from",
        "quiet_until",
        F.col("quiet_until").isNull().alias("still_quiet"),
        whole_seconds("quiet_from", F.coalesce("quiet_until", "_latest")).alias("quiet_seconds"),
    )


def quiet_devices_query(spark: SparkSession, root: str) -> DataFrame:
    return quiet_devices(read_transactions(spark, root))


# Reference SQL (DuckDB): one window over each whole device.
QUIET_DEVICES_SQL = """
SELECT id AS transaction_id, device_id, happened_at AS quiet_from, lead(happened_at) OVER w AS quiet_until,
       lead(happened_at) OVER w IS NULL AS still_quiet,
       CAST(floor((epoch_us(coalesce(lead(happened_at) OVER w, max(happened_at) OVER ())) - epoch_us(happened_at)) / 1000000) AS BIGINT)
         AS quiet_seconds
FROM staging_transactions WHERE device_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY happened_at, id)
"""
