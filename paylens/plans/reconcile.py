"""Audit of the fact table against what its source last delivered.

The upsert ignores some changes (a product code or device that is corrected later, a value that
becomes NULL) and skips broken batches whole. This lists what the fact table therefore lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans.replay import REPLAY_SQL, replay
from paylens.sources.tables import read_batches, read_transactions

#: The compared columns, by their names in the source, and where the fact table has them.
COMPARED = {
    "device_id": "device_id",
    "product_name1": "product_name1",
    "product_sku": "product_sku",
    "product_name2": "product_name2",
    "amount": "transaction_amount",
    "status": "transaction_status",
    "created_at": "transaction_created_at",
    "happened_at": "transaction_happened_at",
}


def reconcile_facts(fact: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per delivered id and column whose stored value is in none of the id's last delivered rows.

    An id's last delivery is the latest batch that holds it, even if that was rejected; it may hold
    the id several times. NULL equals NULL. An id that the fact table lacks gives one row, named `id`.
    """
    stored = fact.select("transaction_id", *[F.col(c).alias(f"stored_{name}") for name, c in COMPARED.items()])
    delivered = batches.where(F.col("id").isNotNull()).select("id", "batch_date", *COMPARED)
    both = delivered.join(stored, F.col("id") == F.col("transaction_id"), "left")
    # rows of a batch are reduced to one flag per column before the latest batch is picked
    agrees = [F.max(F.col(name).eqNullSafe(F.col(f"stored_{name}"))).alias(name) for name in COMPARED]
    per_batch = both.groupBy("id", "batch_date").agg(F.max(F.col("transaction_id").isNotNull()).alias("known"), *agrees)
    last = per_batch.groupBy("id").agg(
        F.max("batch_date").alias("delivered_on"), F.max_by(F.struct("known", *COMPARED), "batch_date").alias("last")
    )
    differing = F.filter(F.array(*[F.when(~F.col(f"last.{name}"), F.lit(name)) for name in COMPARED]), F.isnotnull)
    names = F.when(F.col("last.known"), differing).otherwise(F.array(F.lit("id")))
    return last.select(F.col("id").alias("transaction_id"), F.explode(names).alias("column_name"), "delivered_on")


def reconcile_facts_query(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the fact table as it stands after the extract and every batch in `root`."""
    batches = read_batches(spark, root)
    carried = [c for c in COMPARED if c not in ("amount", "status", "created_at")]
    history = replay(read_transactions(spark, root), batches, carried, only=batches.select("id"))
    stored, first = F.col("state"), F.col("first")
    columns = [(first if name in carried else stored)[name].alias(column) for name, column in COMPARED.items()]
    return reconcile_facts(history.folded.select(F.col("id").alias("transaction_id"), *columns), batches)


# Reference SQL (DuckDB): each column compared on its own with the rows of the last delivery.
RECONCILE_FACTS_SQL = REPLAY_SQL + """
, latest AS (SELECT id, max(batch_date) AS delivered_on FROM transaction_batches WHERE id IS NOT NULL GROUP BY id)
SELECT id AS transaction_id, 'id' AS column_name, delivered_on
FROM latest WHERE id NOT IN (SELECT transaction_id FROM fact)
""" + "".join(
    f"""UNION ALL
SELECT l.id, '{name}', l.delivered_on FROM latest l JOIN fact f ON f.transaction_id = l.id
WHERE NOT EXISTS (SELECT 1 FROM transaction_batches b
  WHERE b.id = l.id AND b.batch_date = l.delivered_on AND b.{name} IS NOT DISTINCT FROM f.{column})
"""
    for name, column in COMPARED.items()
)
