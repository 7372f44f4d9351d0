"""Recover the days that the daily job rejected.

A batch with a NULL or repeated id is rejected whole, so its sound rows are missing too. The
backfill judges every distinct row of such a batch:

- `null_id`: it has no id;
- `conflict`: the batch holds another row with the same id;
- `superseded`: a later batch that was applied holds the id, so the stored row is newer;
- otherwise it is upserted like any batch row, days in order: `inserted`, `updated` or `unchanged`.

Rows of the first two kinds go to a quarantine table, without card data. The upsert is a run
of the daily job, which also brings the milestones and marts up to date. What was judged is
stored first and the outcomes last, so a stopped backfill is finished by the next one and a
repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.jobs.incremental import BACKFILL, EVENT_TABLE, EVENTS, STAGED_BATCHES, IncrementalRefresh, incremental_refresh
from paylens.plans.replay import REPLAY_SQL
from paylens.session import fresh_dir
from paylens.sources.tables import read_batches, read_devices, read_stores, read_transactions

JUDGED_TABLE, QUARANTINE_TABLE, OUTCOME_TABLE = "backfill_rows", "quarantined_rows", "backfill_outcomes"
QUARANTINED = ("null_id", "conflict")

_FAULT = [T.StructField("copies", T.LongType(), True), T.StructField("fault", T.StringType(), True)]
JUDGED = T.StructType(STAGED_BATCHES.fields + _FAULT)
OUTCOMES = T.StructType(
    [
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("copies", T.LongType(), True),
    ]
)


def judge_rows(batches: DataFrame, rejected: list[dt.date], dates: list[dt.date]) -> DataFrame:
    """The distinct rows of the batches of `dates`, with `copies` and the `fault` that keeps each out, if any.

    `rejected` are all dates whose batch was rejected. Card data counts when rows are compared.
    """
    columns = schemas.column_names(schemas.BATCHES)
    rows = batches.where(F.col("batch_date").isin(dates)).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    variants = rows.where(F.col("id").isNotNull()).groupBy("batch_date", "id").agg(F.count(F.lit(1)).alias("_variants"))
    applied = batches.where(~F.col("batch_date").isin(rejected)).select("id", "batch_date")
    newest = applied.join(rows.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.max("batch_date").alias("_newest"))
    fault = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("_variants") > 1, "conflict")
        .when(F.col("_newest") > F.col("batch_date"), "superseded")
    )
    judged = rows.join(variants, ["batch_date", "id"], "left").join(newest, "id", "left")
    return judged.withColumn("fault", fault).select(*schemas.column_names(JUDGED))


def backfill_rejected(job: IncrementalRefresh, batches: DataFrame) -> DataFrame:
    """Backfill every rejected batch of the daily job that hasn't been; the outcomes of all backfills.

    `batches` is the source of the batches, since the job stages them without the card data
    that tells some rows apart.
    """
    job.ensure_tables()
    job.resume_unfinished()
    store, rejected = job.store, job.rejected_dates()
    finished = {v for v, _ in store.versions(OUTCOME_TABLE)}
    begun = [v for v, _ in store.versions(JUDGED_TABLE) if v not in finished]
    done = {r[0] for r in store.read_appended(JUDGED_TABLE, JUDGED).select("batch_date").distinct().collect()}
    if dates := [d for d in rejected if d not in done]:
        begun.append(f"v={len(finished) + len(begun):08d}")
        store.write(judge_rows(batches, rejected, dates), JUDGED_TABLE, begun[-1])
    for v in begun:
        _finish(job, v)
    return store.read_appended(OUTCOME_TABLE, OUTCOMES)


def _finish(job: IncrementalRefresh, v: str) -> None:
    judged, name = job.store.read_version(JUDGED_TABLE, v, JUDGED), f"{BACKFILL}{v[2:]}"
    if not job.store.has(QUARANTINE_TABLE, v):
        job.store.write(judged.where(F.col("fault").isin(*QUARANTINED)), QUARANTINE_TABLE, v)
    sound = judged.where(F.col("fault").isNull())
    days = [r[0] for r in sound.select("batch_date").distinct().collect()]
    outcomes = judged.select("batch_date", F.col("id").alias("transaction_id"), F.col("fault").alias("outcome"), "copies")
    if days:
        if job.run_named(name) is None:
            job.catch_up(days, sound.select(*schemas.column_names(STAGED_BATCHES)), name)
        events = job.store.read_version(EVENT_TABLE, job.run_named(name), EVENTS)
        upserted = events.select("batch_date", F.col("id").alias("transaction_id"), F.col("outcome").alias("_outcome"))
        found = outcomes.where("outcome IS NULL").drop("outcome").join(upserted, ["batch_date", "transaction_id"])
        outcomes = outcomes.where("outcome IS NOT NULL").unionByName(found.withColumnRenamed("_outcome", "outcome"))
    job.store.write(outcomes.select(*schemas.column_names(OUTCOMES)), OUTCOME_TABLE, v)


def backfill_rejected_batches_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job in a fresh warehouse, then backfill what it rejected; what became of each row."""
    batches = read_batches(spark, root)
    sources = read_devices(spark, root), read_stores(spark, root)
    job = incremental_refresh(spark, read_transactions(spark, root), batches, *sources, fresh_dir(spark, "backfill"))
    return backfill_rejected(job, batches)


# Reference SQL (DuckDB): sound rows are folded one by one onto the final facts.
_BACKFILL_CHANGED = "coalesce(r.created_at <> x.created_at OR r.amount <> x.amount OR r.status <> x.status, false)"
BACKFILL_REJECTED_BATCHES_SQL = REPLAY_SQL + f"""
, distinct_rows AS (
  SELECT b.*, count(*) AS copies FROM transaction_batches b
  WHERE batch_date IN (SELECT batch_date FROM status WHERE NOT applied) GROUP BY ALL
), judged AS (
  SELECT d.*, CASE WHEN id IS NULL THEN 'null_id'
    WHEN count(*) OVER (PARTITION BY batch_date, id) > 1 THEN 'conflict'
    WHEN EXISTS (SELECT 1 FROM versions v JOIN status s ON s.run_seq = v.run_seq
                 WHERE v.id = d.id AND s.batch_date > d.batch_date) THEN 'superseded' END AS fault
  FROM distinct_rows d
), sound AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date) AS k FROM judged WHERE fault IS NULL
), repaired AS (
  SELECT id, 0 AS k, NULL AS outcome, created_at, amount, status FROM final
  UNION ALL SELECT x.id, 1, 'inserted', x.created_at, x.amount, x.status FROM sound x
  WHERE x.k = 1 AND x.id NOT IN (SELECT id FROM final)
  UNION ALL SELECT x.id, x.k, CASE WHEN {_BACKFILL_CHANGED} THEN 'updated' ELSE 'unchanged' END,
    CASE WHEN {_BACKFILL_CHANGED} THEN x.created_at ELSE r.created_at END,
    CASE WHEN {_BACKFILL_CHANGED} THEN x.amount ELSE r.amount END,
    CASE WHEN {_BACKFILL_CHANGED} THEN x.status ELSE r.status END
  FROM repaired r JOIN sound x ON x.id = r.id AND x.k = r.k + 1
)
SELECT batch_date, id AS transaction_id, fault AS outcome, copies FROM judged WHERE fault IS NOT NULL
UNION ALL SELECT s.batch_date, s.id, r.outcome, s.copies FROM sound s JOIN repaired r ON r.id = s.id AND r.k = s.k
"""
