"""Distinct cards per store, kept current as batches arrive.

Each store has a HyperLogLog sketch of the cards it has seen. A run adds the cards of the
transactions it inserted and never reads earlier days' cards again. Sketches hold hashes, so no
card number is stored. A sketch of few cards is small; none exceeds 16 KB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.plans.replay import REPLAY_SQL, history_of
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import read_devices

#: 2^14 registers: a standard error of 0.8%.
PRECISION = 14
SKETCH_TABLE, COUNT_TABLE = "card_sketches", "cards_per_store"

_STORE, _RUN = T.StructField("store_id", T.LongType(), True), T.StructField("run_seq", T.IntegerType(), True)
SKETCHES = T.StructType([_STORE, _RUN, T.StructField("sketch", T.BinaryType(), True)])
COUNTS = T.StructType([T.StructField("batch_date", T.DateType(), True), _STORE, T.StructField("distinct_cards_estimate", T.LongType(), True)])


def add_runs(store: TableStore, inserted: DataFrame) -> None:
    """Add the transactions that new runs inserted: `run_seq`, `batch_date`, `store_id`, `card_number`.

    Runs are numbered in order. Those that an earlier call added are skipped, so repeating a call
    counts nothing twice; the counts are written before the sketches, which mark a call as done.
    Without a store, NULL is one group.
    """
    last = store.read(SKETCH_TABLE, SKETCHES).agg(F.max("run_seq")).first()[0] or 0
    new = inserted.where((F.col("run_seq") > last) & F.col("card_number").isNotNull())
    to = new.agg(F.max("run_seq")).first()[0]
    if to is None:
        return
    version = f"v={to:08d}"
    per_run = new.groupBy("store_id", "run_seq", "batch_date").agg(F.hll_sketch_agg("card_number", F.lit(PRECISION)).alias("sketch"))
    known = store.read(SKETCH_TABLE, SKETCHES).withColumn("batch_date", F.lit(None).cast("date"))
    sofar = Window.partitionBy("store_id").orderBy("run_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = known.unionByName(per_run).withColumn("sketch", F.hll_union_agg("sketch").over(sofar))
    counts = grown.where(F.col("run_seq") > last).select("batch_date", "store_id", F.hll_sketch_estimate("sketch").alias("distinct_cards_estimate"))
    store.write(counts, COUNT_TABLE, version)
    latest = grown.groupBy("store_id").agg(F.max("run_seq").alias("run_seq"), F.max_by("sketch", "run_seq").alias("sketch"))
    store.write(latest, SKETCH_TABLE, version)


def cards_per_store(store: TableStore) -> DataFrame:
    """Per run and store that it brought cards to, the estimated number of distinct cards so far."""
    return store.read_appended(COUNT_TABLE, COUNTS)


def inserted_cards(spark: SparkSession, root: str) -> DataFrame:
    """The card and store of every transaction, with the run that inserted it."""
    history = history_of(spark, root, carried=("device_id", "card_number"))
    first = F.col("first")
    rows = history.folded.select(*[first[c].alias(c) for c in ("run_seq", "device_id", "card_number")])
    stores = read_devices(spark, root).select(F.col("id").alias("device_id"), "store_id")
    days = F.broadcast(history.status.select("run_seq", "batch_date"))  # one row per delivery day
    return rows.join(stores, "device_id", "left").join(days, "run_seq").drop("device_id")


def cards_per_store_daily_query(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, fresh_dir(spark, "card-counts"))
    add_runs(store, inserted_cards(spark, root))
    return cards_per_store(store)


# Reference SQL (DuckDB) with exact counts, which the estimates come close to.
EXACT_CARDS_PER_STORE_SQL = REPLAY_SQL + """
, touched AS (SELECT DISTINCT store_id, insert_run FROM fact WHERE card_number IS NOT NULL)
SELECT s.batch_date, t.store_id, count(DISTINCT f.card_number) AS cards
FROM touched t JOIN status s ON s.run_seq = t.insert_run
JOIN fact f ON f.store_id IS NOT DISTINCT FROM t.store_id AND f.insert_run <= t.insert_run
GROUP BY s.batch_date, t.store_id
"""
