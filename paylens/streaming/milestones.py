"""Write-once milestones and the continuous refresh, driven by streams of files.

Both keep their state in stored tables rather than in the streaming state store, and do
their work in `foreachBatch`, where each micro-batch is an ordinary DataFrame:

- Milestones. Per micro-batch, the new timed rows of stores without a milestone are
  pooled with the stored candidates (at most the first five rows of each unfinished
  store so far) and ranked per store with `row_number() <= 5`, which Catalyst limits per
  partition before the shuffle, so a hot store never gathers all of its rows in a task.
  Stores with five rows get their milestone, written once; the others' first rows become
  the next candidates. A store's first five rows over all rows seen so far are the first
  five of its previous first five plus the new rows, so this equals ranking everything
  seen so far.
- Continuous refresh. Micro-batches are staged as they arrive. When everything available has
  been read, the daily job applies the staged batch dates whole and in ascending order, so it
  doesn't matter how a date's rows were spread over files or in which order those came.

Every write is a version named by the epoch; a replayed epoch finds its versions
committed and skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.jobs.incremental import IncrementalRefresh
from paylens.operators.keys import exclude_finished
from paylens.plans.facts import enrich
from paylens.plans.milestones import MILESTONE_N, first_rows_per_store, milestones_from_ranked
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import read_devices, read_stores, read_transactions
from paylens.streaming.marts import epoch_version
from paylens.streaming.sources import table_stream

CLOCK = "transaction_happened_at"
_ARRIVED = "micro_batches"
_CANDIDATE_COLUMNS = ("store_id", "customer_id", "transaction_id", CLOCK)


class StreamMilestones:
    """Milestone state in a table store: `milestones` (append-only) and `candidates`."""

    def __init__(self, spark: SparkSession, work: str, n: int = MILESTONE_N):
        self.spark = spark
        self.n = n
        self.store = TableStore(spark, f"{work}/state")
        self.candidate_schema = T.StructType([f for f in schemas.FACT_PUBLIC.fields if f.name in _CANDIDATE_COLUMNS])

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        v = epoch_version(epoch_id)
        if self.store.has("candidates", v):
            return
        new = batch.where(F.col("store_id").isNotNull() & F.col(CLOCK).isNotNull()).select(*_CANDIDATE_COLUMNS)
        done = self.store.read_appended("milestones", schemas.MILESTONES, before=v)
        previous = self.store.read("candidates", self.candidate_schema, before=v)
        pool = exclude_finished(previous.unionByName(new), done, "store_id")
        ranked = first_rows_per_store(pool, CLOCK, self.n)
        if not self.store.has("milestones", v):
            self.store.write(milestones_from_ranked(ranked, CLOCK, self.n), "milestones", v)
        finished = self.store.read_version("milestones", v, schemas.MILESTONES).select("store_id")
        open_rows = ranked.join(finished, "store_id", "left_anti").select(*_CANDIDATE_COLUMNS)
        self.store.write(open_rows, "candidates", v)

    def milestones(self) -> DataFrame:
        return self.store.read_appended("milestones", schemas.MILESTONES)


def stream_milestones(spark: SparkSession, fact_stream: DataFrame, work: str, n: int = MILESTONE_N) -> DataFrame:
    state = StreamMilestones(spark, work, n)
    query = (
        fact_stream.writeStream.foreachBatch(state.process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.milestones()


def stream_milestones_query(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, root, "staging_transactions", schemas.TRANSACTIONS)
    fact = enrich(stream, read_devices(spark, root), read_stores(spark, root))
    return stream_milestones(spark, fact, fresh_dir(spark, "stream_milestones"))


def continuous_refresh(spark: SparkSession, batch_stream: DataFrame, job: IncrementalRefresh, work: str) -> IncrementalRefresh:
    """Apply what has arrived on `batch_stream` as runs of the daily job.

    Micro-batches are only staged. Once everything available has been read, its batch dates
    are applied whole and in order, however their rows were spread over files. Rows for a date
    that an earlier call applied are upserted as a further run of that date.

    The run is named after the stream and its last micro-batch. After a stop it is
    finished first, and only what came later is applied then: nothing twice, nothing skipped.
    """
    arrived = TableStore(spark, f"{work}/arrived")

    def stage(batch: DataFrame, epoch_id: int) -> None:
        if not arrived.has(_ARRIVED, f"{epoch_id:012d}"):
            arrived.write(batch, _ARRIVED, f"{epoch_id:012d}")

    query = (
        batch_stream.writeStream.foreachBatch(stage)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    job.ensure_tables()
    job.resume_unfinished()
    stream = str(query.id)  # kept in the checkpoint, so the same after a restart
    done = job.arrived_upto(stream)
    new = [(v, path) for v, path in arrived.versions(_ARRIVED) if v > done]
    if new:
        rows = spark.read.schema(batch_stream.schema).parquet(*[path for _, path in new])
        job.apply_arrivals(rows, stream, new[-1][0])
    return job


def continuous_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """First extract applied as a run, then the batch files as a stream; the final fact table."""
    work = fresh_dir(spark, "continuous_refresh")
    job = IncrementalRefresh(spark, f"{work}/warehouse", read_devices(spark, root), read_stores(spark, root))
    job.ensure_tables()
    job.apply(None, read_transactions(spark, root))
    stream = table_stream(spark, root, "transaction_batches", schemas.BATCHES)
    return continuous_refresh(spark, stream, job, work).fact()
