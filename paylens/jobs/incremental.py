"""The daily job: stage a batch, check its keys, upsert the fact table, append new
milestones and rebuild the marts - one run per delivered batch, safe to rerun.

Each run, for one batch (the first extract, then one per batch date in order):

1. stage the devices, the stores and the batch with their fixed schemas, card number and CVV
   dropped before any write; all later steps read these copies, so a source that changes
   during a run, or between a stop and its resumption, can't mix into it;
2. reject it when an id is NULL or repeated: no stored table changes;
3. classify each batch row against the stored facts (inserted / updated / unchanged),
   keep that classification as the run's change log, and write the touched buckets;
4. append the stores that now reach five transactions, over all rows of stores without
   a milestone yet, never revising a written milestone;
5. update the accepted-row rollups from the touched buckets and rebuild the five marts
   from them and the milestone table;
6. record the run (rows in, applied, inserted, updated, unchanged).

Tables live in a `TableStore`: every step writes a new version named by the run and is
published only once Spark has committed it, and every step first checks whether its
version for this run is already committed. Repeating a run, or resuming one that stopped
midway, therefore redoes only the missing steps and ends with the same tables as one
clean run. Each step reads its inputs back from stored tables, which also cuts lineage.

Scale: the fact table is stored in buckets of consecutive transaction ids, and the
current table is the newest committed copy of each bucket. A run reads and rewrites only
the buckets its batch touches (ids are serial, so mostly the newest ones), classifying
the batch against those rows with a semi join that broadcasts the batch when small.
Milestones never scan the fact table: the candidate table keeps every timed row of each
store without a milestone (at most four per store), and only those plus the run's
inserted rows are ranked. The marts are rebuilt in full from small additive rollups
(per store, SKU, segment and device type) that each run updates from its touched
buckets, or, when several dates are applied together, from new and resent rows alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.operators.keys import INSERTED, UNCHANGED, UPDATED, apply_outcomes, classify_batch, exclude_finished, select_ids
from paylens.operators.topk import top_k_per_group
from paylens.plans import replay
from paylens.plans.facts import enrich, enrich_as_of, valid_before
from paylens.plans.history import STORE_HISTORY_SQL, store_versions_query
from paylens.plans.metrics import (
    ROLLUP_KEYS,
    accepted_contributions,
    avg_amount_from_rollup,
    device_share_from_rollup,
    merge_rollup,
    top_products_from_rollup,
    top_stores_from_rollup,
)
from paylens.plans.milestones import MILESTONE_N, avg_days_to_nth
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import empty_table, literal_table, read_batches, read_devices, read_stores, read_transactions

FACT_TABLE = "transactions"
MILESTONE_TABLE = "transaction_rate"
STAGING_TABLE = "staging_transactions"
DEVICE_STAGING, STORE_STAGING = "staging_devices", "staging_stores"
OUTCOME_TABLE = "batch_outcomes"
RUN_TABLE = "load_runs"
CANDIDATE_TABLE = "milestone_candidates"
BUCKET_COLUMN = "id_bucket"
# Transaction ids per fact bucket. Ids are serial, so new rows fill the newest buckets
# and a run rewrites those plus the few older ones its re-sent rows touch.
DEFAULT_BUCKET_WIDTH = 1 << 22
CLOCK = "transaction_happened_at"
CATCH_UP_TABLE = "staging_batches"
_ARRIVALS, BACKFILL = "-arrivals-", "-backfill-"
FOLD_TABLE = "batch_history"
EVENT_TABLE = "batch_events"
RESENT_TABLE = "resent_transactions"
# Files in a bucket from which on a run gathers all of its rows again.
MANY_FILES = 8
_TRIPLE = ("created_at", "amount", "status")

STAGED = T.StructType([f for f in schemas.TRANSACTIONS.fields if f.name not in schemas.SENSITIVE_COLUMNS])

# Every timed row of a store without a milestone (fewer than five per store).
CANDIDATES = T.StructType(
    [f for f in schemas.FACT_PUBLIC.fields if f.name in ("store_id", "customer_id", "transaction_id", CLOCK)]
)

STAGED_BATCHES = T.StructType(STAGED.fields + [T.StructField("batch_date", T.DateType(), True)])

# One applied batch row of a catch-up: its outcome and the values before and after.
EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("old_created_at", schemas.TS, True),
        T.StructField("old_amount", T.IntegerType(), True),
        T.StructField("old_status", T.StringType(), True),
        T.StructField("new_created_at", schemas.TS, True),
        T.StructField("new_amount", T.IntegerType(), True),
        T.StructField("new_status", T.StringType(), True),
    ]
)

# A classified batch row: the enriched row, the stored values it was compared with, and
# whether it was inserted, updated or left unchanged.
_FACT_TYPES = {f.name: f.dataType for f in schemas.FACT_PUBLIC.fields}
OUTCOMES = T.StructType(
    list(schemas.FACT_PUBLIC.fields)
    + [T.StructField(f"old_{c}", _FACT_TYPES[c], True) for c in schemas.UPDATABLE_COLUMNS]
    + [T.StructField("outcome", T.StringType(), True)]
)

RUN_SEQ = T.StructType([T.StructField("batch_date", T.DateType()), T.StructField("run_seq", T.IntegerType())])

RUN_RECORD = T.StructType(
    [
        T.StructField("batch_date", T.DateType(), True),
        T.StructField("rows_in", T.LongType(), True),
        T.StructField("applied", T.BooleanType(), True),
        T.StructField("inserted", T.LongType(), True),
        T.StructField("updated", T.LongType(), True),
        T.StructField("unchanged", T.LongType(), True),
    ]
)

# The marts rebuilt after every run: four from the accepted-row rollups, one from the
# milestone table.
MARTS: dict[str, Callable[[dict[str, DataFrame], DataFrame], DataFrame]] = {
    "top_10_stores": lambda rollups, milestones: top_stores_from_rollup(rollups["store_totals"]),
    "top_10_products": lambda rollups, milestones: top_products_from_rollup(rollups["sku_counts"]),
    "avg_transaction_amount": lambda rollups, milestones: avg_amount_from_rollup(rollups["segment_sums"]),
    "transactions_per_device": lambda rollups, milestones: device_share_from_rollup(rollups["device_counts"]),
    "avg_time_to_5_transactions": lambda rollups, milestones: avg_days_to_nth(milestones),
}
CHANGE_TABLE = "rollup_changes"
_FACT_TYPES_ALL = {f.name: f.dataType for f in schemas.FACT_PUBLIC.fields}
_MEASURES = [
    T.StructField("rows", T.LongType(), True),
    T.StructField("amount_sum", T.DecimalType(38, 0), True),
    T.StructField("amounts", T.LongType(), True),
]
_ALL_KEYS = sorted({k for ks in ROLLUP_KEYS.values() for k in ks})
# The changes of all rollups; `rollup` tells by which of the keys a row is grouped (see `grouping_id`).
CHANGES = T.StructType(
    [T.StructField(k, _FACT_TYPES_ALL[k], True) for k in _ALL_KEYS] + [T.StructField("rollup", T.LongType(), True)] + _MEASURES
)


def rollup_schema(keys: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(k, _FACT_TYPES_ALL[k], True) for k in keys] + _MEASURES)


def grouped_by(keys: tuple[str, ...]) -> int:
    """What `grouping_id` gives for a grouping by these of all rollup keys."""
    return int("".join("0" if k in keys else "1" for k in _ALL_KEYS), 2)


def run_label(batch_date: dt.date | None) -> str:
    return "extract" if batch_date is None else batch_date.isoformat()


def label_date(version: str) -> dt.date | None:
    label = version.split("-", 1)[1]
    return None if label == "extract" else dt.date.fromisoformat(label)


@dataclass
class IncrementalRefresh:
    """The daily job over one warehouse folder.

    `devices` and `stores` are staged anew for each run. If `stores` holds store versions
    (`valid_from`, `valid_to`), each run sees every store as its last version from before the
    batch date, and the first extract sees those with an open start. A fact row keeps the
    store columns of the run that inserted it.
    """

    spark: SparkSession
    warehouse: str
    devices: DataFrame
    stores: DataFrame
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def __post_init__(self) -> None:
        self.store = TableStore(self.spark, self.warehouse)

    @property
    def versioned_stores(self) -> bool:
        return "valid_from" in self.stores.columns

    def _stage_sources(self, v: str) -> None:
        """Copy the devices and stores for run `v`, before its transactions are staged.

        A run counts as begun once its transactions are staged; if it stops earlier, all three
        are staged again, so that they are of one time.
        """
        self.store.write(self.devices.select(*schemas.column_names(schemas.DEVICES)), DEVICE_STAGING, v)
        ends = [F.col(c) if self.versioned_stores else F.lit(None).cast(schemas.TS).alias(c) for c in ("valid_from", "valid_to")]
        self.store.write(self.stores.select(*schemas.column_names(schemas.STORES), *ends), STORE_STAGING, v)

    def _sources(self, v: str) -> tuple[DataFrame, DataFrame]:
        devices = self.store.read_version(DEVICE_STAGING, v, schemas.DEVICES)
        return devices, self.store.read_version(STORE_STAGING, v, schemas.STORE_VERSIONS)

    def ensure_tables(self) -> None:
        self.store.ensure(FACT_TABLE, schemas.FACT_PUBLIC)
        self.store.ensure(MILESTONE_TABLE, schemas.MILESTONES)
        self.store.ensure(CANDIDATE_TABLE, CANDIDATES)

    def _bucket(self, key: str = "transaction_id") -> F.Column:
        return F.floor(F.col(key) / F.lit(self.bucket_width)).cast(T.LongType())

    def _touched_buckets(self, ids: DataFrame) -> set[str]:
        """Folder names of the fact buckets holding the given transaction ids.

        One small row per touched bucket reaches the driver; the bucket count is bounded
        by the id range divided by the bucket width.
        """
        rows = ids.select(self._bucket().alias("b")).where(F.col("b").isNotNull()).distinct().collect()
        return {f"{BUCKET_COLUMN}={r['b']}" for r in rows}

    def _write_fact(self, rows: DataFrame, v: str, in_place: DataFrame | None = None) -> None:
        """Write rows into their buckets, each bucket's rows gathered in one task first,
        so a bucket gets its files from one writer instead of a file from every task.

        Rows `in_place` were read from these buckets, so they are together and aren't moved."""
        bucketed = rows.withColumn(BUCKET_COLUMN, self._bucket()).repartition(F.col(BUCKET_COLUMN))
        if in_place is not None:
            bucketed = bucketed.unionByName(in_place.withColumn(BUCKET_COLUMN, self._bucket()))
        self.store.write_buckets(bucketed, FACT_TABLE, v, BUCKET_COLUMN)

    def _stored_rows(self, names: set[str], v: str, new: bool = False) -> DataFrame:
        """The fact rows of the named buckets before run `v`, or with `new` after it."""
        upto = {"upto": v} if new else {"before": v}
        return self.store.read_buckets(FACT_TABLE, schemas.FACT_PUBLIC, names=names, **upto)

    def _advance_milestones(self, v: str, inserted: DataFrame) -> DataFrame:
        """Append stores that reach five timed transactions; keep the rest as candidates.

        `inserted` holds the rows this step inserted (store_id, customer_id,
        transaction_id, transaction_happened_at, insert_run). A store without a milestone
        has fewer than five timed rows, all kept in the candidate table, so candidates
        plus new timed rows are every timed row of every unfinished store: the fact
        table is never scanned. Milestones follow in closed form (`write_once_milestones`)
        from each row's inserting run, stored candidates counting as run 0.
        """
        if not self.store.has(CANDIDATE_TABLE, v):
            finished = self.store.read_appended(MILESTONE_TABLE, schemas.MILESTONES, before=v)
            stored = self.store.read(CANDIDATE_TABLE, CANDIDATES, before=v).withColumn("insert_run", F.lit(0))
            new = inserted.where(F.col("store_id").isNotNull() & F.col(CLOCK).isNotNull()).select(
                *CANDIDATES.names, F.col("insert_run").cast(T.IntegerType())
            )
            pool = exclude_finished(stored.unionByName(new), finished, "store_id")
            if not self.store.has(MILESTONE_TABLE, v):
                self.store.write(replay.write_once_milestones(pool), MILESTONE_TABLE, v)
            now = self.store.read_version(MILESTONE_TABLE, v, schemas.MILESTONES).select("store_id")
            # an unfinished store has fewer rows than the limit, which keeps most rows of others from being moved
            order = [F.col(CLOCK).asc(), F.col("transaction_id").asc_nulls_last()]
            few = top_k_per_group(pool, ["store_id"], order, MILESTONE_N)
            self.store.write(few.join(now, "store_id", "left_anti").select(*CANDIDATES.names), CANDIDATE_TABLE, v)
        return self.store.read_appended(MILESTONE_TABLE, schemas.MILESTONES, upto=v)

    def covered(self) -> set:
        """Batch dates with a recorded run (None stands for the first extract)."""
        return {r["batch_date"] for r in self.runs().select("batch_date").collect()}

    def done(self, batch_date: dt.date | None) -> bool:
        return batch_date in self.covered()

    def _next_version(self, label: str) -> str:
        """Version name of the next run: its place in application order, then its label.

        Runs are named by the order they are applied in, not by batch date, so every
        table's versions sort in application order even if a batch date arrives late.
        """
        return f"v={len(self.store.versions(RUN_TABLE)):08d}-{label}"

    def resume_unfinished(self) -> None:
        """Finish any run whose input is staged but whose record is missing.

        Staging is a run's first write and its record the last, so this finds exactly the
        runs that stopped midway; finishing them before anything else keeps a later run
        from reading half-written state.
        """
        recorded = {v for v, _ in self.store.versions(RUN_TABLE)}
        unfinished = sorted(
            [(v, "run") for v, _ in self.store.versions(STAGING_TABLE) if v not in recorded]
            + [(v, "catch_up") for v, _ in self.store.versions(CATCH_UP_TABLE) if v not in recorded]
        )
        for v, kind in unfinished:
            if kind == "run":
                self._run(v, label_date(v), self.store.read_version(STAGING_TABLE, v, STAGED))
            else:
                self._finish_catch_up(v)

    def apply(self, batch_date: dt.date | None, rows: DataFrame) -> None:
        """One run for the batch `rows` delivered on `batch_date` (None: the first extract).

        The first extract is applied once. Of a batch that had its run only new rows are applied.
        """
        self.ensure_tables()
        self.resume_unfinished()
        if self.done(batch_date):
            if batch_date is not None:
                self.apply_batches(rows.withColumn("batch_date", F.lit(batch_date)))
            return
        v = self._next_version(run_label(batch_date))
        self._run(v, batch_date, self._stage(v, rows))

    def _run(self, v: str, batch_date: dt.date | None, staged: DataFrame) -> None:
        rows_in, bad_key = key_check(staged, "id")
        if bad_key:
            self._record(v, batch_date, rows_in, False, {})
            return
        outcomes, touched = self._upsert(v, batch_date, staged)
        inserted = outcomes.where(F.col("outcome") == INSERTED).withColumn("insert_run", F.lit(1))
        milestones = self._advance_milestones(v, inserted)
        self._refresh_marts(v, self._stored_rows(touched, v), self._stored_rows(touched, v, new=True), milestones)
        counts = {r["outcome"]: r["n"] for r in outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
        self._record(v, batch_date, rows_in, True, counts)

    def apply_batches(self, batches: DataFrame) -> None:
        """Apply every row of `batches` (rows with `batch_date`) that no run has staged yet.

        Pending dates are applied together (see `catch_up`), which leaves the same fact,
        milestone and run tables as applying them one run at a time. A date that has had its run
        and holds more rows now gets a further run with the rows that are new.
        """
        self.ensure_tables()
        self.resume_unfinished()
        staged = {r["batch_date"]: r["n"] for r in self._deliveries().groupBy("batch_date").agg(F.sum("rows_in").alias("n")).collect()}
        counts = batches.where(F.col("batch_date").isNotNull()).groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"))
        held = {r["batch_date"]: r["n"] for r in counts.collect()}  # one row per delivery day
        pending = [d for d in held if d not in staged]
        grown = [d for d, n in held.items() if d in staged and n > staged[d]]
        rows = batches.select(*schemas.column_names(STAGED_BATCHES))
        due = rows.where(F.col("batch_date").isin(pending))
        if grown:
            due = due.unionByName(rows.where(F.col("batch_date").isin(grown)).exceptAll(self._staged_rows(grown)))
        if pending or grown:
            self.catch_up(pending + grown, due)

    def _staged_rows(self, dates: list[dt.date]) -> DataFrame:
        """The rows that earlier runs staged for these batch dates."""
        caught_up = [path for v, path in self.store.versions(CATCH_UP_TABLE) if BACKFILL not in v]
        rows = self._read_all(caught_up, STAGED_BATCHES).where(F.col("batch_date").isin(dates))
        for v, path in self.store.versions(STAGING_TABLE):
            if label_date(v) in dates:
                one = self.store.read_path(path, STAGED).withColumn("batch_date", F.lit(label_date(v)))
                rows = rows.unionByName(one)
        return rows

    def _read_all(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else empty_table(self.spark, schema)

    def _deliveries(self) -> DataFrame:
        """The records of runs that applied delivered rows, not of those that mended rejected days."""
        return self._read_all([path for v, path in self.store.versions(RUN_TABLE) if BACKFILL not in v], RUN_RECORD)

    def rejected_dates(self) -> list[dt.date]:
        """Batch dates whose batch was rejected, in order (at most one row per delivery day)."""
        rejected = self._deliveries().where(~F.col("applied") & F.col("batch_date").isNotNull())
        return sorted({r["batch_date"] for r in rejected.select("batch_date").collect()})

    def run_named(self, name: str) -> str | None:
        """The version of the finished run whose name ends so."""
        return next((v for v, _ in self.store.versions(RUN_TABLE) if v.endswith(name)), None)

    def arrived_upto(self, stream: str) -> str:
        """The last arrival of `stream` that a finished run holds, or an empty string."""
        names = [v.split(f"{_ARRIVALS}{stream}-", 1) for v, _ in self.store.versions(RUN_TABLE)]
        return max((name[1] for name in names if len(name) == 2), default="")

    def apply_arrivals(self, rows: DataFrame, stream: str, upto: str) -> None:
        """Apply rows that came on `stream` up to the arrival named `upto`, also those of dates that had a run.

        The run is named after them, so `arrived_upto` tells after a stop whether it has been
        done. Finish a stopped run (`resume_unfinished`) before choosing the rows.
        """
        dates = batch_dates(rows)
        if dates:
            self.catch_up(dates, rows, f"{_ARRIVALS}{stream}-{upto}")

    def catch_up(self, dates: list[dt.date], rows: DataFrame, name: str = "") -> None:
        """Apply several batch dates (`rows` carry `batch_date`) in one pass, as if each
        had its own run.

        1. All pending rows are staged as one snapshot; the snapshot is also the plan a
           resumed catch-up finishes (see `resume_unfinished`).
        2. One aggregation finds each date's row count and key violations; dates with a
           NULL or repeated id are rejected and contribute nothing.
        3. The stored rows that are sent again are picked out by bitmaps of ids. With them as
           run-0 versions, the applied rows are folded per transaction id in date order
           (`fold_versions`), giving each row's outcome and each id's final state in one shuffle.
        4. The touched buckets are rewritten once, where only new and resent rows move, new milestones are found in closed form
           (a store finishes at the date that inserts its fifth timed row), the marts
           are rebuilt once, and one run record per date is written.
        """
        v = self._next_version(run_label(max(dates)) + name)
        self._stage_sources(v)
        self.store.write(rows.select(*schemas.column_names(STAGED_BATCHES)), CATCH_UP_TABLE, v)
        self._finish_catch_up(v)

    def _finish_catch_up(self, v: str) -> None:
        staged = self.store.read_version(CATCH_UP_TABLE, v, STAGED_BATCHES)
        per_key = staged.groupBy("batch_date", F.col("id").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        bad = (F.col("_k").isNull() | (F.col("_n") > 1)).cast("int")
        checks = {
            r["batch_date"]: (int(r["rows_in"]), bool(r["bad"]))
            for r in per_key.groupBy("batch_date").agg(F.sum("_n").alias("rows_in"), F.max(bad).alias("bad")).collect()
        }
        applied = sorted(d for d, (_, is_bad) in checks.items() if not is_bad)
        counts: dict[tuple[dt.date, str], int] = {}
        if applied:
            seq = literal_table(self.spark, [(d, i + 1) for i, d in enumerate(applied)], RUN_SEQ)
            # One row per delivery day: a proven bound, so the broadcast is safe.
            versions = staged.join(F.broadcast(seq), "batch_date")
            self._catch_up_tables(v, versions)
            events = self.store.read_version(EVENT_TABLE, v, EVENTS)
            for r in events.groupBy("batch_date", "outcome").agg(F.count(F.lit(1)).alias("n")).collect():
                counts[(r["batch_date"], r["outcome"])] = int(r["n"])
        records = [
            (d, rows_in, not is_bad, counts.get((d, INSERTED), 0), counts.get((d, UPDATED), 0), counts.get((d, UNCHANGED), 0))
            for d, (rows_in, is_bad) in sorted(checks.items())
        ]
        self.store.write(literal_table(self.spark, records, RUN_RECORD), RUN_TABLE, v)

    def _catch_up_tables(self, v: str, versions: DataFrame) -> None:
        ids = versions.select(F.col("id").alias("transaction_id"))
        touched = self._touched_buckets(ids)
        span = len(touched) * self.bucket_width
        if not self.store.has(RESENT_TABLE, v):
            self.store.write(select_ids(self._stored_rows(touched, v), "transaction_id", ids, span), RESENT_TABLE, v)
        resent = self.store.read_version(RESENT_TABLE, v, schemas.FACT_PUBLIC)
        if not self.store.has(EVENT_TABLE, v):
            cols = schemas.column_names(schemas.TRANSACTIONS)
            batch = versions.select(
                *[F.col(c) if c in versions.columns else F.lit(None).alias(c) for c in cols], "run_seq"
            )
            seeded = replay.stored_as_versions(resent).unionByName(batch)
            history = replay.Replay(status=None, folded=replay.fold_versions(seeded))
            self.store.write(history.folded, FOLD_TABLE, v)
            folded = replay.Replay(status=None, folded=self.spark.read.parquet(self.store.path_of(FOLD_TABLE, v)))
            dates = versions.select("run_seq", "batch_date").distinct()
            events = folded.events().join(F.broadcast(dates), "run_seq").select(*schemas.column_names(EVENTS))
            self.store.write(events, EVENT_TABLE, v)
        folded = replay.Replay(status=None, folded=self.spark.read.parquet(self.store.path_of(FOLD_TABLE, v)))
        final = folded.stored_rows()
        inserts = self._enrich_inserts(v, final.where(F.col("insert_run") > 0), versions)
        if not self.store.has(FACT_TABLE, v):
            kept = final.where(F.col("insert_run") == 0).select(
                F.col("id").alias("transaction_id"),
                *[F.col(src).alias(dst) for src, dst in zip(_TRIPLE, schemas.UPDATABLE_COLUMNS)],
            )
            rewritten = resent.drop(*schemas.UPDATABLE_COLUMNS).join(kept, "transaction_id")
            moved = rewritten.unionByName(inserts.drop("insert_run"))
            crowded = touched & self.store.crowded_buckets(FACT_TABLE, MANY_FILES, before=v)
            if crowded:
                moved = moved.unionByName(select_ids(self._stored_rows(crowded, v), "transaction_id", ids, span, held=False))
            others = select_ids(self._stored_rows(touched - crowded, v), "transaction_id", ids, span, held=False)
            self._write_fact(moved.select(*schemas.column_names(schemas.FACT_PUBLIC)), v, in_place=others)
        milestones = self._advance_milestones(v, inserts)
        after = select_ids(self._stored_rows(touched, v, new=True), "transaction_id", ids, span)
        self._refresh_marts(v, resent, after, milestones)

    def _enrich_inserts(self, v: str, inserts: DataFrame, versions: DataFrame) -> DataFrame:
        devices, stores = self._sources(v)
        if not self.versioned_stores:
            return enrich(inserts, devices, stores)
        # one row per delivery day
        days = F.broadcast(versions.select(F.col("run_seq").alias("insert_run"), "batch_date").distinct())
        return enrich_as_of(inserts.join(days, "insert_run"), devices, stores, "batch_date").drop("batch_date")

    def _refresh_marts(self, v: str, before: DataFrame, after: DataFrame, milestones: DataFrame) -> None:
        """Update the accepted-row rollups, then rebuild the marts.

        `before` and `after` are the fact rows that the run may have changed, as they were and as
        they are. The rollups are additive, so the change is the new copy counted in and the
        previous one counted out. The marts are rewritten in full from the (small) rollups and
        the milestone table.
        """
        if all(self.store.has(name, v) for name in MARTS):
            return
        if not self.store.has(CHANGE_TABLE, v):
            changes = accepted_contributions(after, 1).unionByName(accepted_contributions(before, -1))
            net = changes.groupingSets(list(ROLLUP_KEYS.values()), *_ALL_KEYS).agg(
                F.grouping_id().cast(T.LongType()).alias("rollup"),
                F.sum("rows").cast(T.LongType()).alias("rows"),
                F.sum("amount_sum").cast(T.DecimalType(38, 0)).alias("amount_sum"),
                F.sum("amounts").cast(T.LongType()).alias("amounts"),
            )
            self.store.write(net, CHANGE_TABLE, v)
        changes = self.store.read_version(CHANGE_TABLE, v, CHANGES)
        rollups = {}
        for name, keys in ROLLUP_KEYS.items():
            schema = rollup_schema(keys)
            if not self.store.has(name, v):
                current = self.store.read(name, schema, before=v)
                self.store.write(merge_rollup(current, changes.where(F.col("rollup") == grouped_by(keys)), keys), name, v)
            rollups[name] = self.store.read_version(name, v, schema)
        for name, build in MARTS.items():
            if not self.store.has(name, v):
                self.store.write(build(rollups, milestones), name, v)

    def _stage(self, v: str, rows: DataFrame) -> DataFrame:
        staged = self.store.read_version(STAGING_TABLE, v, STAGED)
        if staged is None:
            self._stage_sources(v)
            self.store.write(rows.select(*schemas.column_names(STAGED)), STAGING_TABLE, v)
            staged = self.store.read_version(STAGING_TABLE, v, STAGED)
        return staged

    def _upsert(self, v: str, batch_date: dt.date | None, staged: DataFrame) -> tuple[DataFrame, set[str]]:
        """Classify the batch against the buckets it touches and rewrite only those."""
        touched = self._touched_buckets(staged.select(F.col("id").alias("transaction_id")))
        prior = self._stored_rows(touched, v)
        outcomes = self.store.read_version(OUTCOME_TABLE, v, OUTCOMES)
        if outcomes is None:
            devices, stores = self._sources(v)
            seen = F.col("valid_from").isNull() if batch_date is None else valid_before(F.lit(batch_date))
            batch = enrich(staged, devices, stores.where(seen), keep_sensitive=False)
            classified = classify_batch(prior, batch, "transaction_id", schemas.UPDATABLE_COLUMNS)
            self.store.write(classified.select(*schemas.column_names(OUTCOMES)), OUTCOME_TABLE, v)
            outcomes = self.store.read_version(OUTCOME_TABLE, v, OUTCOMES)
        if not self.store.has(FACT_TABLE, v):
            self._write_fact(apply_outcomes(prior, outcomes, "transaction_id", schemas.UPDATABLE_COLUMNS), v)
        return outcomes, touched

    def _record(self, v: str, batch_date, rows_in: int, applied: bool, counts: dict) -> None:
        row = (
            batch_date,
            rows_in,
            applied,
            counts.get(INSERTED, 0),
            counts.get(UPDATED, 0),
            counts.get(UNCHANGED, 0),
        )
        self.store.write(literal_table(self.spark, [row], RUN_RECORD), RUN_TABLE, v)

    def fact(self) -> DataFrame:
        return self.store.read_buckets(FACT_TABLE, schemas.FACT_PUBLIC)

    def milestones(self) -> DataFrame:
        return self.store.read_appended(MILESTONE_TABLE, schemas.MILESTONES)

    def mart(self, name: str) -> DataFrame:
        latest = self.store.latest_version(name)
        if latest is None:
            raise KeyError(f"mart {name} has not been built")
        return self.spark.read.parquet(latest[1])

    def runs(self) -> DataFrame:
        return self.store.read_appended(RUN_TABLE, RUN_RECORD)


def key_check(rows: DataFrame, key: str) -> tuple[int, bool]:
    """Row count, and whether a key is NULL or repeated, in one aggregation."""
    per_key = rows.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col("_k").isNull() | (F.col("_n") > 1)
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.max(bad.cast("int")), F.lit(0)).alias("bad"),
    ).first()
    return int(row["rows_in"]), bool(row["bad"])


def batch_dates(batches: DataFrame) -> list[dt.date]:
    """Delivery days in ascending order (one small row per day reaches the driver)."""
    days = batches.select("batch_date").where(F.col("batch_date").isNotNull()).distinct().orderBy("batch_date")
    return [r["batch_date"] for r in days.collect()]


def incremental_refresh(
    spark: SparkSession,
    extract: DataFrame,
    batches: DataFrame,
    devices: DataFrame,
    stores: DataFrame,
    warehouse: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> IncrementalRefresh:
    """Apply the first extract, then every batch date in order; completed runs are skipped."""
    job = IncrementalRefresh(spark, warehouse, devices, stores, bucket_width)
    job.ensure_tables()
    job.apply(None, extract)
    job.apply_batches(batches)
    return job


def incremental_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job over the extracts in `root` in a fresh warehouse; the final fact table."""
    job = incremental_refresh(
        spark,
        read_transactions(spark, root),
        read_batches(spark, root),
        read_devices(spark, root),
        read_stores(spark, root),
        fresh_dir(spark, "incremental_refresh"),
    )
    return job.fact()


def daily_refresh_all_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """The daily job with the stores as they stood at each run; the final fact table."""
    job = incremental_refresh(
        spark,
        read_transactions(spark, root),
        read_batches(spark, root),
        read_devices(spark, root),
        store_versions_query(spark, root),
        fresh_dir(spark, "daily_refresh_all_sources"),
    )
    return job.fact()


# Reference SQL (DuckDB): the final fact table of the daily job, without card data.
INCREMENTAL_REFRESH_SQL = replay.REPLAY_SQL + """
SELECT * EXCLUDE (insert_run, card_number, cvv) FROM fact
"""

# The same with each store's last version from before the run that inserted the row.
DAILY_REFRESH_ALL_SOURCES_SQL = replay.REPLAY_SQL + f"""
, versions_of_stores AS ({STORE_HISTORY_SQL})
SELECT f.transaction_id, f.device_id, f.store_id, h.customer_id, f.device_type, h.name AS store_name,
       h.typology AS store_type, h.country AS store_country, h.created_at AS store_created_at,
       f.transaction_created_at, f.transaction_happened_at, f.transaction_amount, f.transaction_status,
       f.product_sku, f.product_name1, f.product_name2
FROM fact f JOIN status s ON s.run_seq = f.insert_run
LEFT JOIN versions_of_stores h ON h.store_id = f.store_id
  AND (h.valid_from IS NULL OR h.valid_from < s.batch_date)
  AND (h.valid_to IS NULL OR s.batch_date IS NULL OR h.valid_to >= s.batch_date)
"""
