"""Key checks and key-based merges: the operations a primary key stands for.

Spark tables have no primary keys or indexes, so uniqueness is checked as data and
conflicts are found with joins on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, scope: Sequence[str] = ()) -> DataFrame:
    """Key values that are NULL or occur in more than one row, per `scope` group.

    Returns the scope columns, `key_id` and `occurrences`. Exact copies count as
    repeats. The count is a partial/final hash aggregate, so a repeated hot key costs
    one counter per task, not a group of rows.
    """
    counts = df.groupBy(*scope, F.col(key).alias("key_id")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_id").isNull() | (F.col("occurrences") > 1))


def has_key_violation(df: DataFrame, key: str) -> bool:
    """True when some key is NULL or repeated. Aggregates before anything is collected."""
    row = (
        df.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max(F.when(F.col("k").isNull() | (F.col("n") > 1), 1).otherwise(0)).alias("bad"))
        .first()
    )
    return bool(row is not None and row["bad"])


def changed_rows(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """Three-valued OR of inequalities: true only when some pair truly differs.

    A comparison with NULL on either side is unknown, so a change only to or from NULL
    is no change; the result is false rather than NULL.
    """
    diffs = [o != n for o, n in zip(old, new, strict=True)]
    return F.coalesce(reduce(or_, diffs), F.lit(False))


def exclude_finished(rows: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in `done`, NULL keys dropped (SQL NOT IN semantics for keys).

    A bare anti join would keep NULL keys; filtering them first also keeps the anti join
    an ordinary hash or sort-merge join instead of a null-aware broadcast.
    """
    return rows.where(F.col(key).isNotNull()).join(done.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of `batch` whose key `target` does not hold yet; stored rows always win."""
    return batch.join(target.select(key), key, "left_anti")


#: Ids that bitmaps may span to be broadcast: one bit each, so 128 MB.
BITMAP_IDS = 1 << 30


def select_ids(rows: DataFrame, key: str, ids: DataFrame, span: int, held: bool = True) -> DataFrame:
    """The rows whose integer `key` is in the column `key` of `ids`, or with `held` false the others.

    `ids` are sent to the rows as bitmaps with one bit for each id, so the rows stay where they
    are read. `span` says how many ids the ranges that hold them have. Above `BITMAP_IDS`, rows
    and ids are shuffled instead.
    """
    how = "left_semi" if held else "left_anti"
    if span > BITMAP_IDS:
        return rows.join(ids.select(key), key, how)
    place = F.bitmap_bit_position(F.col(key))
    bits = ids.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(F.col(key)).alias("_range"))
    bitmaps = bits.agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    found = (F.bitmap_bucket_number(F.col(key)) == F.col("_range")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), found, how)


INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"


def classify_batch(target: DataFrame, batch: DataFrame, key: str, updatable: Sequence[str]) -> DataFrame:
    """Each batch row with `outcome` (inserted, updated or unchanged) and the stored values.

    The stored values of the updatable columns come back as `old_<column>` (NULL for an
    insert). Only target rows whose key the batch holds are read beyond the key column:
    a semi join against the batch's keys cuts the target down before the comparison, and
    that join broadcasts the batch side whenever it is small.
    """
    stored = (
        target.select(key, *updatable)
        .join(batch.select(key), key, "left_semi")
        .select(key, F.lit(True).alias("_matched"), *[F.col(c).alias(f"old_{c}") for c in updatable])
    )
    flagged = batch.join(stored, key, "left")
    change = changed_rows([F.col(f"old_{c}") for c in updatable], [F.col(c) for c in updatable])
    outcome = (
        F.when(F.col("_matched").isNull(), F.lit(INSERTED))
        .when(change, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return flagged.withColumn("outcome", outcome).drop("_matched")


def apply_outcomes(target: DataFrame, classified: DataFrame, key: str, updatable: Sequence[str]) -> DataFrame:
    """The target after a classified batch: updated rows rewritten, inserted rows added.

    The rewrite is a left join of the target with the batch's updates only, so a small
    batch is broadcast and the large target is streamed through without a shuffle.
    """
    cols = target.columns
    updates = classified.where(F.col("outcome") == UPDATED).select(
        key, F.lit(True).alias("_upd"), *[F.col(c).alias(f"_new_{c}") for c in updatable]
    )
    rewritten = target.join(updates, key, "left").select(
        *[
            F.when(F.col("_upd"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in updatable else F.col(c)
            for c in cols
        ]
    )
    inserts = classified.where(F.col("outcome") == INSERTED).select(*cols)
    return rewritten.unionByName(inserts)


def upsert_changed(target: DataFrame, batch: DataFrame, key: str, updatable: Sequence[str]) -> DataFrame:
    """Merge `batch` into `target` by `key` (both with the target's columns).

    New keys are inserted whole. For a stored key, the `updatable` columns are all
    replaced by the batch's values (NULLs included) when at least one of them truly
    differs (see `changed_rows`); every other column keeps its stored value. Nothing is
    deleted. The batch must hold each key at most once (see `key_violations`).
    """
    classified = classify_batch(target, batch.select(*target.columns), key, updatable)
    return apply_outcomes(target, classified, key, updatable)
