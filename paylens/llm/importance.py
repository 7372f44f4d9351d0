"""Keep the documents that read like good text, by importance resampling.

Two generative models of hashed n-grams are counted: one of all documents, one of labelled
good documents. A document's log weight is how much likelier its n-grams are under the
second. Gumbel noise added to the log weights turns "take the k largest" into a draw
without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import store
from paylens.llm.words import NOT_SPACE, slices, split_words, text_blocks

BUCKETS = 1 << 18
#: Text whose n-grams are held at once; they take some thirty times as much memory.
BLOCK_BYTES = 1 << 20
#: Labelled documents that the models and the cut are fitted on, at most.
LABELLED = 20_000
#: Occurrences in the target that every bucket has on top of those counted.
SMOOTHING = 10.0
#: Share of good labelled documents whose log weight may lie below what is kept.
GOOD_LOST = 0.005


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every n-gram: single words and pairs, with their punctuation."""
    words = split_words(texts, NOT_SPACE, lower=True)
    starts, pairs = words.windows(2)
    hashes = np.concatenate([words.windows(1)[1], pairs]) % np.uint64(BUCKETS)
    return np.concatenate([words.texts, words.texts[starts]]), hashes.astype(np.int64)


def labelled_sample(labels: DataFrame, most: int = LABELLED) -> dict[int, tuple[bool, bool]]:
    """By document id of at most `most` labelled documents: is it good, and is it for fitting the cut."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    rows = known.select("doc_id", good.alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    return {row["doc_id"]: (row["good"], k % 4 == 0) for k, row in enumerate(rows)}


def fit_log_ratio(docs: DataFrame, target_ids: list[int], doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Per bucket, the log of its share in the target documents over its share in all documents."""
    target = np.sort(np.array(target_ids, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            owner, buckets = ngram_buckets(block.column("text"))
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[np.isin(ids, target)[owner]], minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield from slices(pa.record_batch({"bucket": used, "everywhere": counts[0][used], "in_target": counts[1][used]}))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(count, "bucket long, everywhere long, in_target long")
    summed = counted.groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("in_target").alias("in_target"))
    table = summed.toPandas()  # at most BUCKETS rows
    everywhere, in_target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    everywhere[table["bucket"]], in_target[table["bucket"]] = table["everywhere"], table["in_target"]
    expected = everywhere * (in_target.sum() / max(everywhere.sum(), 1))
    return np.log((in_target + SMOOTHING) / (expected + SMOOTHING))


def with_log_weight(docs: DataFrame, log_ratio: np.ndarray, name: str = "log_weight", text: str = "text") -> DataFrame:
    """The documents with their log importance weight; a text without words has weight 0."""
    kept = docs.drop(name)
    schema = T.StructType([*kept.schema.fields, T.StructField(name, T.DoubleType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES):
            owner, buckets = ngram_buckets(block.column(text))
            weights = np.bincount(owner, log_ratio[buckets], minlength=len(block)).astype(float)
            yield pa.record_batch([*block.columns, pa.array(weights)], names=[*block.schema.names, name])

    return kept.mapInArrow(weigh, schema)


def gumbel_key(log_weight: str, doc_id: str, seed: int) -> Column:
    """The log weight plus standard Gumbel noise that depends on the document's id and the seed alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.col(log_weight) - F.log(-F.log(uniform))


def kth_largest(frame: DataFrame, column: str, k: int, collect: int = 10_000) -> float:
    """The k-th largest value, found by counting in ever narrower bins; -inf beyond the last row.

    The driver sees at most `collect` values or bins at a time.
    """
    low, high, total = frame.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= total:
        return -np.inf
    if k <= 0:
        return np.inf
    while total > collect and low < high:
        inside = frame.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high, total = row["low"], row["high"], row["n"]
    if low == high:
        return low
    return frame.where(F.col(column).between(low, high)).orderBy(F.desc(column)).select(column).limit(k).collect()[-1][0]


def draw(docs: DataFrame, labels: DataFrame, seed: int = 1, good_lost: float = GOOD_LOST) -> tuple[np.ndarray, DataFrame, float]:
    """The fitted log ratio, every document's `doc_id`, `log_weight` and `key`, and the least key to keep.

    As many documents are drawn as have a log weight above all but `good_lost` of the good
    labelled documents that the models were not fitted on. Without such documents all stay.
    """
    sample = labelled_sample(labels)
    log_ratio = fit_log_ratio(docs, [i for i, (good, held) in sample.items() if good and not held])
    weighed = with_log_weight(docs.select("doc_id", "text"), log_ratio).select(
        "doc_id", "log_weight", gumbel_key("log_weight", "doc_id", seed).alias("key")
    )
    weighed = store(weighed, "importance")
    held = [i for i, (good, held) in sample.items() if good and held]
    cut = weighed.where(F.col("doc_id").isin(held)).agg(F.percentile("log_weight", F.lit(good_lost))).first()[0] if held else None
    if cut is None:
        return log_ratio, weighed, -np.inf
    return log_ratio, weighed, kth_largest(weighed, "key", weighed.where(F.col("log_weight") >= cut).count())


def sampled_documents(docs: DataFrame, labels: DataFrame, seed: int = 1, good_lost: float = GOOD_LOST) -> DataFrame:
    """`doc_id`, `log_weight` and `key` of the documents drawn.

    `docs` has `doc_id` and `text`; `labels` has `doc_id`, `quality` (1: good) and `toxic`
    (1: not good in spite of it). Null and empty texts weigh 0, which is above the cut when
    good texts are. Rows that repeat an id and a text share their fate.
    """
    _, weighed, least = draw(docs, labels, seed, good_lost)
    return weighed.where(F.col("key") >= float(least))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 1, good_lost: float = GOOD_LOST) -> DataFrame:
    """The documents that `sampled_documents` draws, with the columns they came with."""
    log_ratio, _, least = draw(docs, labels, seed, good_lost)
    weighed = with_log_weight(docs, log_ratio, "_log_weight")
    return weighed.where(gumbel_key("_log_weight", "doc_id", seed) >= float(least)).drop("_log_weight")
