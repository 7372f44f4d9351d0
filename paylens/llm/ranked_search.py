"""Rank all documents for each of a set of queries by weighted term matches, exactly.

The documents are read once for their term counts. A shard of documents then has a list per
term, sorted by what the term adds to a document's score, and every query reads its terms'
lists side by side from the top. What has been read gives each document a least score, and
the last values read bound what may still come. Documents that can't reach the best ones any
more drop out; reading goes on until the others' scores are complete, so that ties are decided
by full scores. The best of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import store
from paylens.llm.words import LETTERS_AND_DIGITS, Words, split_words, text_blocks

BEST = 10
#: Query text whose terms one pass over the documents looks for.
QUERY_BYTES = 4 << 20
#: Term counts that a shard holds at most, but for a single document.
SHARD_COUNTS = 2_000_000
#: What each list gives in the first read; later reads are longer by this factor.
FIRST_READ, LONGER = 128, 4


@dataclass
class Queries:
    """Queries as places in a sorted vocabulary; those of query q lie from `first[q]` to `first[q + 1]`."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        query, terms, _ = _counts(words, numbers, len(vocabulary))
        return cls(ids, vocabulary, terms, np.searchsorted(query, np.arange(len(ids) + 1)))


def _counts(words: Words, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different (text, number) pairs in order and how often each comes; negative numbers don't count."""
    known = numbers >= 0
    pairs, times = np.unique(words.texts[known] * size + numbers[known], return_counts=True)
    return pairs // max(size, 1), pairs % max(size, 1), times


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document `doc_id`, its number of terms `n`, and which known `terms` it has how many `times`."""
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("n", T.LongType())]
        + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("terms", "times")]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"), LETTERS_AND_DIGITS, lower=True)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
            known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
            text, terms, times = _counts(words, np.where(known, at, -1), len(vocabulary))
            rows = pa.array(np.searchsorted(text, np.arange(len(block) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(rows, pa.array(values, pa.int32())) for values in (terms, times)]
            yield pa.record_batch([block.column("doc_id"), pa.array(words.counts, pa.int64()), *lists], names=schema.names)

    return docs.mapInArrow(count, schema)


class Shard:
    """Some documents' lists: by term, the documents that have it and its impact on them, the largest first."""

    def __init__(self, n: np.ndarray, doc: np.ndarray, terms: np.ndarray, times: np.ndarray, size: int, n_docs: int, n_terms: int):
        length = 10 + (90 * n * n_docs) // max(n_terms, 1)
        impact = (1_000_000_000 * times) // (1000 * times + 8 * length[doc])
        order = np.lexsort((doc, -impact, terms))
        self.docs, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(terms[order], np.arange(size + 1))
        self.size = len(n)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the k best, and their full scores, of at least `least`."""
        at, end = self.first[terms], self.first[terms + 1]
        used = (end > at) & (weights > 0)
        at, end, weights = at[used], end[used], weights[used]
        lower, seen = np.zeros(self.size, np.int64), np.zeros((self.size, len(at)), bool)
        alive, read = np.arange(self.size), FIRST_READ
        while len(at):
            to = np.minimum(at + read, end)
            term = np.repeat(np.arange(len(at)), to - at)
            place = np.arange(len(term)) + np.repeat(at - (np.cumsum(to - at) - (to - at)), to - at)
            doc = self.docs[place]
            np.add.at(lower, doc, weights[term] * self.impact[place])
            seen[doc, term] = True
            coming = np.where(to < end, weights * self.impact[to - 1], 0)  # no later value of the list is larger
            upper = lower[alive] + coming.sum() - seen[alive] @ coming
            if len(alive) > k:
                least = max(least, int(np.partition(lower[alive], -k)[-k]))
            stays = upper >= max(least, 1)
            alive, upper = alive[stays], upper[stays]
            if (upper == lower[alive]).all():
                break
            at, read = to, read * LONGER
        scores = lower[alive]
        return alive[scores > 0], scores[scores > 0]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, at = np.cumsum(batch.column("terms").value_lengths().to_numpy(), dtype=np.int64), 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + SHARD_COUNTS, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _search(counts: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each task's k best documents for every query."""
    schema = T.StructType(
        [T.StructField("query", T.LongType()), T.StructField("doc_id", counts.schema["doc_id"].dataType), T.StructField("score", T.LongType())]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.ids)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n
        for batch in _shards(batches):
            ids, terms = batch.column("doc_id").to_numpy(), batch.column("terms")
            doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            shard = Shard(batch.column("n").to_numpy(), doc, terms.flatten().to_numpy(), times, len(weights), n_docs, n_terms)
            for query in range(n):
                asked = queries.terms[queries.first[query] : queries.first[query + 1]]
                docs, scores = best[query]
                found, new = shard.best(asked, weights[asked], k, int(scores[-1]) if len(scores) == k else 0)
                docs, scores = np.append(docs, ids[found]), np.append(scores, new)
                order = np.lexsort((docs, -scores))[:k]
                best[query] = docs[order], scores[order]
        query = np.repeat(np.arange(n), [len(docs) for docs, _ in best])
        columns = [query, *(np.concatenate([b[i] for b in best]) if n else query for i in (0, 1))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=schema.names)

    return counts.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The k documents with the highest scores above 0 for each query: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in
    lower case, compared by 64-bit hashes. A term weighs more the fewer documents have it, and
    counts less the longer a document is. Equal scores rank by the smaller doc_id.

    Null and empty texts have no terms: such documents are never found, and such queries find
    nothing. Rows of `docs` without an id take no part; repeated ones rank one after the other.
    Each row of `queries` is a query of its own, even if its id is null or repeated. Queries are
    handled in blocks of about `query_bytes` of text, each with its own pass over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    queries = queries.select("item_id", F.col("text").cast("string").alias("text"))
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes + 1
    found = [
        _rank_block(docs, queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow(), queries.schema["item_id"], k)
        for block in range(blocks)
    ]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def _rank_block(docs: DataFrame, block: pa.Table, item_id: T.StructField, k: int) -> DataFrame:
    ids, texts = (block.column(name).combine_chunks() for name in ("item_id", "text"))
    queries = Queries.of(ids, texts)
    counts = store(term_counts(docs, queries.vocabulary), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, df in held.collect():  # at most one row per term of this block of queries
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    best = _search(counts, queries, weights, n_docs, n_terms, k)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [ids.take(batch.column("query")), *(batch.column(c) for c in ("rank", "doc_id", "score"))]
            yield pa.record_batch(columns, names=["item_id", "rank", "doc_id", "score"])

    return ranked.mapInArrow(name, T.StructType([item_id, *(ranked.schema[c] for c in ("rank", "doc_id", "score"))]))
