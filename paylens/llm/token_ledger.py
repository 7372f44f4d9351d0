"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A batch of changes inserts, revises or deletes documents. Each batch appends signed
entries: what a changed document counted before comes with a minus, what it counts now with
a plus. Totals are sums of the entries' rollups, so no batch reads the corpus again, and a
batch that was committed before is not applied twice.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.sources.store import TableStore

#: How the byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_GROUP = [T.StructField(c, T.StringType()) for c in ("source", "lang", "tokenizer")]
_SIGNED = [T.StructField("documents", T.LongType()), T.StructField("tokens", T.LongType())]
ENTRY = T.StructType([T.StructField("doc_id", T.LongType()), *_GROUP, *_SIGNED])
ROLLUP = T.StructType([*_GROUP, *_SIGNED])


def byte_pair_counter(ranks_file: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens with a vocabulary of `base64-bytes rank` lines; special tokens are plain text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    made = []

    def count(texts: list[str]) -> list[int]:
        if not made:  # once in each worker
            import tiktoken

            made.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
        return [len(made[0].encode_ordinary(text)) for text in texts]

    return count


class TokenLedger:
    """Totals under `root` of a `TableStore`, for one tokenizer version per ledger call.

    Batch names must sort in the order in which batches apply.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def apply(self, batch: str, changes: DataFrame, tokenizer: str, count: Callable[[list[str]], list[int]]) -> None:
        """Commit changes with columns `doc_id`, `source`, `lang` and `text`; a null text deletes.

        A document that is new is inserted, one that is known is revised, also when its source,
        language or tokenizer version changed. Deleting an unknown document does nothing. Of
        several rows for one document, the one with the most tokens counts, and a deletion only
        if it stands alone. An empty text is a document of no tokens. Each row without an id is
        a document of its own, which is inserted and can't be revised or deleted later.
        A new batch whose name sorts before a committed one is refused.
        """
        if self.store.has("rollup", batch):
            return
        latest = self.store.latest_version("rollup")
        if latest is not None and latest[0] > batch:
            raise ValueError(f"batch {batch} comes after {latest[0]} was committed; its name must sort last")
        if not self.store.has("entries", batch):
            self.store.write(self._entries(batch, changes, tokenizer, count), "entries", batch)
        entries = self.store.read_version("entries", batch, ENTRY)
        self.store.write(_summed(entries, "source", "lang", "tokenizer"), "rollup", batch)

    def _entries(self, batch: str, changes: DataFrame, tokenizer: str, count: Callable) -> DataFrame:
        rows = changes.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
        counted = rows.mapInArrow(_counting(count), "doc_id long, source string, lang string, tokens long")
        newest = F.max(F.when(F.col("tokens").isNotNull(), F.struct("tokens", "source", "lang")))
        unnamed = F.col("doc_id").isNull()
        # rows without an id are added up by source and language
        apart = [F.when(unnamed, F.struct("source", "lang")).alias("apart")]
        changed = counted.groupBy("doc_id", *apart).agg(newest.alias("now"), F.count("tokens").alias("rows"), F.sum("tokens").alias("sum"))
        now = changed.where(F.col("now").isNotNull()).select(
            "doc_id",
            "now.source",
            "now.lang",
            F.lit(tokenizer).alias("tokenizer"),
            F.when(unnamed, F.col("rows")).otherwise(1).alias("documents"),
            F.when(unnamed, F.col("sum")).otherwise(F.col("now.tokens")).alias("tokens"),
        )
        earlier = self.store.read_appended("entries", ENTRY, before=batch)
        ids = rows.select(F.col("doc_id").alias("changed_id")).distinct()
        before = earlier.join(ids, F.col("doc_id") == F.col("changed_id"), "left_semi")
        before = before.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        return _summed(now.unionByName(before), "doc_id", "source", "lang", "tokenizer")

    def totals(self) -> DataFrame:
        """`documents` and `tokens` now, by source, language and tokenizer version."""
        return _summed(self.store.read_appended("rollup", ROLLUP), "source", "lang", "tokenizer")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums of signed rows, without those that cancel out."""
    sums = rows.groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def _counting(count: Callable[[list[str]], list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = iter(count([t for t in texts if t is not None]))
            tokens = pa.array([None if t is None else next(counts) for t in texts], pa.int64())
            yield pa.record_batch([*batch.columns[:3], tokens], names=["doc_id", "source", "lang", "tokens"])

    return run


def repeated_documents(docs: DataFrame) -> DataFrame:
    """Deletions, as changes for a ledger, of documents whose text a smaller `doc_id` already has."""
    named = docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    first = named.groupBy(F.md5("text")).agg(F.min("doc_id").alias("doc_id"))
    gone = named.join(first, "doc_id", "left_anti")  # by id, so that the copies of a text don't meet in one task
    nothing = F.lit(None).cast("string")
    return gone.select("doc_id", nothing.alias("source"), nothing.alias("lang"), nothing.alias("text"))
