"""Exact search for the largest inner products with a bit-sliced index.

A block of vectors is stored by attribute and bit: one bitmap says for every row whether the
bit is set. A query's scores are added up for all rows at once, with bitwise adders over
these bitmaps, and come out as bitmaps too. Going from the most significant one downward
splits the rows into those surely among the best, those out, and those still tied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import store

#: Rows of an index block, and queries that search it in one task.
INDEX_ROWS = 1 << 16
QUERY_ROWS = 512


class BitSlices:
    """Bitmaps of a block of integer vectors; rows are in order of their ids."""

    def __init__(self, ids: np.ndarray, least: np.ndarray, packed: np.ndarray):
        """`packed` has a bitmap by attribute and bit of what a component lies above the `least`."""
        self.ids, self.least, self.packed = ids, least, packed
        self.bits, words = packed.shape[1:]
        #: By sign of the query's component, attribute and bit; a negative one adds the complement.
        self.slices = np.stack([packed, ~packed]).reshape(-1, words)
        self.present = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlices:
        order = np.argsort(ids, kind="stable")
        vectors, least = vectors[order], vectors.min(axis=0)
        above = (vectors - least).astype(np.uint64).T
        bits = max(int(above.max(initial=0)).bit_length(), 1)
        padded = np.zeros((len(least), bits, -(-len(ids) // 64) * 64), bool)
        for bit in range(bits):
            padded[:, bit, : len(ids)] = (above >> np.uint64(bit)) & np.uint64(1)
        return cls(ids[order], least, np.packbits(padded, axis=-1, bitorder="little").view(np.uint64))

    def add_up(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Score bitmaps from the least significant upward, and what to add to every score."""
        dims = min(len(query), len(self.least))
        query = query[:dims]
        size, negative = np.abs(query), query < 0
        constant = int((query * self.least[:dims]).sum()) - int(size[negative].sum()) * ((1 << self.bits) - 1)
        first = (negative * len(self.least) + np.arange(dims)) * self.bits
        weights: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max(initial=0)).bit_length()):
            uses = first[(size >> shift) & 1 == 1]
            for bit in range(self.bits):
                weights.setdefault(shift + bit, []).append(uses + bit)
        out, carried, weight = [], [], 0
        while carried or weight in weights:
            rows = np.concatenate([self.slices[np.concatenate(weights[weight])] if weight in weights else self.slices[:0], *carried])
            carried = []
            while len(rows) > 1:  # full adders take three bitmaps to a sum and a carry, a half adder the last two
                third = len(rows) // 3
                if third:
                    a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                    either = a ^ b
                    carried.append((a & b) | (either & c))
                    rows = np.concatenate([either ^ c, rows[3 * third :]])
                else:
                    carried.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
            out.append(rows[0] if len(rows) else np.zeros_like(self.present))
            weight += 1
        return out, constant

    def top(self, query: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to the smaller id; rows of id `without` are out."""
        scores, constant = self.add_up(query)
        tied = self.present.copy()
        if without is not None:
            for row in range(*np.searchsorted(self.ids, [without, without + 1])):
                tied[row >> 6] &= ~np.uint64(1 << (row & 63))
        best = np.zeros_like(tied)
        for bitmap in reversed(scores):
            ahead = best | (tied & bitmap)
            if np.bitwise_count(ahead).sum() > k:
                tied &= bitmap
            else:
                best, tied = ahead, tied & ~bitmap
        sure, rest = (np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (best, tied))
        rows = np.concatenate([sure, rest[: k - len(sure)]])
        total = np.full(len(rows), constant, np.int64)
        for weight, bitmap in enumerate(scores):
            total += ((bitmap[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[rows], total


def quantise(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """`vec_id` and `vector` with each component x as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(vector).isNotNull() & F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers; a shorter vector is filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), max(lengths.max(initial=0), 1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the k vectors with the largest inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both frames come from `quantise`. A query doesn't find rows of its own id; equal scores go
    to the smaller id. Components that one of two vectors lacks count as zero. Every query meets
    every index block, one task for each block of queries.
    """
    vectors, queries = store(vectors, "index-vectors"), store(queries, "queries")
    parts, batches = (frame.count() // rows + 1 for frame, rows in ((vectors, INDEX_ROWS), (queries, QUERY_ROWS)))
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("batch"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def pack(rows: pa.Table) -> pa.Table:
        made = BitSlices.of(rows.column("vec_id").to_numpy(), _matrix(rows.column("vector")))
        row = {"ids": made.ids.tobytes(), "least": made.least.tobytes(), "bits": made.bits, "packed": made.packed.tobytes()}
        return pa.Table.from_pylist([{"part": rows.column("part")[0].as_py(), **row}])

    blocks = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).groupBy("part")
    index = blocks.applyInArrow(pack, "part long, ids binary, least binary, bits long, packed binary")
    tasks = index.withColumn("batch", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, batches - 1)))))
    grouped = asked.groupBy("batch").agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))  # about QUERY_ROWS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, least, bits, packed = (batch.column(c)[row].as_py() for c in ("ids", "least", "bits", "packed"))
                ids, least = np.frombuffer(ids, np.int64), np.frombuffer(least, np.int64)
                slices = BitSlices(ids, least, np.frombuffer(packed, np.uint64).reshape(len(least), bits, -1))
                found = []
                for query in batch.column("queries")[row].as_py():
                    near, scores = slices.top(np.array(query["query"], np.int64), k, query["query_id"])
                    found.append((np.full(len(near), query["query_id"]), near, scores))
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    paired = tasks.join(grouped, "batch").repartition(int(parts * batches), "part", "batch").select("ids", "least", "bits", "packed", "queries")
    hits = paired.mapInArrow(search, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
