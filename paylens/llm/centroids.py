"""K-means over integer vectors, with the nearest centroid found by Orchard's search.

Every centroid has a list of the others, nearest first. A vector starts at one centroid and
walks down its list; as soon as a centroid is closer it goes on with that one's list. It may
stop where the list's centroids lie more than twice as far off as the vector does: by the
triangle inequality none of them can be closer. All vectors of a batch walk at once.

All arithmetic is on integers, so results don't depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import store
from paylens.sources.tables import literal_table

CENTROIDS = 8
ROUNDS = 10
SCALE = 1024
DIMENSIONS = 64


def quantise(vectors: DataFrame, scale: int = SCALE, dimensions: int = DIMENSIONS, vector: str = "embedding") -> DataFrame:
    """`vec_id` and `vector`, with each component x of the column `vector` names as the integer floor(scale * x).

    Vectors that are null, have another number of components, or hold a null or non-finite one
    are left out. So are those with a component so large (2^26 after scaling, for 64 of them)
    that squared distances would exceed 64 bits.
    """
    largest = math.isqrt((1 << 60) // dimensions) // 2
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))
    kept = vectors.where((F.size(vector) == dimensions) & fits)
    return kept.select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and the squared distance."""
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    at, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        walking = walking[place[walking] < len(centroids)]
        other = lists[at[walking], place[walking]]
        within = between[at[walking], other] <= 4 * distance[walking]  # squares, so twice becomes four times
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~visited[walking, other]
        asked, other = walking[new], other[new]
        visited[asked, other] = True
        found = ((vectors[asked] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[asked]) | ((found == distance[asked]) & (other < at[asked]))
        moved = asked[closer]
        at[moved], distance[moved], place[moved] = other[closer], found[closer], 0
    return at, distance


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(batch), dimensions)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """`vec_id`, `cluster` and the squared `distance` to its centroid for each quantised vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.record_batch(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    kinds = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    return vectors.mapInArrow(run, T.StructType([vectors.schema["vec_id"], *kinds]))


def move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the mean of their vectors, rounded down; one without vectors stays.

    A task adds up its vectors, so it sends one row per centroid and component.
    """
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            rows = _matrix(batch, dimensions)
            cluster, _ = nearest(rows, centroids)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, rows)
        cells = np.arange(k * dimensions)
        columns = [pa.array(cells // dimensions), pa.array(cells % dimensions), pa.array(sums.ravel()), pa.array(np.repeat(counts, dimensions))]
        yield pa.record_batch(columns, names=["cluster", "component", "total", "n"])

    parts = vectors.mapInArrow(add_up, "cluster long, component long, total long, n long")
    exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "n")]
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(*exact).collect():  # k * dimensions rows, whatever the data
        if row["n"]:
            moved[row["cluster"], row["component"]] = int(row["total"]) // int(row["n"])
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest digests of `seed:vec_id`, which is a random choice that can be repeated."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where(F.col("vec_id").isNotNull()).orderBy(digest, "vector").limit(k).collect()
    return np.array([row["vector"] for row in chosen], np.int64)


def cluster(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """Clusters of quantised vectors after a fixed number of rounds.

    Per vector: `vec_id`, `cluster`, squared `distance`, the distances added up over its cluster
    (`cluster_inertia`) and over all (`inertia`; null if beyond 64 bits), and a digest of its
    centroid. Repeated rows count as often as they come. Fewer than k vectors make as many
    clusters as there are; a vector without an id is clustered but never a first centroid. No
    vectors, or none with an id, give no rows.
    """
    vectors = store(vectors, "cluster-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return literal_table(vectors.sparkSession, [], _result(vectors))
    for _ in range(rounds):
        centroids = move(vectors, centroids)
    assigned = store(assign(vectors, centroids), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = literal_table(vectors.sparkSession, digests, T.StructType(_result(vectors).fields[1:2] + _result(vectors).fields[-1:]))
    spread = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(named, "cluster")
    total = assigned.agg(F.try_sum("distance")).scalar()
    # one row per centroid
    return assigned.join(F.broadcast(spread), "cluster").withColumn("inertia", total).select(*_result(vectors).names)


def _result(vectors: DataFrame) -> T.StructType:
    columns = [("cluster", T.IntegerType()), ("distance", T.LongType()), ("cluster_inertia", T.LongType())]
    columns += [("inertia", T.LongType()), ("centroid_sha256", T.StringType())]
    return T.StructType([vectors.schema["vec_id"], *(T.StructField(name, kind) for name, kind in columns)])
