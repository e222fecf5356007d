"""Clusters of vectors around centroids, with few exact distances.

Vectors become integers, so that sums and distances are exact and do not depend on how rows are dealt to tasks.
Each vector's distances to a few fixed pivots are computed once and stored.  For two pivots p and q, Ptolemy's inequality

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

bounds the distance of vector x to a centroid c from below, whatever the centroid has become.  Only centroids
whose bound, rounded down, does not exceed the best distance found are measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcount.functions.lineage import scratch_dir

SCALE = 1024
#: Below this size of a component, squared distances of 64 components fit a long.
LARGEST = 1 << 26
#: More than what rounding can add to a bound, relative to its terms.
SLACK = 1e-12


def whole_numbers(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector in integers; vectors of another width or with null or non-finite components are left out."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == width) & fits).select("vec_id", scaled.cast("array<int>").alias("x"))


def first_centroids(numbers: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; of equal ids, the smaller vector first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = numbers.orderBy(digest, "x").limit(count).collect()
    return np.array([row.x for row in rows], np.int64)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between rows of integers at equal places."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance.

    ``to_pivots`` has the squared distances of each vector to the pivots, of which every two neighbours are a pair.
    """
    bounds = np.zeros((len(x), len(centroids)))
    near = np.sqrt(to_pivots)
    for a in range(0, len(pivots) - 1, 2):
        b = a + 1
        between = np.sqrt(squared(pivots[a : a + 1], pivots[b : b + 1])[0])
        if between:
            left = near[:, a, None] * np.sqrt(squared(centroids, pivots[b][None]))
            right = near[:, b, None] * np.sqrt(squared(centroids, pivots[a][None]))
            bounds = np.maximum(bounds, (np.abs(left - right) - SLACK * (left + right)) / between)
    cluster = bounds.argmin(axis=1)
    best = squared(x, centroids[cluster])
    for c in range(len(centroids)):
        hopeful = np.flatnonzero((cluster != c) & (bounds[:, c] * (1 - SLACK) <= np.sqrt(best) * (1 + SLACK)))
        exact = squared(x[hopeful], centroids[c])
        wins = (exact < best[hopeful]) | ((exact == best[hopeful]) & (c < cluster[hopeful]))
        cluster[hopeful[wins]], best[hopeful[wins]] = c, exact[wins]
    return cluster, best


def _arrays(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _with_pivots(numbers: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``numbers`` stored with each vector's squared distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _arrays(batch, "x", pivots.shape[1])
            flat = np.stack([squared(x, p) for p in pivots], axis=1).ravel()
            starts = np.arange(len(x) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, flat)], ["vec_id", "x", "to_pivots"])

    path = scratch_dir(numbers.sparkSession, "vectors")
    schema = f"vec_id {dict(numbers.dtypes)['vec_id']}, x array<int>, to_pivots array<long>"
    numbers.mapInArrow(measure, schema).write.parquet(path)
    return numbers.sparkSession.read.parquet(path)


def _moved(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids in the middle of the vectors nearest to them, rounded down; those without vectors stay."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            x = _arrays(batch, "x", width)
            cluster, _ = nearest(x, _arrays(batch, "to_pivots", len(pivots)), centroids, pivots)
            for c in np.unique(cluster):
                own = x[cluster == c]
                sums[c] += [*own.sum(axis=0), len(own)]
        places = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (*places, sums)], ["cluster", "place", "total"])

    totals = stored.mapInArrow(add_up, "cluster int, place int, total long").groupBy("cluster", "place")
    sums = np.zeros((count, width + 1), object)
    for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    moved = centroids.copy()
    for c in np.flatnonzero(sums[:, -1]):
        moved[c] = sums[c, :-1] // sums[c, -1]
    return moved


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Every vector's ``vec_id``, ``cluster`` and squared ``distance``, and the centroids they belong to.

    Takes ``vec_id, embedding``.  Components become ``floor(1024 * x)``.  Vectors with another number of components than
    ``width``, or with one that is null, not finite or 65,536 or more in size, are left out.  ``count`` vectors
    chosen by a hash of their ids are the first centroids, and the pivots.  In each of ``rounds`` rounds all vectors go to their
    nearest centroid and the centroids to the middle of their vectors.  Repeated rows each count.  With fewer vectors
    than ``count`` there are fewer centroids, and without any there are no rows.  Other columns are ignored.
    """
    numbers = whole_numbers(vectors, width)
    centroids = pivots = first_centroids(numbers, count, seed)
    if not len(pivots):
        return numbers.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), pivots
    stored = _with_pivots(numbers, pivots)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_arrays(batch, "x", width), _arrays(batch, "to_pivots", len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    path = scratch_dir(vectors.sparkSession, "clusters")
    stored.mapInArrow(place, f"vec_id {dict(stored.dtypes)['vec_id']}, cluster int, distance long").write.parquet(path)
    return vectors.sparkSession.read.parquet(path), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, how far the vectors of its cluster and all vectors are from their centroids, and its centroid's digest."""
    placed, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    inertia = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, x))) for c, x in enumerate(centroids.tolist())]
    # One row for each centroid.
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    return placed.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
