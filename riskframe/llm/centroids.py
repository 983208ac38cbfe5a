"""Exact k-means clusters of integer vectors with remembered bounds.

Every vector keeps its nearest and second-nearest centroid and a bound on its
distance from each. When the centroids have moved, most vectors are settled by
those bounds alone. The others start from the closer of the two remembered
centroids and look at its neighbours in order of distance, inside a ball that
shrinks with each closer centroid found. Bounds only rule centroids out; those
that remain are compared by exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import new_output_dir

#: Largest component: squared distances of up to 128 such components fit into 64 bits.
MOST = 1 << 27
_ROWS = 20_000
#: Slack for the rounding of square roots.
_SLACK = 1e-9
_STATE = ["cluster", "second", "upper", "lower"]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` from the same row of ``b``, or from one vector."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def assign(
    vectors: np.ndarray, centroids: np.ndarray, state: tuple[np.ndarray, ...] | None = None, moved: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """(cluster, second, upper, lower) of integer ``vectors``: the nearest centroid, the smaller number on a tie.

    ``upper`` bounds the distance from the nearest centroid and ``lower`` that
    from all others. ``state`` is the last result and ``moved`` how far each
    centroid has gone since.
    """
    n, k = len(vectors), len(centroids)
    if k == 1:
        return np.zeros(n, np.int32), np.zeros(n, np.int32), np.sqrt(squared(vectors, centroids[0])), np.full(n, np.inf)
    between = np.sqrt(np.stack([squared(centroids, c) for c in centroids]))
    near = np.argsort(between, axis=1, kind="stable")
    if state is None:
        cluster, second = np.zeros(n, np.int32), np.ones(n, np.int32)
        upper, lower = np.full(n, np.inf), np.zeros(n)
    else:
        cluster, second, upper, lower = (x.copy() for x in state)
        farthest, runner = np.sort(moved)[::-1][:2]
        upper += moved[cluster]
        lower -= np.where(moved[cluster] == farthest, runner if (moved == farthest).sum() == 1 else farthest, farthest)
    alone = np.partition(between, 1, axis=1)[:, 1] / 2  # nothing closer than this can be nearer to another centroid

    def unsettled(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + _SLACK) + _SLACK >= np.maximum(lower[rows], alone[cluster[rows]])]

    rows = unsettled(np.arange(n))
    own = squared(vectors[rows], centroids[cluster[rows]])
    upper[rows] = np.sqrt(own)
    left = np.isin(rows, unsettled(rows), assume_unique=True)
    rows, own = rows[left], own[left]
    other = squared(vectors[rows], centroids[second[rows]])
    swap = (other < own) | ((other == own) & (second[rows] < cluster[rows]))
    best, next_ = np.where(swap, second[rows], cluster[rows]), np.where(swap, cluster[rows], second[rows])
    best_at, next_at = np.where(swap, other, own), np.where(swap, own, other)
    start, start_at = best.copy(), np.sqrt(best_at)
    for centre in np.unique(start):
        open_ = np.flatnonzero(start == centre)
        for candidate in near[centre]:
            # a centroid beyond the ball is farther than the second-nearest found so far
            radius = (start_at[open_] + np.sqrt(next_at[open_])) * (1 + _SLACK) + _SLACK
            open_ = open_[between[centre, candidate] <= radius]
            if not len(open_):
                break
            new = open_[(best[open_] != candidate) & (next_[open_] != candidate)]
            at = squared(vectors[rows[new]], centroids[candidate])
            first = (at < best_at[new]) | ((at == best_at[new]) & (candidate < best[new]))
            then = ~first & ((at < next_at[new]) | ((at == next_at[new]) & (candidate < next_[new])))
            up = new[first]
            next_[up], next_at[up], best[up], best_at[up] = best[up], best_at[up], candidate, at[first]
            next_[new[then]], next_at[new[then]] = candidate, at[then]
    cluster[rows], second[rows] = best, next_
    upper[rows], lower[rows] = np.sqrt(best_at), np.sqrt(next_at)
    return cluster, second, upper, lower


def integer_vectors(vectors: DataFrame, key: str, column: str, dims: int, scale: int) -> DataFrame:
    """``key`` and ``vector``: the floor of ``scale`` times each component, for vectors of ``dims`` finite components.

    Vectors with a component beyond ``MOST`` are left out too: their distances
    would exceed 64 bits.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(column) == dims) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < MOST))
    return vectors.where(usable).select(key, F.when(usable, scaled).cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose keys have the smallest SHA-256 after ``seed:``; missing keys last, equal ones by content."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _assigned(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray | None, path: str) -> DataFrame:
    """Write and reread ``vectors`` with the state of the round."""
    carried = [f for f in vectors.schema.fields if f.name not in _STATE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in range(0, batch.num_rows, _ROWS):
                part = batch.slice(s, _ROWS)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                state = tuple(part.column(c).to_numpy() for c in _STATE) if moved is not None else None
                found = assign(flat.reshape(part.num_rows, -1).astype(np.int64), centroids, state, moved)
                kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
                columns = [part.column(f.name) for f in carried] + [pa.array(x, t) for x, t in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in carried] + _STATE)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried)
    vectors.mapInArrow(run, f"{kept}, cluster int, second int, upper double, lower double").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the exact mean of each cluster; an empty one keeps its centroid."""
    sums = [F.sum(F.col("vector")[d].cast("long")).alias(f"d{d}") for d in range(centroids.shape[1])]
    new = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[row["cluster"]] = [row[f"d{d}"] // row["n"] for d in range(centroids.shape[1])]
    return new


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", k: int = 16, dims: int = 64, scale: int = 64, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """One row per usable vector: its cluster after ``rounds`` of k-means in exact integers.

    ``key``, cluster, distance (squared, from the cluster's centroid),
    cluster_inertia and inertia (distances summed over the cluster and over all;
    null beyond 64 bits) and centroid_sha256 (of the centroid's components,
    joined by commas). See ``integer_vectors`` for usable vectors and
    ``first_centroids`` for the start; with fewer vectors than ``k`` there are
    fewer clusters. Equal rows count each. The driver holds only the ``k``
    centroids. Other columns are ignored.
    """
    spark = vectors.sparkSession
    path = new_output_dir(spark, "integer-vectors")
    integer_vectors(vectors, key, column, dims, scale).write.parquet(path)
    state = spark.read.parquet(path)
    centroids = first_centroids(state, key, k, seed)
    if not len(centroids):
        found = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], f"`{key}` {vectors.schema[key].dataType.simpleString()}, {found}")
    moved = None
    for turn in range(rounds + 1):
        state = _assigned(state, centroids, moved, new_output_dir(spark, f"clusters-{turn}"))
        if turn < rounds:
            before, centroids = centroids, _means(state, centroids)
            moved = np.sqrt(squared(centroids, before))
    return _with_distances(state, key, centroids)


def _with_distances(assigned: DataFrame, key: str, centroids: np.ndarray) -> DataFrame:
    spark = assigned.sparkSession
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = spark.createDataFrame(list(zip(range(len(centroids)), centroids.tolist(), names)), "cluster int, centroid array<bigint>, centroid_sha256 string")
    apart = F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b))
    distance: Column = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x)
    path = new_output_dir(spark, "cluster-distances")
    assigned.select(key, "vector", "cluster").join(F.broadcast(own), "cluster").select(
        key, "cluster", distance.alias("distance"), "centroid_sha256"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    # one row per cluster
    return found.join(F.broadcast(sums), "cluster").crossJoin(F.broadcast(total)).select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
