"""Clusters of vectors around moving centroids, each vector assigned with the threshold algorithm.

The centroids are sorted by each of their components. From a vector's own component on, each list is walked outward, the
nearer side first. After some steps every centroid not yet met is at least the sum of the last gaps away, squared; once that
exceeds the best exact distance strictly, no other centroid can be as near. Rounds only move sums: one row per centroid and task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.columns import field
from linecraft.llm.vectors import usable, whole
from linecraft.session import ensure_checkpoint_dir

#: Vectors assigned at once.
ROWS_AT_ONCE = 1_000


def assign(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid and squared distance of every row; of equally near centroids the first."""
    (n, width), k = rows.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    ranked = np.vstack([np.full(width, -np.inf), np.take_along_axis(centroids, order, 0), np.full(width, np.inf)])
    order = np.vstack([order[:1], order, order[-1:]])
    right = np.column_stack([np.searchsorted(ranked[1:-1, d], rows[:, d]) for d in range(width)]) + 1
    left, dims = right - 1, np.arange(width)
    distance = np.full((n, k), np.inf)
    active = np.arange(n)
    while len(active):
        x, l, r = rows[active], left[active], right[active]
        below, above = x - ranked[l, dims], ranked[r, dims] - x
        down = below <= above
        gap, met = np.where(down, below, above), order[np.where(down, l, r), dims]
        left[active], right[active] = np.where(down & (l > 0), l - 1, l), np.where(~down & (r <= k), r + 1, r)
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], met] = True
        new &= np.isinf(distance[active])
        row, c = np.nonzero(new)
        distance[active[row], c] = np.square(x[row] - centroids[c]).sum(1)
        active = active[np.square(gap).sum(1) <= distance[active].min(1)]
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(n), nearest]


def first_centroids(kept: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 together with the seed, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = kept.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return whole(pa.array([r["vector"] for r in chosen], pa.list_(pa.float64())))


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each, rounded down; unchanged where there are none."""

    def add(batches):
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = whole(batch.column(1).slice(at, ROWS_AT_ONCE))
                nearest, _ = assign(rows, centroids)
                np.add.at(sums, nearest, rows.astype(np.int64))
                sizes += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "size": sizes[used], "total": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = kept.mapInArrow(add, "cluster int, size long, total array<long>")
    sums = (parts.select("cluster", "size", F.posexplode("total").alias("d", "part"))
            .groupBy("cluster", "d").agg(F.sum("part").alias("total"), F.sum("size").alias("size")).collect())
    after = centroids.copy()
    for r in sums:  # one row for each centroid and dimension
        after[r["cluster"], r["d"]] = r["total"] // r["size"]
    return after


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector with exactly ``width`` finite components, after ``rounds`` rounds.

    Components count as floor(256 x) and so do those of centroids, so that any order of rows and tasks gives the same result.
    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all), and ``centroid``, the cluster's components. Other vectors are left out. With fewer than ``k`` vectors each
    starts a cluster. Repeated rows count each time; rows without an id take part but start a cluster last. Components beyond
    16,384 are an error. An empty table gives an empty result; other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .where((F.size("vector") == width) & usable("vector")))
    centroids = first_centroids(kept, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(kept, centroids)

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                nearest, distance = assign(whole(part.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(nearest, pa.int32()), pa.array(distance.astype(np.int64))],
                                                 names=[id_col, "cluster", "distance"])

    schema = T.StructType([field(vectors, id_col), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    placed = kept.mapInArrow(place, schema).checkpoint()
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = vectors.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), [int(x) for x in centroids[c]]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
