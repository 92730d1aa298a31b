"""Group vectors around centroids, exactly and alike on every run.

Components become whole numbers on a grid, so that distances and means are exact
and don't depend on the order of rows. In each round the driver builds a
vantage-point tree over the centroids and broadcasts it. Every vector then walks
the tree best-first: it visits the subtree that could be nearest, and stops once no
subtree left can hold a centroid as near as the best one found. A subtree that may
tie is still visited, and of equally near centroids the smaller number wins.

Vectors that are NULL, of another length, or hold NULL or non-finite components
take no part. Repeated vectors count as often as they occur. With fewer vectors
than centroids there are fewer centroids, and an empty table gives an empty
result. Components beyond ``LARGEST`` on the grid fail the job, as their distances
would not fit 64 bits. Further columns of the input never take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.storage import stored
from regiostat.sources.tables import read_table

GRID = 1024
LARGEST = 2**27
# Bounds kept at once while vectors walk the tree.
BOUNDS_AT_ONCE = 2**21


def grid_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """``vec_id`` and ``v``, the components as whole numbers, of all usable vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    place = F.transform("embedding", lambda x: F.floor(x.cast("double") * GRID))
    fits = F.forall("v", lambda x: F.abs(x) < LARGEST)
    kept = vectors.where((F.size("embedding") == dims) & finite).select("vec_id", place.alias("v"))
    return kept.select("vec_id", F.when(fits, F.col("v")).otherwise(F.raise_error(F.lit(f"components must stay below {LARGEST // GRID}"))).cast("array<int>").alias("v"))


def vantage_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree with one point at each node, as arrays.

    Returns the points, the root of the near and the far half below each (-1: none),
    and the least and greatest distance from the node's point to those halves.
    """
    children = np.full((len(points), 2), -1)
    spans = np.zeros((len(points), 2, 2))
    open_groups = [np.arange(len(points))] if len(points) else []
    while open_groups:
        node, *rest = open_groups.pop()
        if not rest:
            continue
        far = np.sqrt(((points[rest] - points[node]) ** 2).sum(axis=1).astype(float))
        order = np.argsort(far, kind="stable")
        for side, half in enumerate(np.array_split(order, 2)):
            if len(half):
                group = np.array(rest)[half]
                children[node, side] = group[0]
                spans[node, side] = far[half[0]], far[half[-1]]
                open_groups.append(group)
    return points, children, spans


def nearest(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest point for each vector, and the squared distance to it."""
    points, children, spans = tree
    n = len(vectors)
    best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(points))
    bound = np.full((n, len(points)), np.inf)
    bound[:, 0] = 0
    rows = np.arange(n)
    while len(rows):
        node = bound[rows, :].argmin(axis=1)
        least = bound[rows, node]
        # Roots are rounded, so a subtree within a millionth of the best may still tie.
        open_ = least <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-6
        rows, node, least = rows[open_], node[open_], least[open_]
        squared = ((vectors[rows] - points[node]) ** 2).sum(axis=1)
        nearer = (squared < best[rows]) | ((squared == best[rows]) & (node < number[rows]))
        best[rows[nearer]], number[rows[nearer]] = squared[nearer], node[nearer]
        bound[rows, node] = np.inf
        distance = np.sqrt(squared.astype(float))
        for side in (0, 1):
            child, (low, high) = children[node, side], spans[node, side].T
            has = child >= 0
            bound[rows[has], child[has]] = np.maximum(least, np.maximum(low - distance, distance - high))[has]
        rows = rows[np.isfinite(bound[rows]).any(axis=1)]
    return number, best


def _assigned(batch: pa.RecordBatch, tree: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch: where each starts, its vectors, and their nearest points and distances."""
    dims, step = tree[0].shape[1], max(1, BOUNDS_AT_ONCE // len(tree[0]))
    vectors = batch["v"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)
    for at in range(0, len(vectors), step):
        part = vectors[at : at + step]
        yield at, part, *nearest(part, tree)


def moved_centroids(grid: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without vectors stay.

    Tasks add up their vectors themselves, so one row for each centroid and task is shuffled.
    """
    k, dims = centroids.shape
    tree = grid.sparkSession.sparkContext.broadcast(vantage_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, part, number, _ in _assigned(batch, tree.value):
                np.add.at(total, number, part)
                count += np.bincount(number, minlength=k)
        columns = [pa.array(np.arange(k)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = grid.select("v").mapInArrow(sums, "cluster long, n long, total array<long>").where("n > 0")
    added = parts.select("cluster", "n", F.posexplode("total").alias("place", "total")).groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in added.collect():  # one row for each component of the centroids
        moved[r.cluster, r.place] = r.total // r.n
    tree.destroy()
    return moved


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64) -> DataFrame:
    """The nearest centroid of every usable vector after ``rounds`` rounds.

    Starts from the ``k`` vectors whose ids have the smallest hashes under ``seed``.
    Returns ``vec_id, cluster, distance`` (squared, on the grid), ``cluster_inertia``
    and ``inertia`` (sums of distances) and ``centroid``.
    """
    spark = vectors.sparkSession
    grid = stored(grid_vectors(vectors, dims), "grid-vectors")
    by_hash = F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    centroids = np.array([r.v for r in grid.orderBy(by_hash, "v").select("v").limit(k).collect()], np.int64).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(grid, centroids)
    tree = spark.sparkContext.broadcast(vantage_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part, number, distance in _assigned(batch, tree.value):
                yield pa.RecordBatch.from_arrays([batch["vec_id"].slice(at, len(part)), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(grid.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    tree.destroy()
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(i, s, sum(sums.values()), centroids[i].tolist()) for i, s in sums.items()]
    table = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings; the centroid is given by the digest of its components."""
    found = clustered(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
