"""Centroid clustering whose nearest-centroid search reads sorted lists.

Each dimension lists all centroids by their value there. From a vector's own value
the lists are walked outward, one centroid a step in each; every centroid met is
measured exactly. No unmet centroid is nearer than the lists' frontiers together,
so the walk ends once these lie farther away than the best centroid so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import column, read_table, saved, with_report

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
# Vectors that walk the lists together.
_ROWS = 2048
_LONGEST = (1 << 63) - 1


class CentroidLists:
    """All centroids, and for each dimension their order and values, fenced by values that no vector has."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        order = np.argsort(centroids, axis=0, kind="stable")
        fence = np.full((centroids.shape[1], 1), np.iinfo(np.int64).max // 4)
        self.order = order.T
        self.values = np.hstack([-fence, np.take_along_axis(centroids, order, 0).T, fence])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest centroid and its squared distance; the smaller number wins ties."""
        found = [self._walked(points[i:i + _ROWS]) for i in range(0, len(points), _ROWS)]
        return (np.concatenate([np.zeros(0, np.int64), *(x[0] for x in found)]), np.concatenate([np.zeros(0, np.int64), *(x[1] for x in found)]))

    def _walked(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dims = len(self.centroids), np.arange(points.shape[1])
        above = np.stack([np.searchsorted(self.values[d], points[:, d]) for d in dims], 1)
        below = above - 1
        best, which = np.full(len(points), _LONGEST), np.full(len(points), count)
        met, active = np.zeros((len(points), count), bool), np.arange(len(points))
        for _ in range(count):
            here, low, high = points[active], below[active], above[active]
            down, up = here - self.values[dims, low], self.values[dims, high] - here
            lower = down <= up
            new = np.zeros((len(active), count), bool)
            np.put_along_axis(new, self.order[dims, np.where(lower, low, high) - 1], True, 1)
            new &= ~met[active]
            met[active] |= new
            for c in np.flatnonzero(new.any(0)):
                asked = active[new[:, c]]
                away = points[asked] - self.centroids[c]
                distance = np.einsum("ij,ij->i", away, away)
                better = (distance < best[asked]) | ((distance == best[asked]) & (c < which[asked]))
                best[asked[better]], which[asked[better]] = distance[better], c
            below[active], above[active] = low - lower, high + ~lower
            frontier = np.where(lower, down, up)
            # An unmet centroid may lie exactly at the frontier, so equal sums go on.
            active = active[(np.einsum("ij,ij->i", frontier, frontier) <= best[active]) & ~met[active].all(1)]
            if not len(active):
                break
        return which, best


def scaled_vectors(vectors: pa.Array, dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors of the rows that have `dimensions` finite components, and which rows those are.

    Numbers are cut to a range in which squared distances fit a long.
    """
    sized = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(False)
    fine = sized.to_numpy(zero_copy_only=False).copy()
    values = vectors.filter(sized).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    finite = np.isfinite(values).all(1)
    fine[fine] = finite
    limit = isqrt(_LONGEST // dimensions) // 2
    return np.clip(np.floor(scale * values[finite]), -limit, limit).astype(np.int64), fine


def _first_centroids(vectors: DataFrame, count: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; equal hashes in the order of the vectors."""
    def packed(columns: list[pa.Array]) -> list[pa.Array]:
        points, fine = scaled_vectors(columns[0], dimensions, scale)
        rows = np.full(len(fine), None, object)
        rows[fine] = [p.tobytes() for p in points]
        return [pa.array(rows, pa.binary())]

    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    chosen = (with_report(vectors, ["embedding"], ["vec_id"], "point binary", packed).where("point is not null")
              .orderBy(mark.asc_nulls_last(), "point").limit(count).select("point").collect())
    return np.frombuffer(b"".join(bytes(r[0]) for r in chosen), np.int64).reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    """Each centroid as the floored mean of the vectors nearest to it; those without vectors stay."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            points, _ = scaled_vectors(batch.column(0), dimensions, scale)
            cluster, _ = lists.nearest(points)
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        places = np.arange(dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(some, dimensions)), pa.array(np.tile(places, len(some))), pa.array(sums[some].ravel()),
                                          pa.array(np.repeat(counts[some], dimensions))], names=["cluster", "place", "total", "n"])

    parts = vectors.select("embedding").mapInArrow(summed, "cluster bigint, place bigint, total bigint, n bigint")
    out = centroids.copy()
    # One row for each centroid and dimension, whatever the number of vectors.
    for cluster, place, total, n in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")), F.sum("n")).collect():
        out[cluster, place] = int(total) // n
    return out


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and `centroid` for each whole vector.

    `vectors` has vec_id and embedding. Vectors that are null, of another length, or
    hold null or non-finite components take no part. Components are scaled and
    floored, so results are whole numbers and the same on every run; extreme ones are
    cut so that distances fit a long. `distance` is squared; the inertias sum it over
    the cluster and over all, up to the largest long. Repeated rows count each time,
    and vectors without an id take part but start as centroids only if others are too
    few. Fewer vectors than `count` make fewer clusters; an empty table gives no rows.
    """
    vectors = vectors.select("vec_id", "embedding")
    centroids = _first_centroids(vectors, count, seed, dimensions, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, dimensions, scale)

    def assigned(columns: list[pa.Array]) -> list[pa.Array]:
        points, fine = scaled_vectors(columns[0], dimensions, scale)
        out = []
        for found in CentroidLists(centroids).nearest(points):
            values = np.zeros(len(fine), np.int64)
            values[fine] = found
            out.append(pa.array(values, mask=~fine))
        return out

    near = with_report(vectors, ["embedding"], ["vec_id"], "cluster bigint, distance bigint", assigned)
    near = saved(near.where("cluster is not null").select("row.vec_id", F.col("cluster").cast("int").alias("cluster"), "distance"), "clusters")
    inertia = {r[0]: int(r[1]) for r in near.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    total = min(sum(inertia.values()), _LONGEST)
    known = [(c, min(inertia.get(c, 0), _LONGEST), total, centroid.tolist()) for c, centroid in enumerate(centroids)]
    summary = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return near.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid in place of the components."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(column("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
