"""Exact top-k inner-product search as a Voronoi join.

Vectors are lifted onto a sphere, where the largest inner product is the nearest
neighbour. Pivots cut the space into cells. From short summaries of the cells each
query gets a bound on the distance of its k-th neighbour, and goes only to cells
that can hold a nearer vector. Cells are solved locally, in tiles of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, saved, with_report

TOP = 5
# Pivots grow with the square root of the rows between these, so that cells stay small.
LEAST_PIVOTS, MOST_PIVOTS = 64, 1024
QUERY_EVERY = 50
# Expected rows of a tile's two sides; larger cells and more queries make more tiles.
TILE_VECTORS = 1 << 14
TILE_QUERIES = 1 << 13
ROUTED_AT_ONCE = 1 << 9
_EXACT = float(1 << 53)


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled by 256 and floored, short ones filled with zeros, and which ones have only finite components."""
    lists = [np.array([np.nan], float) if v is None else np.asarray([np.nan if x is None else x for x in v], float) for v in vectors.to_pylist()] \
        if vectors.null_count or vectors.flatten().null_count or len(set(np.diff(vectors.offsets))) > 1 else None
    if lists is None:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        out = flat.reshape(len(vectors), -1)
    else:
        out = np.zeros((len(lists), max(map(len, lists), default=0)))
        for row, values in zip(out, lists):
            row[:len(values)] = values
    return np.floor(out * 256), np.isfinite(out).all(1)


def _filled(rows: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as a matrix of `width` columns."""
    out = np.zeros((len(rows), width))
    if rows and {len(r) for r in rows} == {8 * width}:
        return np.frombuffer(b"".join(rows)).reshape(len(rows), width)
    for row, held in zip(out, rows):
        row[:len(held) // 8] = np.frombuffer(held)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; Python integers where doubles can't hold them."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < _EXACT:
        return a @ b.T
    return np.array([[int(v) for v in row] for row in a], object) @ np.array([[int(v) for v in row] for row in b], object).T


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP, pivots: int | None = None,
                       tile_queries: int = TILE_QUERIES) -> DataFrame:
    """For each query (query_id, rank, vec_id, score) of its `top` largest inner products.

    `vectors` has vec_id and embedding; `is_query` tells which rows are queries.
    Components are floored after scaling by 256. A query's own vec_id isn't among its
    results; ties go to the smaller vec_id. Rows without an id, null vectors and
    those with null or non-finite components take no part. Of repeated ids each row
    is a candidate, and queries with the same id and vector are one query. Shorter
    vectors count as filled with zeros. Scores beyond a long are cut to its limits.
    A cell's vectors are copied once for each `tile_queries` queries that need the cell.
    """
    def packed(columns: list[pa.Array]) -> list[pa.Array]:
        matrix, fine = _matrix(columns[0])
        lengths = pa.compute.list_value_length(columns[0]).fill_null(0).to_numpy(zero_copy_only=False)
        rows = [matrix[i, :n].tobytes() if fine[i] else None for i, n in enumerate(lengths)]
        return [pa.array(rows, pa.binary()), pa.array((matrix**2).sum(1)), pa.array(lengths.astype(np.int64))]

    known = vectors.where("vec_id is not null and embedding is not null").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = with_report(known, ["embedding"], ["vec_id", "is_query"], "vector binary, norm double, width bigint", packed)
    # Identical rows are one with a count; no query has more than `top` of them among its results.
    rows = (rows.where("vector is not null").groupBy("row.vec_id", "vector", "norm", "width")
            .agg(F.max("row.is_query").alias("is_query"), F.least(F.count("*"), F.lit(top)).cast("int").alias("copies")))
    rows = saved(rows, "vectors")
    size = rows.agg(F.max("norm"), F.max("width"), F.count("*")).first()
    reach, width = size[0] or 0.0, int(size[1] or 0)
    pivots = pivots or min(MOST_PIVOTS, max(LEAST_PIVOTS, math.isqrt(size[2]) // 8))
    chosen = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(pivots).select("vector").collect()
    centres = _filled([bytes(r[0]) for r in chosen], width)
    centres = np.hstack([centres, np.sqrt(np.maximum(reach - (centres**2).sum(1), 0))[:, None]])

    def distances(packed_rows: list[bytes], query: bool) -> np.ndarray:
        points = _filled(packed_rows, width)
        last = np.zeros(len(points)) if query else np.sqrt(np.maximum(reach - (points**2).sum(1), 0))
        points = np.hstack([points, last[:, None]])
        squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
        return np.sqrt(np.maximum(squares, 0))

    def placed(columns: list[pa.Array]) -> list[pa.Array]:
        away = distances(columns[0].to_pylist(), query=False)
        cell = away.argmin(1)
        return [pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(away)), cell])]

    cells = saved(with_report(rows, ["vector"], ["vec_id", "vector", "copies"], "cell int, away double", placed).select("row.*", "cell", "away"), "cells")
    # A summary for each cell: rows, range of distances to the pivot, and the least ones of different ids.
    nearest = (cells.groupBy("cell", "vec_id").agg(F.min("away").alias("away"))
               .withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("away", "vec_id"))).where(F.col("n") <= top + 1)
               .groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("away", "vec_id"))).alias("least")))
    found = cells.groupBy("cell").agg(F.sum("copies").alias("rows"), F.min("away").alias("low"), F.max("away").alias("high")).join(nearest, "cell").collect()
    low, high, parts = np.full(pivots, np.inf), np.full(pivots, -np.inf), np.ones(pivots, np.int64)
    least, least_ids = np.full((pivots, top + 1), np.inf), np.zeros((pivots, top + 1), np.int64)
    for r in found:
        low[r["cell"]], high[r["cell"]], parts[r["cell"]] = r["low"], r["high"], -(-r["rows"] // TILE_VECTORS)
        for i, (distance, name) in enumerate(r["least"]):
            least[r["cell"], i], least_ids[r["cell"], i] = distance, name
    used = len(centres)
    slack = 1e-6 * (1 + np.sqrt(reach))

    def routed(columns: list[pa.Array]) -> list[pa.Array]:
        packed_rows, names, needed = columns[0].to_pylist(), columns[1].to_numpy(), []
        for at in range(0, len(names), ROUTED_AT_ONCE):
            away = distances(packed_rows[at:at + ROUTED_AT_ONCE], query=True)
            # The distance within which `top` vectors with other ids than the query's lie for sure.
            own = names[at:at + ROUTED_AT_ONCE, None, None] == least_ids[None, :used]
            bound = np.sort(np.where(own, np.inf, away[:, :, None] + least[None, :used]).reshape(len(away), -1), 1)[:, top - 1] + slack
            near = (away - bound[:, None] <= high[:used]) & (away + bound[:, None] >= low[:used])
            needed += [np.flatnonzero(x).tolist() for x in near]
        return [pa.array(needed, pa.list_(pa.int32()))]

    queries = with_report(rows.where("is_query"), ["vector", "vec_id"], ["vec_id", "vector"], "cells array<int>", routed)
    queries = saved(queries.select("row.*", F.explode("cells").alias("cell")), "routes")
    chunks = np.zeros(pivots, np.int64)
    for r in queries.groupBy("cell").count().collect():
        chunks[r["cell"]] = -(-r["count"] // tile_queries)
    # Tiles of each cell: parts of its vectors times chunks of the queries that need it.
    of_cell = lambda counts: F.element_at(F.array(*(F.lit(int(n)) for n in counts)), F.col("cell") + 1)
    numbers = lambda count: F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))
    queries = (queries.withColumn("chunk", F.pmod(F.xxhash64("vec_id", "vector"), of_cell(chunks)).cast("int"))
               .withColumn("part", numbers(of_cell(parts))))
    data = (cells.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id", "vector"), of_cell(parts)).cast("int").alias("part"))
            .withColumn("chunk", numbers(of_cell(chunks))))

    def solved(asked: pa.Table, held: pa.Table) -> pa.Table:
        order = np.argsort(held["vec_id"].to_numpy(), kind="stable")
        ids = held["vec_id"].to_numpy()[order]
        points = _filled(held["vector"].to_pylist(), width)[order]
        names, asked_points = asked["vec_id"].to_numpy(), _filled(asked["vector"].to_pylist(), width)
        out = []
        for at in range(0, len(names) if len(ids) else 0, 256):
            own = names[at:at + 256]
            scores = _products(asked_points[at:at + 256], points)
            scores[own[:, None] == ids[None, :]] = -np.inf
            for _ in range(min(top, len(ids))):
                best = scores.argmax(1)
                value = scores[np.arange(len(own)), best]
                some = value > -np.inf
                out += zip(own[some].tolist(), ids[best[some]].tolist(), (max(-1 << 63, min(int(v), (1 << 63) - 1)) for v in value[some]))
                scores[np.arange(len(own)), best] = -np.inf
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    keys = ["cell", "part", "chunk"]
    local = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solved, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth embedding among all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
