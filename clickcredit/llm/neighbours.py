"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to the nearest of a few
centroids of its own. The two numbers name the cell of the index in which the vector
lies. A query visits the cells in the order of their centroids' summed nearness until
it has seen enough rows; what lies there is ranked by exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.sources.tables import read_table

CENTROIDS = 32
# Centroids are fitted to this many vectors at most, chosen by a hash.
FIT_ROWS = 8192
# Share of all rows a query looks at. Random directions need this much for a recall
# over 0.9; vectors with structure need far less.
SEEN_SHARE = 0.6
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4096
NEIGHBOURS = 20


def usable(vectors: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """Rows whose vector can be compared: not null or zero, and without null, infinite
    or NaN components; with ``size``, only vectors of that length."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    keep = finite & F.exists(v, lambda x: x != 0)
    return vectors.where(keep if size is None else keep & (F.size(v) == size))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists of equal length as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Centroids of ``rows`` by repeated assignment and averaging."""
    rows = np.unique(rows, axis=0)
    centroids = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(rounds):
        nearest = assign(rows, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def assign(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centroids.T - (centroids**2).sum(1) / 2, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many rows lie in each pair's cell."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return assign(vectors[:, :cut], self.halves[0]), assign(vectors[:, cut:], self.halves[1])

    def visit(self, query: np.ndarray, wanted: int) -> Iterator[tuple[int, int]]:
        """Cells in the order of summed nearness, until they hold ``wanted`` rows.

        Both halves' centroids are sorted by nearness. A heap holds the cells next to
        those visited: after cell (i, j) of this order come (i + 1, j) and (i, j + 1)."""
        cut = self.halves[0].shape[1]
        far = [-(c @ part) for c, part in zip(self.halves, (query[:cut], query[cut:]))]
        order = [np.argsort(x, kind="stable").tolist() for x in far]
        far = [np.sort(x).tolist() for x in far]
        heap, seen = [(far[0][0] + far[1][0], 0, 0)], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            first, second = order[0][i], order[1][j]
            seen += int(self.sizes[first, second])
            if self.sizes[first, second]:
                yield first, second
            if i + 1 < len(far[0]):
                heapq.heappush(heap, (far[0][i + 1] + far[1][j], i + 1, j))
            # Each cell is reached one way only: along the second half first.
            if i == 0 and j + 1 < len(far[1]):
                heapq.heappush(heap, (far[0][0] + far[1][j + 1], 0, j + 1))


def best_in_block(vectors: pa.Table, queries: pa.Table, size: int, count: int) -> pa.Table:
    """The ``count`` nearest rows of a block for each query that visits it."""
    keys = vectors["id"].to_numpy()
    order = np.lexsort((keys, vectors["second"].to_numpy()))
    keys, rows = keys[order], matrix(vectors["vector"], size)[order]
    bounds = np.searchsorted(vectors["second"].to_numpy()[order], np.arange(CENTROIDS + 1))
    asked, points = queries["id"].to_numpy(), matrix(queries["vector"], size)
    visits = np.array([[mask >> k & 1 for k in range(CENTROIDS)] for mask in queries["cells"].to_pylist()], dtype=bool).reshape(-1, CENTROIDS)
    lengths, reach = np.sqrt((rows**2).sum(axis=1)), np.sqrt((points**2).sum(axis=1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for cell in range(CENTROIDS):
        low, high = bounds[cell], bounds[cell + 1]
        users = np.flatnonzero(visits[:, cell])
        for first in range(0, len(users) if high > low else 0, 256):
            some = users[first : first + 256]
            # Equal vectors must tie whatever the order of summation was. Its error follows
            # the vectors' lengths, and so does the rounding.
            scale = np.maximum(np.outer(reach[some], lengths[low:high]), np.finfo(float).tiny)
            scores = np.round(points[some] @ rows[low:high].T / scale, 12) * scale
            scores[asked[some][:, None] == keys[low:high]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            query, place = np.repeat(some, best.shape[1]), best.ravel() + low
            found.append((query, place, np.take_along_axis(scores, best, 1).ravel()))
    if not found:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    query, place, score = (np.concatenate(x) for x in zip(*found))
    query, place, score = (x[score > -np.inf] for x in (query, place, score))
    order = np.lexsort((keys[place], -score, query))
    query, place = query[order], place[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    query, place = query[rank < count], place[rank < count]
    exact = (points[query] * rows[place]).sum(axis=1)
    return pa.table({"query_id": asked[query], "vec_id": keys[place], "score": exact})


def search(
    vectors: DataFrame, queries: DataFrame, vector: str = "embedding", key: str = "vec_id", count: int = NEIGHBOURS, seen_share: float = SEEN_SHARE
) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product found for each
    query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. A row is never its own neighbour.

    The centroids come from a bounded sample; every row is in the index, and cells have
    no limit. Rows of one first centroid are compared in blocks of bounded size, so a
    vector that is repeated very often fills many blocks, not one. A query's vector goes
    once to each block that holds cells it visits.

    Null and zero vectors, and those with null or non-finite components or another
    length than most of the sample, take no part. Without usable rows the result is
    empty. With fewer rows than ``count`` a query gets them all.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "vector").where("id is not null")
    asked = usable(queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "vector").where("id is not null")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toArrow()["vector"].to_pylist()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample:
        return empty
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count)
    fitted = np.array([v for v in sample if len(v) == size], dtype=np.float64)
    half = size // 2
    index = MultiIndex((fit_centroids(fitted[:, :half], CENTROIDS), fit_centroids(fitted[:, half:], CENTROIDS)))
    kind = "array<float>" if "float" in rows.schema["vector"].dataType.simpleString() else "array<double>"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = index.cells(matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first, pa.int32()), pa.array(second, pa.int32())], ["id", "vector", "first", "second"])

    placed = usable(rows, "vector", size).mapInArrow(place, f"id long, vector {kind}, first int, second int")
    sizes = np.zeros((CENTROIDS, CENTROIDS), dtype=np.int64)
    for cell in placed.groupBy("first", "second").count().collect():
        sizes[cell["first"], cell["second"]] = cell["count"]
    index.sizes = sizes
    total, wanted = int(sizes.sum()), max(count + 1, int(seen_share * sizes.sum()))
    blocks = sizes.sum(axis=1) // BLOCK_VECTORS + 1
    query_blocks = asked.count() // BLOCK_QUERIES + 1
    if not total:
        return empty

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, first, block, cells = [], [], [], []
            for at, query in enumerate(matrix(batch.column("vector"), size)):
                visited: dict[int, int] = {}
                for one, two in index.visit(query, wanted):
                    visited[one] = visited.get(one, 0) | 1 << two
                for one, mask in visited.items():
                    for k in range(int(blocks[one])):
                        targets.append(at)
                        first.append(one)
                        block.append(k)
                        cells.append(mask)
            own = batch.take(pa.array(targets, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(first, pa.int32()), pa.array(block, pa.int32()), pa.array(cells, pa.int64())], ["id", "vector", "first", "block", "cells"]
            )

    in_blocks = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("first") + 1)
    stored = placed.withColumn("block", F.pmod(F.xxhash64("id"), in_blocks).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    routed = usable(asked, "vector", size).mapInArrow(route, f"id long, vector {kind}, first int, block int, cells long")
    routed = routed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    near = (
        stored.groupBy("first", "block", "part")
        .cogroup(routed.groupBy("first", "block", "part"))
        .applyInArrow(lambda left, right: best_in_block(left, right, size, count), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector of ``embeddings`` among all."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
