"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

* Vectors get one more coordinate that makes all lengths equal, so the largest inner product is the
  smallest distance. Centroids are fitted to a bounded sample; there are more of them for larger tables.
* Every vector goes to the posting list of its nearest centroid, and to those of other centroids
  that are almost as near: vectors on a boundary are found from both sides.
* Centroids are searched by walking a graph of their neighbours, held in memory.
* A query reads the lists whose centroids lie within a ratio of the nearest one's distance.
* Lists and the queries that read them are dealt into blocks of bounded size, however many vectors are
  equal or close. Each block compares its queries with its vectors in double precision, and only the best
  of each block go on.

Vectors that are null, zero, of another length than most, or hold null or non-finite numbers take no
part, nor do rows without an id. Ties go to the smaller id. An id that occurs more than once is one candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Centroids:
    """Centroids, the neighbours of each in the search graph, and the length that all vectors are brought to."""

    points: np.ndarray
    graph: np.ndarray
    length: float

    def raised(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The vectors with the coordinate that evens out their lengths (0 for queries, brought to that length)."""
        norms = np.linalg.norm(vectors, axis=1)
        if query:
            return np.column_stack([vectors * (self.length / norms)[:, None], np.zeros(len(vectors))])
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.length**2 - norms**2))])

    def search(self, x: np.ndarray, keep: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each row and their distances, nearest first, by a walk over the graph."""
        start = np.arange(0, len(self.points), max(1, len(self.points) // 64))
        found, distance = _closest(x, self.points, np.tile(start, (len(x), 1)), keep)
        while True:
            step = np.concatenate([found, self.graph[found[:, :8]].reshape(len(x), -1)], axis=1)
            better, near = _closest(x, self.points, step, keep)
            if better.shape == found.shape and np.allclose(near, distance):
                return better, near
            found, distance = better, near


def _closest(x: np.ndarray, points: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's candidate points, the ``keep`` nearest distinct ones; gaps have an infinite distance."""
    ids = np.sort(ids, axis=1)
    distance = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + (points**2).sum(1)[ids] - 2 * np.einsum("id,ikd->ik", x, points[ids])))
    distance[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(distance, order, 1)


def fit(sample: np.ndarray, longest: float, lists: int, rounds: int = 8, degree: int = 16) -> Centroids:
    """k-means centroids of a sample of vectors and their neighbour graph."""
    rng = np.random.default_rng(6)
    x = Centroids(sample[:0], sample[:0], longest).raised(sample, False)
    points = np.unique(x, axis=0)
    points = points[rng.permutation(len(points))[:lists]]
    nearest = lambda a, b: (b**2).sum(1) - 2 * a @ b.T
    for _ in range(rounds):
        own = np.concatenate([nearest(x[i:i + 4096], points).argmin(1) for i in range(0, len(x), 4096)])
        size = np.bincount(own, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, own, x)
        points = sums[size > 0] / size[size > 0, None]
    graph = np.concatenate([nearest(points[i:i + 1024], points).argsort(1)[:, :degree] for i in range(0, len(points), 1024)])
    return Centroids(points, graph, longest)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors that take part."""
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") > 0))
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)))
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("v") == (usual.d if usual else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _lists(vector: Column, centroids: Centroids, query: bool, ratio: float, most: int, sizes: np.ndarray | None, need: int) -> Column:
    """The posting lists a vector goes to, or a query reads, nearest first."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for i in range(0, len(batch), 512):
                found, distance = centroids.search(centroids.raised(_matrix(batch[i:i + 512]), query))
                keep = (distance <= ratio * distance[:, :1] + 1e-9) & (np.arange(found.shape[1]) < most)
                if sizes is not None:  # read on until there are enough vectors for a full answer
                    held = np.cumsum(sizes[found] * np.isfinite(distance), axis=1)
                    keep |= np.concatenate([np.ones((len(found), 1), bool), held[:, :-1] < need], axis=1)
                keep &= np.isfinite(distance)
                out += [row[k] for row, k in zip(found, keep)]
            yield pa.array(out, pa.list_(pa.int32()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(vector)


def search(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           list_size: int = 256, max_lists: int = 4096, sample_size: int = 20_000, copy_ratio: float = 1.15, max_copies: int = 4,
           read_ratio: float = 1.3, max_read: int = 32, block: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` (on column ``id``) holds.

    The centroids are fitted to the ``sample_size`` vectors with the smallest hashed ids; every vector is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = rows.agg(F.count_distinct("id"), F.max(norm)).first()
    schema = "query_id long, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()
    centroids = fit(_matrix(sample["v"]), longest, min(max_lists, max(1, n // list_size)))

    placed = rows.withColumn("lists", _lists(F.col("v"), centroids, False, copy_ratio, max_copies, None, 0)).checkpoint()
    # One row per list, at most ``max_lists``.
    # An id in several lists counts in one of them, so that no query takes it for several neighbours.
    held = {r[0]: r[1] for r in placed.groupBy("id").agg(F.min(F.col("lists")[0]).alias("list")).groupBy("list").count().collect()}
    sizes = np.array([held.get(i, 0) for i in range(len(centroids.points))])
    asked = (rows.where(queries).withColumn("list", F.explode(_lists(F.col("v"), centroids, True, read_ratio, max_read, sizes, k + 1)))
             .checkpoint())
    posted = placed.select("id", "v", F.explode("lists").alias("list"))
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    deal = F.broadcast(blocks(posted, "vector_blocks").join(blocks(asked, "query_blocks"), "list"))
    dealt = lambda df, own, other, names: (
        df.join(deal, "list").withColumn(names[0], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        .select(*[F.col(c).alias(c) for c in ("list", "vb", "qb", "id", "v")]))
    left = dealt(asked, "query_blocks", "vector_blocks", ("qb", "vb"))
    right = dealt(posted, "vector_blocks", "query_blocks", ("vb", "qb"))

    def best(q: pa.Table, c: pa.Table) -> pa.Table:
        out = []
        if len(q) and len(c):
            c = c.sort_by("id")
            (ids, first), x = np.unique(c["id"].to_numpy(), return_index=True), _matrix(c["v"])
            for i in range(0, len(q), 256):
                own, score = q["id"][i:i + 256].to_numpy(), _matrix(q["v"][i:i + 256]) @ x.T
                if len(ids) < len(x):  # rows with equal ids are one candidate, with their best score
                    score = np.maximum.reduceat(score, first, axis=1)
                score[own[:, None] == ids] = -np.inf
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                out.append((np.repeat(own, top.shape[1]), ids[top].ravel(), np.take_along_axis(score, top, 1).ravel()))
        a, b, s = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        real = np.isfinite(s)
        return pa.table({"query_id": a[real], "vec_id": b[real], "score": s[real]})

    keys = ["list", "vb", "qb"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, schema)
    single = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
