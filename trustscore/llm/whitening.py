"""Whitening of embeddings from exact integer statistics.

Every entry becomes a whole number, so sums and cross-products have one right value whatever the order in
which tasks finish. Cross-products are counted on bits: within a batch each dimension is shifted
to start at zero and cut into bit planes, one bit per row, packed into 64-bit words. The cross-product
of two dimensions is the sum over their planes of ``2**(i + j)`` times the set bits of ``plane_i & plane_j``.
Tasks send one packed sum each. Only the statistics, whose size depends on the number of dimensions and
not of rows, reach the driver, which centres them as integers and takes eigenvectors of the covariance.

Equal vectors count once in the statistics, so a vector that fills a third of a table does not bend them.
All rows are projected, repeated ones too.

Vectors that are null, empty, of another length than most (ties: the shorter), or hold null or non-finite entries
take no part. Rows without an id are kept. A table without usable vectors gives no rows, and directions
in which the vectors do not vary give no component. Entries of 2**34 or more in size raise, as their exact sums would not fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
LARGEST = 2.0**34
#: Components whose variance is smaller than this share of the largest are rounding noise.
SMALLEST_SHARE = 1e-11
_EXACT = pa.decimal128(38, 0)
_SUMS = "part long, n long, sums array<decimal(38,0)>, products array<decimal(38,0)>"


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors, their sums by dimension, the components (columns), their variances and the whole variance."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def integers(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` as structs ``row``, with their whole numbers ``x``; without the vectors that take no part."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.struct("*").alias("row"), v.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    whole = F.transform("v", lambda c: F.when(F.abs(c) < LARGEST, F.floor(c * SCALE) + OFFSET).otherwise(
        F.raise_error(F.lit("an entry is too large for exact sums"))).cast("long"))
    return rows.where(F.size("v") == (usual.d if usual else 0)).select("row", whole.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a table."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The planes of a table of non-negative whole numbers, packed into words, and the column and bit of each."""
    planes, column, bit = [], [], []
    for k in range(int(y.max(initial=0)).bit_length()):
        set_bits = (y >> k & 1).astype(bool)
        used = np.flatnonzero(set_bits.any(axis=0))
        packed = np.packbits(set_bits[:, used], axis=0).T
        planes.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))))
        column.append(used)
        bit.append(np.full(len(used), k))
    if not planes:
        return np.zeros((0, 1), np.uint64), np.zeros(0, int), np.zeros(0, int)
    return np.ascontiguousarray(np.concatenate(planes)).view(np.uint64), np.concatenate(column), np.concatenate(bit)


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of all columns and of the products of all pairs of columns, as Python integers."""
    n, d = x.shape
    low = x.min(axis=0)
    planes, column, bit = bit_planes(x - low)
    y_sums, products = np.zeros(d, object), np.zeros((d, d), object)
    np.add.at(y_sums, column, [int(c) << int(b) for c, b in zip(np.bitwise_count(planes).sum(axis=1), bit)])
    for i, plane in enumerate(planes):
        common = np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64)
        for b in np.unique(bit):  # one plane of each column at most
            at = bit == b
            products[column[i], column[at]] += common[at].astype(object) << int(b + bit[i])
    low = low.astype(object)
    return y_sums + n * low, products + np.outer(low, y_sums) + np.outer(y_sums, low) + n * np.outer(low, low)


def _packed(part: int, n: int, sums: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
    exact = lambda values: pa.array([[Decimal(int(v)) for v in values]], pa.list_(_EXACT))
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([n], pa.int64()), exact(sums), exact(products)],
                                      ["part", "n", "sums", "products"])


def _added(rows: pa.Table) -> pa.Table:
    """Packed sums added up."""
    total = lambda name: np.sum([np.array([int(v) for v in row], object) for row in rows[name].to_pylist()], axis=0)
    return pa.Table.from_batches([_packed(0, sum(rows["n"].to_pylist()), total("sums"), total("products"))])


def fit(vectors: DataFrame, vector_col: str = "embedding", most: int = 16) -> Whitening:
    """The ``most`` directions of largest variance of all distinct vectors."""
    distinct = integers(vectors, vector_col).select("x").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for i in range(0, len(batch), 8192):
                x = matrix(batch.column(0)[i:i + 8192])
                own = scatter(x)
                n, sums, products = n + len(x), sums + own[0], products + own[1]
        if n:  # a number that spreads the tasks' sums over groups
            yield _packed(int(sums[0]) % 64, n, sums, products[np.triu_indices(len(sums))])

    partial = distinct.mapInArrow(count, _SUMS)
    rows = partial.groupBy("part").applyInArrow(_added, _SUMS).toArrow()  # at most 64 rows
    if not len(rows):
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    whole = _added(rows).to_pylist()[0]
    n, sums = whole["n"], [int(s) for s in whole["sums"]]
    d = len(sums)
    covariance = np.zeros((d, d))
    for i, j, p in zip(*np.triu_indices(d), whole["products"]):  # divided once, after centring
        covariance[i, j] = covariance[j, i] = (n * int(p) - sums[i] * sums[j]) / n**2
    variances, directions = np.linalg.eigh(covariance)
    real = np.flatnonzero(variances > SMALLEST_SHARE * max(variances[-1], 0.0))[::-1][:most]
    w = (directions[:, real] / np.sqrt(variances[real])).astype(np.longdouble)
    off = np.abs(w.T @ covariance.astype(np.longdouble) @ w - np.eye(len(real)))
    return Whitening(n, tuple(sums), directions[:, real], variances[real], float(np.trace(covariance)), float(off.max(initial=0.0)))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Every usable row as struct ``row`` with ``whitened`` (one number per component) and ``deviation``:
    the exact squared distance from the mean, times ``n`` squared."""
    rows = integers(vectors, vector_col)
    if not model.n:
        return rows.where("false").selectExpr("row", "cast(null as array<double>) as whitened", "cast(null as decimal(38,0)) as deviation")
    n, sums = model.n, np.array(model.sums, object)
    base = (sums // n).astype(np.int64)
    rest = (sums - n * base.astype(object)).astype(np.int64)
    scaled = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = (matrix(batch) if len(batch) else np.zeros((0, len(base)), np.int64)) - base
            wide = n * (int(np.abs(x).max(initial=0)) + 1)
            centred = x * n - rest if wide < 2**62 else x.astype(object) * n - rest
            exact = centred if len(base) * wide**2 < 2**62 else centred.astype(object)
            whitened = (centred / n).astype(float) @ scaled
            yield pa.StructArray.from_arrays(
                [pa.array(list(whitened), pa.list_(pa.float64())), pa.array([Decimal(int(v)) for v in (exact**2).sum(axis=1)], _EXACT)],
                ["whitened", "deviation"])

    project.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(project, "struct<whitened: array<double>, deviation: decimal(38,0)>")(F.col("x"))
    return rows.select("row", found.alias("found")).select("row", "found.whitened", "found.deviation")
