"""Whitening of embedding vectors with an exact covariance.

Entries become integers, and the integers of many vectors are cut into bit planes: one word holds the same
bit of the same dimension of 64 vectors. The cross-product of two dimensions is then the number of ones
in the AND of their planes, each weighted by its power of two. These counts add up without
rounding in any order, so the covariance is the same however the vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import small_batches, stored
from vigil.sources.tables import read_table

#: An entry c becomes the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000

#: Components kept at most.
COMPONENTS = 8

#: A vector with a larger entry than this is no embedding and is left out.
LARGEST = float(1 << 30)


def as_integers(vectors: pd.Series) -> np.ndarray:
    """One row of integers per vector."""
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float)).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns of ``x`` and of the products of all pairs of them, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = x - low
    width = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((dims, width, -(-rows // 64) * 64), dtype=bool)
    for b in range(width):
        bits[:, b, :rows] = (shifted.T >> b) & 1
    planes = np.packbits(bits.reshape(dims * width, -1), axis=1).view(np.uint64)
    ones = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for i, plane in enumerate(planes):
        ones[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1)
    ones += np.triu(ones, 1).T
    weights = np.array([1 << b for b in range(width)], dtype=object if width > 40 else np.int64)
    half = (ones.reshape(dims * width, dims, width) @ weights).astype(object).reshape(dims, width, dims)
    products = sum(half[:, b] * (1 << b) for b in range(width))
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return sums + rows * low, products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """Centre and principal directions of a list of vectors; ``values`` are the variances along the ``directions``."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray

    def project(self, x: np.ndarray) -> tuple[list[Decimal], np.ndarray]:
        """For rows of integers: the exact squared distance from the centre, times ``n`` squared, and whitened coordinates."""
        near = np.array([int(s) // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([int(s) % self.n for s in self.sums], dtype=object)
        off = x - near
        exact = off.astype(object) if int(np.abs(off).max()) >> 24 or self.n >> 30 else off
        squares, mixed, fixed = (exact * exact).sum(axis=1), exact @ rest.astype(exact.dtype), int((rest * rest).sum())
        distances = [Decimal(self.n * self.n * int(q) - 2 * self.n * int(p) + fixed) for q, p in zip(squares, mixed, strict=True)]
        return distances, (off - (rest / self.n).astype(float)) @ self.directions / np.sqrt(self.values)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has no null, non-finite or huge entry and is as long as most others."""
    entry = F.col(column)
    kept = vectors.filter(entry.isNotNull() & (F.size(column) > 0)
                          & F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) <= LARGEST)))
    lengths = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.filter(F.size(column) == (lengths["length"] if lengths else 0))


def fitted(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``usable`` vectors, or None without any.

    The driver receives one row per pair of dimensions. Directions along which the vectors do not vary are left out.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if len(batch):
                s, p = cross_products(as_integers(batch[column]))
                n, sums, products = n + len(batch), sums + s, products + p
        if n:
            i, j = np.triu_indices(len(sums))
            yield pd.DataFrame({"i": [-1, *[-1] * len(sums), *i], "j": [-1, *range(len(sums)), *j],
                                "total": [Decimal(int(v)) for v in (n, *sums, *products[i, j])]})

    small_batches(vectors.sparkSession)
    totals = {(r.i, r.j): int(r.total) for r in vectors.select(column).mapInPandas(summed, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    if not totals:
        return None
    n = totals[-1, -1]
    dims = max(j for _, j in totals) + 1
    sums = np.array([totals[-1, j] for j in range(dims)], dtype=object)
    covariance = np.empty((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / (n * n)
    values, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > dims * np.finfo(float).eps * values.max()]
    return Whitening(n, sums, float(np.trace(covariance)), values[order], directions[:, order])


def whitened(vectors: DataFrame, model: Whitening, column: str) -> DataFrame:
    """Add ``deviation`` and ``whitened`` (one coordinate per component) to usable vectors, replacing columns of these names."""
    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def projected(batch: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"deviation": [], "whitened": []})
        distances, coordinates = model.project(as_integers(batch))
        return pd.DataFrame({"deviation": distances, "whitened": list(coordinates)})

    own = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    found = vectors.select(*own, projected.asNondeterministic()(F.col(column)).alias("_projected"))
    return found.select(*own, "_projected.deviation", "_projected.whitened")


def identity_error(coordinates: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the ``whitened`` coordinates and the identity."""
    at: list[Column] = [F.col("whitened")[k] for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    row = coordinates.agg(*(F.covar_pop(at[i], at[j]) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(row, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's coordinates on the first components, one row each.

    ``deviation`` is null where a long cannot hold it. Vectors that are all equal have no components, so no rows.
    """
    vectors = usable(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fitted(vectors, "embedding")
    parts = 0 if model is None else len(model.values)
    if not parts:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    rows = stored(whitened(vectors, model, "embedding").drop("embedding"), "whitened")
    error = identity_error(rows, parts)
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.values))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
