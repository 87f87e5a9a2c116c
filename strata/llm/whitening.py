"""Whiten embedding vectors: uncorrelated components of equal variance, strongest first.

Entries become whole numbers, ``floor(scale * entry) + offset``, so that sums
over all vectors are exact and don't depend on how the table is split.  Spark
adds up one small matrix for each task: first the sums, then the products of
the vectors less their rounded mean.  The driver holds nothing but the
covariance, as many rows and columns as a vector has entries, and solves it
with :mod:`strata.llm.eigen`.

Vectors that are NULL, empty, or hold NULL or non-finite entries take no part,
nor do those of another length than most (of several such lengths, the
smallest).  Repeated rows count as often as they occur; NULL ids stay NULL; an empty
table gives an empty one; columns other than id and vector are ignored.
Components without any variance have NULL in place of a whitened value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.eigen import eigenvectors
from strata.sources.tables import read_table

#: Share of the whole variance below which a component counts as having none.
_NO_VARIANCE = 1e-15


def whole_vectors(vectors: DataFrame, scale: float, offset: int, vec_id: str, embedding: str) -> DataFrame:
    """(``vec_id``, ``x``): the usable vectors as whole numbers."""
    entry = lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = (vectors.filter(usable & (F.size(embedding) > 0))
             .select(F.col(vec_id).alias("vec_id"), F.transform(embedding, entry).alias("x")))
    usual = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.filter(F.size("x") == (usual.size if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _products(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``m.T @ m`` over all rows ``m`` that ``measure`` makes of the vectors."""
    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = measure(_matrix(batch))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield _rows(np.arange(len(total)), total)

    def per_row(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1)
            for row, value in zip(batch.column("row").to_pylist(), values):
                totals[row] = totals.get(row, 0) + value
        if totals:
            yield _rows(np.array(list(totals)), np.stack(list(totals.values())))

    schema = "row INT, sums ARRAY<DOUBLE>"
    parts = vectors.select("x").mapInArrow(per_task, schema).repartition("row").mapInArrow(per_row, schema)
    return np.array([r.sums for r in parts.orderBy("row").collect()])


def _rows(row: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(row.astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))], ["row", "sums"])


def _centred_covariance(products: np.ndarray, n: int) -> np.ndarray:
    """Covariance from the products of rows that lie near their mean and end in a 1."""
    products = products.astype(np.longdouble)
    rest = products[:-1, -1] / n
    return products[:-1, :-1] / n - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = 32, scale: float = 1 << 20, offset: int = 0,
           vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's whitened components and its distance from the mean.

    ``whitened`` holds up to ``components`` values and ``explained`` the share
    of the whole variance in each component.  ``deviation`` is the squared
    distance of ``n`` times the vector from the sum of all ``n`` vectors, in
    whole numbers.  ``identity_error`` tells how far the covariance of the
    whitened values is from the identity matrix: its largest difference.
    """
    schema = "vec_id LONG, n LONG, deviation LONG, whitened ARRAY<DOUBLE>, explained ARRAY<DOUBLE>, identity_error DOUBLE"
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors, scale, offset, vec_id, embedding)
    sums = (vectors.select(F.posexplode("x").alias("at", "entry")).groupBy("at")
            .agg(F.sum("entry").alias("total"), F.count("*").alias("n")).orderBy("at").collect())
    if not sums:
        return spark.createDataFrame([], schema)
    n, total = sums[0].n, np.array([r.total for r in sums], np.int64)
    middle = (2 * total + n) // (2 * n)
    with_one = lambda x: np.c_[x, np.ones(len(x))]
    covariance = _centred_covariance(_products(vectors, lambda x: with_one((x - middle).astype(float))), n)
    values, axes = eigenvectors(covariance)
    trace = np.trace(covariance)
    varies = values[:components] > _NO_VARIANCE * trace
    scales = np.where(varies, 1 / np.sqrt(np.where(varies, values[:components], 1)), np.nan)
    turn = (axes[:, :components] * scales).astype(float)
    explained = (values[:components].clip(0) / trace if trace else scales * 0).astype(float)

    def project(x: np.ndarray) -> np.ndarray:
        return ((n * x - total) / n) @ turn

    error = np.zeros((0, 0))
    if varies.any():
        error = _centred_covariance(_products(vectors, lambda x: with_one(project(x)[:, varies])), n)
        error = np.abs(error - np.eye(len(error)))
    error = float(error.max(initial=0))

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            apart = n * x - total
            if (apart.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("distances from the mean exceed 64 bits; use a smaller scale")
            whitened = project(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            listed = lambda v: pa.ListArray.from_arrays(ends, pa.array(v.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), pa.array(np.full(len(x), n)),
                 pa.array((apart ** 2).sum(axis=1)), listed(whitened), listed(np.tile(explained, (len(x), 1))),
                 pa.array(np.full(len(x), error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(transform, schema)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of all embeddings, one row each.

    Entries count in steps of 1/64, on a scale that begins far below zero.
    """
    found = whiten(read_table(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return (found.select("vec_id", "n", "deviation", "identity_error", each)
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.col("value.whitened").alias("whitened"), F.col("value.explained").alias("explained"),
                    "identity_error"))
