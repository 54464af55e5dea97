"""Whitens embeddings: measures every vector along the main components of all, each scaled to variance 1.

Spark sums the covariance of the distinct vectors; only this matrix, as large as the square of the
vectors' length, reaches the driver, which finds its largest eigenvalues by contour integration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.contour import largest_eigenpairs
from pulsegrid.llm.vectors import matrix
from pulsegrid.session import run_dir


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; it gives an array of one size, which each task adds up."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parts = vectors.select("vector").mapInArrow(partial, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow().sort_by("at")
    return sums["x"].to_numpy()


def whiten(rows: DataFrame, id_column: str, vector_column: str = "vector", components: int = 16) -> DataFrame:
    """Every row's vector along the ``components`` largest principal components, one row for each of them.

    ``vector_column`` holds arrays of longs, without nulls (see :func:`pulsegrid.llm.vectors.with_integers`).
    Mean and covariance are those of the distinct vectors, so copies don't weigh more. Columns: the id;
    ``component`` from 1 on; ``n``, the number of distinct vectors; ``deviation``, the squared distance from
    the mean times n squared, exact, or null if too large for a long; ``whitened``; ``explained``, the
    component's share of the variance; ``identity_error``, how far the covariance of the whitened distinct
    vectors is from the identity at most.

    Vectors of another length than most distinct ones (the longer, if there are as many) are left out.
    Directions without variance are no components: equal vectors alone, like an empty table, give no rows.
    Null and repeated ids are kept. The distinct vectors are written to the cluster's shared folder once.
    """
    spark = rows.sparkSession
    given = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    folder = run_dir(spark, "whitening")
    given.select("vector").distinct().write.parquet(folder)
    distinct = spark.read.schema("vector array<bigint>").parquet(folder)
    sizes = distinct.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    size, n = sizes.orderBy(F.desc("count"), F.desc("size")).first() or (0, 0)
    distinct = distinct.where(F.size("vector") == size)

    values, axes, total, error = np.zeros(0), np.zeros((size, 0)), 1.0, 0.0
    if n > 1:
        sums = _summed(distinct, lambda x: x.sum(axis=0), "bigint")

        def covariance(turned: np.ndarray | None = None) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = (n * x - sums) / n
                centred = centred if turned is None else centred @ turned
                return centred.T @ centred
            own = _summed(distinct, part, "double")
            return own.reshape(round(len(own) ** 0.5), -1) / n

        found = covariance()
        total = np.trace(found)
        values, vectors = largest_eigenpairs(found, components)
        axes = vectors / np.sqrt(values)
        if len(values):
            error = float(np.abs(covariance(axes) - np.eye(len(values))).max())
    k = len(values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            apart = n * matrix(batch.column("vector")) - sums  # exact
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat(~fits, k))
            m = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, n)), deviation, pa.array((apart / n @ axes).ravel()),
                pa.array(np.tile(values / total, m)), pa.array(np.full(m * k, error)),
            ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.where(F.size("vector") == size).mapInArrow(
        apply, f"id {given.dtypes[0][1]}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    ).withColumnRenamed("id", id_column)
