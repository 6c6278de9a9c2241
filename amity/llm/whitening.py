"""Whiten vectors: turn them into uncorrelated components of variance 1.

Centred rows become the blocks of a distributed matrix.  Its transpose times
itself is the scatter matrix, which is as wide as the vectors and is decomposed on
the driver.  Multiplying the blocks by the leading eigenvectors, each divided by
its standard deviation, projects every row.

Besides the scatter matrix, only the numbers of the blocks pass through the driver
(some hundred bytes for every 8 MB of rows).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.ordering import PART_BITS
from amity.sources import store

BLOCK_VALUES = 1 << 20
BLOCKS_PER_TASK = 8         # multiplied and added up in one task


class Whitening(NamedTuple):
    """``rows``: the input's columns and ``whitened`` (one value for each component).  The rest describes the fit."""

    rows: DataFrame
    mean: np.ndarray
    variances: np.ndarray       # of the components, falling
    explained: np.ndarray       # their shares of the whole variance
    identity_error: float       # largest difference between the covariance of ``whitened`` and the identity


def sound(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def sound_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a finite vector of the most common length; ``column`` becomes doubles."""
    rows = vectors.withColumn(column, F.col(f"`{column}`").cast("array<double>")).where(sound(F.col(f"`{column}`")))
    width = rows.groupBy(F.size(f"`{column}`").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(f"`{column}`") == (width.width if width else 0))


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """Stored rows, numbered from 0 without gaps in ``row_index``."""
    rows = store.store_table(rows.withColumn("row_index", F.monotonically_increasing_id()), path)
    part = F.shiftright("row_index", PART_BITS)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()      # one row for each task
    starts = np.cumsum([0] + [r["count"] for r in sizes])
    shift = rows.sparkSession.createDataFrame([(r.part, int(s) - (r.part << PART_BITS)) for r, s in zip(sizes, starts)], "part long, shift long")
    return rows.withColumn("part", part).join(F.broadcast(shift), "part").withColumn("row_index", F.col("row_index") + F.col("shift")).drop("part", "shift")


def block_matrix(rows: DataFrame, vector: Column, n: int, width: int) -> BlockMatrix:
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("row_index").alias("index"), array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(max(1, BLOCK_VALUES // width), width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.  Products are added up in many tasks before they meet."""
    tasks = -(-blocks.numRowBlocks // BLOCKS_PER_TASK)
    # The two-argument form is missing in Python; without it all blocks meet in one task.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten_vectors(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Project every vector on the directions of largest variance, scaled to variance 1.

    All rows take part in the fit, repeated ones too.  Rows are left out whose
    vector is null or empty, holds null or non-finite entries, or has another
    length than most.  Where fewer directions vary than ``components``, values of the
    others are null.  Short vectors have fewer components.  Without any vector the
    result is None.  The columns ``row_index``, ``part``, ``shift`` and ``whitened`` are replaced.
    """
    spark = vectors.sparkSession
    work = store.new_workspace(spark, "whitening")
    rows = numbered(sound_vectors(vectors.drop("row_index", "part", "shift", "whitened"), column), f"{work}/rows")
    vector = F.col(f"`{column}`")
    sums = rows.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, width = sums[0].n, len(sums)
    mean = np.array([r["sum"] for r in sums]) / n
    centred = F.zip_with(vector, F.lit(mean.tolist()), lambda x, m: x - m)
    blocks = block_matrix(rows, centred, n, width)

    covariance = scatter(blocks) / n
    values, directions = np.linalg.eigh(covariance)
    largest = np.argsort(-values)[:components]
    values, directions = values[largest], directions[:, largest]
    varies = values > max(values[0], 0) * width * np.finfo(float).eps
    projection = directions[:, varies] / np.sqrt(values[varies])

    whitened, error = rows.withColumn("whitened", F.array().cast("array<double>")), 0.0
    if varies.any():
        k = projection.shape[1]
        weights = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, k, projection.T.ravel()))], 1), width, k)
        found = callMLlibFunc("getIndexedRows", blocks.multiply(weights).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
        found = store.store_table(found.select(F.col("index").alias("row_index"), vector_to_array("vector").alias("whitened")), f"{work}/whitened")
        error = float(np.abs(scatter(block_matrix(found, F.col("whitened"), n, k)) / n - np.eye(k)).max())
        whitened = rows.join(found, "row_index")
    missing = F.array_repeat(F.lit(None).cast("double"), int((~varies).sum()))
    whitened = whitened.withColumn("whitened", F.concat("whitened", missing)).drop("row_index")
    whole = np.trace(covariance)
    return Whitening(whitened, mean, values, values / whole if whole > 0 else np.zeros(len(values)), error)
