"""Whitening of embedding vectors with distributed block matrices.

Whitened vectors have uncorrelated components of variance 1, so distances between them
aren't ruled by a few directions.  Centred rows are dealt into the blocks of a BlockMatrix.
Its product with its own transpose gives the covariance, which is as small as the vectors
are wide; only that is decomposed on the driver.  A second block product projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one block, and blocks that one task of a product multiplies and adds up.
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``n`` rows, their ``mean``, and the components by falling variance.

    ``directions`` has a unit eigenvector of the covariance per column, ``variances`` their
    eigenvalues, and ``explained`` each one's share of the total variance.  ``error`` is the
    largest entry of the whitened rows' covariance minus the identity.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    error: float


def complete_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is there and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, which numbers all rows from 0 without a gap; only a count per partition is collected."""
    placed = rows.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before, strict=False)], "part long, before long")
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select("*", (F.col("before") + place).alias("at")).drop("part", "before", "id")


def _blocks(rows: DataFrame, vector: Column, height: int, width: int) -> BlockMatrix:
    """The vectors of ``rows``, each in row ``at`` of a matrix, in blocks of full width."""
    dense = MLUtils.convertVectorColumnsFromML(rows.select(F.col("at").alias("index"), array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(dense, height, width).toBlockMatrix(min(height, BLOCK_ROWS), width)


def _covariance(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself, over the number of rows; rows are centred.

    The sum over the row blocks is split, so that no task multiplies them all.
    """
    splits = -(-blocks.numRowBlocks // BLOCKS_PER_TASK)
    turned = blocks.transpose()
    product = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    square = BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()
    return (square + square.T) / (2 * blocks.numRows())


def whiten(rows: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, Whitening]:
    """``key, whitened`` of every row with a complete vector, and what was learned from them.

    Vectors have one width; null ones and those with entries that are null or not finite are
    left out, other columns are ignored.  ``whitened`` has the row's place along the first
    ``components`` directions, in standard deviations from the mean.  Directions without
    variance can't be scaled and are left out, so equal vectors have none.  Repeated rows
    count and are returned as often as they occur.
    """
    doubles = complete_vectors(rows, vector).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
    placed = _numbered(doubles)
    n, width = placed.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        none = np.zeros(0)
        return placed.select(F.col("key").alias(key), F.col("v").alias("whitened")), Whitening(0, none, none, none, np.zeros((0, 0)), 0.0)
    mean = np.array(placed.agg(*(F.sum(F.get("v", F.lit(i))) for i in range(width))).first(), float) / n
    centred = F.zip_with("v", F.lit(mean.tolist()), lambda x, m: x - m)
    blocks = _blocks(placed, centred, n, width)
    variances, directions = np.linalg.eigh(_covariance(blocks))
    variances, directions = variances[::-1], directions[:, ::-1]
    total = variances.sum()
    used = min(components, int((variances > 1e-12 * max(total, 0)).sum()) if total > 0 else 0)
    variances, directions = variances[:used], directions[:, :used]
    if not used:
        return placed.select(F.col("key").alias(key), F.array().cast("array<double>").alias("whitened")), Whitening(n, mean, variances, variances, directions, 0.0)

    scale = [(i, Vectors.dense(row)) for i, row in enumerate((directions / np.sqrt(variances)).tolist())]
    right = IndexedRowMatrix(rows.sparkSession.createDataFrame(scale, ["index", "vector"]), width, used).toBlockMatrix(width, used)
    projected = callMLlibFunc("getIndexedRows", blocks.multiply(right).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = projected.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
    out = placed.select("key", "at").join(whitened, "at").checkpoint()
    error = np.abs(_covariance(_blocks(out, F.col("whitened"), n, used)) - np.eye(used)).max()
    learned = Whitening(n, mean, variances, variances / total, directions, float(error))
    return out.select(F.col("key").alias(key), "whitened"), learned
