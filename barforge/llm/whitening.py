"""Whitening of embeddings with distributed block matrices.

Different vectors are numbered, centred and laid out as blocks of rows. The blocks times
their transpose give the covariance, which is small; its eigenvectors, scaled to unit
variance, make the whitening matrix, and the blocks times that matrix are the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import stored, table

COMPONENTS = 16
STEPS = 64  # grid steps in a unit of an entry
ZERO = 1_000_000  # grid number of an entry from 0 to 1 / STEPS
ROWS = 4096  # rows in a block
BLOCKS = 16  # blocks that one task multiplies

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def on_grid(vector: Column) -> Column:
    """Entries as whole numbers, so that sums are exact whatever their order."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO)


def _numbered(vectors: DataFrame) -> DataFrame:
    """Adds ``row``, 0 to n - 1 without gaps: the place within a task plus the rows of all
    tasks before it."""
    rows = stored(vectors.withColumn("place", F.monotonically_increasing_id()), "numbered_vectors")
    task = F.shiftright("place", 33)
    sizes = rows.groupBy(task.alias("task")).count()  # one row for each task
    before = F.coalesce(F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("before"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("task", task).join(starts, "task").withColumn("row", F.col("before") + within).drop("task", "place", "before")


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """A block matrix from row (long) and centred (array<double>)."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(ROWS, width)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. All of it adds up in one small block, so the rows are
    split over tasks first; Python's ``multiply`` lacks that argument of the JVM method."""
    splits = -(-blocks.numRowBlocks // BLOCKS)
    turned = blocks.transpose()._java_matrix_wrapper
    product = turned.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the main axes of their spread, scaled to unit variance.

    Takes vec_id and embedding, ignores other columns and returns a row for each vector and
    component: vec_id, component (from 1, most variance first), n (different vectors),
    deviation (squared distance from the mean, on the grid and times n squared), whitened,
    explained (the component's share of all variance) and identity_error (how far the
    covariance of the result is from the identity). The axes are fitted on different
    vectors, each once. Vectors that are null, empty or hold null or non-finite entries, and
    those of another length than most have, are left out; so are components without
    variance. A repeated row comes back repeatedly.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.when(finite & (F.size("embedding") > 0), on_grid(F.col("embedding"))).alias("x")
    rows = vectors.select(F.col("vec_id").cast("long"), x).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    width = lengths["width"]
    rows = rows.where(F.size("x") == width)
    fitted = _numbered(rows.select("x").distinct())
    n, *sums = fitted.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    total = F.array(*[F.lit(s).cast("long") for s in sums])
    # Exact in whole numbers, and rounded once by the division.
    off = F.zip_with("x", total, lambda x, s: x * n - s)
    centred = _blocks(fitted.select("row", F.transform(off, lambda o: o / F.lit(float(n))).alias("centred")), width)
    covariance = _scatter(centred) / n
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * width * np.finfo(float).eps]
    if not len(order):
        return vectors.sparkSession.createDataFrame([], RESULT)
    scaled = axes[:, order] / np.sqrt(values[order])
    matrix = IndexedRowMatrix(vectors.sparkSession.sparkContext.parallelize([IndexedRow(i, r) for i, r in enumerate(scaled)], 1))
    projected = centred.multiply(matrix.toBlockMatrix(width, len(order)))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(order))).max())
    found = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    found = vectors.sparkSession.createDataFrame(found, "row long, whitened array<double>")
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda s, o: s + o * o)
    known = fitted.select("row", "x", deviation.alias("deviation")).join(found, "row")
    explained = F.array(*[F.lit(float(values[i] / np.trace(covariance))) for i in order])
    return rows.join(known, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their 16 main axes, scaled to unit variance."""
    return whiten(table(spark, folder, "embeddings"))
