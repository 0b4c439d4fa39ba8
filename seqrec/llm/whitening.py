"""Whiten vectors: turn and scale them so that all directions vary alike and apart.

The rows are numbered, centred and laid out as a ``BlockMatrix`` of row blocks. The
blocks' transpose times the blocks is the scatter matrix, which is as wide as a
vector, however many rows there are. Its eigenvectors, each divided by the root of
its eigenvalue, form the whitening matrix; the blocks times that matrix are the
whitened rows. The figures that show how well it worked come from those rows, not
from the matrix.

Of the rows only a count, the sums per dimension and one number per block reach the
driver. Multiplications are split along the rows, so no task holds more than a few
blocks.

Defined results for odd input: rows without a usable vector are left out (see
``vectors.usable_vectors``); repeated rows and repeated or null ids are rows of their
own; directions in which nothing varies are no components, so a table of equal rows,
of a single row or without rows gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.llm.vectors import usable_vectors
from seqrec.session import fresh_folder

#: Most components returned.
COMPONENTS = 32
#: Numbers in a block of rows (2 MB).
BLOCK_VALUES = 1 << 18
#: Row blocks that one task multiplies.
BLOCKS_PER_TASK = 8
#: Components with less than this part of the whole variance are rounding errors.
LEAST_SHARE = 1e-12
#: Entries are rounded down to 1 / STEPS and moved by OFFSET, which makes them whole numbers.
STEPS, OFFSET = 64, 1_000_000

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row``, 0 to n - 1: written once, then counted file by file."""
    folder = fresh_folder(rows.sparkSession, "vectors")
    rows.write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(
        *rows.columns, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").count().select(
        "file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return stored.join(F.broadcast(files), "file").select(*rows.columns, (F.col("first") + F.col("place")).alias("row"))


def row_blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """(row, vector) as blocks of whole rows."""
    indexed = rows.select(F.col("row").alias("index"), array_to_vector("vector").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width)
    return matrix.toBlockMatrix(max(1, BLOCK_VALUES // width), width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of ``blocks`` times ``blocks``, summed over parts of the rows."""
    parts = max(1, -(-blocks.numRows() // (blocks.rowsPerBlock * BLOCKS_PER_TASK)))
    # Python's multiply takes no number of parts, and without one a single task would get all blocks
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The matrix (one column a component, by falling variance) and each component's share of the variance."""
    variances, axes = np.linalg.eigh(covariance)
    share = variances[::-1] / max(np.trace(covariance), np.finfo(float).tiny)
    kept = min(components, int((share > LEAST_SHARE).sum()))
    return axes[:, ::-1][:, :kept] / np.sqrt(variances[::-1][:kept]), share[:kept]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """RESULT for every row of ``vectors`` (vec_id, vector of whole numbers) and component.

    ``deviation`` is the row's squared distance from the mean times n squared, in whole
    numbers; ``identity_error`` says how far the whitened rows' covariance is from the identity.
    """
    spark = vectors.sparkSession
    rows = numbered(vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")))
    sums = [r for r in rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
            .agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()]
    if not sums:
        return spark.createDataFrame([], RESULT)
    n, width = sums[0]["n"], len(sums)

    # the whole part of the mean first: the rest is small, so nothing is lost in rounding
    whole = F.lit([r["sum"] // n for r in sums])
    rest = F.lit([r["sum"] % n for r in sums])
    near = rows.withColumn("near", F.zip_with("vector", whole, lambda x, m: x - m))
    centred = near.select("row", F.zip_with("near", rest, lambda x, r: x - r / F.lit(float(n))).alias("vector"))
    blocks = row_blocks(centred, n, width)
    matrix, explained = whitening_matrix(scatter(blocks) / n, components)
    if not len(explained):
        return spark.createDataFrame([], RESULT)
    turn = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*matrix.shape, matrix.ravel("F")))], 1)
    projected = blocks.multiply(BlockMatrix(turn, width, matrix.shape[1]))
    error = float(np.abs(scatter(projected) / n - np.eye(len(explained))).max())

    # as a DataFrame, so that the rows stay in the JVM
    whitened = projected.toIndexedRowMatrix()
    turned = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model)
    apart = F.zip_with("near", rest, lambda x, r: (x * F.lit(n) - r).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda s, x: (s + x * x).cast("decimal(38,0)"))
    return (near.select("row", "vec_id", deviation.alias("deviation"))
            .join(turned.select(F.col("index").alias("row"), vector_to_array("vector").alias("all")), "row")
            .select("vec_id", "deviation", F.posexplode("all").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(explained.tolist()), "at").alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, whitened; a deviation too large for a long is null."""
    rows = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    return whiten(rows.select("vec_id", steps.alias("vector"))).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
