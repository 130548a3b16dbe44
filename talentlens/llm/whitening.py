"""Whitens vectors: centred, turned to their principal components and scaled to unit variance.

Rows are integers (fixed point), so sums and deviations are exact and do not depend on the
order of rows. The centred rows form a distributed block matrix. Its transpose times itself
is the scatter, small enough to decompose in one place; a product with the whitening matrix
projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.linking import saved

#: Values in a block (8 bytes each), and blocks that one task multiplies.
BLOCK_VALUES, TASK_BLOCKS = 65_536, 16
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def fixed_point(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and x, the entries of `embedding` times `scale`, rounded down, plus `offset`.

    Rows whose vector is null or empty, or holds a null, non-finite or too large entry (2^40 or more), are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0**40, F.lit(False)))
    return (vectors.select("vec_id", entries.alias("embedding")).where(usable & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale) + offset).alias("x")))


def numbered(rows: DataFrame) -> DataFrame:
    """`rows`, saved, with `position`: 0, 1, 2 and so on without gaps, in no particular order."""
    rows = saved(rows.withColumn("position", F.monotonically_increasing_id()))
    part = F.shiftright("position", 33)
    start, moves = 0, {}
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").toLocalIterator():
        moves[r["part"]] = start - (r["part"] << 33)
        start += r["count"]
    steps = rows.sparkSession.createDataFrame(list(moves.items()), "part long, move long")
    return (rows.withColumn("part", part).join(F.broadcast(steps), "part")
            .withColumn("position", F.col("position") + F.col("move")).drop("part", "move"))


def scatter(m: BlockMatrix) -> np.ndarray:
    """The transpose of `m` times `m`, added up from many partial products."""
    splits = m.numRows() // m.rowsPerBlock // TASK_BLOCKS + 1
    # the Python method has no argument for the number of partial products, and would gather all blocks in one task
    product = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, m.colsPerBlock, m.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row of `vectors` (vec_id, x: array of long) on each of the first `components` principal components.

    Returns vec_id, component (from 1, by falling variance), n (rows), deviation (n squared times
    the row's squared distance from the mean, exact), whitened, explained (the component's share
    of all variance) and identity_error (largest entry of the whitened rows' covariance minus the
    identity). Rows of another length than most are left out; repeated rows all count. Components
    without variance cannot be scaled and are left out, so equal rows, or none, give no result.
    """
    spark = vectors.sparkSession
    common = vectors.where("size(x) > 0").groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    d = common["d"]
    rows, n = numbered(vectors.select("vec_id", "x").where(F.size("x") == d)), common["count"]
    sums = {r["pos"]: r["s"] for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).collect()}
    total = F.array(*[F.lit(sums[i]).cast("long") for i in range(d)])
    rows = rows.select("vec_id", "position", F.zip_with("x", total, lambda x, s: x * n - s).alias("off"))

    rows_per_block = max(1, BLOCK_VALUES // d)
    centred = rows.select(F.col("position").alias("index"), array_to_vector(F.transform("off", lambda v: v / F.lit(float(n)))).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, d).toBlockMatrix(rows_per_block, d)
    variance, axes = np.linalg.eigh(scatter(blocks) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    kept = int((variance[:components] > variance[0] * d * np.finfo(float).eps).sum())
    if kept == 0:
        return spark.createDataFrame([], WHITENED)
    to_white = DenseMatrix(d, kept, (axes[:, :kept] / np.sqrt(variance[:kept])).ravel("F"))
    white = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), to_white)], 1), d, kept))
    error = float(np.abs(scatter(white) / n - np.eye(kept)).max())

    explained = F.array(*[F.lit(float(v)) for v in variance[:kept] / variance.sum()])
    squares = F.aggregate("off", F.lit(0).cast("decimal(38,0)"), lambda s, v: (s + v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).cast("decimal(38,0)"))
    projected = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return (rows.select("vec_id", "position", squares.alias("deviation"))
            .join(projected.select(F.col("index").alias("position"), vector_to_array("vector").alias("white")), "position")
            .select("vec_id", "deviation", F.posexplode("white").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("i")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings on their 32 strongest components."""
    return whiten(fixed_point(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))).withColumn("deviation", F.col("deviation").cast("long"))
