"""Whitening of embeddings, fitted on distinct vectors weighted by their copies.

Vectors are put on an integer grid, ``floor(scale * value) + offset``, on which equal
vectors are found exactly. Rows with the same grid vector are grouped, so the mean, the
covariance and the projection are worked out once per distinct vector; its number of
copies (or one) is its weight in the fit. The result is joined back to every row.

Only sums per dimension and the covariance matrix reach the driver: their size follows
from the number of dimensions, not of rows.

Rows without a usable vector are left out: null, holding null or non-finite values or
values too large for the grid, or of another length than most vectors. Rows are kept as
they come, repeated ids included. An empty table gives an empty result. A component
without variance has no scale: its ``whitened`` is null. Sums that 64 bits can't hold end
the job with an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.session import stored
from cubestar.sources.tables import read_table

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
LARGEST = 2.0 ** 40  # entries beyond it would leave the exact range of the grid
# A vector with more than this share of all rows is joined back by a broadcast: there are
# at most a thousand such vectors, whatever the size of the table.
HOT_SHARE = 0.001


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """(id, x): the usable vectors as whole numbers, all of the most frequent length."""
    v = F.col(vector_col)
    usable = v.isNotNull() & F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    rows = vectors.where(usable & (F.size(v) > 0))
    usual = rows.groupBy(F.size(v).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    grid = F.transform(v, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return rows.where(F.size(v) == (usual["d"] if usual else 0)).select(F.col(id_col).alias("id"), grid.alias("x"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A batch's column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(partials: DataFrame, dtype: str) -> np.ndarray:
    """Partial rows (part, sums) added up per part, in order of the parts."""
    added = partials.groupBy("part", F.col("at")).agg(F.sum("v").alias("v"))
    rows = added.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "v"))),
                                                 lambda s: s["v"]).alias("v")).orderBy("part").collect()
    return np.array([r["v"] for r in rows], dtype)


def weighted_sums(table: DataFrame, column: str, kind: str) -> np.ndarray:
    """Sum of weight times vector, per dimension (``kind``: long or double)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            if b.num_rows:
                total = total + b.column("weight").to_numpy() @ _matrix(b.column(column))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(total), "i4")), pa.array(np.arange(len(total), dtype="i4")),
                                              pa.array(total)], ["part", "at", "v"])

    parts = table.select("weight", column).mapInArrow(partial, f"part int, at int, v {kind}")
    return _summed(parts, "i8" if kind == "long" else "f8")[0]


def weighted_covariance(table: DataFrame, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    """Covariance with divisor ``n``; every vector is centred before it is multiplied."""
    d = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for b in batches:
            if b.num_rows:
                centred = (_matrix(b.column(column)) * n - sums) / n
                total += (centred * b.column("weight").to_numpy()[:, None]).T @ centred
        for i in range(d):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d, i, "i4")), pa.array(np.arange(d, dtype="i4")),
                                              pa.array(total[i])], ["part", "at", "v"])

    parts = table.select("weight", column).mapInArrow(partial, "part int, at int, v double")
    return _summed(parts, "f8") / n


def _projector(sums: np.ndarray, n: int, vectors: np.ndarray, scales: np.ndarray):
    """Task function: distinct vectors with their whitened values and squared deviations."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apart = _matrix(b.column("x")) * n - sums
            # Squares are exact in 64 bits unless vectors lie very far apart; then Python's numbers take over.
            if np.abs(apart).max(initial=0).astype("f8") ** 2 * len(sums) < 2 ** 62:
                deviation = (apart * apart).sum(axis=1)
            else:
                deviation = (apart.astype(object) ** 2).sum(axis=1)
            white = (apart / n) @ vectors / scales
            offsets = np.arange(len(white) + 1, dtype="i4") * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [b.column("x"), b.column("copies"), b.column("weight"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                 pa.array([str(v) for v in deviation], pa.string())],
                ["x", "copies", "weight", "white", "deviation"])

    return project


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS,
           weigh_copies: bool = True, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """One row per usable vector and component, by falling variance.

    Columns: the id, ``component`` (from 1), ``n`` (rows of the fit), ``deviation`` (squared
    distance of n times the vector from the sum of all, exact), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the covariance
    of the whitened vectors is from the identity, one value). With ``weigh_copies`` every
    row counts in the fit, otherwise every distinct vector once.
    """
    rows = stored(on_grid(vectors, id_col, vector_col, scale, offset), "grid_vectors")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight), "distinct_vectors")
    reach = F.greatest(F.abs(F.array_max("x")), F.abs(F.array_min("x")))
    total, n, farthest = distinct.agg(F.sum("copies"), F.sum("weight"), F.max(reach)).first()
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, " \
             "deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)

    if farthest * n >= 2 ** 62:
        raise ValueError("the values are too large to be summed exactly: choose a smaller scale")
    sums = weighted_sums(distinct, "x", "long")
    covariance = weighted_covariance(distinct, "x", sums, n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * len(sums) * np.finfo("f8").eps
    scales = np.sqrt(np.where(varied, values, 1.0))
    white = stored(distinct.mapInArrow(_projector(sums, n, axes, scales), "x array<long>, copies long, weight long, "
                                       "white array<double>, deviation string"), "whitened_vectors")
    error = None
    if varied.any():
        again = weighted_covariance(white, "white", weighted_sums(white, "white", "double"), n)
        error = float(np.abs(again[np.ix_(varied, varied)] - np.eye(int(varied.sum()))).max())

    hot = white.where(F.col("copies") > F.lit(HOT_SHARE) * total)
    found = rows.join(F.broadcast(hot), "x").unionByName(
        rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(
            white.where(F.col("copies") <= F.lit(HOT_SHARE) * total), "x"))
    shares = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in values])
    flags = F.array(*[F.lit(bool(v)) for v in varied])
    found = found.select("id", "deviation", F.posexplode("white").alias("at", "white"))
    return found.select(F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                        F.when(F.get(flags, F.col("at")), F.col("white")).alias("whitened"),
                        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened values of every embedding along its first 32 components."""
    white = whiten(read_table(spark, base_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
