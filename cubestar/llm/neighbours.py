"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to length 1, where the nearest by Euclidean distance are the nearest by
cosine. Each hash table cuts several random projections into steps; the steps a vector
falls into name its bucket. A query also visits the buckets next to its own, in order of
the estimated chance that a neighbour fell there, until that chance adds up to a target.
Rows meet only in a shared bucket; the best of each bucket are merged and ranked by their
exact cosine. A query whose buckets hold too few rows is compared with all of them.

A bucket with many vectors or many queries is split into cells of bounded size, so one that
holds a third of all rows is spread like any other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cubestar.session import stored
from cubestar.sources.tables import read_table

# More projections make smaller buckets, of which a query has to visit more.
TABLES, PROJECTIONS, STEP = 4, 4, 2.5
NEIGHBOUR_DISTANCE = 1.1  # between unit vectors; nearer ones are found more often
CHANCE_PER_TABLE = 0.5  # of visiting a neighbour's bucket, at least: all four tables miss one in 16
CELL_ROWS, CELL_QUERIES = 8192, 1024


@lru_cache(maxsize=4)
def projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Normal directions and offsets of all tables for vectors of ``size`` numbers."""
    rng = np.random.default_rng(size)
    return rng.normal(size=(TABLES, size, PROJECTIONS)), rng.uniform(0, STEP, (TABLES, PROJECTIONS))


@lru_cache(maxsize=1)
def moves() -> np.ndarray:
    """Every way to stay or go one step down or up in each projection."""
    return np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))


def bucket_number(steps: np.ndarray) -> np.ndarray:
    return ((steps + 512) * (1024 ** np.arange(PROJECTIONS))).sum(axis=-1)


def probes(place: np.ndarray) -> list[np.ndarray]:
    """Buckets that each query visits, likeliest first; ``place`` is its projections over STEP."""
    step = np.floor(place).astype(np.int64)
    below = (place - step) * STEP / NEIGHBOUR_DISTANCE
    width = STEP / NEIGHBOUR_DISTANCE
    normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))
    edges = normal(np.stack([-below - width, -below, width - below, 2 * width - below]))
    chance = np.log(np.maximum(np.diff(edges, axis=0), 1e-300))  # of a step down, none, up
    total = sum(chance[k] @ (moves() == k - 1).T for k in range(3))
    order = np.argsort(-total, axis=1)
    reached = np.cumsum(np.exp(np.take_along_axis(total, order, axis=1)), axis=1)
    count = (reached < CHANCE_PER_TABLE).sum(axis=1) + 1
    return [bucket_number(s + moves()[o[:n]]) for s, o, n in zip(step, order, count)]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size as rows."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def buckets_of(vectors: np.ndarray, probing: bool) -> list[np.ndarray]:
    """The buckets of all tables that hold each vector, or that it visits as a query."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tables = []
    for number, (direction, offset) in enumerate(zip(*projections(vectors.shape[1]))):
        place = (unit @ direction + offset) / STEP
        own = probes(place) if probing else bucket_number(np.floor(place).astype(np.int64))[:, None]
        tables.append([buckets * TABLES + number for buckets in own])
    return [np.concatenate(own) for own in zip(*tables)]


def with_buckets(rows: DataFrame, probing: bool) -> DataFrame:
    """``rows`` with the array ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            found: list = [None] * len(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for i, own in zip(at, buckets_of(matrix(batch["embedding"].take(pa.array(at))), probing)):
                    found[i] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "buckets"])

    return rows.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in [*rows.dtypes, ("buckets", "array<bigint>")]))


def nearest_in_cell(rows: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """(query_id, vec_id, row, score) of the k rows nearest to every query, itself left out."""
    found: list[tuple[int, int, int, float]] = []
    if len(rows) and len(asking):
        ids, numbers = rows["vec_id"].to_numpy(), rows["row"].to_numpy()
        index, queries = matrix(rows["embedding"]), matrix(asking["embedding"])
        unit, unit_queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (index, queries))
        for query_id, query, rough in zip(asking["vec_id"].to_numpy(), queries, unit_queries @ unit.T):
            at = np.flatnonzero(ids != query_id)
            if len(at) > k:  # a margin for rounding, then exact scores decide
                at = at[rough[at] >= np.partition(rough[at], -k)[-k] - 1e-9]
            score = (index[at] * query).sum(axis=1) / np.sqrt((index[at] ** 2).sum(axis=1) * (query ** 2).sum())
            best = np.lexsort((numbers[at], ids[at], -score))[:k]
            found += [(int(query_id), int(ids[at[i]]), int(numbers[at[i]]), float(score[i])) for i in best]
    columns = list(zip(*found)) or [[], [], [], []]
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "row": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), columns)})


def best_of_buckets(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows that share one of ``buckets`` with each query."""
    key = ["size", "bucket"]
    dealt, asked = (rows.withColumn("bucket", F.explode("buckets")).drop("buckets") for rows in (index, queries))
    count = lambda rows, name, most: rows.groupBy(key).agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    cells = count(dealt, "parts", CELL_ROWS).join(count(asked, "blocks", CELL_QUERIES), key)
    one_of = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = dealt.join(cells, key).withColumn("part", one_of("parts")).withColumn("block", each_of("blocks"))
    asked = asked.join(cells, key).withColumn("block", one_of("blocks")).withColumn("part", each_of("parts"))
    cell = [*key, "part", "block"]
    met = (dealt.select(*cell, "row", "vec_id", "embedding").groupBy(cell)
           .cogroup(asked.select(*cell, "vec_id", "embedding").groupBy(cell))
           .applyInArrow(lambda rows, asking: nearest_in_cell(rows, asking, k),
                         "query_id long, vec_id long, row long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", "row")
    return (met.groupBy("query_id", "vec_id", "row").agg(F.max("score").alias("score"))  # several tables may find a row
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) of the rows with an id and a finite vector that is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .filter(F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k nearest rows of ``vectors`` for each row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision;
    ties go to the smaller vec_id, and a row is never its own neighbour. Vectors that are
    null, empty, zero or hold a null or non-finite number take no part. Vectors of
    different sizes are not compared. A query gets all candidates if there are fewer than
    k; repeated rows count as rows of the same id, and the first of them asks. Other columns
    are not read.
    """
    rows = usable(vectors).withColumn("size", F.size("embedding")).withColumn("row", F.monotonically_increasing_id())
    index = stored(with_buckets(rows, probing=False), "neighbours-index")
    asking = index.filter(is_query).groupBy("vec_id").agg(F.min(F.struct("row", "size", "embedding")).alias("own"))
    queries = stored(with_buckets(asking.select("vec_id", "own.*"), probing=True), "neighbours-queries")
    found = stored(best_of_buckets(index, queries, k), "neighbours-found")
    short = queries.join(found.filter(F.col("rank") == k), F.col("query_id") == queries["vec_id"], "left_anti")
    if short.isEmpty():
        return found
    everywhere = F.array(F.lit(0).cast("long"))
    rest = best_of_buckets(index.withColumn("buckets", everywhere), short.withColumn("buckets", everywhere), k)
    enough = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return enough.unionByName(rest)


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
