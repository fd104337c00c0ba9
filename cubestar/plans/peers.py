"""Regions that travel alike, found without comparing every region with every other.

A region's profile is the share of each travel mode in its kilometres; two profiles are as far
apart as the share of kilometres that would have to change modes. Equal profiles are one point,
represented by its least region keys. The points are dealt into cells of near points. Each point
is compared with its own cell first. The distance it finds there rules out every cell whose
profiles all lie farther away; only the others are searched. So the peers are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubestar.operators.joins import keep_members
from cubestar.session import stored
from cubestar.sources.tables import Sources

PEERS = 5
CELL_POINTS = 512
MOST_CELLS = 4096  # their bounds are sent to every task
SAMPLE = 50_000  # points from which the borders of the cells are taken


def mode_profiles(fact: DataFrame, motives: DataFrame, modes: DataFrame, margins: DataFrame) -> DataFrame:
    """(region_key, profile): shares of the modes, in order of their keys, in yearly kilometres.

    Only value cells of single motives and modes count; regions without kilometres are left out.
    """
    single = ~F.col("title").startswith("Total")
    cells = keep_members(fact.where("distance_yearly is not null"), margins, "margin_key", F.col("title") == "Value")
    cells = keep_members(keep_members(cells, motives, "travel_motive_key", single), modes, "travel_mode_key", single)
    keys = sorted({r["key"] for r in modes.where(single).select("key").collect()})  # a fixed, short dimension
    sums = cells.groupBy("region_key").agg(F.sum("distance_yearly").alias("total"), *[
        F.coalesce(F.sum(F.when(F.col("travel_mode_key") == k, F.col("distance_yearly"))), F.lit(0)).cast("double").alias(f"m{i}")
        for i, k in enumerate(keys)])
    shares = F.array(*[F.col(f"m{i}") / F.col("total").cast("double") for i in range(len(keys))])
    return sums.where("total > 0").select("region_key", shares.alias("profile"))


def _borders(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Cuts of a binary tree of cells: each halves its points along their widest dimension."""
    nodes, out = [points], []
    for _ in range(2 ** depth - 1):
        here = nodes.pop(0)
        axis = int(np.ptp(here, axis=0).argmax()) if len(here) else 0
        cut = float(np.median(here[:, axis])) if len(here) else 0.0
        out.append((axis, cut))
        nodes += [here[here[:, axis] <= cut], here[here[:, axis] > cut]]
    return out


def _rows(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return np.array(table.column(column).to_pylist(), "f8")


def _nearest(queries: np.ndarray, points: np.ndarray, keys: list[list[str]], k: int):
    """The k nearest regions of each query as (distance, key), ties by key."""
    for q in queries:
        apart = np.abs(points - q).sum(axis=1) / 2
        close = np.flatnonzero(apart <= np.partition(apart, min(k, len(apart)) - 1)[min(k, len(apart)) - 1])
        yield sorted((float(apart[i]), key) for i in close for key in keys[i])[:k]


def find_peers(profiles: DataFrame, peers: int = PEERS, cell_points: int = CELL_POINTS) -> DataFrame:
    """(region_key, position, peer_key, distance): the nearest other regions, ties by key."""
    wanted = peers + 1  # a region is its own nearest
    regions = stored(profiles, "region_profiles")
    first = F.row_number().over(Window.partitionBy("profile").orderBy("region_key"))
    points = regions.withColumn("n", first).where(F.col("n") <= wanted).groupBy("profile").agg(
        F.array_sort(F.collect_list("region_key")).alias("keys"))
    points = stored(points, "distinct_profiles")
    count = points.count()
    result = "region_key string, position int, peer_key string, distance double"
    if not count:
        return profiles.sparkSession.createDataFrame([], result)
    depth = max(min(count // cell_points, MOST_CELLS // 2).bit_length(), 0)
    sample = points.select("profile").sample(min(1.0, SAMPLE / count), seed=1).limit(2 * SAMPLE).toPandas()["profile"]
    dims = len(points.first()["profile"])
    borders = _borders(np.array(sample.tolist(), "f8").reshape(-1, dims), depth)

    def deal(batches):
        for b in batches:
            at, x = np.zeros(b.num_rows, int), _rows(b, "profile").reshape(-1, dims)
            for _ in range(depth):
                axis, cut = np.array([borders[i][0] for i in at], int), np.array([borders[i][1] for i in at])
                at = 2 * at + 1 + (x[np.arange(len(x)), axis] > cut)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(at, pa.int64())], ["profile", "keys", "cell"])

    dealt = stored(points.mapInArrow(deal, "profile array<double>, keys array<string>, cell long"), "profile_cells")
    bounds = dealt.groupBy("cell").agg(*[f(F.col("profile")[i]).alias(f"{n}{i}") for n, f in (("lo", F.min), ("hi", F.max)) for i in range(dims)])
    bounds = np.array([list(r) for r in bounds.collect()], "f8")  # at most MOST_CELLS rows
    cells, low, high = bounds[:, 0].astype(int), bounds[:, 1:dims + 1], bounds[:, dims + 1:]

    def candidates(cell: pa.Table) -> pa.Table:
        """Each point of a cell with all cells that may hold one of its nearest regions."""
        x, at = _rows(cell, "profile"), []
        for q, found in zip(x, _nearest(x, x, cell.column("keys").to_pylist(), wanted)):
            reach = found[-1][0] + 1e-12 if len(found) == wanted else np.inf
            at.append(cells[np.maximum(np.maximum(low - q, q - high), 0).sum(axis=1) / 2 <= reach])
        of = np.repeat(np.arange(len(x)), [len(a) for a in at])
        return pa.table({"profile": cell.column("profile").take(pa.array(of)), "cell": pa.array(np.concatenate(at), pa.int64())})

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        x = _rows(queries, "profile")
        found = list(_nearest(x, _rows(cell, "profile"), cell.column("keys").to_pylist(), wanted)) if len(x) else []
        of = np.repeat(np.arange(len(x)), [len(f) for f in found])
        return pa.table({"profile": queries.column("profile").take(pa.array(of, pa.int64())),
                         "peer_key": pa.array([key for f in found for _, key in f], pa.string()),
                         "distance": pa.array([d for f in found for d, _ in f], pa.float64())})

    queries = stored(dealt.groupBy("cell").applyInArrow(candidates, "profile array<double>, cell long"), "peer_candidates")
    near = queries.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInArrow(
        search, "profile array<double>, peer_key string, distance double")
    order = Window.partitionBy("profile").orderBy("distance", "peer_key")
    near = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= wanted).groupBy("profile").agg(
        F.array_sort(F.collect_list(F.struct("distance", "peer_key"))).alias("near"))
    others = F.slice(F.filter("near", lambda p: p["peer_key"] != F.col("region_key")), 1, peers)
    found = regions.join(near, "profile").select("region_key", F.posexplode(others).alias("at", "peer"))
    return found.select("region_key", (F.col("at") + 1).cast("int").alias("position"), "peer.peer_key", "peer.distance")


def peer_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every region, the five regions whose travel is most alike by mode."""
    s = Sources(spark, base_dir)
    return find_peers(mode_profiles(s.fact_store, s.dim("dim_travel_motives"), s.dim("dim_travel_modes"), s.dim("dim_margins")))
