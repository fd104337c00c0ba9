"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cubestar.session import run_folder


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the least node it reaches.

    Each round links every node to the least neighbour of its neighbourhood and so about
    halves the distances; rounds end when nothing changes. Every round is written to the
    shared folder. A node with very many links costs one aggregate with partial sums and
    one join, both of which spread it over tasks.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root"))
    step = 0
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        root_of = state.select(F.col("node").alias("b"), F.col("root").alias("far"))
        # Least root among the neighbours, offered to the node and to its present root.
        offers = (both.join(root_of, "b").groupBy(F.col("a").alias("node")).agg(F.min("far").alias("far"))
                  .join(state, "node").select("node", "root", F.least("far", "root").alias("far")))
        offers = offers.select("node", "far").unionByName(offers.select(F.col("root").alias("node"), "far"))
        better = offers.groupBy("node").agg(F.min("far").alias("far"))
        merged = state.join(better, "node").select("node", "root", F.least("root", "far").alias("next"))
        jump = merged.select(F.col("node").alias("next"), F.col("next").alias("after"))
        step += 1
        merged.join(jump, "next", "left").select("node", F.coalesce("after", "next").alias("root"),
                                                 (F.coalesce("after", "next") != F.col("root")).alias("moved")
                                                 ).write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        if state.filter("moved").isEmpty():
            return state.select("node", "root")
        state, step = state.select("node", "root"), step + 1
