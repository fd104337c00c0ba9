"""Ordering, top-k and positions.

Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition. Top-k per group filters a
``row_number`` window, which Spark turns into a partial group limit before the
shuffle, so a group never sends more than k rows per partition. A global
position is computed from a range-partitioned sort and per-partition offsets,
so no step holds all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubestar.session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break all ties)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k as ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in ``order`` (which must break all ties).

    The rows are range-partitioned and sorted, numbered within each partition,
    and frozen with a reliable checkpoint so that the per-partition counts and
    the rows agree. Prefix sums of the counts (one row per partition) give each
    partition's offset.
    """
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: a bounded broadcast.
    out = ranked.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("int")
    return out.withColumn(name, pos).drop("_part", "_seq", "_first", "_offset")


SORTED_ROWS = 500_000  # about as many rows are sorted by one task


def sequence_within_groups(df: DataFrame, group: str, order: list[str], carry: Column,
                           number: str = "seq_no", previous: str = "previous", last: str = "is_last",
                           partitions: int | None = None) -> DataFrame:
    """Number the rows of every group in ``order`` (which must break all ties), with the
    ``carry`` value of the previous row of the group and a flag for the group's last row.

    A window partitioned by the group would sort a group that holds a large share
    of all rows in one task. Here the rows are range-partitioned on the group and
    the order together, so such a group is split over many partitions. Only the first and
    the last group of a partition can go on in another one: a summary of these few pieces gives
    each its offset and the carry value of the row just before it; the rest is local. There are as many partitions
    as keep the rows of each few enough to be sorted in memory.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // SORTED_ROWS + 1)
    # The carry is added after the sort, which need not move it then.
    rows = (df.repartitionByRange(n, group, *order)
              .sortWithinPartitions(group, *order)
              .withColumn("_carry", carry)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ends = rows.groupBy("_part").agg(F.min_by(F.struct(group), "_seq").alias("_first"), F.max_by(F.struct(group), "_seq").alias("_last"))
    ends = ends.select(F.col("_part").alias("_p"), "_first", "_last")
    at_end = (F.col("_part") == F.col("_p")) & (F.struct(group).eqNullSafe(F.col("_first")) | F.struct(group).eqNullSafe(F.col("_last")))
    pieces = rows.join(F.broadcast(ends), at_end, "left_semi").groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("_carry", "_seq").alias("_last_carry"))
    by_group = Window.partitionBy(group).orderBy("_part")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_part", group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag("_last_carry").over(by_group).alias("_carry_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"))
    local = Window.partitionBy("_part", group).orderBy("_seq")
    rows = rows.withColumn("_local", F.row_number().over(local)).withColumn(
        "_prev_local", F.lag("_carry").over(local)).withColumn("_ends", F.lead("_seq").over(local).isNull())
    out = rows.join(F.broadcast(pieces), ["_part", group], "left")
    seq = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    prev = F.when(F.col("_local") == 1, F.col("_carry_before")).otherwise(F.col("_prev_local"))
    return out.select(*df.columns, seq.alias(number), prev.alias(previous),
                      F.coalesce(seq == F.col("_total"), F.col("_ends")).alias(last))


def running_total(df: DataFrame, group: list[str], order: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows of the group up to and including each row.

    ``order`` must break all ties within a group. Rows are range-partitioned on group and order
    together, so that a large group spans many tasks; a small summary per piece carries the sums on.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartitionByRange(n, *group, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("_part", *group).agg(F.sum(amount).alias("_sum")).select(
        "_part", *group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_upto", F.sum(amount).over(upto)).join(pieces, ["_part", *group])
    return summed.select(*df.columns, (F.col("_before") + F.col("_upto")).alias(name))
