"""Upsert of a batch into a table by key, as DataFrame operations.

Batch rows win for the updated columns, even when their new value is null;
stored rows absent from the batch are unchanged; nothing is deleted. A
presence flag, not ``coalesce``, decides which side a value comes from, so a
new null overwrites an old value. The join is a full outer equi-join on the
key: both sides are shuffled on the key once, and AQE splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# So many lines of a delivery a task sorts in about 150 MB of memory.
LINES_PER_TASK = 250_000


def by_cell(lines: DataFrame, count: int = 0) -> DataFrame:
    """Delivered lines gathered by ``fact_id``, for picking one line per cell from them.

    A cell comes about once per delivery, so the lines that one task reads are nearly all of
    different cells. Combining them before the shuffle would only sort them all, on disk where
    memory is short. After it, each task sorts its own share of the cells. Where the caller knows
    the ``count`` of lines and they are too many for the session's number of partitions, they
    are dealt to more tasks, so that each share still fits into memory.
    """
    tasks = -(-count // LINES_PER_TASK)
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(tasks, "fact_id")
    return lines.repartition("fact_id")


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (a reducible max over a struct)."""
    last = F.max(F.struct(*order, *[c for c in cols if c not in order])).alias("_last")
    g = df.groupBy(key).agg(last)
    return g.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, batch: DataFrame, key: str, update: list[str], keep: list[str],
           stamp: tuple[str, Column] | None = None, newer_by: str | None = None) -> DataFrame:
    """Rows of ``target`` with ``batch`` upserted by ``key``.

    ``update`` columns take the batch value for keys in the batch; ``keep``
    columns keep the stored value when the key is stored and take the batch
    value on insert. ``stamp`` (name, value) is set on every row written by
    the batch and kept elsewhere. With ``newer_by`` (one of ``update``), a stored row that is
    ahead of the batch's row in that column stays as it is.
    """
    cols = update + keep
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_batch"))
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols + ([stamp[0]] if stamp else [])],
                      F.lit(True).alias("_stored"))
    j = t.join(b, key, "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    if newer_by:
        in_batch = in_batch & ~F.coalesce(F.col(f"_t_{newer_by}") > F.col(f"_b_{newer_by}"), F.lit(False))
    stored = F.col("_stored").isNotNull()
    out = [F.col(key)]
    for c in update:
        out.append(F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    for c in keep:
        out.append(F.when(stored, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
    if stamp:
        out.append(F.when(in_batch, stamp[1]).otherwise(F.col(f"_t_{stamp[0]}")).alias(stamp[0]))
    return j.select(*out)


def change_kinds(target: DataFrame, batch: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Each batch key as 'inserted', 'updated' or 'unchanged' against the target (null equals null)."""
    b = batch.select(*[c for c in batch.columns if c not in compare], F.struct(*[F.col(c) for c in compare]).alias("_new"))
    t = target.select(key, F.struct(*[F.col(c) for c in compare]).alias("_old"), F.lit(True).alias("_stored"))
    j = b.join(t, key, "left")
    kind = (F.when(F.col("_stored").isNull(), "inserted")
             .when(F.col("_new").eqNullSafe(F.col("_old")), "unchanged").otherwise("updated"))
    return j.select("*", kind.alias("change"))
