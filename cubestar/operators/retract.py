"""Taking back figures: what a cell shows once the line behind its figures no longer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubestar.operators.clean import SOURCE
from cubestar.operators.upsert import latest_per_key
from cubestar.spec import KEY_COLUMNS, MEASURE_COLUMNS

EARLIER, STORED, REMOVED = "earlier_delivery", "stored", "removed"


def fall_back(lost: DataFrame, versions: DataFrame, opening: DataFrame, written_at) -> DataFrame:
    """The facts of ``lost`` with the figures that they fall back to, and how in ``outcome``.

    First comes the last of the remaining delivered ``versions`` of the cell, then the row of
    ``opening`` (the table before any delivery), which keeps its time. A cell with neither is
    'removed' and has no figures. Only the lost cells' rows of the two tables are shuffled.
    """
    cells = lost.select("fact_id", *KEY_COLUMNS)
    ids = lost.select("fact_id")
    earlier = latest_per_key(versions.join(ids, "fact_id", "left_semi"), "fact_id", [SOURCE], [*MEASURE_COLUMNS, SOURCE])
    earlier = earlier.select("fact_id", F.struct(*MEASURE_COLUMNS, F.lit(written_at).cast("timestamp").alias("ingested_at"),
                                                 SOURCE).alias("earlier"))
    before = opening.join(ids, "fact_id", "left_semi").select(
        "fact_id", F.struct(*MEASURE_COLUMNS, "ingested_at").alias("before"))
    found = cells.join(earlier, "fact_id", "left").join(before, "fact_id", "left")
    again = F.col("earlier").isNotNull()
    outcome = F.when(again, EARLIER).when(F.col("before").isNotNull(), STORED).otherwise(REMOVED)
    figures = [F.when(again, F.col(f"earlier.{c}")).otherwise(F.col(f"before.{c}")).alias(c)
               for c in (*MEASURE_COLUMNS, "ingested_at")]
    return found.select("fact_id", *KEY_COLUMNS, *figures, F.col(f"earlier.{SOURCE}").alias(SOURCE), outcome.alias("outcome"))


def with_fallback(fact: DataFrame, lost: DataFrame, restored: DataFrame) -> DataFrame:
    """``fact`` with its ``lost`` rows exchanged for the ``restored`` ones that still exist."""
    return with_restored(fact.join(lost.select("fact_id"), "fact_id", "left_anti"), restored)


def with_restored(kept: DataFrame, restored: DataFrame) -> DataFrame:
    """The facts that were not lost, and the ``restored`` ones that still exist."""
    return kept.unionByName(restored.where(F.col("outcome") != REMOVED).select(*kept.columns))
