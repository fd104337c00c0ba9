"""Continuous upsert of arriving fact lines into the stored fact table.

The fact table keeps, for every cell, the delivered line that its figures come from. A
micro-batch is merged with it, cell by cell: the later line wins, whichever came first. So a
batch reads and writes the periods it touches, never the lines of earlier batches. Only when
a file turns invalid (a bad line arrives in a later batch) are landed lines read again: those
of the cells that showed the file's figures and now fall back to another file.

Each micro-batch (``foreachBatch``) is idempotent, so one replayed after a failure or restart
gives the same state:

1. its lines are landed in ``landing/_period=P/_batch=N`` (dynamic partition
   overwrite: a replay of batch N replaces its own partitions only);
2. per-file problem counts of the batch go to ``file_counts/_batch=N`` (a row per file and
   batch); a file's verdict is the sum over all batches so far, so a file whose lines
   span batches is judged as a whole;
3. cells of files that turned invalid fall back, the batch's lines of valid files are merged,
   and all touched periods are committed at once.

The result after all input equals the batch upsert, whatever the batch sizes,
the arrival order or the number of restarts. Progress of the source is kept
in the query's checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.operators.clean import SOURCE, stored_lines
from cubestar.operators.retract import fall_back, with_fallback
from cubestar.operators.upsert import latest_per_key
from cubestar.plans.load import merged_facts, not_withdrawn
from cubestar.plans.quality import line_problems, quarantine_of
from cubestar.session import stored
from cubestar.sinks.star_store import StarStore
from cubestar.sources.tables import spread
from cubestar.spec import KEY_COLUMNS, MEASURE_COLUMNS, RAW_COLUMNS

COUNT_COLUMNS = ("null_key", "unknown_key", "long_key", "overflow")
COUNTS_SCHEMA = ("file_name string, lines long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS)
                 + ", periods array<string>, _batch long")


class FactStreamLoader:
    """``foreachBatch`` handler that keeps the store's fact table current."""

    def __init__(self, store: StarStore, members: DataFrame):
        self.store = store
        self.members = members
        self.root = store.root
        self._schema = None

    def _landing(self) -> str:
        return f"{self.root}/stream_landing"

    def _counts(self) -> str:
        return f"{self.root}/stream_file_counts"

    def _read_landing(self, spark: SparkSession) -> DataFrame:
        # The written schema keeps the partition columns as text and numbers: a
        # period key such as '2022' must not be read back as an integer.
        return spark.read.schema(self._schema).parquet(self._landing())

    def verdicts(self, upto: int | None = None) -> DataFrame:
        """Per file: summed problem counts over batches (up to ``upto``), periods, valid flag."""
        c = self.store.spark.read.schema(COUNTS_SCHEMA).parquet(self._counts())
        if upto is not None:
            c = c.where(F.col("_batch") <= upto)
        g = c.groupBy("file_name").agg(*[F.sum(x).alias(x) for x in ("lines",) + COUNT_COLUMNS],
                                       F.array_distinct(F.flatten(F.collect_list("periods"))).alias("periods"))
        ok = F.lit(True)
        for x in COUNT_COLUMNS:
            ok = ok & (F.col(x) == 0)
        return g.withColumn("valid", ok)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = dt.datetime.now(dt.timezone.utc)
        flagged = line_problems(not_withdrawn(self.store, spread(batch)), self.members)
        landed = stored_lines(flagged, ("line_id", "file_name", "line_no", *RAW_COLUMNS, *COUNT_COLUMNS)).select(
            "*", F.coalesce("period_key", F.lit("")).alias("_period"), F.lit(batch_id).alias("_batch"))
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("_period", "_batch").parquet(self._landing()))
        # The landed partitions are the batch's materialised lines: read them back
        # (pruned to this batch) instead of checking the lines again.
        self._schema = landed.schema
        landed = self._read_landing(spark).where(F.col("_batch") == batch_id)
        counts = landed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("lines"), *[F.sum(F.col(x).cast("long")).alias(x) for x in COUNT_COLUMNS],
            F.collect_set("_period").alias("periods"))
        (counts.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self._counts()))

        before = self.verdicts(batch_id - 1).where("valid").select("file_name")
        now = self.verdicts(batch_id)
        valid = now.where("valid").select("file_name")
        # A file that turns invalid takes its lines of earlier batches along.
        turned = stored(now.where("not valid").join(before, "file_name", "left_semi").select("file_name", "periods"), "turned_files")
        suspects = landed
        if not turned.isEmpty():
            earlier = self._read_landing(spark).where(F.col("_batch") < batch_id)
            suspects = landed.unionByName(earlier.join(turned, "file_name", "left_semi"))
        (quarantine_of(suspects, now).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(f"{self.root}/stream_quarantine"))

        touched = landed.join(valid, "file_name", "left_semi").select("_period").union(turned.select(F.explode("periods")))
        # Lines without a period key are never loadable; their partition reads back as null.
        periods = sorted(r[0] for r in touched.distinct().collect() if r[0])
        if not periods:
            return
        fact = self.store.read_fact(periods, source=True)
        if not turned.isEmpty():
            shown = F.col(f"{SOURCE}.file_name")
            lost = stored(fact.withColumn("file_name", shown).join(turned, "file_name", "left_semi"), "lost_cells")
            others = self._read_landing(spark).where(F.col("_period").isin(*periods)).join(valid, "file_name", "left_semi")
            opening = self.store.opening_fact().where(F.col("period_key").isin(*periods))
            fact = with_fallback(fact, lost, stored(fall_back(lost, others, opening, ts), "restored_cells"))
        batch = latest_per_key(landed.join(valid, "file_name", "left_semi"), "fact_id", [SOURCE],
                               [*KEY_COLUMNS, *MEASURE_COLUMNS, SOURCE])
        run_id = f"stream-{batch_id:09d}-{self.store.new_run_id()}"
        self.store.commit(self.store.stage_fact(merged_facts(fact, batch, ts), periods, run_id), run_id)


def start_fact_stream(spark: SparkSession, source: str, schema, store: StarStore, members: DataFrame,
                      checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None):
    """Start the stream over Parquet files of fact lines under the folder ``source`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    return (lines.writeStream.foreachBatch(FactStreamLoader(store, members))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
