"""Continuous upsert of dimension members from arriving metadata files.

Each micro-batch parses and cleans the members of its files and upserts them
into the six dimension tables. A member replaces the stored version only when
its file is later, by (received_at, file_id, record_no), than the file that
wrote the stored version, so batches may arrive in any order and a replayed
batch changes nothing. The source order of each stored member is kept next
to it in the stream's tables; members never delivered keep their stored row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.plans.dimensions import cleaned_members
from cubestar.sinks.star_store import StarStore
from cubestar.spec import DIM_COLUMNS, DIM_TABLES

ORDER = ("received_at", "file_id", "record_no")
SOURCE = "_source"


class DimensionStreamLoader:
    """``foreachBatch`` handler that keeps the store's dimension tables current."""

    def __init__(self, store: StarStore):
        self.store = store

    def read(self, table: str) -> DataFrame:
        """The stream's table with the source order of each member (null for seeded rows)."""
        d = self.store.read_dim(table)
        if SOURCE not in d.columns:
            d = d.withColumn(SOURCE, F.lit(None).cast("struct<received_at:timestamp,file_id:bigint,record_no:int>"))
        return d.select(*DIM_COLUMNS, SOURCE)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        ts = dt.datetime.now(dt.timezone.utc)
        members = _members_with_order(files).checkpoint(eager=True)
        run_id = f"dims-{batch_id:09d}-{self.store.new_run_id()}"
        out = {}
        for table in DIM_TABLES:
            b = members.where(F.col("dimension") == table).select(
                "key", F.col("title").alias("_b_title"), F.col("description").alias("_b_description"),
                F.col(SOURCE).alias("_b_source"))
            t = self.read(table)
            j = t.join(b, "key", "full_outer")
            newer = F.col("_b_source").isNotNull() & (F.col(SOURCE).isNull() | (F.col("_b_source") > F.col(SOURCE)))
            out[table] = j.select(
                "key",
                F.when(newer, F.col("_b_title")).otherwise(F.col("title")).alias("title"),
                F.when(newer, F.col("_b_description")).otherwise(F.col("description")).alias("description"),
                F.when(newer, F.lit(ts).cast("timestamp")).otherwise(F.col("ingested_at")).alias("ingested_at"),
                F.when(newer, F.col("_b_source")).otherwise(F.col(SOURCE)).alias(SOURCE))
        self.store.commit(self.store.stage_dims(out, run_id, extra=(SOURCE,)), run_id)


def _members_with_order(files: DataFrame) -> DataFrame:
    """Current members of the batch's files with the source order of each."""
    m = cleaned_members(files).where(F.col("key").isNotNull())
    last = F.max(F.struct(F.struct(*ORDER).alias("o"), "title", "description")).alias("v")
    g = m.groupBy("dimension", "key").agg(last)
    return g.select("dimension", "key", F.col("v.title").alias("title"), F.col("v.description").alias("description"),
                    F.col("v.o").alias(SOURCE))


def start_dimension_stream(spark: SparkSession, source: str, schema, store: StarStore, checkpoint: str,
                           files_per_batch: int | None = None, pattern: str | None = None):
    """Start the stream over Parquet files of metadata files under the folder ``source`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source).writeStream.foreachBatch(DimensionStreamLoader(store))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
