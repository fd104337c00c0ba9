"""Streaming jobs end as their batch counterparts, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cubestar.plans import load
from cubestar.sources.tables import Sources
from cubestar.spec import DIM_COLUMNS, DIM_TABLES
from cubestar.streaming import jobs, monitors
from cubestar.streaming.dimension_stream import start_dimension_stream
from cubestar.streaming.fact_stream import start_fact_stream
from conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def drop_file(df, inbox, name):
    """Write ``df`` as one Parquet file named ``name`` directly in ``inbox`` (a stream source folder)."""
    tmp = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
    part = glob.glob(f"{tmp}/out/part-*.parquet")[0]
    os.makedirs(inbox, exist_ok=True)
    os.replace(part, f"{inbox}/{name}.parquet")


def split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order (lines of one delivery spread out)."""
    shuffled = df.withColumn("_part", (F.abs(F.xxhash64("*", F.lit(seed))) % parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:02d}")
    return [f"{folder}/part{p:02d}" for p in range(parts)]


def test_fact_stream_equals_batch_upsert_across_restarts(spark, small):
    s = Sources(spark, small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = split_into_files(s.fact_lines, f"{work}/staged", 4, 7)
    inbox = f"{work}/inbox"
    store = load.seeded_store(spark, s, "stream_test")
    members = load.delivery_of(s).all_members()
    ckpt = f"{work}/ckpt"
    # First session sees half of the files, one file per batch; then it stops.
    for i, path in enumerate(staged[:2]):
        drop_file(spark.read.parquet(path), inbox, f"f{i}")
    start_fact_stream(spark, inbox, s.fact_lines.schema, store, members, ckpt, files_per_batch=1,
                      pattern="*.parquet").awaitTermination()
    # The restarted session picks up only the new files.
    for i, path in enumerate(staged[2:], start=2):
        drop_file(spark.read.parquet(path), inbox, f"f{i}")
    start_fact_stream(spark, inbox, s.fact_lines.schema, store, members, ckpt, files_per_batch=1,
                      pattern="*.parquet").awaitTermination()
    got = rows_of_spark(store.read_fact().drop("ingested_at"))
    want = rows_of_spark(load.fact_upsert(spark, small).drop("ingested_at"))
    assert got == want


def test_a_file_that_turns_invalid_is_quarantined_whole(spark, small):
    s = Sources(spark, small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    store = load.seeded_store(spark, s, "stream_quarantine_test")
    members = load.delivery_of(s).all_members()
    good = s.fact_lines.join(s.dim("dim_regions"), F.trim("RegionCharacteristics") == F.col("key"), "left_semi").where(
        "TravelMotives is not null and Trips_1 = '.'").limit(1).withColumn("file_name", F.lit("made_up.csv")).checkpoint()
    bad = good.withColumn("line_id", F.col("line_id") + 1_000_000_000).withColumn("TravelMotives", F.lit(None).cast("string"))
    for i, lines in enumerate((good, bad)):
        drop_file(lines, f"{work}/inbox", f"f{i}")
        start_fact_stream(spark, f"{work}/inbox", s.fact_lines.schema, store, members, f"{work}/ckpt",
                          pattern="*.parquet").awaitTermination()
    found = spark.read.parquet(f"{store.root}/stream_quarantine").collect()
    assert {(r["line_id"], tuple(r["reasons"])) for r in found} == {
        (good.first()["line_id"], ()), (bad.first()["line_id"], ("null_key",))}


def test_dimension_stream_equals_batch_upsert(spark, small):
    s = Sources(spark, small)
    work = tempfile.mkdtemp(prefix="stream-test-")
    # One metadata file per micro-batch, newest first: order must not matter.
    files = s.meta_files.orderBy(F.col("received_at").desc()).collect()
    for i, r in enumerate(files):
        drop_file(spark.createDataFrame([r], s.meta_files.schema), f"{work}/inbox", f"m{i}")
    store = load.seeded_store(spark, s, "stream_dims_test")
    start_dimension_stream(spark, f"{work}/inbox", s.meta_files.schema, store, f"{work}/ckpt",
                           files_per_batch=1, pattern="*.parquet").awaitTermination()
    got = rows_of_spark(load.dimensions_result({t: store.read_dim(t).select(*DIM_COLUMNS) for t in DIM_TABLES})
                        .drop("ingested_at"))
    want = rows_of_spark(load.dimension_upsert(spark, small).drop("ingested_at"))
    assert got == want


def test_monitors_count_every_line_once(spark, small):
    s = Sources(spark, small)
    lines = s.fact_lines
    got = {r.day_start: r for r in jobs.stream_delivery_monitor(spark, small).collect()}
    want = lines.groupBy(F.window("received_at", "1 day").start.alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("file_name").alias("f")).collect()
    assert {r.d: (r.n, r.f) for r in want} == {k: (v.lines, v.files) for k, v in got.items()}
    counts = jobs.stream_event_time_counts(spark, small).collect()
    assert sum(r.on_time_lines + r.late_lines for r in counts) == lines.count()
    late = lines.where((F.unix_micros("received_at") - F.unix_micros("extracted_at"))
                       > dt.timedelta(days=7).total_seconds() * 1e6).count()
    assert sum(r.late_lines for r in counts) == late


@pytest.fixture(scope="module")
def tables_in_folders(spark, small):
    """The given tables, each stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    for path in glob.glob(f"{small}/*.parquet"):
        if os.path.basename(path).startswith(("fact_", "dim_", "meta_")):
            spark.read.parquet(path).repartition(3).write.parquet(f"{folder}/{os.path.basename(path)}")
    return folder


@pytest.mark.parametrize("job", [jobs.stream_delivery_monitor, jobs.stream_event_time_counts,
                                 jobs.stream_fact_upsert, jobs.stream_dimension_upsert])
def test_streams_read_tables_stored_as_folders(spark, small, tables_in_folders, job):
    got, want = (job(spark, d) for d in (tables_in_folders, small))
    assert rows_of_spark(got.drop("ingested_at")) == rows_of_spark(want.drop("ingested_at"))


def test_fact_stream_on_odd_tables_equals_batch(spark):
    odd = data_dir("odd")
    got = rows_of_spark(jobs.stream_fact_upsert(spark, odd).drop("ingested_at"))
    want = rows_of_spark(load.fact_upsert(spark, odd).drop("ingested_at"))
    assert got == want
