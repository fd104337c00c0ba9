"""Streaming jobs over the given tables, run until all available input is consumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cubestar.plans.load import delivery_of, dimensions_result, seeded_store
from cubestar.session import run_folder
from cubestar.sources.tables import Sources
from cubestar.spec import DIM_COLUMNS, DIM_TABLES, FACT_LINES, META_FILES
from cubestar.streaming import monitors
from cubestar.streaming.dimension_stream import start_dimension_stream
from cubestar.streaming.fact_stream import start_fact_stream


def _table(base_dir: str, name: str) -> str:
    """One of the given tables as a stream source, whether it is a single file or a folder of files.

    Written as a pattern that only this table matches: a stream takes a plain path for a folder.
    """
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"


def stream_fact_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert arriving fact lines into the stored fact table, batch by batch."""
    s = Sources(spark, base_dir)
    store = seeded_store(spark, s, "stream_star")
    members = delivery_of(s).all_members()
    q = start_fact_stream(spark, _table(base_dir, FACT_LINES), s.fact_lines.schema, store, members,
                          f"{store.root}/_checkpoint_facts")
    q.awaitTermination()
    return store.read_fact()


def stream_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert dimension members from arriving metadata files, batch by batch."""
    s = Sources(spark, base_dir)
    store = seeded_store(spark, s, "stream_star")
    q = start_dimension_stream(spark, _table(base_dir, META_FILES), s.meta_files.schema, store,
                               f"{store.root}/_checkpoint_dims")
    q.awaitTermination()
    return dimensions_result({t: store.read_dim(t).select(*DIM_COLUMNS) for t in DIM_TABLES})


def stream_delivery_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of delivered lines, files and suppressed lines per arrival day."""
    s = Sources(spark, base_dir)
    root = run_folder(spark, "delivery_monitor")
    q = monitors.start_delivery_monitor(spark, _table(base_dir, FACT_LINES), s.fact_lines.schema,
                                        f"{root}/state", f"{root}/_checkpoint")
    q.awaitTermination()
    return monitors.delivery_report(monitors.latest_version(spark, f"{root}/state"))


def stream_event_time_counts(spark: SparkSession, base_dir: str,
                             allowed_lateness: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Lines per extraction day, late lines counted apart and set aside in a side table."""
    s = Sources(spark, base_dir)
    root = run_folder(spark, "event_time_counts")
    q1, q2 = monitors.start_event_time_counts(spark, _table(base_dir, FACT_LINES), s.fact_lines.schema,
                                              f"{root}/counts", f"{root}/late_lines", f"{root}/_checkpoint",
                                              allowed_lateness)
    q1.awaitTermination()
    q2.awaitTermination()
    return monitors.latest_version(spark, f"{root}/counts")



