"""Delivered figures as single observations, described by the topics of the metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.functions.text import NUMBER_PATTERN, SUPPRESSED, exact_decimal, trim_ws
from cubestar.operators.clean import DELIVERY_ORDER, fact_id_of_raw
from cubestar.operators.upsert import by_cell, latest_per_key
from cubestar.plans.dimensions import data_properties, topic_paths
from cubestar.plans.load import delivery_of
from cubestar.sources.tables import Sources
from cubestar.spec import RAW_MEASURE_COLUMNS

MOST_DECIMALS = 2
PROVISIONAL = r"\*{1,2}$"  # the publisher's mark on figures that may still change


def current_topics(meta_files: DataFrame) -> DataFrame:
    """Path, unit and decimals of each measure column, from the last metadata file with topics.

    Of several topics with a column's name, the one with the smallest id counts; a column
    without a topic has no row.
    """
    props = data_properties(meta_files)
    arrived = meta_files.select("file_id", "received_at")
    last = props.where("type = 'Topic'").select("file_id").distinct().join(arrived, "file_id").agg(
        F.max(F.struct("received_at", "file_id")).alias("last")).select(F.col("last.file_id").alias("file_id"))
    items = props.join(last, "file_id", "left_semi").checkpoint()
    named = items.where((F.col("type") == "Topic") & F.col("key").isin(*RAW_MEASURE_COLUMNS))
    topics = named.groupBy(F.col("key").alias("topic_key")).agg(F.min(F.struct("id", "unit", "decimals")).alias("t"))
    paths = topic_paths(items).select("id", "path")
    return topics.select("topic_key", "t.*").join(paths, "id", "left").select("topic_key", "path", "unit", "decimals")


def observations(lines: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per cell and measure column from the line of each cell that was delivered last.

    ``status`` tells a 'figure' from a 'provisional' one (marked with one or two stars), and why
    there is none: 'not_applicable' (empty), 'unknown' (suppressed) or 'unreadable'. Figures are
    exact and rounded once, half away from zero, to the decimals of their topic (from 0 to 2).
    """
    texts = lines.select(fact_id_of_raw().alias("fact_id"), *DELIVERY_ORDER,
                         *[trim_ws(c).alias(c) for c in RAW_MEASURE_COLUMNS])
    last = latest_per_key(by_cell(texts), "fact_id", list(DELIVERY_ORDER), list(RAW_MEASURE_COLUMNS))
    cells = last.unpivot(["fact_id"], list(RAW_MEASURE_COLUMNS), "topic_key", "text")
    text = F.col("text")
    bare = F.regexp_replace(text, PROVISIONAL, "")
    cells = cells.withColumn("number", F.when(bare.rlike(NUMBER_PATTERN), exact_decimal(bare)))
    number = F.col("number")
    fits = F.round(number, MOST_DECIMALS).try_cast("decimal(12,2)").isNotNull()
    status = (F.when(text.isNull() | (text == ""), "not_applicable").when(text == SUPPRESSED, "unknown")
               .when(text.rlike(NUMBER_PATTERN), "figure").when(fits, "provisional").otherwise("unreadable"))
    decimals = F.col("decimals")
    rounded = (F.when(decimals <= 0, F.round(number, 0).cast("decimal(13,2)"))
                .when(decimals == 1, F.round(number, 1).cast("decimal(13,2)"))
                .otherwise(F.round(number, MOST_DECIMALS).cast("decimal(13,2)")))
    # At most one topic per measure column: six rows.
    return cells.withColumn("status", status).join(F.broadcast(topics), "topic_key", "left").select(
        "fact_id", "topic_key", "path", "unit", "decimals",
        F.when(F.col("status").isin("figure", "provisional"), rounded).alias("value"), "status")


def observation_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every figure of the valid delivered files with its topic, unit and status."""
    s = Sources(spark, base_dir)
    return observations(delivery_of(s).valid_lines(), current_topics(s.meta_files))
