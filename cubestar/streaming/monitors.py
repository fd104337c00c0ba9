"""Running counts over arriving fact lines, kept in streaming state.

Both monitors are Structured Streaming aggregations whose state lives in the
query checkpoint, so a restart resumes the counts. Results are written by
``foreachBatch`` to a folder per micro-batch (complete output mode), and the
latest folder is the current answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.functions.text import NUMBER_PATTERN, SUPPRESSED, trim_ws
from cubestar.spec import RAW_MEASURE_COLUMNS


def _suppressed_line() -> Column:
    out = F.lit(True)
    for c in RAW_MEASURE_COLUMNS:
        out = out & F.coalesce(trim_ws(F.col(c)) == SUPPRESSED, F.lit(False))
    return out


def _unknown_measure_line() -> Column:
    out = F.lit(False)
    for c in RAW_MEASURE_COLUMNS:
        t = trim_ws(F.col(c))
        out = out | (F.col(c).isNotNull() & (t != SUPPRESSED) & ~t.rlike(NUMBER_PATTERN))
    return out


def _write_versions(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:09d}")
    return write


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last micro-batch written under ``path``."""
    all_batches = spark.read.parquet(path)
    last = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == last).drop("batch")


def delivery_state(lines: DataFrame) -> DataFrame:
    """Per arrival day (UTC) and file: line, suppressed-line and unknown-measure counts."""
    return lines.groupBy(F.window("received_at", "1 day").start.alias("day_start"), "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_suppressed_line().cast("long")).alias("suppressed_lines"),
        F.sum(_unknown_measure_line().cast("long")).alias("unknown_measure_lines"))


def delivery_report(state: DataFrame) -> DataFrame:
    return state.groupBy("day_start").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.sum("suppressed_lines").alias("suppressed_lines"),
        F.sum("unknown_measure_lines").alias("unknown_measure_lines"))


def _reader(spark: SparkSession, schema, pattern: str | None):
    r = spark.readStream.schema(schema)
    return r.option("pathGlobFilter", pattern) if pattern else r


def start_delivery_monitor(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                           pattern: str | None = None):
    lines = _reader(spark, schema, pattern).parquet(source)
    return (delivery_state(lines).writeStream.outputMode("complete").foreachBatch(_write_versions(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def event_time_state(lines: DataFrame, allowed_lateness: dt.timedelta) -> DataFrame:
    late = _is_late(allowed_lateness)
    return lines.groupBy(F.window("extracted_at", "1 day").start.alias("day_start")).agg(
        F.sum((~late).cast("long")).alias("on_time_lines"), F.sum(late.cast("long")).alias("late_lines"))


def _is_late(allowed_lateness: dt.timedelta) -> Column:
    lag = F.unix_micros("received_at") - F.unix_micros("extracted_at")
    return lag > F.lit(int(allowed_lateness.total_seconds() * 1_000_000))


def _write_late(path: str, allowed_lateness: dt.timedelta):
    def write(df: DataFrame, batch_id: int) -> None:
        late = df.where(_is_late(allowed_lateness)).withColumn("_batch", F.lit(batch_id))
        (late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
             .parquet(path))
    return write


def start_event_time_counts(spark: SparkSession, source: str, schema, out: str, late_out: str, checkpoint: str,
                            allowed_lateness: dt.timedelta = dt.timedelta(days=7), pattern: str | None = None):
    """Two queries over one source: the per-day counts, and late lines to a side table."""
    counts = _reader(spark, schema, pattern).parquet(source)
    q1 = (event_time_state(counts, allowed_lateness).writeStream.outputMode("complete")
          .foreachBatch(_write_versions(out)).option("checkpointLocation", f"{checkpoint}/counts")
          .trigger(availableNow=True).start())
    raw = _reader(spark, schema, pattern).parquet(source)
    q2 = (raw.writeStream.foreachBatch(_write_late(late_out, allowed_lateness))
          .option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start())
    return q1, q2
