"""How far the figures of a delivery lie from the stored ones, to notice swapped columns or
changed units before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.functions import sql
from cubestar.functions.text import parse_number
from cubestar.operators.ranking import running_total
from cubestar.sources.tables import Sources
from cubestar.spec import FACT_LINES, FACT_STORE, MEASURE_COLUMNS, MEASURES

DELIVERY = ("file_name", "received_at")

DELIVERY_DRIFT_CHECK_SQL = f"""
WITH given AS ({" UNION ALL ".join(
    f"SELECT file_name, received_at, '{m.name}' AS measure, {sql.number(m.raw)} AS x FROM {FACT_LINES}" for m in MEASURES)}),
kept AS ({" UNION ALL ".join(
    f"SELECT '{m.name}' AS measure, CAST({m.name} AS DOUBLE) AS x FROM {FACT_STORE} WHERE {m.name} IS NOT NULL" for m in MEASURES)}),
sizes AS (SELECT file_name, received_at, measure, count(x) AS delivered FROM given GROUP BY ALL),
kept_sizes AS (SELECT measure, count(*) AS stored FROM kept GROUP BY measure),
points AS (
    SELECT file_name, received_at, measure, x, 1 AS d, 0 AS s FROM given WHERE x IS NOT NULL
    UNION ALL SELECT file_name, received_at, measure, x, 0, 1 FROM sizes JOIN kept USING (measure)),
shares AS (
    SELECT file_name, received_at, measure, sum(d) OVER upto AS d, sum(s) OVER upto AS s FROM points
    WINDOW upto AS (PARTITION BY file_name, received_at, measure ORDER BY x))
SELECT file_name, received_at, measure, delivered, coalesce(stored, 0) AS stored,
       max(CASE WHEN delivered > 0 AND stored > 0 THEN abs(d / delivered - s / stored) END) AS max_gap
FROM sizes LEFT JOIN kept_sizes USING (measure) LEFT JOIN shares USING (file_name, received_at, measure)
GROUP BY ALL
"""


def _counted(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """How often each value of each measure occurs, per ``by``."""
    values = df.unpivot(list(by), list(MEASURE_COLUMNS), "measure", "value").where(F.col("value").isNotNull())
    return values.groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).alias("n"))


def drift(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per delivery and measure, the greatest gap between the shares of delivered and of stored
    values up to any number (the two-sample Kolmogorov-Smirnov statistic).

    The delivered share only changes at delivered values, and the stored share only grows, so
    the greatest gap lies at a delivered value or just below one. Values are counted before
    they are sorted, and sorted by range, so no measure or file is held in one task.
    """
    given = lines.select(*DELIVERY, *[parse_number(F.col(m.raw)).alias(m.name) for m in MEASURES])
    kept = facts.select(*[F.col(c).cast("double").alias(c) for c in MEASURE_COLUMNS])
    totals = kept.agg(*[F.count(c).alias(c) for c in MEASURE_COLUMNS]).unpivot([], list(MEASURE_COLUMNS), "measure", "stored")
    sizes = given.groupBy(*DELIVERY).agg(*[F.count(c).alias(c) for c in MEASURE_COLUMNS]).unpivot(
        list(DELIVERY), list(MEASURE_COLUMNS), "measure", "delivered").join(F.broadcast(totals), "measure")  # six rows

    delivered = running_total(_counted(given, DELIVERY), [*DELIVERY, "measure"], "value", "n", "upto")
    places = _counted(kept, ()).unionByName(delivered.select("measure", "value").distinct().withColumn("n", F.lit(0).cast("long")))
    places = running_total(places.groupBy("measure", "value").agg(F.sum("n").alias("n")), ["measure"], "value", "n", "stored_upto")
    met = delivered.join(places.withColumnRenamed("n", "stored_n"), ["measure", "value"]).join(sizes, [*DELIVERY, "measure"])

    def gap(less_given, less_kept):
        return F.abs((F.col("upto") - less_given) / F.col("delivered") - (F.col("stored_upto") - less_kept) / F.col("stored"))

    at, below = gap(F.lit(0), F.lit(0)), gap(F.col("n"), F.col("stored_n"))
    gaps = met.where("stored > 0").groupBy(*DELIVERY, "measure").agg(F.max(F.greatest(at, below)).alias("max_gap"))
    return sizes.join(gaps, [*DELIVERY, "measure"], "left").select(*DELIVERY, "measure", "delivered", "stored", "max_gap")


def delivery_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the figures of every delivered file with the stored ones, measure by measure."""
    s = Sources(spark, base_dir)
    return drift(s.fact_lines, s.fact_store)
