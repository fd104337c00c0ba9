"""Imputation by held-out accuracy; clustering on segments with planted profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from cubestar.operators.clean import fact_id_of_raw
from cubestar.plans import models
from cubestar.sources.tables import Sources
from conftest import data_dir


def test_imputation_beats_global_mean_on_held_out_cells(spark, base_dir):
    s = Sources(spark, base_dir)
    fact = s.fact_store
    margins = s.dim("dim_margins")
    # Suppress one in ten complete rows (all six measures, by a hash of the id) and predict them back.
    hide = (F.abs(F.xxhash64("fact_id")) % 10 == 0) & F.col("trips_yearly").isNotNull()
    truth = fact.where(hide).select("fact_id", F.col("trips_yearly").cast("double").alias("truth"))
    masked = fact
    for m in ("trips_daily", "distance_daily", "time_daily", "trips_yearly", "distance_yearly", "time_yearly"):
        masked = masked.withColumn(m, F.when(hide, F.lit(None)).otherwise(F.col(m)))
    # The same cells are suppressed in the delivered lines too, so their figures stay unknown.
    from cubestar.operators.clean import fact_id_of_raw
    hidden_ids = fact.where(hide).select("fact_id")
    lines = s.fact_lines.withColumn("_fid", fact_id_of_raw())
    flagged = lines.join(hidden_ids.withColumnRenamed("fact_id", "_fid").withColumn("_hide", F.lit(True)),
                         "_fid", "left")
    for m in ("Trips_1", "DistanceTravelled_2", "TimeTravelled_3", "Trips_4", "DistanceTravelled_5",
              "TimeTravelled_6"):
        flagged = flagged.withColumn(m, F.when(F.col("_hide").isNotNull(), F.lit(".")).otherwise(F.col(m)))
    masked_lines = flagged.drop("_fid", "_hide")
    pred = models.impute(masked, masked_lines, margins).where(F.col("measure") == "trips_yearly")
    j = truth.join(pred, "fact_id")
    assert j.count() == truth.count()
    mean = masked.agg(F.avg("trips_yearly")).first()[0]
    row = j.agg(F.avg(F.abs(F.col("predicted") - F.col("truth"))).alias("model"),
                F.avg(F.abs(F.lit(float(mean)) - F.col("truth"))).alias("base"),
                F.count("predicted").alias("n"), F.count(F.lit(1)).alias("all")).first()
    assert row.n >= 0.9 * row.all
    assert row.model < 0.85 * row.base
    # Rows with only the yearly figure hidden mostly come back from their daily figure, within rounding.
    only = fact.where(hide).withColumn("trips_yearly", F.lit(None).cast("decimal(12,2)"))
    rest = fact.where(~hide)
    back = models.impute(rest.unionByName(only), masked_lines, margins).where(
        (F.col("measure") == "trips_yearly") & (F.col("method") == "daily")).join(truth, "fact_id")
    assert back.count() > 0
    assert back.where(F.abs(F.col("predicted") - F.col("truth")) <= 2.0).count() >= 0.9 * back.count()
    statuses = {r[0] for r in models.suppressed_value_imputation(spark, base_dir).select("status").distinct().collect()}
    assert statuses <= {"suppressed", "missing"}


def test_clusters_separate_planted_profiles(spark):
    rows = []
    for i in range(6):
        a, b = (90.0, 10.0) if i < 3 else (10.0, 90.0)
        rows.append((f"p{i}", "r", "a", a))
        rows.append((f"p{i}", "r", "b", b))
    prof = spark.createDataFrame(rows, "population_key string, region_key string, f string, v double")
    wide = prof.groupBy("population_key", "region_key").pivot("f", ["a", "b"]).agg(F.first("v"))
    got = {r.population_key: r.cluster for r in models.cluster_segments(wide, k=2).collect()}
    assert got["p0"] == got["p1"] == got["p2"] != got["p3"] == got["p4"] == got["p5"]


def test_clustering_runs_on_given_tables(spark, base_dir):
    out = models.segment_clustering(spark, base_dir)
    s = Sources(spark, base_dir)
    assert out.count() > 0
    assert out.select("cluster").distinct().count() <= 4
    assert out.count() == out.select("population_key", "region_key").distinct().count()
    assert out.count() <= s.fact_store.select("population_key", "region_key").distinct().count()


def test_evidence_has_one_row_per_cell(spark):
    """The measures of a cell are kept together, also for cells that were never delivered."""
    s = Sources(spark, data_dir("sf0.001"))
    known = models.evidence(s.fact_store, s.fact_lines)
    cells = s.fact_store.select("fact_id").union(s.fact_lines.select(fact_id_of_raw())).distinct()
    assert known.count() == known.select("fact_id").distinct().count() <= cells.count()
    assert s.fact_store.join(known, "fact_id", "left_anti").count() == 0
