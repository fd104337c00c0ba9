"""Models over the stored cube: imputing suppressed figures and clustering segments.

Both are built from aggregates that Spark computes in parallel (series and
group statistics, per-segment profiles); the clustering itself is Spark ML's
distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.functions.text import SHORT_NUMBER, SUPPRESSED, trim_ws
from cubestar.operators.joins import keep_members
from cubestar.plans.cube_analytics import TOTAL, value_cells
from cubestar.plans.deliveries import latest_values
from cubestar.plans.quality import all_members, count_valid, file_verdicts, valid_lines
from cubestar.session import run_folder, stored
from cubestar.sources.tables import Sources
from cubestar.spec import RAW_MEASURE_COLUMNS

YEARLY = ("trips_yearly", "distance_yearly", "time_yearly")
# Daily figure of the same row and the factor from it to the yearly one (time:
# minutes per day to hours per year).
FROM_DAILY = {"trips_yearly": ("trips_daily", 365.0), "distance_yearly": ("distance_daily", 365.0),
              "time_yearly": ("time_daily", 365.0 / 60.0)}
CELL = ["travel_motive_key", "population_key", "travel_mode_key", "region_key", "period_key"]
SERIES = ["travel_motive_key", "population_key", "travel_mode_key", "margin_key", "region_key"]
PEERS = ["travel_motive_key", "travel_mode_key", "margin_key", "period_key"]
Z95 = 1.959964


def _stats(known: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Number, mean and spread of each yearly measure per group, in one pass over the cells."""
    return known.groupBy(*keys).agg(*[f(m).alias(f"{m}_{prefix}_{name}") for m in YEARLY for name, f in (
        ("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))])


def all_suppressed() -> Column:
    """Whether a delivered line has all six measures marked as suppressed."""
    flag = F.lit(True)
    for c in RAW_MEASURE_COLUMNS:
        flag = flag & F.coalesce(trim_ws(F.col(c)) == SUPPRESSED, F.lit(False))
    # A line that starts with a number, as most do, needs no further look.
    return F.when(F.col(RAW_MEASURE_COLUMNS[0]).rlike(SHORT_NUMBER), F.lit(False)).otherwise(flag)


def _bounds(known: DataFrame, margins: DataFrame) -> DataFrame:
    """Per cell: the known lower and upper 95% bounds of each measure (at most three rows per group)."""
    role = F.when(F.col("title").startswith("Lower"), "lower").when(F.col("title").startswith("Upper"), "upper")
    roles = (margins.select(F.col("key").alias("margin_key"), role.alias("_role"))
                              .where(F.col("_role").isNotNull()))
    b = known.join(roles, "margin_key")
    return b.groupBy(*CELL).agg(*[F.max(F.when(F.col("_role") == bound, F.col(m))).alias(f"{m}_{bound}")
                                  for m in YEARLY for bound in ("lower", "upper")])


# Peer groups in the order they are tried: cells of the same motive, mode,
# margin and period; the same cell in other periods; cells of the same motive,
# mode and margin in any period. On held-out stored figures the first was the
# most accurate: figures of single cells vary much more than group means.
PEER_GROUPS = (
    ("peers", PEERS),
    ("series", SERIES),
    ("wide_peers", ["travel_motive_key", "travel_mode_key", "margin_key"]),
)


def evidence(fact: DataFrame, lines: DataFrame, count: int = 0) -> DataFrame:
    """Yearly figures of the cube as far as they are known, one row per cell: those of its last
    delivered line, with whether that line is ``suppressed``, and the stored figures of cells
    that were never delivered (``suppressed`` is null).

    They are stored, since several methods read them; so the lines are cleaned only once.
    """
    path = run_folder(fact.sparkSession, "imputation_evidence")
    figures = ["fact_id", *SERIES, "period_key", *[F.col(m).cast("double").alias(m) for m in YEARLY]]
    delivered = latest_values(lines.withColumn("suppressed", all_suppressed()), ("suppressed",), count).select(
        *figures, "suppressed")
    delivered.write.parquet(f"{path}/origin=delivered")
    delivered = fact.sparkSession.read.schema(delivered.schema).parquet(f"{path}/origin=delivered")
    others = fact.join(delivered.select("fact_id"), "fact_id", "left_anti")
    others.select(*figures, F.lit(None).cast("boolean").alias("suppressed")).write.parquet(f"{path}/origin=stored")
    return fact.sparkSession.read.schema(delivered.schema).parquet(f"{path}/origin=delivered", f"{path}/origin=stored")


def impute(fact: DataFrame, lines: DataFrame, margins: DataFrame, min_support: int = 2, count: int = 0) -> DataFrame:
    """Predictions with an uncertainty for every missing yearly figure of the stored cells.

    Evidence is every known figure of the cube, stored or delivered. Methods,
    the first that applies: ``delivered`` (a later delivery of the same cell
    has the figure), ``daily`` (the row's own daily figure scaled to a year),
    ``bounds`` (a value cell: midpoint of its 95% bounds, standard error from
    their width), then the mean and spread of the most specific peer group
    with at least ``min_support`` figures (see ``PEER_GROUPS``). With none of
    them the prediction is null. ``count`` is the number of ``lines``, if known.

    The three measures of a cell stay in one row until all is joined.
    """
    incomplete = fact.where(F.greatest(*[F.col(m).isNull() for m in YEARLY])).drop("ingested_at")
    known = evidence(fact, lines, count)
    values = (margins.where(F.col("title") == "Value").select(
        F.col("key").alias("margin_key"), F.lit(True).alias("_is_value")))
    delivered = known.where(F.col("suppressed").isNotNull()).select(
        "fact_id", "suppressed", *[F.col(m).alias(f"{m}_delivered") for m in YEARLY])
    wide = (incomplete.join(values, "margin_key", "left").join(delivered, "fact_id", "left")
                      .join(_bounds(known, margins), CELL, "left"))
    for name, keys in PEER_GROUPS:
        wide = wide.join(_stats(known, keys, name), keys, "left")
    found = ["delivered", "lower", "upper", *[f"{name}_{x}" for name, _ in PEER_GROUPS for x in ("n", "mean", "sd")]]
    j = wide.select("fact_id", "_is_value", "suppressed", F.inline(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(m).isNull().alias("_missing"),
        (F.col(FROM_DAILY[m][0]).cast("double") * F.lit(FROM_DAILY[m][1])).alias("from_daily"),
        *[F.col(f"{m}_{x}").alias(x) for x in found]) for m in YEARLY]))).where("_missing")

    def se(prefix: str) -> Column:
        n = F.col(f"{prefix}_n").cast("double")
        return F.col(f"{prefix}_sd") * F.sqrt((n + 1) / n)

    choices = [
        ("delivered", F.col("delivered").isNotNull(), F.col("delivered"), F.lit(0.0), F.lit(1)),
        ("daily", F.col("from_daily").isNotNull(), F.col("from_daily"), F.when(F.col("measure") == "time_yearly", 0.005 * 365.0 / 60).otherwise(0.005 * 365.0), F.lit(1)),
        ("bounds", F.col("_is_value").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull(),
         (F.col("lower") + F.col("upper")) / 2, (F.col("upper") - F.col("lower")) / (2 * Z95), F.lit(2)),
    ] + [(name, F.coalesce(F.col(f"{name}_n"), F.lit(0)) >= min_support, F.col(f"{name}_mean"), se(name),
          F.col(f"{name}_n")) for name, _ in PEER_GROUPS]

    def pick(i):
        out = None
        for c in choices:
            out = F.when(c[1], c[i]) if out is None else out.when(c[1], c[i])
        return out

    return j.select(
        "fact_id", "measure", pick(2).cast("double").alias("predicted"), pick(3).cast("double").alias("std_error"),
        pick(0).alias("method"), pick(4).cast("long").alias("support"),
        F.when(F.col("suppressed"), "suppressed").otherwise("missing").alias("status"))


def suppressed_value_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted yearly figures, with an uncertainty, for suppressed or missing stored cells."""
    s = Sources(spark, base_dir)
    # Figures of rejected files are no evidence.
    verdicts = stored(file_verdicts(s.fact_lines, all_members(s.meta_files, s.dims())), "file_verdicts")
    return impute(s.fact_store, valid_lines(s.fact_lines, verdicts), s.dim("dim_margins"), count=count_valid(verdicts))


# ---------------------------------------------------------------------------
# Segment clustering


def segment_profiles(fact: DataFrame, motives: DataFrame, modes: DataFrame, margins: DataFrame) -> DataFrame:
    """Per segment: share of yearly trips by mode (all motives) and by motive (all modes).

    Columns ``mode_<key>`` and ``motive_<key>``; shares within each block add to 1.
    """
    v = value_cells(fact, margins)
    by_mode = keep_members(keep_members(v, motives, "travel_motive_key", F.col("title") == TOTAL),
                           modes, "travel_mode_key", F.col("title") != TOTAL)
    by_motive = keep_members(keep_members(v, modes, "travel_mode_key", F.col("title") == TOTAL),
                             motives, "travel_motive_key", F.col("title") != TOTAL)
    parts = (by_mode.select("population_key", "region_key", F.concat(F.lit("mode_"), "travel_mode_key").alias("f"),
                            F.lit("mode").alias("block"), "trips_yearly")
             .unionByName(by_motive.select("population_key", "region_key",
                                           F.concat(F.lit("motive_"), "travel_motive_key").alias("f"),
                                           F.lit("motive").alias("block"), "trips_yearly")))
    sums = parts.groupBy("population_key", "region_key", "block", "f").agg(
        F.sum(F.col("trips_yearly").cast("double")).alias("t"))
    totals = sums.groupBy("population_key", "region_key", "block").agg(F.sum("t").alias("_tot"))
    shares = sums.join(totals, ["population_key", "region_key", "block"]).select(
        "population_key", "region_key", "f", F.when(F.col("_tot") > 0, F.col("t") / F.col("_tot")).alias("share"))
    # Feature names come from the (small) dimension tables.
    names = sorted(["mode_" + r.key for r in modes.where(F.col("title") != TOTAL).select("key").collect()]
                   + ["motive_" + r.key for r in motives.where(F.col("title") != TOTAL).select("key").collect()])
    wide = shares.groupBy("population_key", "region_key").pivot("f", names).agg(F.first("share"))
    return wide.fillna(0.0, subset=names)


def cluster_segments(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of segment profiles, with each segment's distance to its centre."""
    features = [c for c in profiles.columns if c not in ("population_key", "region_key")]
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    centers = model.clusterCenters()
    arr = vector_to_array(F.col("features"))
    center = F.lit(None).cast("array<double>")
    for i, c in enumerate(centers):
        center = F.when(F.col("cluster") == i, F.array(*[F.lit(float(x)) for x in c])).otherwise(center)
    dist = F.sqrt(F.aggregate(F.zip_with(arr, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return out.select("population_key", "region_key", F.col("cluster").cast("int"), dist.alias("distance"))


def segment_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population-region segments grouped into clusters of similar travel profiles."""
    s = Sources(spark, base_dir)
    prof = segment_profiles(s.fact_store, s.dim("dim_travel_motives"), s.dim("dim_travel_modes"),
                            s.dim("dim_margins"))
    return cluster_segments(prof)


