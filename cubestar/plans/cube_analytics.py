"""Analyses of the stored cube: shares, trends, intervals, gaps, coverage and scores.

Rows are cells of a pre-aggregated cube (averages per person). Members
overlap: 'Total' motives and modes, and a value with its two 95% bounds as
margins. Most analyses therefore first pick value cells (margin title
'Value') and then either the Total member or the others.

Plan shape: member roles (value margin, Total mode, ...) are small flag
tables broadcast after a size check; windows are partitioned so that a group
is bounded by the size of one dimension (modes, margins, periods); per-group
statistics over unbounded groups are aggregated first (partial aggregation)
and joined back on the small statistics table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubestar.operators.joins import attach_title, keep_members
from cubestar.operators.ranking import top_k_per_group
from cubestar.sources.tables import Sources
from cubestar.spec import DIMENSIONS, KEY_COLUMNS, MEASURE_COLUMNS

VALUE = "Value"
TOTAL = "Total"
SUM_TYPE = "decimal(22,2)"


def _title_is(title: str) -> Column:
    return F.col("title") == title


def value_cells(fact: DataFrame, margins: DataFrame) -> DataFrame:
    """Fact rows whose margin is the value (not a bound)."""
    return keep_members(fact, margins, "margin_key", _title_is(VALUE))


def _year_of(period_key: Column) -> Column:
    return F.substring(period_key, 1, 4).try_cast("int")


# ---------------------------------------------------------------------------
# Shares


def _shares(rows: DataFrame, member_key: str) -> DataFrame:
    """share = trips over the sum of non-null trips of the same population, region and period.

    The window groups one segment-period: at most one row per member of the
    dimension being shared, so every window partition is small.
    """
    w = Window.partitionBy("population_key", "region_key", "period_key")
    total = F.sum("trips_yearly").over(w)
    share = F.when(F.col("trips_yearly").isNotNull() & (total != 0),
                   F.col("trips_yearly").cast("double") / total.cast("double"))
    return rows.select("population_key", "region_key", "period_key", member_key,
                       F.col("trips_yearly").alias("trips"), share.alias("share"))


def mode_shares(fact: DataFrame, motives: DataFrame, modes: DataFrame, margins: DataFrame) -> DataFrame:
    f = value_cells(fact, margins)
    f = keep_members(f, motives, "travel_motive_key", _title_is(TOTAL))
    f = keep_members(f, modes, "travel_mode_key", F.col("title") != TOTAL)
    return _shares(f, "travel_mode_key")


def mode_share_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each travel mode in yearly trips per population, region and period."""
    s = Sources(spark, base_dir)
    return mode_shares(s.fact_store, s.dim("dim_travel_motives"), s.dim("dim_travel_modes"),
                       s.dim("dim_margins"))


def motive_mix(fact: DataFrame, motives: DataFrame, modes: DataFrame, margins: DataFrame) -> DataFrame:
    f = value_cells(fact, margins)
    f = keep_members(f, modes, "travel_mode_key", _title_is(TOTAL))
    f = keep_members(f, motives, "travel_motive_key", F.col("title") != TOTAL)
    return _shares(f, "travel_motive_key")


def motive_mix_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each travel motive in yearly trips per population, region and period."""
    s = Sources(spark, base_dir)
    return motive_mix(s.fact_store, s.dim("dim_travel_motives"), s.dim("dim_travel_modes"),
                      s.dim("dim_margins"))


def _share_sql(member_key: str, total_dim: str, total_key: str, other_dim: str) -> str:
    return f"""
WITH f AS (
  SELECT f.* FROM fact_store f
  WHERE f.margin_key IN (SELECT key FROM dim_margins WHERE title = 'Value')
    AND f.{total_key} IN (SELECT key FROM {total_dim} WHERE title = 'Total')
    AND f.{member_key} IN (SELECT key FROM {other_dim} WHERE title <> 'Total'))
SELECT population_key, region_key, period_key, {member_key}, trips_yearly AS trips,
       CASE WHEN trips_yearly IS NULL OR s IS NULL OR s = 0 THEN NULL
            ELSE CAST(trips_yearly AS DOUBLE) / CAST(s AS DOUBLE) END AS share
FROM (SELECT *, sum(trips_yearly) OVER (PARTITION BY population_key, region_key, period_key) AS s FROM f)
"""


MODE_SHARE_BY_SEGMENT_SQL = _share_sql("travel_mode_key", "dim_travel_motives", "travel_motive_key",
                                       "dim_travel_modes")
MOTIVE_MIX_PER_SEGMENT_SQL = _share_sql("travel_motive_key", "dim_travel_modes", "travel_mode_key",
                                        "dim_travel_motives")


# ---------------------------------------------------------------------------
# Trends by mode and period


def trend_by_mode(fact: DataFrame, modes: DataFrame, margins: DataFrame, periods: DataFrame) -> DataFrame:
    f = value_cells(fact, margins)
    by_key = f.groupBy("travel_mode_key", "period_key").agg(
        F.sum("trips_yearly").alias("trips"), F.sum("distance_yearly").alias("distance"),
        F.count(F.lit(1)).alias("cells"), F.count("trips_yearly").alias("filled_cells"))
    t = attach_title(by_key, modes, "travel_mode_key", "travel_mode")
    t = attach_title(t, periods, "period_key", "year")
    return t.groupBy("travel_mode", "year").agg(
        F.sum("trips").cast(SUM_TYPE).alias("trips"), F.sum("distance").cast(SUM_TYPE).alias("distance"),
        F.sum("cells").cast("long").alias("cells"), F.sum("filled_cells").cast("long").alias("filled_cells"))


def yearly_trend_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per travel mode and period: total yearly trips and kilometres over value cells."""
    s = Sources(spark, base_dir)
    return trend_by_mode(s.fact_store, s.dim("dim_travel_modes"), s.dim("dim_margins"), s.dim("dim_periods"))


YEARLY_TREND_BY_MODE_SQL = """
SELECT mo.title AS travel_mode, p.title AS year,
       CAST(sum(f.trips_yearly) AS DECIMAL(22,2)) AS trips, CAST(sum(f.distance_yearly) AS DECIMAL(22,2)) AS distance,
       count(*) AS cells, count(f.trips_yearly) AS filled_cells
FROM fact_store f
JOIN dim_margins mg ON f.margin_key = mg.key AND mg.title = 'Value'
JOIN dim_travel_modes mo ON f.travel_mode_key = mo.key
JOIN dim_periods p ON f.period_key = p.key
GROUP BY mo.title, p.title
"""


def distance_per_trip(fact: DataFrame, modes: DataFrame, margins: DataFrame, periods: DataFrame) -> DataFrame:
    f = value_cells(fact, margins).where(F.col("trips_yearly").isNotNull() & F.col("distance_yearly").isNotNull())
    by_key = f.groupBy("travel_mode_key", "period_key").agg(
        F.sum("trips_yearly").alias("t"), F.sum("distance_yearly").alias("d"), F.count(F.lit(1)).alias("n"))
    t = attach_title(by_key, modes, "travel_mode_key", "travel_mode")
    t = attach_title(t, periods, "period_key", "year")
    g = t.groupBy("travel_mode", "year").agg(F.sum("t").alias("t"), F.sum("d").alias("d"),
                                              F.sum("n").cast("long").alias("cells"))
    km = F.when(F.col("t") != 0, F.col("d").cast("double") / F.col("t").cast("double"))
    return g.select("travel_mode", "year", km.alias("km_per_trip"), "cells")


def distance_per_trip_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average trip length per travel mode and period, over value cells with both figures."""
    s = Sources(spark, base_dir)
    return distance_per_trip(s.fact_store, s.dim("dim_travel_modes"), s.dim("dim_margins"), s.dim("dim_periods"))


DISTANCE_PER_TRIP_BY_MODE_SQL = """
SELECT mo.title AS travel_mode, p.title AS year,
       CASE WHEN sum(f.trips_yearly) = 0 THEN NULL
            ELSE CAST(sum(f.distance_yearly) AS DOUBLE) / CAST(sum(f.trips_yearly) AS DOUBLE) END AS km_per_trip,
       count(*) AS cells
FROM fact_store f
JOIN dim_margins mg ON f.margin_key = mg.key AND mg.title = 'Value'
JOIN dim_travel_modes mo ON f.travel_mode_key = mo.key
JOIN dim_periods p ON f.period_key = p.key
WHERE f.trips_yearly IS NOT NULL AND f.distance_yearly IS NOT NULL
GROUP BY mo.title, p.title
"""


# ---------------------------------------------------------------------------
# Year over year


SERIES = ["travel_motive_key", "population_key", "travel_mode_key", "margin_key", "region_key"]


def year_over_year(fact: DataFrame) -> DataFrame:
    """Each cell's yearly trips next to the same series one year earlier.

    A window over a series holds one row per period, and the frame takes the
    row whose year is exactly one less (a gap in the years gives null). A period key that
    begins with no year has no earlier year either.
    """
    f = fact.withColumn("_year", _year_of(F.col("period_key")))
    w = Window.partitionBy(*SERIES).orderBy("_year").rangeBetween(-1, -1)
    prev = F.when(F.col("_year").isNotNull(), F.max("trips_yearly").over(w))
    return f.select("fact_id", "period_key", "trips_yearly", prev.alias("prev_trips_yearly"),
                    (F.col("trips_yearly") - prev).cast("decimal(13,2)").alias("change"))


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every stored cell, the change in yearly trips against one year earlier."""
    return year_over_year(Sources(spark, base_dir).fact_store)


YEAR_OVER_YEAR_CHANGE_SQL = """
WITH f AS (SELECT *, TRY_CAST(substr(period_key, 1, 4) AS INTEGER) AS y FROM fact_store),
p AS (SELECT travel_motive_key, population_key, travel_mode_key, margin_key, region_key, y,
             max(trips_yearly) AS prev FROM f GROUP BY ALL)
SELECT f.fact_id, f.period_key, f.trips_yearly, p.prev AS prev_trips_yearly,
       CAST(f.trips_yearly - p.prev AS DECIMAL(13,2)) AS change
FROM f LEFT JOIN p
  ON f.travel_motive_key = p.travel_motive_key AND f.population_key = p.population_key
 AND f.travel_mode_key = p.travel_mode_key AND f.margin_key = p.margin_key
 AND f.region_key = p.region_key AND p.y = f.y - 1
"""


# ---------------------------------------------------------------------------
# Margins and totals


CELL5 = ["travel_motive_key", "population_key", "travel_mode_key", "region_key", "period_key"]


def margin_intervals(fact: DataFrame, margins: DataFrame) -> DataFrame:
    """Each value next to its lower and upper 95% bounds, flagged when outside."""
    role = (F.when(F.col("title") == VALUE, "value").when(F.col("title").startswith("Lower"), "lower")
             .when(F.col("title").startswith("Upper"), "upper"))
    roles = (margins.select(F.col("key").alias("margin_key"), role.alias("_role"))
                              .where(F.col("_role").isNotNull()))
    f = fact.join(roles, "margin_key")

    def pick(r):
        return F.max(F.when(F.col("_role") == r, F.col("trips_yearly")))

    # A group is one cell across its (at most three) margins.
    g = f.groupBy(*CELL5).agg(pick("value").alias("value"), pick("lower").alias("lower"),
                              pick("upper").alias("upper"),
                              F.max((F.col("_role") == "value").cast("int")).alias("_has_value"))
    known = F.col("lower").isNotNull() & F.col("value").isNotNull() & F.col("upper").isNotNull()
    inside = F.when(known, F.col("value").between(F.col("lower"), F.col("upper")))
    return g.where(F.col("_has_value") == 1).select(*CELL5, "value", "lower", "upper", inside.alias("inside"))


def margin_interval_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value cells next to their 95% bounds, flagged when outside the interval."""
    s = Sources(spark, base_dir)
    return margin_intervals(s.fact_store, s.dim("dim_margins"))


MARGIN_INTERVAL_CHECK_SQL = """
WITH r AS (SELECT key, CASE WHEN title = 'Value' THEN 'value' WHEN starts_with(title, 'Lower') THEN 'lower'
                            WHEN starts_with(title, 'Upper') THEN 'upper' END AS role FROM dim_margins),
g AS (SELECT f.travel_motive_key, f.population_key, f.travel_mode_key, f.region_key, f.period_key,
             max(CASE WHEN role = 'value' THEN trips_yearly END) AS value,
             max(CASE WHEN role = 'lower' THEN trips_yearly END) AS lower,
             max(CASE WHEN role = 'upper' THEN trips_yearly END) AS upper,
             max(CASE WHEN role = 'value' THEN 1 ELSE 0 END) AS has_value
      FROM fact_store f JOIN r ON f.margin_key = r.key WHERE role IS NOT NULL GROUP BY ALL)
SELECT travel_motive_key, population_key, travel_mode_key, region_key, period_key, value, lower, upper,
       CASE WHEN lower + value + upper IS NOT NULL THEN value BETWEEN lower AND upper END AS inside
FROM g WHERE has_value = 1
"""


GROUP4 = ["travel_motive_key", "population_key", "region_key", "period_key"]


def modes_gap(fact: DataFrame, modes: DataFrame, margins: DataFrame) -> DataFrame:
    """The Total mode of each value-cell group against the sum of the other modes."""
    f = value_cells(fact, margins)
    flags = (modes.select(F.col("key").alias("travel_mode_key"),
                                           (F.col("title") == TOTAL).alias("_total")))
    f = f.join(flags, "travel_mode_key")
    g = f.groupBy(*GROUP4).agg(
        F.max(F.when(F.col("_total"), F.col("trips_yearly"))).alias("total_trips"),
        F.sum(F.when(~F.col("_total"), F.col("trips_yearly"))).cast(SUM_TYPE).alias("parts_trips"),
        F.count(F.when(~F.col("_total"), F.lit(1))).alias("parts"),
        F.max(F.col("_total").cast("int")).alias("_has_total"))
    gap = (F.col("total_trips") - F.col("parts_trips")).cast("decimal(23,2)")
    return g.where(F.col("_has_total") == 1).select(*GROUP4, "total_trips", "parts_trips", "parts",
                                                     gap.alias("gap"))


def total_vs_modes_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total travel mode of each value-cell group against the sum of the other modes."""
    s = Sources(spark, base_dir)
    return modes_gap(s.fact_store, s.dim("dim_travel_modes"), s.dim("dim_margins"))


TOTAL_VS_MODES_GAP_SQL = """
WITH f AS (SELECT f.*, mo.title = 'Total' AS is_total FROM fact_store f
           JOIN dim_margins mg ON f.margin_key = mg.key AND mg.title = 'Value'
           JOIN dim_travel_modes mo ON f.travel_mode_key = mo.key),
g AS (SELECT travel_motive_key, population_key, region_key, period_key,
             max(CASE WHEN is_total THEN trips_yearly END) AS total_trips,
             CAST(sum(CASE WHEN NOT is_total THEN trips_yearly END) AS DECIMAL(22,2)) AS parts_trips,
             count(CASE WHEN NOT is_total THEN 1 END) AS parts, max(CAST(is_total AS INTEGER)) AS has_total
      FROM f GROUP BY ALL)
SELECT travel_motive_key, population_key, region_key, period_key, total_trips, parts_trips, parts,
       CAST(total_trips - parts_trips AS DECIMAL(23,2)) AS gap
FROM g WHERE has_total = 1
"""


# ---------------------------------------------------------------------------
# Segments


def top_segments(fact: DataFrame, modes: DataFrame, k: int = 3) -> DataFrame:
    by_key = fact.groupBy("travel_mode_key", "population_key", "region_key").agg(
        F.sum("distance_yearly").alias("d"))
    t = attach_title(by_key, modes, "travel_mode_key", "travel_mode")
    g = t.groupBy("travel_mode", "population_key", "region_key").agg(F.sum("d").cast(SUM_TYPE).alias("total_km"))
    g = g.where(F.col("total_km").isNotNull())
    ranked = top_k_per_group(g, ["travel_mode"], [F.col("total_km").desc(), F.col("population_key").asc(),
                                                  F.col("region_key").asc()], k)
    return ranked.select("travel_mode", "rank", "population_key", "region_key", "total_km")


def top_segments_per_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each travel mode, the three segments with the most yearly kilometres."""
    s = Sources(spark, base_dir)
    return top_segments(s.fact_store, s.dim("dim_travel_modes"))


TOP_SEGMENTS_PER_MODE_SQL = """
WITH g AS (SELECT mo.title AS travel_mode, f.population_key, f.region_key,
                  CAST(sum(f.distance_yearly) AS DECIMAL(22,2)) AS total_km
           FROM fact_store f JOIN dim_travel_modes mo ON f.travel_mode_key = mo.key
           GROUP BY ALL HAVING sum(f.distance_yearly) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY travel_mode
                                        ORDER BY total_km DESC, population_key, region_key) AS INTEGER) AS rank
      FROM g)
SELECT travel_mode, rank, population_key, region_key, total_km FROM r WHERE rank <= 3
"""


def period_coverage(fact: DataFrame) -> DataFrame:
    """Per segment: cells, the sorted distinct periods, first and last, and periods with figures."""
    return fact.groupBy("population_key", "region_key").agg(
        F.count(F.lit(1)).alias("cells"),
        F.array_sort(F.collect_set("period_key")).alias("periods"),
        F.min("period_key").alias("first_period"), F.max("period_key").alias("last_period"),
        F.countDistinct(F.when(F.col("trips_yearly").isNotNull(), F.col("period_key"))).alias("filled_periods"))


def segment_period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which periods every population-region segment has figures for."""
    return period_coverage(Sources(spark, base_dir).fact_store)


SEGMENT_PERIOD_COVERAGE_SQL = """
SELECT population_key, region_key, count(*) AS cells, list_sort(list_distinct(list(period_key))) AS periods,
       min(period_key) AS first_period, max(period_key) AS last_period,
       count(DISTINCT CASE WHEN trips_yearly IS NOT NULL THEN period_key END) AS filled_periods
FROM fact_store GROUP BY population_key, region_key
"""


def suppression(fact: DataFrame) -> DataFrame:
    """Per key column and value: cells and the share whose six measures are all null."""
    empty = F.lit(True)
    for m in MEASURE_COLUMNS:
        empty = empty & F.col(m).isNull()
    long = fact.select(empty.alias("_empty"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("dimension"), F.col(k).alias("key")) for k in KEY_COLUMNS])).alias("k"))
    g = long.groupBy("k.dimension", "k.key").agg(F.count(F.lit(1)).alias("cells"),
                                                  F.sum(F.col("_empty").cast("long")).alias("empty_cells"))
    return g.withColumn("empty_share", F.col("empty_cells") / F.col("cells"))


def suppression_by_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of stored cells without figures, per dimension member."""
    return suppression(Sources(spark, base_dir).fact_store)


SUPPRESSION_BY_MEMBER_SQL = "SELECT dimension, key, count(*) AS cells, sum(e) AS empty_cells, " \
    "sum(e) / count(*) AS empty_share FROM (" + " UNION ALL ".join(
        f"SELECT '{k}' AS dimension, {k} AS key, CAST(" + " AND ".join(f"{m} IS NULL" for m in MEASURE_COLUMNS)
        + f" AS BIGINT) AS e FROM fact_store" for k in KEY_COLUMNS) + ") GROUP BY dimension, key"


def completeness(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per period: possible cells (product of five dimension sizes), present, missing and filled."""
    five = [d for d in DIMENSIONS if d.table != "dim_periods"]
    # Five scalars: the sizes of the dimension tables.
    sizes = [dims[d.table].select("key").distinct().count() for d in five]
    expected = 1
    for n in sizes:
        expected *= n
    f = fact
    for d in five:
        f = keep_members(f, dims[d.table], d.fact_key)
    cells = f.groupBy(*[d.fact_key for d in five], "period_key").agg(
        F.max(F.col("trips_yearly").isNotNull().cast("int")).alias("_filled"))
    g = cells.groupBy("period_key").agg(F.count(F.lit(1)).alias("present"), F.sum("_filled").alias("filled"))
    periods = fact.select("period_key").distinct()
    out = periods.join(g, "period_key", "left").select(
        "period_key", F.lit(expected).cast("long").alias("expected"),
        F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
        F.coalesce(F.col("filled"), F.lit(0)).cast("long").alias("filled"))
    return out.select("period_key", "expected", "present",
                      (F.col("expected") - F.col("present")).alias("missing"), "filled")


def cube_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period, how many possible cells of the stored cube are present and missing."""
    s = Sources(spark, base_dir)
    return completeness(s.fact_store, s.dims())


CUBE_COMPLETENESS_SQL = """
WITH e AS (SELECT (SELECT count(DISTINCT key) FROM dim_travel_motives) * (SELECT count(DISTINCT key) FROM dim_population)
                * (SELECT count(DISTINCT key) FROM dim_travel_modes) * (SELECT count(DISTINCT key) FROM dim_margins)
                * (SELECT count(DISTINCT key) FROM dim_regions) AS expected),
c AS (SELECT travel_motive_key, population_key, travel_mode_key, margin_key, region_key, period_key,
             max(CASE WHEN trips_yearly IS NOT NULL THEN 1 ELSE 0 END) AS filled
      FROM fact_store
      WHERE travel_motive_key IN (SELECT key FROM dim_travel_motives)
        AND population_key IN (SELECT key FROM dim_population)
        AND travel_mode_key IN (SELECT key FROM dim_travel_modes)
        AND margin_key IN (SELECT key FROM dim_margins)
        AND region_key IN (SELECT key FROM dim_regions)
      GROUP BY ALL),
g AS (SELECT period_key, count(*) AS present, sum(filled) AS filled FROM c GROUP BY period_key)
SELECT p.period_key, CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(g.present, 0) AS BIGINT) AS present,
       CAST(e.expected - coalesce(g.present, 0) AS BIGINT) AS missing, CAST(coalesce(g.filled, 0) AS BIGINT) AS filled
FROM (SELECT DISTINCT period_key FROM fact_store) p LEFT JOIN g USING (period_key), e
"""


# ---------------------------------------------------------------------------
# Approximate quantiles


def distance_quantiles(fact: DataFrame, modes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per mode title: p50, p90 and p99 of yearly kilometres (rank error at most n/accuracy)."""
    t = attach_title(fact.select("travel_mode_key", "distance_yearly"), modes, "travel_mode_key", "travel_mode")
    q = F.percentile_approx(F.col("distance_yearly").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("travel_mode").agg(F.count("distance_yearly").alias("values"), q.alias("_q"))
    return g.where(F.col("values") > 0).select("travel_mode", "values", F.col("_q")[0].alias("p50"),
                                               F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distance_quantiles_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of yearly kilometres per travel mode."""
    s = Sources(spark, base_dir)
    return distance_quantiles(s.fact_store, s.dim("dim_travel_modes"))


# ---------------------------------------------------------------------------
# Trends and scores


SERIES4 = ["travel_motive_key", "population_key", "travel_mode_key", "region_key"]


def trend_slopes(fact: DataFrame, margins: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of yearly trips over years for every value-cell series."""
    f = value_cells(fact, margins).where(F.col("trips_yearly").isNotNull())
    f = f.select(*SERIES4, _year_of(F.col("period_key")).cast("double").alias("x"),
                 F.col("trips_yearly").cast("double").alias("y"))
    g = f.groupBy(*SERIES4).agg(
        F.countDistinct("x").alias("_years"), F.count(F.lit(1)).alias("years"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.where(F.col("_years") >= min_years).select(
        *SERIES4, "years", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"))


def trend_slope_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line trend of yearly trips over the years for every value-cell series."""
    s = Sources(spark, base_dir)
    return trend_slopes(s.fact_store, s.dim("dim_margins"))


TREND_SLOPE_PER_SERIES_SQL = """
WITH f AS (SELECT travel_motive_key, population_key, travel_mode_key, region_key,
                  CAST(substr(period_key, 1, 4) AS DOUBLE) AS x, CAST(trips_yearly AS DOUBLE) AS y
           FROM fact_store WHERE trips_yearly IS NOT NULL
             AND margin_key IN (SELECT key FROM dim_margins WHERE title = 'Value')),
g AS (SELECT travel_motive_key, population_key, travel_mode_key, region_key, count(DISTINCT x) AS ny,
             count(*) AS years, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx,
             avg(y) AS my FROM f GROUP BY ALL)
SELECT travel_motive_key, population_key, travel_mode_key, region_key, years, cxy / vx AS slope,
       my - (cxy / vx) * mx AS intercept, CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g WHERE ny >= 3
"""


GROUP_MMP = ["travel_motive_key", "travel_mode_key", "period_key"]


def outlier_scores(fact: DataFrame, margins: DataFrame) -> DataFrame:
    """z-score of each value cell's yearly trips within its (motive, mode, period) group.

    Group statistics are a map-side combined aggregate; the statistics table
    has one row per (motive, mode, period), and no group ever has to fit in one task.
    """
    f = value_cells(fact, margins).where(F.col("trips_yearly").isNotNull())
    f = f.withColumn("_y", F.col("trips_yearly").cast("double"))
    stats = f.groupBy(*GROUP_MMP).agg(F.avg("_y").alias("_mean"), F.stddev_pop("_y").alias("_sd"),
                                      (F.min("trips_yearly") < F.max("trips_yearly")).alias("_varies"),
                                      F.count(F.lit(1)).alias("group_size"))
    j = f.join(stats, GROUP_MMP)
    z = F.when(F.col("_varies"), (F.col("_y") - F.col("_mean")) / F.col("_sd"))
    return j.select("fact_id", z.alias("z"), "group_size")


def cell_outlier_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each value cell's yearly trips lie from comparable cells."""
    s = Sources(spark, base_dir)
    return outlier_scores(s.fact_store, s.dim("dim_margins"))


CELL_OUTLIER_SCORES_SQL = """
WITH f AS (SELECT fact_id, travel_motive_key, travel_mode_key, period_key, CAST(trips_yearly AS DOUBLE) AS y
           FROM fact_store WHERE trips_yearly IS NOT NULL
             AND margin_key IN (SELECT key FROM dim_margins WHERE title = 'Value'))
SELECT fact_id, CASE WHEN low < high THEN (y - m) / sd END AS z, n AS group_size
FROM (SELECT *, avg(y) OVER g AS m, stddev_pop(y) OVER g AS sd, min(y) OVER g AS low, max(y) OVER g AS high, count(*) OVER g AS n
      FROM f WINDOW g AS (PARTITION BY travel_motive_key, travel_mode_key, period_key))
"""


def interval_widths(fact: DataFrame, margins: DataFrame, modes: DataFrame, periods: DataFrame) -> DataFrame:
    """Relative width of the 95% interval of yearly trips, (upper - lower) / value, per mode
    and period title, over value cells with both bounds and a positive value."""
    cells = margin_intervals(fact, margins).where(
        F.col("lower").isNotNull() & F.col("upper").isNotNull() & (F.col("value") > 0))
    w = cells.select("travel_mode_key", "period_key",
                     ((F.col("upper") - F.col("lower")).cast("double") / F.col("value").cast("double")).alias("w"))
    t = attach_title(w, modes, "travel_mode_key", "travel_mode")
    t = attach_title(t, periods, "period_key", "year")
    return t.groupBy("travel_mode", "year").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("w").alias("mean_relative_width"),
        F.percentile_approx("w", 0.5, 10_000).alias("median_relative_width"))


def margin_width_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """How wide the 95% intervals of yearly trips are, relative to the value, per mode and year."""
    s = Sources(spark, base_dir)
    return interval_widths(s.fact_store, s.dim("dim_margins"), s.dim("dim_travel_modes"), s.dim("dim_periods"))


MARGIN_WIDTH_BY_MODE_SQL = """
WITH c AS (""" + MARGIN_INTERVAL_CHECK_SQL + """)
SELECT mo.title AS travel_mode, p.title AS year, count(*) AS cells,
       avg(CAST(upper - lower AS DOUBLE) / CAST(value AS DOUBLE)) AS mean_relative_width
FROM c JOIN dim_travel_modes mo ON c.travel_mode_key = mo.key JOIN dim_periods p ON c.period_key = p.key
WHERE lower IS NOT NULL AND upper IS NOT NULL AND value > 0
GROUP BY mo.title, p.title
"""
