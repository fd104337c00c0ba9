"""Cube analyses against their SQL statements, plus bound checks for the approximate ones."""

from __future__ import annotations

import math

import pytest

from cubestar.plans import cube_analytics as c
from conftest import assert_same

CASES = [
    (c.mode_share_by_segment, c.MODE_SHARE_BY_SEGMENT_SQL),
    (c.motive_mix_per_segment, c.MOTIVE_MIX_PER_SEGMENT_SQL),
    (c.yearly_trend_by_mode, c.YEARLY_TREND_BY_MODE_SQL),
    (c.distance_per_trip_by_mode, c.DISTANCE_PER_TRIP_BY_MODE_SQL),
    (c.year_over_year_change, c.YEAR_OVER_YEAR_CHANGE_SQL),
    (c.margin_interval_check, c.MARGIN_INTERVAL_CHECK_SQL),
    (c.total_vs_modes_gap, c.TOTAL_VS_MODES_GAP_SQL),
    (c.top_segments_per_mode, c.TOP_SEGMENTS_PER_MODE_SQL),
    (c.segment_period_coverage, c.SEGMENT_PERIOD_COVERAGE_SQL),
    (c.suppression_by_member, c.SUPPRESSION_BY_MEMBER_SQL),
    (c.cube_completeness, c.CUBE_COMPLETENESS_SQL),
    (c.trend_slope_per_series, c.TREND_SLOPE_PER_SERIES_SQL),
    (c.cell_outlier_scores, c.CELL_OUTLIER_SCORES_SQL),
]


@pytest.mark.parametrize("fn,text", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, base_dir, duck, fn, text):
    assert_same(fn(spark, base_dir), duck, text)


def test_quantiles_within_rank_bound(spark, base_dir, duck):
    got = {r.travel_mode: r for r in c.approx_distance_quantiles_by_mode(spark, base_dir).collect()}
    values = {}
    for mode, d in duck.execute("""SELECT mo.title, CAST(f.distance_yearly AS DOUBLE) FROM fact_store f
                                   JOIN dim_travel_modes mo ON f.travel_mode_key = mo.key
                                   WHERE f.distance_yearly IS NOT NULL""").fetchall():
        values.setdefault(mode, []).append(d)
    assert set(got) == set(values)
    for mode, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[mode].values == n
        for q, est in ((0.5, got[mode].p50), (0.9, got[mode].p90), (0.99, got[mode].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (mode, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_margin_widths(spark, base_dir, duck):
    got = {(r.travel_mode, r.year): (r.cells, r.mean_relative_width)
           for r in c.margin_width_by_mode(spark, base_dir).collect()}
    want = {(m, y): (n, w) for m, y, n, w in duck.execute(c.MARGIN_WIDTH_BY_MODE_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (n, w) in want.items():
        assert got[k][0] == n and abs(got[k][1] - w) < 1e-9


def test_interval_is_unknown_when_a_bound_is(spark):
    rows = [("v", 5.0), ("l", 7.0), ("u", None)]
    fact = spark.createDataFrame(rows, "margin_key string, t double").selectExpr(
        "'m' AS travel_motive_key", "'p' AS population_key", "'b' AS travel_mode_key", "'r' AS region_key",
        "'y' AS period_key", "margin_key", "CAST(t AS decimal(12,2)) AS trips_yearly")
    margins = spark.createDataFrame([("v", "Value"), ("l", "Lower bound"), ("u", "Upper bound")], "key string, title string")
    assert c.margin_intervals(fact, margins).first()["inside"] is None


def test_equal_figures_have_no_outlier_score(spark):
    fact = spark.range(999).repartition(7).selectExpr(
        "CAST(id AS string) AS fact_id", "'m' AS travel_motive_key", "'b' AS travel_mode_key", "'y' AS period_key",
        "'v' AS margin_key", "CAST(0.1 AS decimal(12,2)) AS trips_yearly")
    margins = spark.createDataFrame([("v", "Value")], "key string, title string")
    assert c.outlier_scores(fact, margins).where("z IS NOT NULL").count() == 0
