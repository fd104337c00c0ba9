"""Drift of deliveries, observations, recoded regions and the summary table, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from cubestar.plans import drift, load, observations, recoding
from cubestar.sources.tables import Sources
from cubestar.spec import RAW_COLUMNS
from conftest import assert_same, data_dir

LINES = "line_id long, file_name string, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
KEYS = ("4100030", "C00000001", "M005", "ML00095", "CT00")


def day(n):
    return dt.datetime(2023, 1, n, tzinfo=dt.timezone.utc)


def line(file_name, arrived, line_no, figures, period="2016JJ00"):
    """A made-up fact line; its cell is its period."""
    return (line_no, file_name, line_no, day(arrived), *KEYS, period, *figures)


@pytest.fixture(scope="module")
def s(spark):
    return Sources(spark, data_dir("sf0.001"))


def test_drift_equals_the_sql(spark, base_dir, duck):
    assert_same(drift.delivery_drift_check(spark, base_dir), duck, drift.DELIVERY_DRIFT_CHECK_SQL)


def test_observations_say_why_a_figure_is_missing(spark):
    topics = spark.createDataFrame([("Trips_1", "Per day / Trips", "number", 1), ("TimeTravelled_3", "Per day / Time", "minutes", 0)],
                                   "topic_key string, path string, unit string, decimals int")
    lines = [line("a", 1, 2, ("9", "9", "9", "9", "9", "9")),
             line("b", 2, 2, (" 1.25 ", "1.005**", "-2.5*", ".", "", "3***"))]
    found = {r.topic_key: (r.status, r.value, r.unit) for r in
             observations.observations(spark.createDataFrame(lines, LINES), topics).collect()}
    assert found == {
        "Trips_1": ("figure", Decimal("1.30"), "number"), "DistanceTravelled_2": ("provisional", Decimal("1.01"), None),
        "TimeTravelled_3": ("provisional", Decimal("-3.00"), "minutes"), "Trips_4": ("unknown", None, None),
        "DistanceTravelled_5": ("not_applicable", None, None), "TimeTravelled_6": ("unreadable", None, None)}


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "old_key string, new_key string")


def test_recoding_follows_chains_and_refuses_cycles_and_forks(spark):
    chain = pairs(spark, ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "x"), ("a", "b"))
    assert {tuple(r) for r in recoding.final_keys(chain).collect()} == {(k, "e") for k in "abcd"}
    for wrong in ([("a", "b"), ("b", "a")], [("z", "a"), ("a", "b"), ("b", "c"), ("c", "a")], [("a", "b"), ("a", "c")], [("a", None)]):
        with pytest.raises(recoding.InvalidRecoding):
            recoding.final_keys(pairs(spark, *wrong))
