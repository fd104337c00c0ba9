"""Reports on metadata, member changes, arrivals and yearly change, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cubestar.plans.cube_analytics import year_over_year
from cubestar.plans.dimensions import change_log, data_properties
from cubestar.spec import RAW_MEASURE_COLUMNS
from cubestar.streaming.monitors import delivery_report, delivery_state

ARRIVED = dt.datetime(2023, 1, 1, 23, 30)


def test_data_properties_are_typed(spark):
    content = ('"DataProperties"\r\nID;Position;ParentID;Type;Key;Title;Description;ReleasePolicy;Datatype;Unit;Decimals;Default\r\n'
               '0;0;;"TopicGroup";"";" Per day ";"";"";"";"";"";""\r\n1;x;0;"Topic";"Trips_1";"Trips";"a;b";"True";"Double";"number";2;"Missing"\r\n')
    files = spark.createDataFrame([(4, "m", ARRIVED, content)], "file_id long, file_name string, received_at timestamp, content string")
    rows = [tuple(r) for r in data_properties(files).orderBy("id").collect()]
    assert rows == [(4, 0, 0, None, "TopicGroup", None, "Per day", None, None, None, None, None, None),
                    (4, 1, None, 0, "Topic", "Trips_1", "Trips", "a;b", "True", "Double", "number", 2, "Missing")]


def test_member_changes(spark):
    schema = "dimension string, key string, title string, description string"
    batch = spark.createDataFrame([("d", "new", "t", None), ("d", "same", "t", None), ("d", "title", "t2", "x"), ("d", "text", "t", None)], schema)
    stored = spark.createDataFrame([("d", "old", "t", None), ("d", "same", "t", None), ("d", "title", "t1", "x"), ("d", "text", "t", "x")], schema)
    found = {r["key"]: (r["change"], r["old_title"], r["new_title"]) for r in change_log(batch, stored).collect()}
    assert found == {"new": ("inserted", None, "t"), "same": ("unchanged", "t", "t"), "title": ("updated", "t1", "t2"),
                     "text": ("updated", "t", "t"), "old": ("kept", "t", None)}


def test_arrivals_count_suppressed_and_unknown_measures(spark):
    measures = [["."] * 6, [" . "] * 6, [".", "1", "2", "3", "4", None], ["1,5", *["1"] * 5], ["n/a", *["."] * 5]]
    rows = [(f"f{i % 2}", ARRIVED + dt.timedelta(hours=i // 4), *m) for i, m in enumerate(measures)]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp, " + ", ".join(f"{c} string" for c in RAW_MEASURE_COLUMNS))
    found = [tuple(r)[1:] for r in delivery_report(delivery_state(lines)).orderBy("day_start").collect()]
    assert found == [(4, 2, 2, 1), (1, 1, 0, 1)]


def test_a_period_without_a_year_has_no_earlier_year(spark):
    keys = ["travel_motive_key", "population_key", "travel_mode_key", "margin_key", "region_key"]
    fact = spark.createDataFrame([("a", "2016JJ00", 5.0), ("b", "2017JJ00", 7.0), ("c", "JJ00", 9.0), ("d", "2019JJ00", 1.0)],
                                 "fact_id string, period_key string, trips_yearly double")
    fact = fact.select("*", *[F.lit("k").alias(k) for k in keys]).withColumn("trips_yearly", F.col("trips_yearly").cast("decimal(12,2)"))
    found = {r["fact_id"]: (r["prev_trips_yearly"], r["change"]) for r in year_over_year(fact).collect()}
    assert found == {"a": (None, None), "b": (5, 2), "c": (None, None), "d": (None, None)}
