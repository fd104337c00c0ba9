"""Withdrawn files, past states, line outcomes and repeated deliveries, on made-up deliveries."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cubestar.functions.text import SHORT_NUMBER, parse_decimal
from cubestar.operators.clean import measure_of_raw, overflows, run_timestamp, stored_measure
from cubestar.plans import corrections, load, quality
from cubestar.plans.dimensions import current_members
from cubestar.sources.tables import Sources
from cubestar.spec import MEASURE_COLUMNS, MEASURES, RAW_COLUMNS
from conftest import TABLES, data_dir, rows_of_duck, rows_of_spark

LINES = "line_id long, file_name string, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
KEYS = ("4100030", "C00000001", "M005", "ML00095", "CT00")


def day(n):
    return dt.datetime(2023, 1, n, tzinfo=dt.timezone.utc)


def line(file_name, arrived, line_no, trips, period="2016JJ00", motive=KEYS[0]):
    """A made-up fact line; its cell is its period."""
    return (hash((file_name, arrived, line_no)) % 10**9, file_name, line_no, day(arrived), motive, *KEYS[1:], period, trips, *["1"] * 5)


@pytest.fixture(scope="module")
def s(spark):
    return Sources(spark, data_dir("sf0.001"))


def trips(df):
    return {r["period_key"]: float(r["trips_daily"]) for r in df.collect()}


def test_withdrawal_equals_a_load_without_the_file(spark, s):
    store, delivery = load.seeded_store(spark, s), load.delivery_of(s)
    load.upsert_facts(store, delivery.batch(), run_timestamp(None), store.new_run_id())
    name = corrections.last_valid_file(delivery)
    corrections.withdraw_file(store, delivery, name)
    other = load.seeded_store(spark, s)
    rest = delivery.with_lines(delivery.fact_lines.where(F.col("file_name") != name))
    load.upsert_facts(other, rest.batch(), run_timestamp(None), other.new_run_id())
    assert rows_of_spark(store.read_fact().drop("ingested_at")) == rows_of_spark(other.read_fact().drop("ingested_at"))


@pytest.mark.parametrize("text, rounded", [
    ("1.00499999999999999999", "1.00"), ("1.005", "1.01"), ("-1.005", "-1.01"), ("1.004999e0", "1.00"), ("1005e-3", "1.01"),
    ("99999999.99499999999999999999999", "99999999.99"), ("99999999.995", None), ("1,5", None), (".5", "0.50"), ("7.", "7.00")])
def test_measures_are_rounded_once(spark, s, text, rounded):
    rows = spark.createDataFrame([line("a", 2, 2, text)], LINES)
    value = load.stored_lines(rows).first()["trips_daily"]
    assert (None if value is None else str(value)) == rounded


@pytest.mark.parametrize("text", ["12\n", "12\u0085", "\u00a012", "\u0661\u0662", "9999999.995", "99999999.5", "-7.125", "1e3", ".", "", "1 2", None])
def test_short_numbers_are_read_like_any_number(spark, text):
    """Made-up texts on both sides of what counts as a short number."""
    rows = spark.createDataFrame([line("a", 2, 2, text)], LINES)
    m = MEASURES[0]
    careful = stored_measure(m, parse_decimal(F.col(m.raw)))
    got = rows.select(measure_of_raw(m).alias("got"), careful.alias("want"), overflows(m, F.col(m.raw)).alias("overflow")).first()
    assert got.got == got.want and not got.overflow


def test_ordinary_figures_are_not_parsed_with_care(spark):
    """Exact parsing takes most of the time of a load, so it is left to the few texts that need it."""
    rows = spark.createDataFrame([line("a", 2, 2, "1.5")], LINES)
    plan = rows.select(measure_of_raw(MEASURES[0]))._jdf.queryExecution().analyzed().toString()
    assert plan.index(SHORT_NUMBER) < plan.index("decimal(38,18)")


def test_member_lengths(spark, base_dir):
    members = current_members(Sources(spark, base_dir).meta_files)
    made_up = spark.createDataFrame([("dim_regions", "k" * 20, "é" * 255, None, 1), ("dim_regions", "k" * 21, "t" * 256, None, 1),
                                     ("dim_regions", "no title", None, None, 1)], members.schema)
    for table in (members, made_up, made_up.limit(0)):
        con = duckdb.connect()
        frame = table.toPandas()
        con.register("members", frame)
        assert rows_of_spark(quality.member_lengths(table)) == rows_of_duck(con, quality.MEMBER_STORAGE_CHECK_SQL)
    with pytest.raises(load.LoadRejected, match="too long"):
        load.check_before_load(Sources(spark, base_dir).meta_files, made_up.where("title is not null"))
