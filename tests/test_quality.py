"""Data-quality checks: SQL where the rule is plain SQL, planted faults elsewhere."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cubestar.plans import quality as qa
from conftest import assert_same

CASES = [
    (qa.stored_star_integrity, qa.STORED_STAR_INTEGRITY_SQL),
    (qa.unused_dimension_members, qa.UNUSED_DIMENSION_MEMBERS_SQL),
]


@pytest.mark.parametrize("fn,text", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base_dir, duck, fn, text):
    assert_same(fn(spark, base_dir), duck, text)


@pytest.fixture(scope="module")
def members(spark):
    rows = [(t, k) for t, ks in {
        "dim_travel_motives": ["TM1"], "dim_population": ["P1"], "dim_travel_modes": ["M1"],
        "dim_margins": ["MG1"], "dim_regions": ["R1"], "dim_periods": ["2023", "2022"]}.items() for k in ks]
    return spark.createDataFrame(rows, "dimension string, key string")


def lines_of(spark, rows):
    cols = ("line_id long, file_name string, line_no long, TravelMotives string, Population string, "
            "TravelModes string, Margins string, RegionCharacteristics string, Periods string, Trips_1 string, "
            "DistanceTravelled_2 string, TimeTravelled_3 string, Trips_4 string, DistanceTravelled_5 string, "
            "TimeTravelled_6 string")
    return spark.createDataFrame(rows, cols)


def test_file_verdicts_and_quarantine(spark, members):
    # Lines made up for the test: one good file, one with every kind of fault.
    good = ["TM1", "P1", "M1", "MG1", "R1 ", "2023", "1.5", "2", "3", "400", "5000", "."]
    rows = [(1, "a.csv", 2, *good),
            (2, "b.csv", 2, *good),
            (3, "b.csv", 3, None, "P1", "M1", "MG1", "R1", "2023", "1", "1", "1", "1", "1", "1"),
            (4, "b.csv", 4, "TMX", "P1", "M1", "MG1", "R1" + "x" * 20, "2023", "1", "1", "1", "1", "1", "1"),
            (5, "b.csv", 5, "TM1", "P1", "M1", "MG1", "R1", "2022", "123456789.1", "1", "1", "1", "1", "NaN")]
    lines = lines_of(spark, rows)
    v = {r.file_name: r for r in qa.file_verdicts(lines, members).collect()}
    assert v["a.csv"].valid and v["a.csv"].lines == 1
    b = v["b.csv"]
    assert (b.lines, b.null_key_lines, b.unknown_key_lines, b.long_key_lines, b.overflow_lines, b.valid) == \
        (4, 1, 1, 1, 1, False)
    q = {r.line_id: r.reasons for r in qa.quarantined_lines(lines, members).collect()}
    assert q == {2: [], 3: ["null_key"], 4: ["key_too_long", "unknown_key"], 5: ["measure_overflow"]}


def test_overflow_rounds_half_up_before_checking(spark, members):
    base = ["TM1", "P1", "M1", "MG1", "R1", "2023"]
    rows = [(1, "a.csv", 2, *base, "99999999.994", "1", "1", "1", "1", "1"),
            (2, "b.csv", 2, *base, "99999999.995", "1", "1", "1", "1", "1"),
            (3, "c.csv", 2, *base, "1", "1", "1", "9999999999.99", "1", "1"),
            (4, "d.csv", 2, *base, "1", "1", "1", "1e30", "1", "1")]
    v = {r.file_name: r.valid for r in qa.file_verdicts(lines_of(spark, rows), members).collect()}
    assert v == {"a.csv": True, "b.csv": False, "c.csv": True, "d.csv": False}


def test_orphan_keys(spark, members):
    base = ["P1", "M1", "MG1", "R1", "2023", "1", "1", "1", "1", "1", "1"]
    rows = [(1, "a.csv", 2, "TMX", *base), (2, "b.csv", 2, " TMX", *base), (3, "b.csv", 3, "tm1", *base),
            (4, "b.csv", 4, None, *base)]
    got = sorted(tuple(r) for r in qa.orphan_keys(lines_of(spark, rows), members).collect())
    assert got == [("TravelMotives", "TMX", 2, 2), ("TravelMotives", "tm1", 1, 1)]


def test_required_values_counts_every_column(spark, base_dir):
    s = qa.Sources(spark, base_dir)
    rep = qa.required_values(s.meta_files, s.fact_lines, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    rows = {(r.table_name, r.column_name): r.violations for r in rep.collect()}
    assert len(rows) == 6 * 2 + 8
    assert rows[("fact", "fact_id")] == 0 and rows[("fact", "ingested_at")] == 0
    nulls = s.fact_lines.where("TravelMotives is null or TravelMotives rlike '^\\\\s*$'").count()
    assert rows[("fact", "travel_motive_key")] == nulls
    assert all(n == 0 for (table, column), n in rows.items() if table != "fact" and column == "key")


def test_schema_check(spark, base_dir):
    assert qa.star_schema_check(spark, base_dir).count() == 0
    bad = {"dim_margins": spark.createDataFrame([("k", 1)], "KEY string, title int"),
           "fact_store": spark.read.parquet(f"{base_dir}/fact_store.parquet").drop("ingested_at")}
    got = sorted(qa.schema_problems(bad), key=repr)
    assert ("dim_margins", "title", "string", "int") in got
    assert ("dim_margins", "description", "string", None) in got
    assert ("fact_store", "ingested_at", "timestamp", None) in got
    assert all(p[1] != "key" for p in got if p[0] == "dim_margins")


def test_load_counts_add_up(spark, base_dir):
    rows = {r.table_name: r.rows for r in qa.load_run_counts(spark, base_dir).collect()}
    dims = [v for k, v in rows.items() if k.startswith("dim_")]
    assert len(dims) == 6 and rows["dimensions_total"] == sum(dims)
    verdicts = qa.fact_file_validation(spark, base_dir)
    assert rows["fact"] == verdicts.where("valid").agg(F.sum("lines")).collect()[0][0]
