"""Jobs over delivered fact lines, against SQL or brute force on the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cubestar.functions import sql


def test_surrogate_key_example_and_laws(spark):
    # Keys made up for the test; the digest of the example is fixed.
    rows = [(1, "TM1", "P1", "M1", "MG1", "R1", "2023"),
            (2, " TM1\t", "P1 ", "M1", "MG1", "R1  ", "2023"),
            (3, "tm1", "P1", "M1", "MG1", "R1", "2023"),
            (4, None, "P1", "M1", "MG1", "R1", "2023")]
    df = spark.createDataFrame(rows, "line_id long, TravelMotives string, Population string, "
                               "TravelModes string, Margins string, RegionCharacteristics string, Periods string")
    from cubestar.operators.clean import fact_id_of_raw
    got = dict(df.select("line_id", fact_id_of_raw().alias("f")).collect())
    assert got[1] == "daa019b04af47a4148f9dc6b6c174219"
    assert got[2] == got[1]
    assert got[3] != got[1]
    import hashlib
    assert got[4] == hashlib.md5("nan|P1|M1|MG1|R1|2023".encode()).hexdigest()


def test_measure_parsing_edge_tokens(spark):
    from cubestar.functions.text import parse_number
    vals = ["10.5", " 3.40 ", "1e3", ".5", "-1.25", ".", "NaN", "inf", "1,5", "12*", "n/a", "1d", None, " 7 "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [10.5, 3.4, 1000.0, 0.5, -1.25, None, None, None, None, None, None, None, None, 7.0]


def test_version_history_splits_a_hot_cell(spark):
    # Lines made up for the test: one cell delivered 3,000 times over 40 files, plus small cells,
    # numbered with only four range partitions so the hot cell spans several of them.
    from cubestar.operators.ranking import sequence_within_groups
    df = spark.range(3300).selectExpr(
        "id AS line_id", "CASE WHEN id < 3000 THEN 'hot' ELSE concat('c', id % 50) END AS fact_id",
        "CAST(id % 40 AS string) AS file_name", "id AS line_no", "CAST(id % 7 AS int) AS v")
    got = sequence_within_groups(df, "fact_id", ["file_name", "line_no"], F.col("v"), "n", "p", "last",
                                 partitions=4)
    from pyspark.sql import Window
    w = Window.partitionBy("fact_id").orderBy("file_name", "line_no")
    want = df.select("line_id", F.row_number().over(w).alias("n"), F.lag("v").over(w).alias("p"),
                     F.lead("v").over(w).isNull().alias("last"))
    assert sorted(got.select("line_id", "n", "p", "last").collect()) == sorted(want.collect())


def test_only_cells_at_the_ends_of_a_partition_are_summarised(spark):
    from cubestar.operators.ranking import sequence_within_groups
    df = spark.range(3000).select((F.col("id") % 1000).alias("g"), (F.col("id") / 1000).cast("int").alias("o"), "id")
    got = sequence_within_groups(df, "g", ["o"], F.col("id"), "n", "p", "last", partitions=7)
    # Offsets are worked out for groups that may be split, not for all.
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
    assert all((r.n, r.p, r.last) == (r.o + 1, r.id - 1000 if r.o else None, r.o == 2) for r in got.collect())
