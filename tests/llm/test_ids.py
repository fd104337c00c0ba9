"""Documents without an id, or with the id of another text, are neither lost nor mixed up."""

from __future__ import annotations

import corpus_pipeline

# Made-up texts: A stands in three documents, and B and C differ from it and each other.
A = " ".join(f"alpha{i}" for i in range(40))
B = " ".join(f"beta{i}" for i in range(40))
C = " ".join(f"gamma{i}" for i in range(40))
ROWS = [(None, A, "x"), (7, B, "x"), (7, C, "x"), (None, "short", "x"), (8, f"{C} end", "x"), (None, None, "x"), (9, A, "x"), (9, A, "x")]


def table(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string, ranges string")


def test_near_duplicates(spark):
    kept = corpus_pipeline.near_duplicates(spark, table(spark), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "-") for r in kept) == sorted([(0, A), (7, B), (7, C), (0, "short"), (0, "-")])
