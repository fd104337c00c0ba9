"""Benchmark passages in documents, against a plain scan in Python over small made-up texts."""

from __future__ import annotations

import itertools
import re

import pytest

from cubestar.llm.contamination import find_hits, remove_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ALPHABET = [f"w{i}" for i in range(40)]
PASSAGE = " ".join(ALPHABET[3:20])

ITEMS = [(1, PASSAGE), (2, PASSAGE.upper()), (3, "Émile 日本 Z9"), (4, None), (5, " .,; "), (None, "lone words"),
         (12, " ".join(ALPHABET[10:36]))]
TEXTS = [None, "", " \n", PASSAGE, f"Begin! {PASSAGE}; end.", " ".join(ALPHABET[3:12]), f"a ÉMILE 日本 z9 b Émile,日本-Z9",
         " ".join(ALPHABET), "lone? words", f"{PASSAGE} {PASSAGE} x " + " ".join(ALPHABET[12:30]), "clean text " * 3000,
         "İ ı " + " ".join(ALPHABET[20:36])]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window=10):
    found, hit, here = set(), set(), words(text)
    for item_id, item in items:
        item = words(item)
        n = min(window, len(item))
        for s in range(len(item) - n + 1) if n else ():
            for at in range(len(here) - n + 1):
                if here[at:at + n] == item[s:s + n]:
                    hit.update(range(at, at + n))
                    found.update([str(item_id)] if item_id is not None else [])
    return len(here), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i if i != 5 else None, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, items string, words string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("most_windows", [1000, 0])
def test_hits_equal_a_plain_scan(tables, most_windows):
    docs, benchmark = tables
    rows = find_hits(docs, benchmark, most_windows=most_windows).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == plain(r["text"], ITEMS), r["text"]
        assert r["words"] == "clash"
        spans = r["hit_spans"]
        assert all(a["end"] < b["start"] for a, b in itertools.pairwise(spans))


def test_removal_cuts_the_hit_words_only(tables):
    docs, benchmark = tables
    kept = {r["text"] for r in remove_hits(docs, benchmark, drop_share=1.0).collect()}
    assert {None, "", " \n", "clean text " * 3000, "Begin! end.", "a b "} <= kept
    assert all(plain(t, ITEMS[:1])[1] == 0 for t in kept)
    strict = remove_hits(docs, benchmark, drop_share=0.1)
    assert strict.columns == docs.columns
    assert PASSAGE not in {r["text"] for r in strict.collect()}


def test_empty_tables(tables):
    docs, benchmark = tables
    assert find_hits(docs.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in find_hits(docs, benchmark.limit(0)).collect()} == {0}
