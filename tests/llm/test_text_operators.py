"""Corpus operators against plain or public implementations, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cubestar.llm import (bpe, domain_score, fertility, language, licenses, neighbours, packing, set_join,
                          url_lists)

RNG = np.random.default_rng(3)
WORDS = [f"{a}{b}" for a, b in itertools.product(("ba", "ke", "li", "mo", "nu", "st", "tri"), ("ra", "sen", "tor", "vi", "x"))]
PROSE = [" ".join(RNG.choice(WORDS, n)) for n in (60, 90, 200, 400)]
ODD = [None, "", "  \n\t ", "Σας İst don't 12½ 日本語 🤗", "a<|endoftext|>B", "a\x1cb  c\n \n d ", "x" * 3000, "é" * 130]


@pytest.fixture(scope="module")
def docs(spark):
    near = PROSE[3].replace(" ", "  ", 1) + " end"
    texts = ODD + PROSE + [PROSE[3], near, "Intro. " + PROSE[2][:300]]
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, lang string, rank string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def ids_of(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer, tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bpe_equals_the_public_tokenizer(docs):
    found = by_id(bpe.encode_texts(docs, keep_ids=True))
    for row in docs.collect():
        tokenizer, ids = ids_of("word_bpe_49k.json", row["text"])
        assert found[row["doc_id"]]["ids"] == ids
        assert found[row["doc_id"]]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(docs):
    pieces = packing.pack(docs, window=64).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    windows: dict = {}
    for p in pieces:
        ids = np.array([*ids_of("byte_bpe_50k.json", texts[p["doc_id"]])[1], 0], "<u4")
        assert p["doc_tokens"] == len(ids)
        assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in windows.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(p["length"] for p in pieces) == sum(len(ids_of("byte_bpe_50k.json", r["text"])[1]) + 1 for r in docs.collect())


def test_set_join_equals_all_pairs(spark):
    texts = []
    for base in PROSE[1:]:
        words = base.split()
        for changes in range(6):
            copy = list(words)
            for at in RNG.integers(0, len(copy), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "one two", "one two"])]
    got = by_id(set_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")))
    sets = {i: frozenset(zip(*[t.split()[k:] for k in range(5)])) or frozenset([t]) for i, t in rows if t}
    for i, own in sets.items():
        linked = {s for s in sets.values() if s != own and len(s & own) >= 0.8 * len(s | own)}
        assert got[i]["links"] == len(linked)
        for j, other in sets.items():
            if other == own or other in linked:
                assert got[i]["class_id"] == got[j]["class_id"]
    assert got[18]["class_id"] == 18 and got[19]["class_id"] == 19 and got[21]["class_id"] == 20


def test_groups_of_very_many_members_are_told_apart(spark):
    member = F.col("id").cast("string")
    classes = (spark.range(400_000).filter(F.xxhash64(member) > 0)  # these add up to more than 64 bits hold
               .select(member.alias("class"), F.array(*map(F.lit, range(1, 6)), F.when(F.col("id") < 300_000, 6).otherwise(7))
                       .cast("array<long>").alias("keys")))
    assert {r["group"] for r in set_join.groups(classes).select("group").distinct().collect()} == {3, 6, 7}


def test_quality_counts(docs):
    found = by_id(fertility.judge(docs))
    assert found[0]["n_words"] == 0 and found[0]["base_failed"] and not found[0]["kept"]
    assert found[10]["n_words"] == 200 and found[10]["kept"]
    text = "a b c d\n\na b c x\na b c d\n #*"
    assert fertility.measure(text, fertility.tokenizer_file(fertility.VOCABULARY))[:5] == (13, 14, 2, 1, 11)


def test_language_on_held_out_texts(spark):
    made = {"aa": ["sol", "mar", "luz", "pan"], "bb": ["wir", "ich", "auch", "zug"], "cc": ["the", "why", "how", "off"]}
    rows = [(i, " ".join(RNG.choice(made[lang], 30)), lang) for i, lang in enumerate(list(made) * 60)]
    docs = spark.createDataFrame([*rows, (999, None, "aa"), (1000, "123 !", "aa")], "doc_id long, text string, lang string")
    found = by_id(language.identify(docs, language.learn(docs, F.col("doc_id") % 3 != F.floor(F.col("doc_id") / 3) % 3)))
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert found[999]["lang_pred"] == found[1000]["lang_pred"] == "und"
    assert by_id(language.identify(docs, language.learn(docs.limit(0))))[0]["lang_pred"] == "und"


def test_neighbours_equal_brute_force_when_few(spark):
    vectors = [[float(x) for x in v] for v in RNG.normal(size=(40, 8))]
    rows = [*enumerate(vectors), (50, vectors[3]), (60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [None] * 8)]
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 3, k=41)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:41]}
    want = sorted((i for i in unit if i != 3), key=lambda i: (-unit[i] @ unit[3], i))
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == want


def test_url_lists_follow_the_fetch_time(spark):
    entries = spark.createDataFrame([("spam", "bad.org", "add", 10), ("spam", "bad.org", "remove", 20),
                                     ("ads", "x.bad.org", "add", 15), ("ads", None, "add", 1)],
                                    "list_name string, domain string, action string, at long")
    captures = spark.createDataFrame([(1, "http://X.bad.org:80/a", 9), (2, "http://x.bad.org/a", 15), (3, "https://u@x.bad.org", 20),
                                      (4, "http://notbad.org", 15), (5, None, 15), (6, "http://bad.org/", None)],
                                     "page_id long, url string, fetched_at long")
    lists = {r["page_id"]: r["lists"] for r in url_lists.apply_lists(captures, entries).collect()}
    assert lists == {1: [], 2: ["ads", "spam"], 3: ["ads"], 4: [], 5: [], 6: []}


def test_no_neighbours_in_an_empty_table_or_for_a_lone_vector(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.search(table, F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.5, 8.0])
def test_nearly_all_true_neighbours_are_found(spark, spread):
    """Among thousands of vectors, in clear groups or with hardly any structure."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(60, 64))[rng.integers(0, 60, 4000)] + spread * rng.normal(size=(4000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.search(table, F.col("vec_id") % 20 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::20] @ unit.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -2
    true = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found) == 1000 and len(found & true) >= 930


def test_licence_notices_are_found(spark, docs):
    notice = spark.createDataFrame([(100, f"{PROSE[0]}\nReleased under the MIT License.\n{PROSE[1]}")], "doc_id long, text string")
    found = licenses.find_notices(docs.select("doc_id", "text").union(notice)).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [(100, 1, "mit")]


def test_wrapped_notices_are_found(spark):
    marks = ("", "# ", " * ", "// ")
    notices = [(family, text) for family, texts in licenses.TEMPLATES.items() for text in texts]
    rows = [(i, "\n".join([PROSE[0], "", *(marks[i % 4] + line for line in textwrap.wrap(text, 40)), PROSE[1]]))
            for i, (_, text) in enumerate(notices)]
    # the opening of a real notice as it stands in source files
    rows.append((99, "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                     "# of this software and associated documentation files (the \"Software\"), to deal\n"
                     "# in the Software without restriction, including without limitation the rights\n"))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    known = [(r["doc_id"], r["family"]) for r in found if r["family"] != "unknown"]
    assert set(known) ^ {*((i, family) for i, (family, _) in enumerate(notices)), (99, "mit")} == set()
    assert len(known) == len(rows)


def test_notices_of_other_licences_are_unknown(spark, docs):
    others = ["Licensed under the Eclipse Public License 2.0.", "Released under the Zlib License.",
              "This program is licensed under the European Union\nPublic Licence, version 1.2."]
    rows = [(100 + i, f"{PROSE[0]}\n{notice}\n{PROSE[1]}") for i, notice in enumerate(others)]
    rows.append((200, f"{PROSE[0]}\nHer driving licence was in the other bag that morning.\n{PROSE[1]}"))
    notices = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.find_notices(docs.select("doc_id", "text").union(notices)).collect()
    assert {(r["doc_id"], r["family"]) for r in found} == {(100 + i, "unknown") for i in range(len(others))}


def test_no_notice_gets_the_name_of_a_more_permissive_licence(spark, docs):
    notices = {
        "This program is licensed under the GNU Affero General Public License, version 3.": {"agpl"},
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.": {"agpl"},
        "This text is licensed under the GNU Free Documentation License, version 1.3.": {"gfdl", "unknown"},
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"cc-by-nd"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.":
            {"cc-by-nc-sa"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"cc-by-sa"},
        "Licensed under the Apache License, Version 1.1.": {"unknown"},
        "Licensed under the MIT License or the Apache License, Version 2.0.": {"unknown"},
    }
    rows = [(100 + i, f"{PROSE[0]}\n{notice}\n{PROSE[1]}") for i, notice in enumerate(notices)]
    found = licenses.find_notices(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")))
    families = {r["doc_id"]: r["family"] for r in found.collect()}
    assert families.keys() == {i for i, _ in rows}
    assert [families[100 + i] in right for i, right in enumerate(notices.values())] == [True] * len(notices), families


def test_no_damaged_notice_is_left_out_before_the_classifier(spark):
    pairs = licenses.template_pairs(spark)
    words = licenses.telling_words(pairs)
    damaged = licenses.templates(spark).crossJoin(spark.range(200)).withColumn(
        "words", F.filter("words", lambda w: F.xxhash64(w, "id") % 4 != 0)).select(
        F.upper(F.array_join("words", " ")).alias("text"), "family", "template", licenses.ngrams_of(F.col("words")).alias("ngrams"))
    lost = damaged.filter(~licenses.may_hold_notice(F.col("text"), words))
    every = [p for family in pairs.values() for p in family]
    assert damaged.filter(licenses.overlap(F.col("ngrams"), every) >= licenses.LEAST_OVERLAP).count() > 500
    assert lost.filter(licenses.overlap(F.col("ngrams"), every) >= licenses.LEAST_OVERLAP).count() == 0


def test_no_licence_notices_in_an_empty_table(spark, docs):
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_texts_like_the_target_score_lower(spark):
    rows = [(i, " ".join(RNG.choice(WORDS[:17] if i % 2 else WORDS[17:], 80)), True if i % 4 == 1 else None) for i in range(80)]
    found = by_id(domain_score.score(spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, good boolean"), "good"))
    assert max(found[i]["score"] for i in range(3, 80, 4)) < min(found[i]["score"] for i in range(0, 80, 4))
    assert found[99]["n_tokens"] == 0 and found[99]["score"] is None


def test_scores_count_every_word_and_pair_by_itself(spark):
    many = " ".join(f"w{i}" for i in range(150_000))  # far more different words than a small table of counts holds
    texts = {1: "w7 w8 w9 w7", 2: "w7 w8 rare", 3: many, 4: "w149999 w3 W4", 5: "rare w7 w8", 6: "", None: "w3 w4 alone"}
    good = {1, 3, 5}
    split = {i: t.lower().split() for i, t in texts.items()}
    vocabulary = len({w for words in split.values() for w in words})

    def loss(own, model):
        words = Counter(w for i in model - {own} for w in split[i])
        pairs = Counter(p for i in model - {own} for p in itertools.pairwise(split[i]))
        out = 0.0
        for before, word in zip([None, *split[own]], split[own]):
            share = (words[word] + 1) / (words.total() + vocabulary)
            after = min(pairs[before, word] / words[before], 1) if words[before] else share
            out -= math.log((share + after) / 2)
        return out / len(split[own])

    docs = spark.createDataFrame([(i, t, i in good) for i, t in texts.items()], "doc_id long, text string, good boolean")
    named = spark.createDataFrame([(1,), (3,), (3,), (5,), (77,), (None,)], "doc_id long")
    for found in (by_id(domain_score.score(docs, "good")), by_id(domain_score.score_by_ids(docs, named))):
        assert set(found) == set(texts) and found[6]["score"] is None
        for i in set(texts) - {6}:
            assert found[i]["background_loss"] == pytest.approx(loss(i, set(texts)))
            assert found[i]["target_loss"] == pytest.approx(loss(i, good))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
    out = stage(spark, docs, "")
    assert out.count() > 0
    assert out.columns == docs.columns or stage is corpus_pipeline.packed
