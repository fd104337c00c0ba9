"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

Neighbouring lines that read like a licence form one paragraph, however many they are. A
logistic regression on word n-grams tells licence families from ordinary paragraphs. It
learns from notice templates in many damaged forms and from paragraphs of the corpus
itself. A family is named only if the classifier is as sure of it as it is of damaged
notices it has not seen, if enough of one template's word pairs are there, and if the words
that decide between licences are those of this family and of no other. Any other notice is
of unknown family. All of it is built-in Spark functions and Spark ML.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cubestar.session import checkpoint_root
from cubestar.sources.tables import read_table

ORDINARY, UNKNOWN = "none", "unknown"
# Of these a notice of any licence holds one, whatever its family.
LICENCE_WORDS = ["licens", "licenc", "copyright", "copyleft", "public domain", "redistribut", "permission", "permitted",
                 "rights reserved", "all rights", "creative commons"]
LEAST_SEEN = 5  # rows that a word or pair must occur in to be a feature
SAMPLE = 6000  # corpus paragraphs to learn from, about
VARIANTS = 40  # damaged forms of each template
LEAST_PROBABILITY = 0.5  # of any licence at all
MISSED = 0.02  # share of unseen damaged notices for which the classifier may be too unsure of the family
LEAST_OVERLAP = 0.6
LINE_SHARE = 0.3  # of a line's word pairs that stand in one template, if the line is part of a wrapped notice
# A line that ends so closes a notice; "v." and the like do not.
SENTENCE_END = r"(?:[\p{L}\p{N}]{2}|\p{N})[.!?:][\s\p{P}]*$"
SHORT_REST = r"^[^\p{L}\p{N}]*[\p{L}\p{N}.-]{1,12}[^\p{L}\p{N}]*$"  # one word that ends the sentence of the line before

# Opening words and short notices of well-known public licences, by family.
TEMPLATES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "mit": ("Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation."),
    "agpl": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation."),
    "gfdl": ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License.",),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License.",),
    "bsd": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met."),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "Available under the Creative Commons Attribution-ShareAlike License.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-nd": ("Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "cc-by-nc-sa": ("Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                    "License."),
    "cc0": ("Released into the public domain under CC0 1.0.",),
    "proprietary": ("All rights reserved.", "No part of this publication may be reproduced without permission."),
}

# Words that decide between licences, as patterns over the lower-case words of a notice.
MARKS = {
    "apache": r"\bapache\b",
    "second version": r"\b(?:apache|mozilla|mpl)\b.*\b2(?:\.0)?\b",
    "mit": r"\bmit\b|permission is hereby granted free of charge",
    "gnu": r"general public licen[sc]e|\b[al]?gpl",
    "affero": r"\baffero\b|\bagpl",
    "lesser": r"\b(?:lesser|library) general\b|\blgpl",
    "documentation": r"\bfree documentation licen[sc]e|\bg?fdl\b",
    "bsd": r"\bbsd\b|redistribution and use in source and binary",
    "mozilla": r"\bmozilla\b|\bmpl\b",
    "attribution": r"\bcommons attribution\b|\bcc[ -]by\b",
    "sharealike": r"\bshare[ -]?alike\b|\bby[ -](?:nc[ -])?sa\b",
    "noncommercial": r"\bnon[ -]?commercial\b|\bby[ -]nc\b",
    "noderivatives": r"\bno[ -]?deriv|\bby[ -](?:nc[ -])?nd\b",
    "cc0": r"\bcc0\b",
}
# The marks that a notice of each family holds; it holds no others.
FAMILY_MARKS = {
    "apache-2.0": {"apache", "second version"}, "mit": {"mit"}, "gpl": {"gnu"}, "agpl": {"gnu", "affero"},
    "gfdl": {"documentation"}, "lgpl": {"gnu", "lesser"}, "bsd": {"bsd"}, "mpl-2.0": {"mozilla", "second version"},
    "cc-by": {"attribution"}, "cc-by-sa": {"attribution", "sharealike"}, "cc-by-nc": {"attribution", "noncommercial"},
    "cc-by-nd": {"attribution", "noderivatives"}, "cc-by-nc-sa": {"attribution", "noncommercial", "sharealike"},
    "cc0": {"cc0"}, "proprietary": set(),
}


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, digits and inner dots and hyphens; a line may break after a hyphen."""
    whole = F.regexp_replace(F.lower(text), r"-\r?\n[^\p{L}\p{N}]*", "-")
    return F.regexp_extract_all(whole, F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def ngrams_of(words: Column) -> Column:
    """Distinct words and neighbouring word pairs; a pair holds a space, a word never does."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def with_ngrams(lines: DataFrame) -> DataFrame:
    """``lines`` with the n-grams of their text, without those that hold no word.

    The arrays come out of generators, so that later filters read them instead of
    computing them again.
    """
    return (lines.withColumn("words", F.explode(F.array(words_of(F.col("text")))))
            .withColumn("ngrams", F.explode(F.array(ngrams_of(F.col("words"))))).drop("words").filter(F.size("ngrams") > 0))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the lines of each text, numbered from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("paragraph", "text"))


def passages(docs: DataFrame, words: list[str], every: list[list[str]]) -> DataFrame:
    """(doc_id, paragraph, text): runs of neighbouring lines that read like a licence.

    Such a line holds a licence word, or a share of its word pairs stands in one of the
    templates. A run ends where a line ends a sentence; one last word on the next line
    still belongs to it. ``paragraph`` is the number of the first line. Texts without any of
    ``words`` hold no such notice. Only the lines found are shuffled.
    """
    lines = F.split("text", r"\r?\n")
    numbered = (docs.filter(may_hold_notice(F.col("text"), words))
                .select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(F.array(lines)).alias("lines"))
                .select("doc_id", "row", F.posexplode(F.arrays_zip("lines", F.slice("lines", 2, F.size("lines")).alias("next")))
                        .alias("line", "here"))
                .select("doc_id", "row", "line", F.col("here.lines").alias("text"), F.col("here.next").alias("next")))
    like = may_hold_notice(F.col("text"), LICENCE_WORDS) | is_part(F.col("ngrams"), every, LINE_SHARE)
    ends = F.col("text").rlike(SENTENCE_END)
    rest = F.when(~ends & F.col("next").rlike(SHORT_REST), F.concat(F.lit("\n"), "next")).otherwise("")
    found = with_ngrams(numbered).filter(like).select("doc_id", "row", "line", "text", ends.alias("ends"), rest.alias("rest"))
    before = Window.partitionBy("row").orderBy("line")
    follows = (F.lag("line").over(before) == F.col("line") - 1) & ~F.lag("ends").over(before)
    return (found.withColumn("first", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("line")))
            .withColumn("paragraph", F.last("first", ignorenulls=True).over(before))
            .groupBy("row", "paragraph").agg(F.first("doc_id").alias("doc_id"),
                                             F.array_sort(F.collect_list(F.struct("line", "text", "rest"))).alias("lines"))
            .select("doc_id", "paragraph", F.concat(F.array_join("lines.text", "\n"), F.element_at("lines", -1)["rest"]).alias("text")))


def templates(spark: SparkSession) -> DataFrame:
    notices = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("template"))
               for family, texts in TEMPLATES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*notices))).withColumn("words", words_of(F.col("template")))


def template_pairs(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The word pairs of each family's templates, as constants for the tasks."""
    out: dict[str, list[list[str]]] = {}
    for row in templates(spark).select("family", ngrams_of(F.col("words")).alias("ngrams")).collect():
        out.setdefault(row["family"], []).append([x for x in row["ngrams"] if " " in x])
    return out


def telling_words(pairs: dict[str, list[list[str]]]) -> list[str]:
    """Words of which every confirmed notice holds at least one.

    Of each template so many words are taken that a text without them lacks too many of
    its pairs; long words first, as short ones are common, and of these the ones that
    serve most templates.
    """
    templates = [[p.split(" ") for p in template] for family in pairs.values() for template in family]
    serves = Counter(w for split in templates for w in {w for p in split for w in p})
    chosen: set[str] = set()
    for split in templates:
        for word in sorted({w for p in split for w in p}, key=lambda w: (len(w) < 6, -serves[w], -len(w), w)):
            if sum(not chosen.isdisjoint(p) for p in split) > (1 - LEAST_OVERLAP) * len(split) + 1e-6:
                break
            chosen.add(word)
    return sorted(w for w in chosen if not any(x != w and x in w for x in chosen))


def may_hold_notice(text: Column, words: list[str]) -> Column:
    """False only where the templates cannot confirm a notice, whatever the classifier says."""
    return F.exists(F.array(F.lower(text)), lambda t: reduce(Column.__or__, [t.contains(w) for w in words]))


def overlap(ngrams: Column, pairs: list[list[str]]) -> Column:
    """The largest share of one template's word pairs that the paragraph holds."""
    return F.greatest(F.lit(0.0), *[F.size(F.array_intersect(ngrams, F.lit(p))) / len(p) for p in pairs])


def is_part(ngrams: Column, pairs: list[list[str]], share: float) -> Column:
    """Whether more than a share of the paragraph's word pairs stand in one template."""
    own = F.size(F.filter(ngrams, lambda x: x.contains(" ")))
    return F.greatest(F.lit(0), *[F.size(F.array_intersect(ngrams, F.lit(p))) for p in pairs]) > own * share


def marks(text: Column) -> Column:
    """One bit for each of ``MARKS`` that the text holds."""
    joined = F.concat_ws(" ", words_of(text))
    return sum((F.when(joined.rlike(pattern), 1 << i).otherwise(0) for i, pattern in enumerate(MARKS.values())), F.lit(0))


def with_family(rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds the likeliest family, its probability, that of any licence, and the first over the second."""
    chance = vector_to_array("probability")
    families = F.slice("chance", 2, len(names) - 1)
    return (rows.withColumn("chance", F.explode(F.array(chance))).withColumn("best", F.array_max(families))
            .withColumn("family", F.element_at(F.lit(names[1:]), F.array_position(families, F.col("best")).cast("int")))
            .withColumn("any", 1 - F.element_at("chance", 1)).withColumn("sure", F.try_divide("best", "any")))


def train(docs: DataFrame, pairs: dict[str, list[list[str]]]) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its classes in order, and how sure of a family it must be to name it.

    Learns from half of ``VARIANTS`` forms of every template, each lacking about a fifth of its
    words, and from about ``SAMPLE`` corpus paragraphs picked by a hash of their place;
    sampled paragraphs that hold most of a template, are part of one, or read like one with
    another licence's name are left out as possible notices. The other forms, which it has
    not seen, set how sure it must be; the corpus has no part in that.
    The rows to learn from are few at any corpus size, so one task holds them.
    """
    spark = docs.sparkSession
    names = [ORDINARY, *TEMPLATES]
    number = F.array_position(F.lit(names), F.col("family")) - 1.0
    damaged = (templates(spark).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(2 * VARIANTS))))
               .withColumn("words", F.filter("words", lambda w, i: (F.col("k") == 1)
                                             | (F.pmod(F.xxhash64(w, i, F.col("k")), F.lit(5)) > 0)))
               .select(ngrams_of(F.col("words")).alias("ngrams"), number.alias("label"), (F.col("k") <= VARIANTS).alias("learn")))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    total = docs.select(F.sum(breaks + 1).alias("n")).first()["n"] or 1
    place = F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(1 << 40))
    sampled = with_ngrams(paragraphs(docs).filter(place < int(min(1.0, SAMPLE / total) * (1 << 40))))
    every = [p for family in pairs.values() for p in family]
    part = is_part(F.col("ngrams"), every, 0.5)  # as a line of a wrapped notice is
    other = may_hold_notice(F.col("text"), LICENCE_WORDS) & is_part(F.col("ngrams"), every, 0.25)
    ordinary = (sampled.filter((overlap(F.col("ngrams"), every) < LEAST_OVERLAP) & ~part & ~other)
                .select("ngrams", F.lit(0.0).alias("label"), F.lit(True).alias("learn")))
    rows = damaged.unionByName(ordinary).checkpoint().coalesce(1).cache()
    model = Pipeline(stages=[
        CountVectorizer(inputCol="ngrams", outputCol="features", minDF=LEAST_SEEN, binary=True),
        LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial")]).fit(rows.filter("learn"))
    unseen = with_family(model.transform(rows.filter("not learn")), names).filter(number == F.col("label"))
    level = unseen.agg(F.percentile("sure", F.lit(MISSED)).alias("p")).first()["p"]
    rows.unpersist()
    return model, names, level


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice in ``docs``: doc_id, paragraph (the number of its first
    line), family ("unknown" if it is not confirmed, or names licences of several
    families), probability of the likeliest family, overlap with that family's nearest
    template, and the notice's lines.

    A null or empty text has no paragraphs, so no rows. Repeated rows are reported as
    often as they occur; an empty table gives an empty result; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    pairs = template_pairs(docs.sparkSession)
    model, names, level = train(docs, pairs)
    every = [p for family in pairs.values() for p in family]
    read = with_ngrams(passages(docs, telling_words(pairs) + LICENCE_WORDS, every))
    likely = with_family(model.transform(read), names).filter(F.col("any") >= LEAST_PROBABILITY)
    shared = F.coalesce(*[F.when(F.col("family") == family, overlap(F.col("ngrams"), p)) for family, p in pairs.items()])
    bits = {family: sum(1 << i for i, mark in enumerate(MARKS) if mark in own) for family, own in FAMILY_MARKS.items()}
    decided = F.coalesce(*[F.when(F.col("family") == family, F.col("marks") == own) for family, own in bits.items()])
    confirmed = (F.col("overlap") >= LEAST_OVERLAP) & (F.col("sure") >= level) & decided
    return (likely.withColumn("overlap", shared).withColumn("marks", marks(F.col("text")))
            .filter(confirmed | may_hold_notice(F.col("text"), LICENCE_WORDS))
            .select("doc_id", "paragraph", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
                    F.col("best").alias("probability"), "overlap", "text"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_table(spark, sf_dir, "documents"))
