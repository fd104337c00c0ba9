"""From raw documents to packed training windows.

Each stage takes all documents that the one before it kept, and its result is written
before the next begins, so a lost executor or a restart never repeats more than a stage.
All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cubestar.llm import fertility, language, packing, set_join, suffix_dedup
from cubestar.llm.numbers import NUMBER, with_numbers
from cubestar.session import run_folder
from cubestar.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, mostly repeats, or unlike prose to a tokenizer."""
    return fertility.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts whose language cannot be told."""
    return language.keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates.

    Different texts with one id, or without an id, are documents of their own.
    """
    texts = with_numbers(docs)
    classes = set_join.join_similar(texts.select(F.col(NUMBER).alias("doc_id"), "text"))
    first = classes.filter("doc_id = class_id").select(F.col("doc_id").alias(NUMBER))
    return texts.join(first, NUMBER, "left_semi").dropDuplicates([NUMBER]).select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings out of texts that stand in an earlier place; no document goes."""
    cut = suffix_dedup.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in windows of 1,024."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
