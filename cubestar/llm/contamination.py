"""Benchmark passages in training texts: found word by word, then cut out.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count
as a-z. A window is ``window`` consecutive words of a benchmark item, or the whole item
if it is shorter. Every word of a document that lies in an occurrence of a window is hit.

The windows of the benchmark form a hash set that is broadcast, so documents are scanned
where they lie and only their hits are shuffled. A broadcast needs a bound: beyond
``most_windows`` windows the same rows meet by a shuffled join instead. Everything here is
built-in Spark functions.

Nulls: a null text has no words and is never hit; a null item text has no windows; an item
without an id marks words, but is not listed. Rows are kept as they come, so repeated ids
give repeated rows. Columns that bear the name of a result column are replaced by it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.session import stored
from cubestar.sources.tables import read_table

WINDOW = 10
MOST_WINDOWS = 2_000_000  # about 400 MB as a broadcast hash set

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Each document also passes through the joins once itself, under one of these many keys.
DOCUMENT_KEYS = 1024
SPANS = "array<struct<start:int,end:int>>"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(f"{WORD}+"), 0), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window (its words joined by spaces), its length and the ids of its items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    placed = items.select("item_id", "words", "length", start.alias("start"))
    return placed.groupBy(F.concat_ws(" ", F.slice("words", F.col("start"), F.col("length"))).alias("gram"),
                          "length").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _merged(hits: Column) -> Column:
    """Maximal runs of hit words from the sorted places of all matched windows."""
    hits = F.array_sort(hits)
    first = F.struct(F.array().cast(SPANS).alias("done"), F.get(hits, F.lit(0)).alias("open"))

    def step(state, hit):
        apart = hit["start"] > state["open"]["end"]
        longer = F.struct(state["open"]["start"].alias("start"),
                          F.greatest(state["open"]["end"], hit["end"]).alias("end"))
        return F.struct(F.when(apart, F.concat(state["done"], F.array(state["open"]))).otherwise(state["done"]).alias("done"),
                        F.when(apart, hit).otherwise(longer).alias("open"))

    runs = F.aggregate(hits, first, step, lambda s: F.concat(s["done"], F.array(s["open"])))
    return F.when(F.size(hits) > 0, runs).otherwise(F.array().cast(SPANS))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
              most_windows: int = MOST_WINDOWS) -> DataFrame:
    """The documents with ``n_words``, ``hit_spans`` (runs of hit words: first, and one past
    the last, counted from 0), ``n_hit`` and ``item_ids`` (sorted as text)."""
    grams = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    seen = grams.agg(F.count(F.lit(1)).alias("windows"), F.collect_set("length").alias("lengths")).first()
    small = seen["windows"] <= most_windows
    spark = docs.sparkSession

    results = {"n_words", "hit_spans", "n_hit", "item_ids"}
    kept = [c for c in docs.columns if c not in results]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), words_of(docs["text"]).alias("words"),
                       *[docs[c].alias(f"c{i}") for i, c in enumerate(kept)])
    # The empty word after the last one stands for the document itself: it matches always.
    places = rows.select("*", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "word"))
    if small:
        # Most places are settled by their word alone: no window begins with it.
        begins = grams.groupBy(F.xxhash64(F.substring_index("gram", " ", 1)).alias("begin")).agg(
            F.collect_set("length").alias("lengths"))
        itself = spark.range(1).select(F.xxhash64(F.lit("")).alias("begin"), F.array(F.lit(0)).alias("lengths"))
        places = places.join(F.broadcast(begins.unionByName(itself)), F.xxhash64("word") == F.col("begin"))
        places = places.select("*", F.explode("lengths").alias("length"))
    else:
        lengths = F.array(*[F.lit(n) for n in sorted(seen["lengths"])])
        places = places.select("*", F.explode(F.when(F.col("word") == "", F.array(F.lit(0))).otherwise(lengths))
                               .alias("length"))
    itself = F.col("length") == 0
    gram = F.when(itself, F.concat(F.lit(" "), F.pmod("row", F.lit(DOCUMENT_KEYS)).cast("string"))).otherwise(
        F.concat_ws(" ", F.slice("words", F.col("place") + 1, F.col("length"))))
    places = places.where(F.col("place") + F.col("length") <= F.size("words")).select(
        "row", "place", "length", gram.alias("gram"), F.when(itself, F.size("words")).alias("n_words"),
        *[F.when(itself, F.col(f"c{i}")).alias(f"c{i}") for i in range(len(kept))])

    documents = spark.range(DOCUMENT_KEYS).select(F.concat(F.lit(" "), F.col("id").cast("string")).alias("gram"),
                                                  F.lit(None).cast("array<string>").alias("items"))
    wanted = grams.select("gram", "items").unionByName(documents)
    hits = places.join(F.broadcast(wanted) if small else wanted, "gram")
    place = F.struct(F.col("place").alias("start"), (F.col("place") + F.col("length")).alias("end"))
    per_doc = hits.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.collect_list(F.when(F.col("length") > 0, place)).alias("hits"),
        F.collect_set("items").alias("items"),
        *[F.first(f"c{i}", ignorenulls=True).alias(f"c{i}") for i in range(len(kept))])
    found = per_doc.withColumn("hit_spans", _merged(F.col("hits")))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)],
                        F.col("n_words").cast("long").alias("n_words"), "hit_spans", n_hit.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` and the separators that follow them."""
    words = F.regexp_extract_all(text, F.lit(f"{WORD}+{GAP}*"), 0)

    def stretch(i):
        start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        end = F.coalesce(F.get(spans, i)["start"], F.size(words))
        return F.array_join(F.slice(words, start + 1, end - start), "")

    kept = F.transform(F.sequence(F.lit(0), F.size(spans)), stretch)
    return F.concat(F.regexp_extract(text, f"^{GAP}*", 0), F.array_join(kept, ""))


def remove_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_share: float = 0.5,
                most_windows: int = MOST_WINDOWS) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    A document with more than ``drop_share`` of its words hit goes; of the others only the
    hit words are cut, and texts without a hit stay as they are, null included.
    """
    found = find_hits(docs.select("text", F.struct("*").alias("_document")), benchmark, window, most_windows)
    found = found.where(F.col("n_hit") <= F.lit(drop_share) * F.col("n_words"))
    text = F.col("_document")["text"]
    cut = F.when(F.size("hit_spans") > 0, _without(text, F.col("hit_spans"))).otherwise(text)
    return found.select(*[(cut if c == "text" else F.col("_document")[c]).alias(c) for c in docs.columns])


def report_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words, and of which items."""
    found = find_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
