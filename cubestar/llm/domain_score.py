"""Cross-entropy difference: how much more a text resembles a target than the corpus.

Two word-bigram models, one of the target texts and one of the whole corpus, share one
vocabulary: all words of the corpus, each by its 64-bit hash. So a word unknown to one
model is as unknown to the other, and the difference of their losses per token compares
like with like. A low score means closer to the target.

The models hold every word and word pair and grow with the corpus, so no task holds them
whole. Texts are dealt into chunks of a few MB; a chunk counts its own words and pairs,
learns how often the rest of the corpus has them, and scores its texts with both. A word
travels once per chunk, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cubestar.llm.hashing import mix, text_slices, word_hashes
from cubestar.sources.tables import read_table

CHUNK_BYTES = 4 << 20
CHUNKS_A_PART = 2  # a range of hashes to add up is about as large as the counts of so many chunks
PAIR_SHARE = 0.5  # weight of the bigram estimate against the unigram one
ALL_TOKENS = 0  # stands among the hashes for the number of tokens


def tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and pair hash of every word, and the number of words of each row.

    The pair of a row's first word is with the row's start.
    """
    words, pairs, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in column.chunks:
        for _, raw, offsets in text_slices(part):
            own, first = word_hashes(raw, offsets, fold_case=True)
            before = np.concatenate([np.zeros(1, np.uint64), own])[:len(own)]
            before[first[:-1][first[:-1] < len(own)]] = 0
            words.append(own)
            pairs.append(mix(before * np.uint64(3) ^ own))
            sizes.append(np.diff(first))
    return np.concatenate(words), np.concatenate(pairs), np.concatenate(sizes)


def vocabulary_size(docs: DataFrame) -> int:
    """The number of different words in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                words = np.unique(word_hashes(raw, offsets, fold_case=True)[0])
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], names=["word"])

    return docs.select("text").mapInArrow(run, "word long").distinct().count()


def packed(values: np.ndarray) -> bytes:
    """The values' lowest bytes first, then the next ones: small values compress to little."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for x in data]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def own_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes in a chunk, sorted; their counts in all its texts and in the target ones;
    the place of every word, then of every pair, among them; and the words of each row.

    ``ALL_TOKENS`` comes first.
    """
    words, pairs, sizes = tokens(table["text"])
    target = np.repeat(table["is_target"].to_numpy().astype(bool), sizes)
    grams, at = np.unique(np.concatenate([np.array([ALL_TOKENS], np.uint64), words, pairs]), return_inverse=True)
    at = at[1:]
    counts = np.stack([np.bincount(at, minlength=len(grams)),
                       np.bincount(at[np.concatenate([target, target])], minlength=len(grams))])
    counts[:, 0] = len(words), target.sum()
    return grams, counts, at, sizes


def elsewhere(texts: DataFrame, parts: int) -> DataFrame:
    """For each chunk, how often all other chunks have its words and pairs.

    Hashes are added up in ``parts`` ranges. A chunk's counts come back in the order of its
    hashes, range after range, so the hashes themselves need not.
    """
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)

    def count(table: pa.Table) -> pa.Table:
        grams, counts, _, _ = own_counts(table)
        cuts = [0, *np.searchsorted(grams, edges), len(grams)]
        steps = np.diff(grams, prepend=np.uint64(0))
        some = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        for _, a, _ in some:
            steps[a] = grams[a]
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(some), pa.int64()),
                         "part": pa.array([k for k, _, _ in some], pa.int64()),
                         "steps": pa.array([packed(steps[a:b]) for _, a, b in some], pa.binary()),
                         **{n: pa.array([packed(c[a:b]) for _, a, b in some], pa.binary())
                            for n, c in zip(("n_all", "n_target"), counts)}})

    def add_up(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpacked([x]), dtype=np.uint64) for x in table["steps"].to_pylist()]
        cuts = np.cumsum([len(x) for x in grams])[:-1]
        values, at = np.unique(np.concatenate(grams), return_inverse=True)
        out = table.select(["chunk", "part"])
        for name in ("n_all", "n_target"):
            own, total = unpacked(table[name].to_pylist()), np.zeros(len(values), np.uint64)
            np.add.at(total, at, own)
            out = out.append_column(name, pa.array([packed(x) for x in np.split(total[at] - own, cuts)], pa.binary()))
        return out

    return (texts.groupBy("chunk").applyInArrow(count, "chunk long, part long, steps binary, n_all binary, n_target binary")
            .groupBy("part").applyInArrow(add_up, "chunk long, part long, n_all binary, n_target binary"))


def token_losses(counts: np.ndarray, vocabulary: int, at: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Loss of every token under the model of ``counts``.

    The model leaves out the rows marked in ``own``, each for its own tokens, so no text
    vouches for itself.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)

    def others(grams: np.ndarray) -> np.ndarray:
        _, place, times = np.unique(row * len(counts) + grams, return_inverse=True, return_counts=True)
        return counts[grams] - times[place] * own[row]

    word, pair = others(at[:len(row)]), others(at[len(row):])
    share = (word + 1.0) / (counts[0] - (sizes * own)[row] + vocabulary)
    before = np.concatenate([[0], word[:-1]])
    after = np.where(before > 0, np.minimum(pair / np.maximum(before, 1), 1.0), share)
    opening = (np.cumsum(sizes) - sizes)[sizes > 0]
    after[opening] = share[opening]
    return -np.log((1 - PAIR_SHARE) * share + PAIR_SHARE * after)


def score_chunks(texts: DataFrame, vocabulary: int, chunks: int) -> DataFrame:
    """Scores of (chunk, doc_id, text, is_target), already dealt by chunk."""
    parts = -(-chunks // CHUNKS_A_PART)

    def run(table: pa.Table, rest: pa.Table) -> pa.Table:
        _, counts, at, sizes = own_counts(table)
        rest = rest.sort_by("part")
        counts += np.stack([unpacked(rest[n].to_pylist()) for n in ("n_all", "n_target")]).astype(np.int64)
        some, losses = np.flatnonzero(sizes), np.full((2, len(sizes)), np.nan)
        if len(some):
            target = table["is_target"].to_numpy().astype(int)
            first = (np.cumsum(sizes) - sizes)[some]
            for k, left_out in enumerate((np.ones_like(target), target)):
                loss = token_losses(counts[k], vocabulary, at, sizes, left_out)
                losses[k, some] = np.add.reduceat(loss, first) / sizes[some]
        columns = [pa.array(x, pa.float64(), from_pandas=True) for x in (losses[1], losses[0], losses[1] - losses[0])]
        return pa.table([table["doc_id"], pa.array(sizes), *columns],
                        names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return texts.groupBy("chunk").cogroup(elsewhere(texts, parts).groupBy("chunk")).applyInArrow(
        run, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")


def chunks_for(docs: DataFrame) -> int:
    """How many chunks the texts make, some for every task at least."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    return max(size // CHUNK_BYTES, CHUNKS_A_PART * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, chunks: int) -> DataFrame:
    """Rows with one id share a chunk; those without an id are dealt by their text."""
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    return rows.withColumn("chunk", F.pmod(place, F.lit(chunks))).repartition("chunk")


def score(docs: DataFrame, is_target: str) -> DataFrame:
    """Loss per token under both models and their difference, for every row of ``docs``.

    ``is_target`` names a boolean column that marks the target texts; null is false. A
    null or empty text has no tokens and null losses. Without a target text the target
    model knows nothing and gives all words the same loss. Repeated rows count as often
    as they occur; other columns are not read. The counts come from all rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(is_target), F.lit(False)).alias("is_target"))
    chunks = chunks_for(docs)
    return score_chunks(dealt(docs, chunks), vocabulary_size(docs), chunks)


def score_by_ids(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Like ``score``, with the target texts named by the ``doc_id`` of ``targets``.

    The ids travel to the chunks with the texts, so no join moves the texts once more.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = docs.withColumn("named", F.lit(False)).unionByName(
        targets.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("named"))
        .filter("doc_id is not null"))
    chunks = chunks_for(docs)
    texts = (dealt(rows, chunks).withColumn("is_target", F.max("named").over(Window.partitionBy("chunk", "doc_id")))
             .filter("not named").drop("named"))
    return score_chunks(texts, vocabulary_size(docs), chunks)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored for likeness to the documents that reviewers labelled good."""
    return score_by_ids(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").filter("quality = 1"))
