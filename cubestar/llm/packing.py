"""Packing tokenized documents into fixed windows with little padding.

Every document becomes its token ids and one closing id. Full windows are cut off
first; what is left of each document is shorter than a window. How often each length
occurs is a histogram of at most one bin per length, whatever the size of the corpus.
Short combinations of lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together they use
up the histogram. The repeats are rounded down, and the few pieces left over are packed
greedily. The plan says which rank within its length goes to which window; ranks come
from counts per task, so no length, however common, meets in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cubestar.llm.tokens import byte_level_encoding, byte_level_ids, tokenizer_file
from cubestar.session import run_folder
from cubestar.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
CLOSING_ID = 0
WINDOW = 1024

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("task", pa.int64()),
                     ("place", pa.int64())])


def token_pieces(docs: DataFrame, vocabulary: str | None, window: int) -> DataFrame:
    """Pieces of at most ``window`` ids, numbered per task and length (``place``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary or tokenizer_file(VOCABULARY))
        task, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(byte_level_ids(encoding, text.as_py() or ""), CLOSING_ID).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = list(zip(*rows)) or [[] for _ in _PIECES]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PIECES)

    ddl = ", ".join(f"{f.name} long" for f in _PIECES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ddl)


def filling_combinations(window: int, bins: int = 128) -> np.ndarray:
    """Pairs and triples of lengths that add up to the window; an absent third is 0.

    All pairs are listed. Triples take their shortest length from ``bins`` evenly
    spread values and their middle one freely, which keeps the list short while every
    length occurs in many combinations.
    """
    short = np.arange(1, window // 2 + 1)
    pairs = np.stack([short, window - short, 0 * short], axis=1)
    least = np.unique(np.linspace(1, window // 3, min(bins, max(window // 3, 1))).astype(int))
    a, b = np.meshgrid(least, np.arange(1, window), indexing="ij")
    c = window - a - b
    ok = (a <= b) & (b <= c)
    return np.concatenate([pairs, np.stack([a[ok], b[ok], c[ok]], axis=1)])


def nonnegative_repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that minimises |A x - counts|, column j of A counting the lengths of combination j.

    Accelerated projected gradient steps; A is only ever used through its indices.
    """
    target = counts.astype(float).copy()
    target[0] = 0
    use = (combos > 0).astype(float)

    def pull(residual):
        return (residual[combos] * use).sum(axis=1)

    def load(x):
        return np.bincount(combos.ravel(), (x[:, None] * use).ravel(), len(target))

    v = np.ones(len(combos))
    for _ in range(20):  # largest eigenvalue of A'A, for the step size
        v = pull(load(v))
        scale = np.linalg.norm(v)
        v /= scale
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        nxt = np.maximum(y - pull(load(y) - target) / (1.05 * scale), 0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y, x, t = nxt + (t - 1) / t_next * (nxt - x), nxt, t_next
    return x


@dataclass
class Plan:
    """Runs of ranks: pieces of ``length`` from rank ``first`` on go to windows from
    ``window_id`` on, one each, at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    window_id: np.ndarray
    offset: np.ndarray


def plan_windows(counts: np.ndarray, window: int) -> Plan:
    """Which pieces share a window; ``counts[l]`` pieces have length l (1 to window)."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used, rows, next_window = np.zeros_like(left), [], 0

    def repeat(lengths: list[int], times: int) -> None:
        nonlocal next_window
        offset = 0
        for n in lengths:
            rows.append((n, used[n], next_window, offset))
            used[n] += times
            left[n] -= times
            offset += n
        next_window += times

    if left[window]:
        repeat([window], int(left[window]))
    if left.any():
        combos = filling_combinations(window)
        repeats = nonnegative_repeats(combos, left)
        for j in np.argsort(-repeats, kind="stable"):
            if repeats[j] < 1:
                break
            lengths = [int(n) for n in combos[j] if n]
            times = min(int(repeats[j]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times:
                repeat(lengths, times)
    while left.any():  # longest piece first, then whatever fits best
        lengths, room, free = [], window, left.copy()
        while (fits := np.flatnonzero(free[:room + 1])).size:
            lengths.append(int(fits[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        repeat(lengths, min(int(left[n]) // lengths.count(n) for n in lengths))
    columns = np.array(rows, np.int64).reshape(-1, 4)
    order = np.lexsort((columns[:, 1], columns[:, 0]))
    return Plan(*columns[order].T)


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their window (``sequence_id``) and place in it.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset per
    piece. A null or empty text still has its closing id and so one piece; repeated
    rows are packed as often as they occur; an empty table gives no pieces; other
    columns of the input are not read. The tokenized pieces are written once to the
    shared folder, so a lost executor never changes a plan already made.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    token_pieces(docs, vocabulary, window).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = np.zeros(window + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        counts[row["length"]] = row["n"]
    plan = plan_windows(counts, window)
    ranked = (pieces.join(per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")),
                          ["length", "task"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("before") + F.col("place")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = plan.length << 44 | plan.first
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(key, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan.window_id[at] + rank - plan.first[at]), pa.array(plan.offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 1,024 tokens."""
    return pack(read_table(spark, sf_dir, "documents"))
