"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, a logistic
regression on hashed character n-grams, says on which side of the bit a text lies. The
bits are decoded by loss: the language whose codeword costs least over all bits wins,
bits that were learned well weighing more, so that single wrong bits are outvoted. A
text whose two best languages cost nearly the same is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cubestar.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 8192
SAMPLE = 1600  # labelled texts to learn from, over all languages together
AMBIGUOUS_BELOW = 0.2  # lead of the best language over the next one

_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return bool(text) and _LETTER.search(text) is not None


def ngram_vector(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams of the lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761) >> np.uint32(19)
    return np.sqrt(np.bincount(grams, minlength=FEATURES) / len(grams)).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """n codewords of +1 and -1, far apart: every split in two for up to 5 languages,
    else the widest of many random codes."""
    if n <= 5:
        sides = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(sides or [[1] * n], np.float32).T
    rng, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([1, -1], np.float32), (n, 15 + 5 * int(np.ceil(np.log2(n)))))
        apart = min(int((a != b).sum()) for a, b in itertools.combinations(code, 2))
        if apart > widest and (np.abs(code.sum(0)) < n).all():
            best, widest = code, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    centre: np.ndarray
    trust: np.ndarray  # weight of each bit, adding up to 1

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether it is ambiguous."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        margins = (ngram_vector(text) - self.centre) @ self.weights + self.bias
        cost = np.logaddexp(0, -self.code * margins) @ self.trust
        likely = np.exp(-len(self.trust) * (cost - cost.min()))
        likely /= likely.sum()
        best = int(likely.argmax())
        lead = likely[best] - np.delete(likely, best).max(initial=0.0)
        return self.languages[best], float(min(likely[best], 1.0)), bool(lead < AMBIGUOUS_BELOW)


def fit(vectors: np.ndarray, labels: list[str], steps: int = 300, decay: float = 1e-4) -> LanguageModel:
    """One logistic regression per bit, all fitted together by accelerated gradient steps."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0), np.float32)] * 5)
    code = codewords(len(languages))
    number = {x: i for i, x in enumerate(languages)}
    side = code[[number[x] for x in labels]]
    share = np.bincount([number[x] for x in labels]) / len(labels)
    row_weight = (1 / (len(languages) * share[[number[x] for x in labels]]))[:, None] / len(labels)
    centre = vectors.mean(0)
    x = np.hstack([vectors - centre, np.ones((len(vectors), 1), np.float32)])
    w = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for k in range(steps):
        pull = -side * row_weight / (1 + np.exp(np.clip(side * (x @ ahead), -30, 30)))
        nxt = ahead - 2.0 * (x.T @ pull.astype(np.float32) + decay * ahead)
        ahead, w = nxt + k / (k + 3) * (nxt - w), nxt
    right = (row_weight * (side * (x @ w) > 0)).sum(0)
    trust = np.maximum(right - 0.5, 1e-3)
    return LanguageModel(languages, code, w[:-1], w[-1], centre, trust / trust.sum())


def learn(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` labelled rows of ``docs``, spread evenly over languages.

    Rows are picked by a hash of their id, so the same rows are picked each time. Only
    vectors of a fixed size come to the driver, never texts.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if usable is not None:
        labelled = labelled.filter(usable)
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return fit(np.zeros((0, FEATURES), np.float32), [])
    each = max(sample // len(counts), 20)
    keep = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n) * 1e9)])
    picked = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < keep[F.col("lang")])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, ngram_vector(text).tobytes())
                    for lang, text in zip(batch["lang"].to_pylist(), (t.as_py() for t in batch["text"]))
                    if has_letter(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["lang", "vector"])

    rows = sorted((r["lang"], bytes(r["vector"])) for r in
                  picked.select("lang", "text").mapInArrow(vectors, "lang string, vector binary").collect())
    data = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(-1, FEATURES)
    return fit(data, [r[0] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row of ``docs``, from its text alone.

    A text that is null, empty or without a letter is ``und`` with score 0, as is every
    text if the model learned no language. Repeated rows give repeated results; other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([x[k] for x in found], kind)
                                    for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language can be told.

    Learns from the labelled rows. Texts without a letter and ambiguous ones go; if no
    row is labelled, nothing is ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array([has_letter(t) and not shared.value.predict(t)[2] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, StructType(docs.schema.fields))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones.

    The fold is the CRC-32 of the document's id as text, modulo 3; fold 1 is held out.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
