"""Quality rules by tokenizer fertility: how well a public vocabulary covers a text.

Ordinary prose in a script the vocabulary knows takes a few characters per token,
hardly any single bytes of cut characters, and many different tokens. Shouted text,
symbol noise, lists of codes and damaged encodings do not. Each script has a band for
the three measures, and a text outside its band is rejected. Plain counts of words,
symbols and repeats come first: a text with few words, or one made of repeats, fails
whatever its tokens look like.
"""

from __future__ import annotations

import contextlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cubestar.llm.tokens import byte_level_encoding, byte_level_ids, tokenizer_file
from cubestar.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# First and last letter of each script's ranges.
SCRIPTS = {
    "latin": ("AZ", "az", "Àɏ", "Ḁỿ"),
    "greek": ("ͰϿ", "ἀ῿"),
    "cyrillic": ("Ѐԯ",),
    "semitic": ("֐ۿ",),
    "indic": ("ऀ෿",),
    "east_asian": ("぀ヿ", "㐀鿿", "가힣"),
}


@dataclass(frozen=True)
class Band:
    """What a kept text may measure: characters per token, share of tokens that are cut
    characters, and token entropy in bits."""

    least_chars: float
    most_chars: float
    most_fallback: float
    least_entropy: float


BANDS = {
    "latin": Band(2.0, 8.0, 0.10, 4.0),
    "greek": Band(0.7, 8.0, 0.40, 4.0),
    "cyrillic": Band(0.9, 8.0, 0.40, 4.0),
    "semitic": Band(0.7, 8.0, 0.50, 4.0),
    "indic": Band(0.3, 8.0, 0.90, 3.0),
    "east_asian": Band(0.3, 4.0, 0.90, 4.0),
}
_LATIN_1_LETTER = re.compile("[A-Za-zÀ-ÿ]".encode("latin-1"))
# Scripts not listed above, and texts without a letter.
OTHER = Band(0.25, 8.0, 1.0, 3.0)

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
                     ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                     ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("script", pa.string()),
                     ("chars_per_token", pa.float64()), ("fallback_share", pa.float64()),
                     ("token_entropy", pa.float64())])


@lru_cache(maxsize=1)
def _script_of_letter() -> np.ndarray:
    """Code point -> number of its script from 1 on; 0 for all else."""
    out = np.zeros(0x110000, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            out[ord(first):ord(last) + 1] = k
    return out


@lru_cache(maxsize=1)
def _cut_character(path: str) -> np.ndarray:
    """Whether a token of the vocabulary is no whole characters."""
    encoding = byte_level_encoding(path)
    out = np.zeros(encoding.n_vocab, bool)
    for i, token in enumerate(encoding.token_byte_values()):
        out[i] = "�" in token.decode("utf-8", "replace")
    return out


def script_of(text: str) -> str:
    """Script of most letters of a text; ``other`` without a known letter."""
    with contextlib.suppress(UnicodeEncodeError):  # a quick way for most texts
        return "latin" if _LATIN_1_LETTER.search(text.encode("latin-1")) else "other"
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    found = np.bincount(_script_of_letter()[points], minlength=len(SCRIPTS) + 1)[1:]
    return list(SCRIPTS)[int(found.argmax())] if found.any() else "other"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    first = np.fromiter(map(seen.setdefault, words, range(n)), np.int64, n)
    pair = first[:-1] * n + first[1:]
    if n > 2_000_000:  # three positions no longer fit one integer
        pair = np.unique(pair, return_inverse=True)[1]
    _, window, times = np.unique(pair[:-1] * n + first[2:], return_inverse=True, return_counts=True)
    repeated = np.concatenate([times[window] > 1, [False, False]])
    repeated[2:] |= repeated[:-2].copy() | repeated[1:-1].copy()
    repeated[1] |= repeated[0]
    return int(repeated.sum())


def measure(text: str, path: str) -> tuple:
    """The result columns of one text after its id."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    script, ids = script_of(text), byte_level_ids(byte_level_encoding(path), text)
    per_token = fallback = entropy = None
    kept = not failed
    if len(ids):
        times = np.unique(ids, return_counts=True)[1]
        share = times / len(ids)
        per_token = len(text) / len(ids)
        fallback = float(_cut_character(path)[ids].mean())
        entropy = float(-(share * np.log2(share)).sum())
        band = BANDS.get(script, OTHER)
        kept = kept and (band.least_chars <= per_token <= band.most_chars and fallback <= band.most_fallback
                         and entropy >= band.least_entropy)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, kept, script, per_token, fallback, entropy)


def judge(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Counts, fertility measures and the verdict ``kept`` for every row of ``docs``.

    A null text has no words and fails; so does an empty one. Repeated rows give
    repeated results, an empty table an empty result; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or tokenizer_file(VOCABULARY)
        for batch in batches:
            rows = [(i, *measure(t.as_py() or "", path)) for i, t in zip(batch["doc_id"].to_pylist(), batch["text"])]
            columns = list(zip(*rows)) or [[] for _ in _RESULT]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    ddl = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, script string, chars_per_token double, fallback_share double, "
           "token_entropy double")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ddl)


def keep_good(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or tokenizer_file(VOCABULARY)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.filter(pa.array([measure(t.as_py() or "", path)[6] for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, StructType(docs.schema.fields))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts, repeats and the fertility verdict of every document."""
    return judge(read_table(spark, sf_dir, "documents"))
