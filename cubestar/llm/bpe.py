"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of every prefix of a word ends in one token, and that token is the
only vocabulary token that ends there and is compatible with the last token of the
prefix before it. So one pass over the matches of an automaton of all tokens finds
the last token of every prefix, and following these back from the end gives the ids,
without replaying merges.

Two tokens are compatible if merging their joined symbols gives back exactly these
two: at no time may a merge across their border come before the merges that build
each of them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cubestar.llm.tokens import BoundedCache, WordCache, ids_bytes, tokenizer_file
from cubestar.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Separators that Python's split() takes for white space and the vocabulary does not.
_CONTROL = re.compile("[\x1c-\x1f]")
NEVER = 1 << 60


def byte_symbols() -> dict[str, int]:
    """Printable stand-in character -> byte, as byte-level vocabularies write them."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixBpe:
    """Words to token ids for a BPE vocabulary with an end-of-word mark.

    A word is a string of symbols: one per byte, and other ones (byte + 256) for the
    last byte of a word.
    """

    def __init__(self, path: str):
        import ahocorasick
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_text = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        byte_of = byte_symbols()

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
            body = [byte_of[c] for c in (token[:-len(WORD_END)] if ends else token)]
            return "".join(map(chr, body[:-1])) + chr(body[-1] + 256 * ends)

        vocab = model["vocab"]
        self.merge_time: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for time, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.merge_time[pair] = time
            self.made_of.setdefault(vocab[left + right], (*pair, time))
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special and (i in self.made_of or len(symbols(token)) == 1):
                self.matcher.add_word(symbols(token), (i, len(symbols(token))))
        self.matcher.make_automaton()
        self.split = regex.compile(PIECES).findall
        self.markers = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.compatible = BoundedCache(self._compatible, limit=1_000_000)
        self.words = WordCache(self._encode_word, limit=500_000)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge of a token while it is built, each with the time it is merged away."""
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in self.made_of:
                return edge[::-1]
            until = self.made_of[token][2]
            token = self.made_of[token][side]

    def _compatible(self, pair: int) -> bool:
        """``pair`` holds the left token above 32 bits and the right one below."""
        lefts, rights = self._edge(pair >> 32, 1), self._edge(pair & 0xFFFFFFFF, 0)
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = lefts[i], rights[j]
            across = self.merge_time.get((left, right), NEVER)
            # Of equal merges the leftmost comes first.
            if across < left_until and across <= right_until and across < NEVER:
                return False
            if left_until == right_until == NEVER:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of the split pattern."""
        raw = piece.encode()
        word = raw[:-1].decode("latin-1") + chr(raw[-1] + 256)
        last, size_of = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        compatible = self.compatible
        for before_end, (token, size) in self.matcher.iter(word):
            end = before_end + 1
            if last[end] < 0 and (size == end or (last[end - size] >= 0 and compatible[last[end - size] << 32 | token])):
                last[end], size_of[end] = token, size
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= size_of[at]
        return ids[::-1]

    def _encode_word(self, word: str) -> tuple[bytes, str]:
        pieces = [word] if word.isalpha() else self.split(word)
        if len(pieces) == 1:
            ids = self.encode_piece(word)
            return ids_bytes(ids), self.decode(ids)
        found = [self.words[x] for x in pieces]
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found])

    def decode(self, ids: list[int]) -> str:
        """The vocabulary has no decoder of its own: token texts joined by spaces."""
        return " ".join(map(self.token_text.__getitem__, ids))

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """Ids of a whole text as bytes, and the text decoded from them."""
        parts = self.markers.split(text) if "<|" in text else [text]
        found = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append((ids_bytes([self.special[part]]), part))
                continue
            # Lower-casing goes character by character: no final form of sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            if _CONTROL.search(plain):
                found.extend(map(self._encode_word, self.split(plain)))
            else:
                found.extend(map(self.words.__getitem__, plain.split()))
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found])


@lru_cache(maxsize=1)
def encoder(path: str) -> PrefixBpe:
    """One encoder per Python worker."""
    return PrefixBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode ``text`` of every row with a word-end BPE vocabulary and decode it again.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 per input row, and with
    ``keep_ids`` also the ids (array) and the decoded text. A null text counts as
    empty and has no tokens; repeated rows give repeated results; an empty table gives
    an empty result; other columns of the input are not read.
    """
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
              ("decoded_sha256", pa.string())]
    ddl = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        fields += [("ids", pa.list_(pa.int64())), ("decoded", pa.string())]
        ddl += ", ids array<long>, decoded string"
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary or tokenizer_file(VOCABULARY))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids, decoded = bpe.encode_and_decode(text.as_py() or "")
                row = [doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                       hashlib.sha256(decoded.encode()).hexdigest()]
                rows.append(row + ([list(memoryview(ids).cast("I")), decoded] if keep_ids else []))
            columns = list(zip(*rows)) or [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ddl)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return encode_texts(read_table(spark, sf_dir, "documents"))
