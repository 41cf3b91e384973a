"""Token counts of texts, as a tokenizer library gives them, without encoding every word.

Most pre-tokens of a corpus are frequent ones. Those of a small sample are encoded once and broadcast as a compact hash
table: the hash of each, and its number of tokens. A task looks up all pre-tokens of a slice of text at once. It encodes
those that the table lacks with the library, and remembers them. The sample decides only where a pre-token is found, not
its count, and no pre-token is shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .byte_bpe import PRE_TOKENS, SLICE
from .corpus import corpus_table, share, text_slices

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
#: Pre-tokens in the broadcast table, and in a task's memory.
FREQUENT, REMEMBERED = 50_000, 300_000
#: The frequent pre-tokens are those of so many texts, none longer than so many characters.
SAMPLE, SAMPLE_CHARS = 2_000, 20_000


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file. It must be byte-level BPE that splits words by the usual pattern, since counts
    are added up over pre-tokens."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        text = file.read()
    own = json.loads(text)
    split, added = own.get("pre_tokenizer") or {}, own.get("added_tokens") or []
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if own.get("normalizer") or not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("token counts can't be added up over the pre-tokens of this tokenizer")
    return text


def piece_hashes(pieces: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


class Lengths:
    """Token counts of pre-tokens by their hash: a table with free places, searched from the one that the hash names.

    Two of a billion different pre-tokens share a hash, and so a count, in fewer than one of ten corpora.
    """

    def __init__(self, counts: dict[str, int]):
        self.bits = max(4, (4 * len(counts)).bit_length())
        self.hashes, self.counts = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.uint16)
        for piece, h in zip(counts, piece_hashes(list(counts)).tolist()):
            at = h >> (64 - self.bits)
            while self.counts[at]:
                at = (at + 1) % len(self.counts)
            self.hashes[at], self.counts[at] = h, counts[piece]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each pre-token, 0 if the table lacks it."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        out = np.where(self.hashes[at] == hashes, self.counts[at], 0).astype(np.int64)
        open_ = np.flatnonzero((out == 0) & (self.counts[at] > 0))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.counts)
            own = at[open_]
            out[open_] = np.where(self.hashes[own] == hashes[open_], self.counts[own], 0)
            open_ = open_[(out[open_] == 0) & (self.counts[own] > 0)]
        return out


class Counts:
    """Counts tokens of texts, from a table of frequent pre-tokens, then from memory, then by the library."""

    def __init__(self, tokenizer: str, frequent: Lengths | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core
        self.library, self.frequent, self.own = Tokenizer.from_str(tokenizer), frequent or Lengths({}), {}
        self.library.no_padding()
        self.library.no_truncation()
        special = [regex.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.split = regex.compile(PRE_TOKENS).findall

    def pieces(self, text: str | None) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many special tokens stand between them."""
        parts = self.special.split(text or "")
        return (self.split(parts[0]) if len(parts) == 1 else [p for part in parts for p in self.split(part)]), len(parts) - 1

    def encode(self, pieces: list[str]) -> dict[str, int]:
        return {p: len(e.ids) for p, e in zip(pieces, self.library.encode_batch_fast(pieces, add_special_tokens=False))}

    def count(self, texts: list[str | None]) -> np.ndarray:
        if len(self.own) > REMEMBERED:
            self.own = {}
        every: list[str] = []
        ends, special = [0], []
        for text in texts:
            own, between = self.pieces(text)
            every += own
            ends.append(len(every))
            special.append(between)
        counts = self.frequent.find(piece_hashes(every))
        missed = np.flatnonzero(counts == 0)
        rare = [every[i] for i in missed.tolist()]
        self.own |= self.encode([p for p in set(rare) if p not in self.own])
        counts[missed] = np.fromiter(map(self.own.__getitem__, rare), np.int64, len(rare))
        total = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(total[ends]) + np.array(special, np.int64)


def frequent_pieces(docs: DataFrame, most: int = FREQUENT, sample: int = SAMPLE) -> list[str]:
    """The most frequent pre-tokens of a sample of texts."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    share = min(1.0, 2 * sample / max(1, docs.count()))
    split, met = regex.compile(PRE_TOKENS).findall, Counter()
    for r in texts.sample(share, seed=1).limit(sample).collect():
        met.update(split(r.text))
    return [p for p, _ in met.most_common(most) if len(p) <= 64]


def count_tokens(text: Column, tokenizer: str, frequent: list[str]) -> Column:
    """Number of tokens of a text column, special strings in a text included; 0 for NULL."""
    shared = share((tokenizer, Lengths(Counts(tokenizer).encode(frequent))))

    @F.arrow_udf("long")
    def counted(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = Counts(*shared())
        for texts in arrays:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counts.count(part.to_pylist()) for part in text_slices(texts, SLICE))]))

    return counted(text.cast("string"))


def document_lengths(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``LIMIT`` tokens."""
    docs, tokenizer = corpus_table(spark, data_dir, "documents"), read_tokenizer(path)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(F.col("text"), tokenizer, frequent_pieces(docs)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
