"""Byte-level BPE: texts to token ids and back, with numpy matrices instead of a tokenizer library.

A text is split into pre-tokens, and each distinct one is encoded once. Pre-tokens of similar length fill a padded
matrix, one to a row. In every round each row merges its leftmost pair of lowest rank; rows without a pair to merge
leave the matrix, and the others shrink by a column.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .corpus import corpus_table, share, slices, text_slices

#: Contractions, words, numbers, other signs, and white space, the last of which goes to the word after it.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def ranges(kind: str) -> str:
    """The characters of a Unicode property up to U+FFFF, as ranges within brackets."""
    found = regex.finditer(rf"\p{{{kind}}}+", "".join(map(chr, range(1 << 16))))
    return "".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in found)


LETTER, NUMBER, BLANK = map(ranges, ("L", "N", "White_Space"))
#: The same for texts without characters above U+FFFF. ``re`` takes half the time of ``regex``, but has no properties.
COMMON_PRE_TOKENS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{BLANK}{LETTER}{NUMBER}]+"
                     rf"|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
ABOVE = "[\U00010000-\U0010ffff]"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NONE = np.int32(2**31 - 1)
#: Longer pre-tokens are merged one at a time, with a heap.
WIDEST = 256
#: Bytes of text that are encoded at once, and of pre-tokens that are merged side by side.
SLICE, CELLS = 1 << 20, 1 << 18
#: Pre-tokens that a task remembers.
CACHE = 100_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file with a base64 token and its rank on each line."""
    if "://" in path:
        lines = spark.sparkContext.binaryFiles(path).values().first().splitlines()
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Vocabulary:
    """The ranks as arrays: the bytes of each token, and a hash table from pairs of tokens to the token they make."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.known = np.array([bool(t) for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        left, made = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slot = self.slot(left)
        while len(left):  # one key takes each free slot, the others move on
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            taken = free[first]
            self.keys[slot[taken]], self.values[slot[taken]] = left[taken], made[taken]
            rest = np.ones(len(left), bool)
            rest[taken] = False
            left, made, slot = left[rest], made[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, which is also the pair's rank; ``NONE`` where there is none."""
        key = (left.astype(np.int64) << 32 | right).ravel()
        slot, out = self.slot(key), np.full(key.shape, NONE, np.int32)
        found, open_ = self.keys[slot], np.arange(len(key))
        while len(open_):
            hit = found == key[open_]
            out[open_[hit]] = self.values[slot[hit]]
            on = ~hit & (found != -1)
            open_, slot = open_[on], (slot[on] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot]
        return out.reshape(left.shape)

    def merge_rows(self, pieces: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of up to ``width`` bytes side by side; yields row numbers with their tokens as they finish."""
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        row, length = np.arange(len(pieces)), np.array([len(p) for p in pieces])
        tokens = self.of_byte[raw]
        rank = np.where(np.arange(1, width) < length[:, None], self.merged(tokens[:, :-1], tokens[:, 1:]), NONE)
        while len(row):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(row), np.int64)
            best = rank[np.arange(len(row)), at] if rank.shape[1] else np.full(len(row), NONE)
            live = best != NONE
            for n in np.unique(length[~live]):
                done = ~live & (length == n)
                yield row[done], tokens[done, :n]
            row, length, tokens, rank, at, best = row[live], length[live] - 1, tokens[live], rank[live], at[live], best[live]
            if not len(row):
                return
            every, column = np.arange(len(row)), np.arange(tokens.shape[1] - 1)
            tokens[every, at] = best
            tokens = np.take_along_axis(tokens, column + (column > at[:, None]), axis=1)
            column = column[:-1]
            rank = np.take_along_axis(rank, column + (column >= at[:, None]), axis=1)
            before, after = at > 0, at + 1 < length
            i, j = every[before], at[before]
            rank[i, j - 1] = self.merged(tokens[i, j - 1], tokens[i, j])
            i, j = every[after], at[after]
            rank[i, j] = self.merged(tokens[i, j], tokens[i, j + 1])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in time n log n."""
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)]
        first = self.merged(tokens[:-1], tokens[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first != NONE)]
        heapq.heapify(heap)
        part, after, before = tokens.tolist(), list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        rank: dict[int, int] = {i: r for r, i in heap}
        while heap:
            r, i = heapq.heappop(heap)
            if rank.get(i) != r:
                continue
            gone, part[i] = after[i], r
            rank.pop(gone, None)
            rank.pop(i)
            after[i], part[gone] = after[gone], -1
            if after[i] < len(part):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(part):
                    new = self.ranks.get(self.token(part[k]) + self.token(part[after[k]]))
                    rank.pop(k, None)
                    if new is not None:
                        rank[k] = new
                        heapq.heappush(heap, (new, k))
        return np.array([t for t in part if t >= 0], np.int32)

    def token(self, rank: int) -> bytes:
        return self.bytes[self.starts[rank]:self.starts[rank] + self.lengths[rank]].tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the number of each piece's ids."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        buckets: dict[int, list[int]] = {}
        whole = [(i, r) for i, p in enumerate(pieces) if (r := self.ranks.get(p)) is not None]
        if whole:
            found.append((np.array([i for i, _ in whole]), np.array([[r] for _, r in whole], np.int32)))
        for i, p in enumerate(pieces):
            if p not in self.ranks:
                buckets.setdefault((len(p) - 1).bit_length(), []).append(i)
        for size, own in buckets.items():
            if 1 << size > WIDEST:
                found += [(np.array([i]), self.merge_long(pieces[i])[None]) for i in own]
                continue
            for at in range(0, len(own), CELLS >> size):
                rows = np.array(own[at:at + (CELLS >> size)])
                found += [(rows[done], ids) for done, ids in self.merge_rows([pieces[i] for i in rows], 1 << size)]
        counts = np.zeros(len(pieces), np.int64)
        for rows, ids in found:
            counts[rows] = ids.shape[1]
        starts, flat = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int32)
        for rows, ids in found:
            flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return flat, counts


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes texts and remembers the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.above, self.split, self.split_any = re.compile(ABOVE).search, re.compile(COMMON_PRE_TOKENS).findall, regex.compile(PRE_TOKENS).findall
        self.index: dict[str, int] = defaultdict(count().__next__)  # numbers each new pre-token
        self.ids, self.starts, self.counts, self.uses = np.zeros(0, np.int32), *np.zeros((3, 0), np.int64)

    def forget(self) -> None:
        """Keep the pre-tokens that were met most often, half as many as fit."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:CACHE // 2])
        names = list(self.index)
        self.index = defaultdict(count(len(kept)).__next__, {names[i]: n for n, i in enumerate(kept.tolist())})
        self.ids, self.counts, self.uses = self.ids[spread(self.starts[kept], self.counts[kept])], self.counts[kept], self.uses[kept]
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of each text's ids."""
        if len(self.index) > CACHE:
            self.forget()
        pieces: list[str] = []
        ends = []
        for text in texts:
            if text:
                pieces += self.split_any(text) if self.above(text) else self.split(text)
            ends.append(len(pieces))
        known = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        if len(self.index) > known:
            new = list(islice(reversed(self.index), len(self.index) - known))[::-1]
            ids, counts = self.vocabulary.encode_pieces([p.encode() for p in new])
            self.starts = np.concatenate([self.starts, np.cumsum(counts) - counts + len(self.ids)])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.uses += np.bincount(at, minlength=len(self.uses))
        counts = self.counts[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[spread(self.starts[at], counts)], np.diff(total[[0, *ends]])


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column as an array of ints; a NULL text has none."""
    shared = share(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared())
        for array in arrays:
            parts = []
            for part in text_slices(array, SLICE):
                flat, counts = encoder.encode(part.to_pylist())
                parts.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(flat)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text.cast("string"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of token ids stands for; NULL for NULL. An unknown id is an error."""
    shared = share(vocabulary)

    @F.arrow_udf("binary")
    def text(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared()
        for array in arrays:
            parts = []
            for at in range(0, len(array), 256):
                part = array.slice(at, 256)
                flat = part.flatten().to_numpy(zero_copy_only=False)
                if len(flat) and not (0 <= flat.min() and flat.max() < len(own.known) and own.known[flat].all()):
                    raise ValueError("token id outside the vocabulary")
                lengths = own.lengths[flat]
                sizes = np.concatenate([[0], np.cumsum(lengths)])
                ends = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(part), 0).to_numpy(zero_copy_only=False))])
                raw = own.bytes[spread(own.starts[flat], lengths)].tobytes()
                bounds = sizes[ends.astype(np.int64)].tolist()
                parts += [raw[a:b] if ok else None for a, b, ok in zip(bounds, bounds[1:], part.is_valid().to_pylist())]
            yield pa.array(parts, pa.binary())

    return text(ids.cast("array<int>"))


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Size and digests of every document's token ids, and of the bytes they decode to, to compare corpora by."""
    vocabulary = Vocabulary(read_ranks(spark, vocabulary_path(path)))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def add_tokens(spark: SparkSession, docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``; columns of these names are replaced.

    Rows leave a task slice by slice, so that it never holds the ids of many texts.
    """
    own = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "n_tokens")])
    names, shared = own.columns, share(Vocabulary(read_ranks(spark, vocabulary_path(path))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared())
        for batch in slices(batches, size=SLICE):
            flat, counts = encoder.encode(batch["text"].to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(counts)], [*names, "token_ids", "n_tokens"])

    kind = T.StructType([*own.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())])
    return own.mapInArrow(run, kind)
