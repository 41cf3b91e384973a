"""Passages of benchmark items in documents, so that a model isn't trained on its own test.

A document is read through windows as long as each benchmark item. Windows and items get SimHash fingerprints; an index
over four blocks of the fingerprint finds every item within ``RADIUS`` bits of a window, and what it finds is verified
by the exact similarity of weighted five-word shingles: the weight both share, divided by the weight that either has. A
shingle weighs as much as its words have characters, since long words tell more than short ones.

A window can't reach the similarity if too little of its weight lies in shingles of any benchmark item. Fingerprints are
made of the other windows only, which loses no match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .corpus import corpus_table, share, text_slices

SHINGLE = 5
SIMILARITY = 0.8
#: Texts with a shingle similarity of 0.8 differ in 10 of 64 bits on average, and hardly ever in more than this.
RADIUS = 15
#: Text of the benchmark items that one broadcast index holds; a larger benchmark is searched index by index, so that no
#: task holds two of them.
INDEX_BYTES = 16 << 20
LEAK = "struct<item_id:string,start:int,end:int,similarity:double>"
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
BLANK = bytes.maketrans(BREAKS, b" " * len(BREAKS))
WORDS = re.compile("[^" + re.escape(BREAKS.decode()) + "]+")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: For each byte value, its eight bits as eight one-byte lanes of a 64-bit number.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def flips(most: int) -> np.ndarray:
    """All changes of up to ``most`` bits among 16."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(16), n)], np.int64)


#: Of four blocks of 16 bits, one differs in no more than RADIUS / 4 bits. The index holds every item under the values
#: one bit away, and a window looks up the rest of the way, which needs far fewer steps than going it from one side.
STORED, PROBED = flips(1), flips(RADIUS // 4 - 1)


def word_list(text: str | None) -> list[bytes]:
    """Lower-case words; only ASCII signs and white space separate them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANK).split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE`` words; fewer words are one run."""
    if not words:
        return np.zeros(0, np.uint64)
    n, size = max(1, len(words) - SHINGLE + 1), min(SHINGLE, len(words))
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i:i + n]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def weights(words: list[bytes]) -> np.ndarray:
    lengths = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    size = min(SHINGLE, len(words))
    return lengths[size:] - lengths[:-size]


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``size`` hashes from each start. Eight bits are summed at once, up to 255 hashes at a time."""
    lanes = np.concatenate([np.zeros((1, 8), np.uint64), np.cumsum(LANES[hashes.view(np.uint8).reshape(-1, 8)], axis=0, dtype=np.uint64)])
    counts = np.zeros((len(starts), 64), np.int32)
    for at in range(0, size, 255):
        part = lanes[starts + min(size, at + 255)] - lanes[starts + at]
        counts += part.view(np.uint8)
    return np.packbits(counts * 2 > size, axis=1, bitorder="little").view(np.uint64)[:, 0]


class ItemIndex:
    """Benchmark items by shingle and by fingerprint block. An item of fewer than ``SHINGLE`` words is one shingle, which
    only a text of the same few words has: inside longer texts, such phrases mean nothing. An item without words is held
    by none."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names, self.shingles, prints = [], [], []
        for name, text in items:
            words = word_list(text)
            own = shingles(words)
            if len(own):
                total: Counter[int] = Counter()
                for h, w in zip(own.tolist(), weights(words).tolist()):
                    total[h] += w
                self.names.append(name)
                self.shingles.append((len(own), total))
                prints.append(window_fingerprints(own, np.zeros(1, np.int64), len(own))[0])
        self.prints = np.array(prints, np.uint64)
        self.known = np.unique(np.array([h for _, s in self.shingles for h in s], np.uint64))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True
        self.sizes = sorted({n for n, _ in self.shingles})
        self.lengths = np.array([n for n, _ in self.shingles], np.int64)
        blocks = self.prints.view(np.uint16).reshape(-1, 4).astype(np.int64)
        self.items, self.bounds = [], []
        for k in range(4):
            stored = (blocks[:, k, None] ^ STORED).ravel()
            self.items.append(np.argsort(stored, kind="stable") // len(STORED))
            self.bounds.append(np.concatenate([[0], np.cumsum(np.bincount(stored, minlength=1 << 16))]))

    def near(self, prints: np.ndarray, sizes: np.ndarray, longest: int) -> np.ndarray:
        """Windows and items of the same size whose fingerprints are within ``RADIUS`` bits, as rows of two numbers.

        In a text of ``longest`` shingles, that is also the size of longer items.
        """
        blocks, found = prints.view(np.uint16).reshape(-1, 4).astype(np.int64), []
        for k in range(4):
            probe = blocks[:, k, None] ^ PROBED
            low, high = self.bounds[k][probe], self.bounds[k][probe + 1]
            window, j = np.nonzero(high > low)
            counts = high[window, j] - low[window, j]
            ends = np.cumsum(counts)
            at = np.repeat(low[window, j] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
            window, item = np.repeat(window, counts), self.items[k][at]
            fits = np.minimum(self.lengths[item], longest) == sizes[window]
            window, item = window[fits], item[fits]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            found.append(np.stack([window[close], item[close]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, text: str | None) -> list[dict]:
        """Each item that a text holds, with its most similar window; of equal ones, the first."""
        if not self.names:
            return []
        words = word_list(text)
        own = shingles(words)
        hit = self.filter[own >> np.uint64(44)]
        if not hit.any():
            return []
        some = own[hit]
        hit[hit] = self.known[np.minimum(np.searchsorted(self.known, some), len(self.known) - 1)] == some
        if not hit.any():
            return []
        weight = weights(words)
        every, shared = (np.concatenate([[0], np.cumsum(x)]) for x in (weight, weight * hit))
        best: dict[int, tuple[float, int, int]] = {}
        for starts, sizes in self.windows(every, shared):
            prints = np.concatenate([window_fingerprints(own[some[0]:some[-1] + size], some - some[0], size)
                                     for size in np.unique(sizes) for some in [starts[sizes == size]]])
            for w, item in self.near(prints, sizes, len(own)).tolist():
                start, end = int(starts[w]), int(starts[w] + sizes[w])
                s = self.similarity(own[start:end], weight[start:end], item)
                if s >= SIMILARITY and s > best.get(item, (0.0,))[0]:
                    best[item] = (s, start, end + SHINGLE - 1)
        if not best:
            return []
        places = [m.span() for m in WORDS.finditer(text or "")]
        return [{"item_id": self.names[i], "start": places[a][0], "end": places[min(b, len(places)) - 1][1], "similarity": s}
                for i, (s, a, b) in sorted(best.items())]

    def windows(self, every: np.ndarray, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and sizes of the windows that can be similar to an item, by size, a bounded number at a time.

        ``every`` and ``shared`` are running sums of the weight of all shingles, and of those that an item has.
        """
        starts, sizes, held = [], [], 0
        for size in dict.fromkeys(min(s, len(every) - 1) for s in self.sizes):
            able = np.flatnonzero(shared[size:] - shared[:-size] >= SIMILARITY * (every[size:] - every[:-size]))
            for at in range(0, len(able), 1024):
                starts.append(able[at:at + 1024])
                sizes.append(np.full(len(starts[-1]), size))
                held += len(starts[-1])
                if held >= 1024:
                    yield np.concatenate(starts), np.concatenate(sizes)
                    starts, sizes, held = [], [], 0
        if held:
            yield np.concatenate(starts), np.concatenate(sizes)

    def similarity(self, hashes: np.ndarray, weight: np.ndarray, item: int) -> float:
        window: Counter[int] = Counter()
        for h, w in zip(hashes.tolist(), weight.tolist()):
            window[h] += w
        other = self.shingles[item][1]
        both = sum(min(w, other[h]) for h, w in window.items() if h in other)
        return both / (window.total() + other.total() - both)


def item_indexes(items: DataFrame, size: int = INDEX_BYTES) -> Iterator[Callable[[], ItemIndex]]:
    """Broadcast indexes over ``items`` (``item_id``, ``text``), each over about ``size`` bytes of their text. Items with a
    NULL are left out."""
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna().distinct()
    every = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-every // size) or 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield share(ItemIndex([tuple(r) for r in own]))


def search(text: Column, index: Callable[[], ItemIndex]) -> Column:
    """The items of one index that a text column holds: an array of item, span in characters, and similarity. A NULL text
    holds nothing."""
    @F.arrow_udf(f"array<{LEAK}>")
    def leaks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())]))
        own = index()
        for texts in arrays:
            yield pa.array([own.leaks(t) for some in text_slices(texts) for t in some.to_pylist()], kind)

    return leaks(text.cast("string"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = INDEX_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``similarity`` for every document of ``docs`` and item that it holds."""
    found = [docs.select("doc_id", F.inline(search(F.col("text"), index))) for index in item_indexes(items, size)]
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the passage and the similarity."""
    found = find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.withColumn("item_id", F.col("item_id").cast("long"))


def drop_leaking(docs: DataFrame, items: DataFrame, size: int = INDEX_BYTES) -> DataFrame:
    """The documents that hold no benchmark item. What one index leaves is written before the next one searches it."""
    clean = None
    for index in item_indexes(items, size):
        docs = docs if clean is None else written(docs.sparkSession, clean, "searched-documents")
        clean = docs.where(F.size(search(F.col("text"), index)) == 0)
    return clean
