"""Stretches of text that repeat themselves: the same few words, or the same paragraph, again and again.

A run is a stretch of words that repeats with some period, holds it twice at least, and can't be extended. Every run
with period ``q`` covers a place whose number is a multiple of ``q`` and whose word returns ``q`` words later. So those
places are tried for every ``q``, which makes n log n places in a text of n words.

How far two places agree is answered from an index. It sorts only the suffixes at the places of a difference cover: for
any two places there is a distance below ``CYCLE`` at which both lie in the cover. That many words are compared one by
one, and the rest is the smallest common prefix between two neighbours in the sorted order. The index covers all texts
of a slice at once; its size is n log n of the slice, or of a single longer text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .byte_bpe import spread
from .corpus import cuts
from .range_minimum import RangeMinimum

#: The shortest run that counts, in words.
MIN_LENGTH = 12
#: Places that are tried at once, and text that is indexed at once.
PLACES, SLICE = 1 << 19, 1 << 20
#: Every difference between two places occurs between two members of the cover, modulo ``CYCLE``.
CYCLE, COVER = 7, (0, 1, 3)
#: For two places modulo ``CYCLE``, the distance after which both are in the cover.
TO_COVER = np.array([[next(d for d in range(CYCLE) if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER)
                      for j in range(CYCLE)] for i in range(CYCLE)])


class CommonPrefixes:
    """How many words two places of a sequence have in common.

    ``words`` are numbers from 0; the last one must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(CYCLE, -1)])
        places = np.flatnonzero(np.isin(np.arange(len(words)) % CYCLE, COVER))
        self.number = np.full(len(words), -1)
        self.number[places] = np.arange(len(places))
        levels = [self.blocks(places, int(words.max()) + 2)]
        step = CYCLE
        while levels[-1].max() + 1 < len(places):  # sort by twice as many words, until all suffixes differ
            after = places + step
            inside = after < len(words)
            second = np.zeros(len(places), np.int64)
            second[inside] = levels[-1][self.number[after[inside]]] + 1
            levels.append(np.unique(levels[-1] * (len(places) + 1) + second, return_inverse=True)[1])
            step *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        self.lowest = RangeMinimum(self.neighbours(places[order[:-1]], places[order[1:]], levels))

    def blocks(self, places: np.ndarray, letters: int) -> np.ndarray:
        """Ranks of the ``CYCLE`` words from each place, as many words at once as fit into a number."""
        rank, at = np.zeros(len(places), np.int64), 0
        bits, room = letters.bit_length(), 63 - len(places).bit_length()
        while at < CYCLE:
            for _ in range(max(1, min(room // bits, CYCLE - at))):
                rank = rank << bits | (self.words[places + at] + 1)
                at += 1
            rank = np.unique(rank, return_inverse=True)[1]
        return rank

    def neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of places of the cover, from the ranks of ever shorter blocks."""
        start = a
        for k in range(len(levels) - 1, -1, -1):
            same = levels[k][self.number[a]] == levels[k][self.number[b]]
            a, b = a + same * (CYCLE << k), b + same * (CYCLE << k)
        return a - start + self.compared(a, b, np.full(len(a), CYCLE))

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words, up to ``most``, word by word."""
        common, on = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(CYCLE):
            on = on & (k < most)
            if not on.any():
                break
            on[on] = self.words[a[on] + k] == self.words[b[on] + k]
            common += on
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        away = TO_COVER[a % CYCLE, b % CYCLE]
        common = self.compared(a, b, away)
        on = np.flatnonzero(common == away)
        one, two = (self.rank[self.number[x[on] + away[on]]] for x in (a, b))
        common[on] += self.lowest(np.minimum(one, two), np.maximum(one, two))
        return common


def grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places to try: the place, the period, and the start of the text. ``PLACES`` at a time, or one text and period."""
    periods = sizes // 2
    text, period = np.repeat(np.arange(len(sizes)), periods), spread(np.ones(len(sizes), np.int64), periods)
    many = (sizes[text] - 1) // period
    ends = np.cumsum(many)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES, "right")))
        own = slice(at, to)
        q, first = np.repeat(period[own], many[own]), np.repeat(starts[text[own]], many[own])
        yield first + q * spread(np.zeros(to - at, np.int64), many[own]), q, first
        at = to


def runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of several texts, as rows of start, length and smallest period, in order.

    Each text has its ``sizes`` words from its place in ``starts``, and after them a word that occurs nowhere else.
    """
    common = None
    found = [np.zeros((0, 3), np.int64)]
    long = sizes >= max(2, min_length)
    for i, q, first in grid(starts[long], sizes[long]):
        same = words[i] == words[i + q]
        if not same.any():
            continue
        common = common or CommonPrefixes(words)
        i, q, first = i[same], q[same], first[same]
        ahead = common(i, i + q)
        # So many places in a row must return q words later. Those that are missing ahead must lie before this one.
        needed = np.maximum(min_length, 2 * q) - q
        before = i + ahead - needed
        enough = ahead >= needed
        open_ = np.flatnonzero(~enough & (before >= first))
        enough[open_] = common(before[open_], before[open_] + q[open_]) >= i[open_] - before[open_]
        i, q, low, end = i[enough], q[enough], first[enough], (i + ahead)[enough]
        _, one = np.unique(q * (len(words) + 1) + end, return_index=True)
        i, q, low, end = i[one], q[one], low[one], end[one]
        high = i.copy()
        while (on := np.flatnonzero(low < high)).size:  # halve the range that holds the start
            middle = (low[on] + high[on]) // 2
            fits = common(middle, middle + q[on]) >= i[on] - middle
            high[on[fits]], low[on[~fits]] = middle[fits], middle[~fits] + 1
        found.append(np.stack([high, end + q - high, q], axis=1))
    every = np.concatenate(found)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # A multiple of a run's period gives the same stretch again.
    new = np.ones(len(every), bool)
    new[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    every = every[new]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


RUNS = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def collapse(texts: list[bytes | None], min_length: int = MIN_LENGTH) -> pa.StructArray:
    """See ``find_runs``."""
    number: dict[bytes | int, int] = defaultdict(count().__next__)
    split = [(t or b"").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    each = chain.from_iterable(chain(own, (i,)) for i, own in enumerate(split))
    words = np.fromiter(map(number.__getitem__, each), np.int64, int(sizes.sum()) + len(sizes))
    found = runs(words, starts, sizes, min_length)
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change) == 0
    collapsed = [b" ".join(own if kept[a:a + len(own)].all() else compress(own, kept[a:a + len(own)].tolist()))
                 for own, a in zip(split, starts.tolist())]
    spans = pa.StructArray.from_arrays([pa.array(found[:, 0] - starts[text]), pa.array(found[:, 1]), pa.array(found[:, 2])], ["start", "length", "period"])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds), spans), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      ["n_words", "runs", "collapsed"])


def find_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The runs of a text column: ``n_words``, ``runs`` and ``collapsed``.

    Words end at ASCII white space and are numbered from 0. ``runs`` lists start, length and smallest period of each run
    of ``min_length`` words or more, by start, then period. ``collapsed`` is the text with one period of each run left,
    its words joined by single spaces. A NULL or empty text has no words, no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(RUNS)
    def found(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            parts = [collapse(texts.slice(start, n).cast(pa.binary()).to_pylist(), min_length) for start, n in cuts(texts, SLICE)]
            yield pa.concat_arrays(parts) if parts else collapse([])

    return found(text.cast("string"))
