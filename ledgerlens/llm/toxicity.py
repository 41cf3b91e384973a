"""A learned toxicity score that also reads disguised words, such as "1d10t", "i d i o t" or "idiooot".

A disguised word is a noisy message: letters were replaced by signs that look like them, spread out, or repeated. A
lattice holds all letters that could have been meant, with the cost of each disguise. The most likely path through it,
under a model of three letters in a row that is counted over the whole corpus, is the restored word.

The score rests on words, and on their first ``STEM`` letters, which inflected forms share. Their log odds come from
labelled documents. A document's evidence is the sum of its strongest terms, and isotonic calibration turns that into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import nlargest
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .corpus import corpus_table, share, slices, text_slices
from .quality_classifier import isotonic

CUTOFF = 0.3
#: Labelled documents that the model learns from at most, chosen by a hash of their id, and terms that it keeps.
SAMPLE, TERMS = 20_000, 50_000
STEM = 4
#: A document's evidence is the sum of so many terms. A term's log odds are drawn to 0 by so many documents.
STRONGEST, PRIOR = 5, 10.0
#: Evidence is calibrated in so many steps per unit.
STEPS = 10
#: Pieces of text that a task remembers.
REMEMBERED = 500_000

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha())
#: Numbers of symbols: 0 between words, then the letters, then any other letter or digit.
SYMBOL = {c: i + 1 for i, c in enumerate(LETTERS)}
OTHER = len(LETTERS) + 1
SYMBOLS = OTHER + 1
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGNS = re.escape("".join(LOOKALIKES))
#: Log probability of each disguise.
REPLACED, REPEATED = -2.0, -1.5
#: Log probability that a sign between spread letters ends a word.
BREAK = -2.0
SINGLE = f"[{LETTERS}{SIGNS}]"
#: Four single characters or more with something between them.
SPREAD = re.compile(rf"(?<!\w){SINGLE}(?:[ ._*-]{{1,2}}{SINGLE}){{3,}}(?!\w)")
#: A letter next to a sign that looks like another, or a letter three times in a row.
DISGUISED = re.compile(rf"[{LETTERS}][{SIGNS}]|[{SIGNS}][{LETTERS}]|([{LETTERS}])\1\1")
REPEATS = re.compile(r"(.)\1\1")
WORD = re.compile(r"[^\W\d_]+")


def symbol_table() -> np.ndarray:
    """The symbol of each character up to U+024F; those above count as other letters."""
    return np.array([SYMBOL.get(chr(c), OTHER if chr(c).isalnum() else 0) for c in range(0x250)], np.int64)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = symbol_table(), np.zeros(SYMBOLS ** 3, np.int64)
        for batch in slices(batches):
            text = " ".join(["", *(t or "" for t in batch["text"].to_pylist()), ""]).lower()
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            own = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], OTHER)
            own = own[np.concatenate([[True], (own[1:] != 0) | (own[:-1] != 0)])]
            total += np.bincount((own[:-2] * SYMBOLS + own[1:-1]) * SYMBOLS + own[2:], minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["at", "n"])

    counts = np.zeros(SYMBOLS ** 3)
    for r in docs.select(F.col("text").cast("string")).mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] = r.n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Reader:
    """Restores disguised words by the most likely path through their lattice."""

    def __init__(self, counts: np.ndarray):
        # What follows two symbols is estimated with the help of what follows one, and that with the help of single ones.
        one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
        pairs = counts.sum(axis=0)
        two = (pairs + 5 * one) / (pairs.sum(axis=1, keepdims=True) + 5)
        self.log = np.log((counts + 5 * two) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)

    @staticmethod
    def lattice(text: str) -> Iterator[list[tuple[str, float]]]:
        """For each run of one character, the letters that could be meant and the cost."""
        for c, run in groupby(text):
            n = len(list(run))
            if c in SYMBOL:
                options = [(c, REPEATED * (n > 1)), (c * 2, REPEATED * (n > 2))][:n]
            else:
                options = [(x * k, REPLACED + REPEATED * (k < n)) for x in LOOKALIKES.get(c, "") for k in (1, 2)[:n]]
                options += [(c, BREAK), ("", 0.0)] if c in " ._*-" else [(c, 0.0)]
            yield options

    def restore(self, text: str) -> str:
        """The text most likely meant by lower-case ``text``."""
        log, between = self.log, 0
        best: dict[tuple[int, int], tuple[float, tuple]] = {(between, between): (0.0, ())}  # score, and the way there
        for options in [*self.lattice(text), [(" ", 0.0)]]:
            step: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, way) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for c in letters:
                        z = SYMBOL.get(c, OTHER if c.isalnum() else between)
                        if z or y:
                            total += float(log[x, y, z])
                            x, y = y, z
                    if (x, y) not in step or total > step[x, y][0]:
                        step[x, y] = (total, (letters, way))
            best = step
        way, parts = max(best.values(), key=lambda b: b[0])[1], []
        while way:
            letters, way = way
            parts.append(letters)
        return "".join(reversed(parts)).strip()


class Known(dict[str, dict[str, float] | None]):
    """What pieces of text weigh, worked out when first asked for."""

    def __init__(self, find: Callable[[str], dict[str, float]]):
        super().__init__()
        self.find = find

    def __missing__(self, piece: str) -> dict[str, float] | None:
        self[piece] = own = self.find(piece) or None
        return own


class Scorer:
    """Finds the words of texts, disguised ones restored, and adds up what they say."""

    def __init__(self, reader: Reader, odds: dict[str, tuple[int, int]] | None = None, sizes: tuple[int, int] = (0, 0)):
        """``odds``: clean and toxic documents with each term; ``sizes``: all of them."""
        self.reader, self.odds, self.sizes = reader, odds or {}, sizes
        self.known = Known(self.weights)

    def read(self, piece: str) -> tuple[str, ...]:
        """The words in a piece of text. A disguised piece is restored first; signs at its ends belong to the sentence."""
        core = piece.strip("!|+.,;:*-_ ")
        if core.isalpha() and not REPEATS.search(core):
            return (core,)
        return tuple(WORD.findall(self.reader.restore(core) if DISGUISED.search(core) or SPREAD.search(core) else piece))

    @staticmethod
    def pieces(text: str | None) -> set[str]:
        """A text's distinct pieces between spaces, and those whose letters are spread out."""
        text = (text or "").lower()
        pieces = set(text.split())
        pieces.update(m[0] for m in SPREAD.finditer(text))
        return pieces

    def distinct(self, text: str | None) -> set[str]:
        """All distinct words of a text."""
        return {w for piece in self.pieces(text) for w in self.read(piece)}

    def terms(self, text: str | None) -> list[str]:
        return list({t for w in self.distinct(text) for t in (w, w[:STEM])})

    def weight(self, key: str, label: int | None = None) -> float:
        """Log odds of a term, 0 at least. With ``label``, a document that was learned from doesn't count for itself."""
        if key not in self.odds:
            return 0.0
        shares = []
        for k, (seen, size) in enumerate(zip(self.odds[key], self.sizes)):
            own = int(k == label)
            shares.append((seen - own + PRIOR * size / sum(self.sizes)) / max(1, size - own))
        return max(0.0, float(np.log(shares[1] / shares[0])))

    def weights(self, piece: str) -> dict[str, float]:
        return {t: x for w in self.read(piece) for t in (w, w[:STEM]) if t in self.odds and (x := self.weight(t))}

    def evidence(self, text: str | None) -> float:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found: dict[str, float] = {}
        for own in filter(None, map(self.known.__getitem__, self.pieces(text))):
            found.update(own)
        return sum(nlargest(STRONGEST, found.values()))


def labelled_terms(docs: DataFrame, labels: DataFrame, learn: Column, reader: Reader, sample: int = SAMPLE) -> DataFrame:
    """``y`` and ``terms`` of up to ``sample`` labelled documents for which ``learn`` holds."""
    own = labels.where(learn).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("y")).dropna()
    some = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    shared = share(reader)

    @F.arrow_udf("array<string>")
    def terms(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared())
        for texts in arrays:
            yield pa.array([scorer.terms(t) for part in text_slices(texts) for t in part.to_pylist()], pa.list_(pa.string()))

    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(some), "doc_id").select("y", terms("text").alias("terms"))


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[Scorer, np.ndarray, np.ndarray]:
    """A scorer, and the probability of each amount of evidence as two arrays to interpolate.

    The letter model comes from all ``docs``; labels only from those rows of ``labels`` for which ``learn`` holds. A
    document with several labels counts as toxic if one of them says so.
    """
    reader = Reader(letter_counts(docs))
    rows = written(docs.sparkSession, labelled_terms(docs, labels, learn, reader), "toxicity-training")
    sizes = {r.y: r["count"] for r in rows.groupBy("y").count().collect()}
    if set(sizes) != {0, 1}:
        return Scorer(reader), np.array([0.0]), np.array([0.5 if not sizes else float(1 in sizes)])
    counts = rows.select("y", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("y").alias("toxic"), F.count("*").alias("every"))
    telling = F.col("toxic") * F.log(F.col("toxic") * F.lit(sum(sizes.values()) / sizes[1]) / F.col("every"))
    kept = counts.where("toxic >= 2").withColumn("telling", telling).where("telling > 0").orderBy(F.desc("telling"), "term").limit(TERMS)
    scorer = Scorer(reader, {r.term: (r.every - r.toxic, r.toxic) for r in kept.collect()}, (sizes[0], sizes[1]))
    shared = share(scorer)

    @F.arrow_udf("double")
    def evidence(terms: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = shared()
        for lists, labels_ in terms:
            yield pa.array([sum(nlargest(STRONGEST, (own.weight(t, y) for t in some)))
                            for some, y in zip(lists.to_pylist(), labels_.to_pylist())], pa.float64())

    seen = (rows.select(F.rint(evidence("terms", "y") * STEPS).alias("step"), "y").groupBy("step")
            .agg(F.sum("y").alias("p"), F.count("*").alias("n")).orderBy("step").collect())
    ends, shares = isotonic(*(np.array([r[k] for r in seen], float) for k in ("step", "p", "n")))
    return scorer, ends / STEPS, shares


def toxicity(text: Column, model: tuple[Scorer, np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic. A NULL or empty text gets that of a text without any evidence."""
    shared = share(model)

    @F.arrow_udf("double")
    def scored(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer, ends, shares = shared()
        for texts in arrays:
            yield pa.array(np.interp([scorer.evidence(t) for part in text_slices(texts) for t in part.to_pylist()], ends, shares))

    return scored(text.cast("string"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. Labels of a quarter of the ids, chosen by checksum, are never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs, corpus_table(spark, data_dir, "labels"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))
