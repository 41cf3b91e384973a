"""Language identification with a small convolutional network over bytes, trained and applied in numpy.

Filters of several widths run over windows of ``WINDOW`` bytes; each filter's highest response goes into a softmax over
the languages. A filter on bytes is a sum of table look-ups, one for each place under it, so no multiplication is needed
to apply it. All windows of a text vote with their log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import corpus_table, share, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: The network is fitted on so many documents of each language at most, chosen by a hash of their id, and on so many
#: windows of each.
SAMPLE, SAMPLE_WINDOWS = 500, 4
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """A text's bytes in lower case, as rows of ``WINDOW``; the last is filled up with zeros."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    out = np.zeros((-(-len(raw) // WINDOW), WINDOW), np.uint8)
    out.ravel()[:len(raw)] = raw
    return out


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class Network:
    """``tables[width][place]`` holds what each byte at that place adds to each filter."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pooled(self, x: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter, and a constant; on request, where each was."""
        best, at = [], []
        for w, table in zip(WIDTHS, self.tables):
            response = table[0][x[:, :WINDOW - w + 1]]
            for k in range(1, w):
                response += table[k][x[:, k:WINDOW - w + 1 + k]]
            best.append(response.max(axis=1))
            if places:
                at.append(response.argmax(axis=1))
        return np.concatenate([*best, np.ones((len(x), 1), np.float32)], axis=1), at

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        parts = []
        for i in range(0, len(x), 512):
            scores = np.tanh(self.pooled(x[i:i + 512])[0]) @ self.out
            scores -= scores.max(axis=1, keepdims=True)
            parts.append(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)))
        return np.concatenate(parts)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on the cross-entropy; rare languages weigh as much as frequent ones."""
        rng, values = np.random.default_rng(seed), [*self.tables, self.out]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        weight = (len(y) / len(self.languages) / np.maximum(1, np.bincount(y, minlength=len(self.languages))))[y]
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), 64):
                own = order[i:i + 64]
                pooled, at = self.pooled(x[own], places=True)
                active = np.tanh(pooled)
                scores = active @ self.out
                p = np.exp(scores - scores.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(own)), y[own]] -= 1
                p *= weight[own, None] / len(own)
                back = (p @ self.out.T * (1 - active ** 2)).astype(np.float32)
                slopes = []
                for n, (w, place) in enumerate(zip(WIDTHS, at)):
                    slope = np.zeros_like(self.tables[n])
                    for k in range(w):
                        byte = np.take_along_axis(x[own], place + k, axis=1)
                        np.add.at(slope[k], (byte, np.arange(FILTERS)), back[:, n * FILTERS:(n + 1) * FILTERS])
                    slopes.append(slope)
                step += 1
                for v, m, s, g in zip(values, first, second, [*slopes, active.T @ p]):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> list[dict]:
        """Language and its probability for each text; ``UNKNOWN`` with 0 for a text without any letter."""
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        out = [{"lang": UNKNOWN, "score": 0.0} for _ in texts]
        if known and self.languages:
            x = [windows(texts[i]) for i in known]
            starts = np.cumsum([0, *map(len, x[:-1])])
            votes = np.add.reduceat(self.log_probabilities(np.concatenate(x)), starts, axis=0)
            p = np.exp(votes - votes.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            for i, best, own in zip(known, p.argmax(axis=1), p):
                out[i] = {"lang": self.languages[best], "score": float(own[best])}
        return out


def train(docs: DataFrame, sample: int = SAMPLE) -> Network:
    """A network for all values of ``lang`` in ``docs``, fitted on a bounded sample of each."""
    known = docs.select(F.xxhash64("doc_id", "text").alias("draw"), F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    counts = known.groupBy("lang").count()
    # About twice as many are drawn by hash, copies count once, and those with the lowest hashes stay.
    chance = (F.col("draw").cast("double") / 2.0 ** 64 + 0.5) * F.col("count") < 2 * sample
    spread = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)),
                                          lambda i: (i * F.length("text") / SAMPLE_WINDOWS).cast("int") + 1))
    parts = F.transform(spread, lambda i: F.substr("text", i, F.lit(WINDOW)))
    drawn = known.join(F.broadcast(counts), "lang").where(chance).select("lang", "draw", parts.alias("parts")).groupBy("lang", "draw").agg(
        F.min("parts").alias("parts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    rows = (drawn.withColumn("place", place).where(F.col("place") <= sample)
            .select("lang", F.explode("parts").alias("part")).orderBy("lang", "part").collect())
    rows = [(r.lang, r.part) for r in rows if has_letter(r.part)]
    network = Network(sorted({lang for lang, _ in rows}))
    if rows:
        number = {lang: i for i, lang in enumerate(network.languages)}
        network.fit(np.stack([windows(part)[0] for _, part in rows]), np.array([number[lang] for lang, _ in rows]))
    return network


def identify(text: Column, network: Network) -> Column:
    """``lang`` and ``score`` of a text column, in one struct."""
    shared = share(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identified(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        own = shared()
        for texts in arrays:
            yield pa.array([p for part in text_slices(texts) for p in own.predict(part.to_pylist())], kind)

    return identified(text.cast("string"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A quarter of the ids, chosen by checksum, is never learned from."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), train(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
