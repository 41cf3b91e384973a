"""A learned quality score for documents.

Random Fourier features turn a ridge regression on document statistics into one with a Gaussian kernel. Its normal
equations are sums over rows, so every partition adds up its own and only those sums meet. Isotonic calibration then
turns the raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .corpus import corpus_table, slices

CUTOFF = 0.3
FEATURES = 256
RIDGE = 1e-3
#: Raw scores are calibrated in so many steps per unit.
STEPS = 500
#: Groups of bytes whose shares describe a text; what is left are the bytes of other scripts.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"#*$%&|<>", b"|",
               b"\"'()[]{}=_-+/\\@"]
GROUP_OF = np.stack([np.isin(np.arange(256), list(g)) for g in BYTE_GROUPS], axis=1).astype(np.float64)


def statistics(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language. An empty or NULL text is all zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return np.zeros(len(BYTE_GROUPS) + 8)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUP_OF / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, pairs = len(words), len(set(zip(words, words[1:])))
    return np.concatenate([np.sqrt(shares), [
        1.0, np.log1p(n), np.log1p(len(raw) / n), np.log1p(n / len(lines)), len(set(lines)) / len(lines),
        len(set(words)) / n ** 0.8, pairs / max(1, n - 1), np.log1p(max(map(len, words)))]])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.array([statistics(t) for t in batch["text"].to_pylist()])
            ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, x array<double>")


class Kernel:
    """Random Fourier features of standardised statistics, and a constant."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int = FEATURES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.w = rng.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.b = rng.uniform(0, 2 * np.pi, features)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ self.w + self.b) * np.sqrt(2 / len(self.b))
        return np.concatenate([z, np.ones((len(z), 1))], axis=1)


def matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def fit_ridge(train: DataFrame, kernel: Kernel, ridge: float = RIDGE) -> np.ndarray:
    """Weights from ``x`` to ``y``. Each partition returns one row for each row of its normal equations."""
    size = len(kernel.b) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                z = kernel(matrix(batch["x"]))
                total += z.T @ np.concatenate([z, batch["y"].to_numpy(zero_copy_only=False)[:, None]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total))], ["i", "sums"])

    rows = (train.select("x", F.col("y").cast("double")).mapInArrow(sums, "i int, sums array<double>")
            .select("i", F.posexplode("sums").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
            .groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "value"))).alias("row")).select("i", "row.value").collect())
    both = np.zeros((size, size + 1))
    for r in rows:
        both[r.i] = r.value
    return np.linalg.solve(both[:, :-1] + ridge * max(1.0, both[-1, -2]) * np.eye(size), both[:, -1])


def isotonic(score: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing share of positives by score: neighbours in the wrong order are pooled. One positive and one
    negative case are added to the whole, so no share is 0 or 1."""
    blocks: list[list[float]] = []
    for s, p, n in zip(score, positive, count):
        blocks.append([p, n, s, s])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            p, n, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2], high]
    ends = np.array([e for b in blocks for e in (b[2], b[3])])
    return ends, np.array([(b[0] + 0.5) / (b[1] + 1) for b in blocks for _ in range(2)])


def score(kernel: Kernel, weights: np.ndarray, x: Column) -> Column:
    @F.arrow_udf("double")
    def scored(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield pa.array(kernel(matrix(array)) @ weights if len(array) else np.zeros(0))

    return scored(x)


def fit_and_score(described: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``described`` with ``score``, the likelihood that ``labels.quality`` is 1, learned where ``learn`` holds.

    A document with several labels counts as good if one of them says so. Without any labelled row, every score is 0.5.
    """
    own = labels.groupBy("doc_id").agg(F.max("quality").cast("double").alias("y")).dropna()
    train = written(described.sparkSession, described.where(learn).join(own, "doc_id").select("x", "y"), "quality-training")
    moments = train.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("i").collect()
    if not moments:
        return described.withColumn("score", F.lit(0.5))
    kernel = Kernel(np.array([r.m for r in moments]), np.array([max(r.s, 1e-3) for r in moments]))
    weights = fit_ridge(train, kernel)
    step = F.rint(score(kernel, weights, F.col("x")) * STEPS)
    step = F.greatest(F.least(step, F.lit(2.0 * STEPS)), F.lit(-1.0 * STEPS))
    seen = train.select(step.alias("step"), "y").groupBy("step").agg(F.sum("y").alias("p"), F.count("*").alias("n")).orderBy("step").collect()
    ends, shares = isotonic(*(np.array([r[k] for r in seen], float) for k in ("step", "p", "n")))

    @F.arrow_udf("double")
    def calibrated(steps: pa.Array) -> pa.Array:
        return pa.array(np.interp(steps.to_numpy(zero_copy_only=False), ends, shares))

    return described.withColumn("score", calibrated(step))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A fifth of the ids, chosen by checksum, is never learned from."""
    described = written(spark, describe(corpus_table(spark, data_dir, "documents")), "document-statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = fit_and_score(described, corpus_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
