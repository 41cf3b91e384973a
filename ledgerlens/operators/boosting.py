"""Boosted regression trees over many rows.

The values of a feature fall into at most 64 bins, so a row takes a byte per feature and stays in memory. To split all
nodes of a level, a tree needs only the count and the sum of the errors by node, feature and bin. Each task adds them up
over its rows, and only these sums leave it. Of two children, only the smaller one is added up; the other has the rest of
their parent's sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 64
ALL_LEFT = 255  # as a node's last bin on the left: it isn't split
BATCHES = 8  # Arrow batches that make a block of rows
SLICE = 1 << 14  # rows that are added up at once, few enough for the processor's cache
REFRESH = 5  # trees after which the errors that they leave are stored


def _places(columns: np.ndarray, feature: np.ndarray, limit: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches, counted from the left of its level. Rows up to a node's limit go left."""
    place = np.zeros(columns.shape[1], np.uint8)
    for level in range(levels):
        right = np.zeros(len(place), bool)
        for k in range(2 ** level):
            node = 2 ** level - 1 + k
            right |= (place == k) & ~(columns[feature[node]] <= limit[node])
        place = 2 * place + right
    return place


@dataclass
class BoostedTrees:
    """Fitted trees, a row of each array for a tree.

    The children of node k are 2k+1 and 2k+2. ``feature`` and ``threshold`` belong to the inner nodes, ``value`` to the
    leaves. A prediction is the sum of the values of the leaves that a row reaches.
    """

    features: list[str]
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    importances: np.ndarray

    def predict(self) -> Column:
        """The prediction as a column, for any rows with the features. A missing value goes right."""
        feature, threshold, value = self.feature, self.threshold, self.value
        levels = value.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            x = np.array([c.to_numpy(float) for c in columns])
            return pd.Series(sum(v[_places(x, f, t, levels)] for f, t, v in zip(feature, threshold, value)))

        return predicted(*[F.col(c).cast("double") for c in self.features])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature importances as two small tables below ``path``."""
        spark.createDataFrame(list(zip(self.features, self.importances.tolist())), "feature string, importance double").write.mode(
            "overwrite").parquet(f"{path}/feature_importances")
        trees = zip(range(len(self.value)), self.feature.tolist(), self.threshold.tolist(), self.value.tolist())
        spark.createDataFrame(list(trees), "tree int, feature array<int>, threshold array<double>, value array<double>").coalesce(
            1).write.mode("overwrite").parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: list[str]) -> BoostedTrees:
        """A saved model. ``features`` gives the order of the features it was fitted with."""
        trees = spark.read.parquet(f"{path}/model").orderBy("tree").collect()
        weight = {r.feature: r.importance for r in spark.read.parquet(f"{path}/feature_importances").collect()}
        return cls(features, *[np.array([r[c] for r in trees]) for c in ("feature", "threshold", "value")],
                   np.array([weight[f] for f in features]))


def _packed(rows: DataFrame, features: list[str], label: str, limits: list[np.ndarray]) -> DataFrame:
    """Blocks of rows: the bin of every feature, and the label."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, BATCHES):
            *columns, y = [c.to_numpy() for c in pa.Table.from_batches(some).columns]
            bins = np.array([np.searchsorted(limit, c) for limit, c in zip(limits, columns)], np.uint8)
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "label": [y.tobytes()]})

    x = rows.select(*[F.col(c).cast("double") for c in [*features, label]])
    return x.mapInArrow(pack, "bins binary, label binary").withColumn("id", F.monotonically_increasing_id())


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, trees: int, depth: int = 5, step: float = 0.05,
                      sampled: float = 0.8, seed: int = 0) -> BoostedTrees:
    """Boosted trees for the squared error, each grown on a new random share ``sampled`` of the rows.

    The first tree predicts the label. Each later one predicts the error's gradient, which is twice what the trees before
    it leave, and adds ``step`` times that. ``rows`` must hold no NULLs; it is read twice.
    """
    spark, inner = rows.sparkSession, 2 ** depth - 1
    found = rows.select(*[F.col(c).cast("double") for c in features]).approxQuantile(features, [i / BINS for i in range(1, BINS)], 0.001)
    limits = [np.unique(x) for x in found]
    if not all(map(len, limits)):
        raise ValueError("no rows to learn from")

    def block(row) -> tuple[int, np.ndarray, np.ndarray]:
        return row.id, np.frombuffer(row.bins, np.uint8).reshape(len(features), -1), np.frombuffer(row.label)

    packed = _packed(rows, features, label, limits).repartition(spark.sparkContext.defaultParallelism).rdd.map(block).persist(
        StorageLevel.MEMORY_AND_DISK)
    feature, limit = np.zeros((trees, inner), int), np.full((trees, inner), ALL_LEFT, np.uint8)
    value, importances = np.zeros((trees, inner + 1)), np.zeros(len(features))

    def without(start: int, end: int):
        """Takes the predictions of some trees off the errors of rows."""
        own = list(zip(feature[start:end], limit[start:end], value[start:end]))
        return lambda bins, error: error - sum(v[_places(bins, f, t, depth)] for f, t, v in own)

    def stored(start: int, end: int):
        """The same for whole blocks, slice by slice."""
        rest = without(start, end)
        return lambda b: (b[0], b[1], np.concatenate([rest(b[1][:, i:i + SLICE], b[2][i:i + SLICE]) for i in range(0, len(b[2]), SLICE)]))

    def sums(errors, start: int, tree: int, level: int, added: np.ndarray) -> np.ndarray:
        """Count and sum of the errors by feature, node of the level, and bin; zero for nodes that aren't ``added``."""
        rest, f, t, size = without(start, tree), feature[tree].copy(), limit[tree].copy(), BINS * 2 ** level

        def add(blocks):
            total = np.zeros((2, len(features), size))
            for number, bins, error in blocks:
                drawn = np.random.default_rng([seed, tree, number]).random(len(error), np.float32) < sampled
                for start in range(0, len(error), SLICE):
                    some = slice(start, start + SLICE)
                    place = _places(bins[:, some], f, t, level)
                    own = np.flatnonzero(drawn[some] & added[place])
                    slot, left = place[own] * np.int64(BINS), rest(bins[:, some], error[some])[own]
                    for i, column in enumerate(bins[:, some]):
                        at = slot + column[own]
                        total[0, i] += np.bincount(at, minlength=size)
                        total[1, i] += np.bincount(at, left, size)
            yield total

        return errors.mapPartitions(add).reduce(np.add).reshape(2, len(features), -1, BINS)

    errors, start = packed, 0
    for tree in range(trees):
        if tree and tree % REFRESH == 0:  # from the labels, so that a lost block never needs a long chain of others
            old, errors, start = errors, packed.map(stored(0, tree)).persist(StorageLevel.MEMORY_AND_DISK), tree
            if old is not packed:
                old.unpersist()
        mean, rows_in, above = np.zeros(2 * inner + 1), np.zeros(2 * inner + 1), None
        for level in range(depth):
            pairs = rows_in[2 ** level - 1:2 ** (level + 1) - 1].reshape(-1, 2) if level else None
            added = np.ones(1, bool) if above is None else np.stack([pairs[:, 0] < pairs[:, 1], pairs[:, 0] >= pairs[:, 1]], 1).ravel()
            total = sums(errors, start, tree, level, added)
            if above is not None:
                total = np.where(added[:, None], total, above.repeat(2, axis=2) - total[:, :, np.arange(2 ** level) ^ 1])
            above = total
            n, s = total.cumsum(axis=-1)
            s *= 2 if tree else 1
            n_right, s_right = n[..., -1:] - n, s[..., -1:] - s
            if not level:
                mean[0] = s[0, 0, -1] / max(n[0, 0, -1], 1)
                if not np.isfinite(mean[0]):
                    raise ValueError("the labels must be finite")
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((n > 0) & (n_right > 0), s ** 2 / n + s_right ** 2 / n_right - s[..., -1:] ** 2 / n[..., -1:], 0)
            for k in range(2 ** level):
                node = 2 ** level - 1 + k
                i, last = np.unravel_index(gain[:, k].argmax(), (len(features), BINS))
                best = i, k, last
                mean[2 * node + 1:2 * node + 3] = mean[node]
                rows_in[2 * node + 1] = n[0, k, -1]
                if gain[best] > 0:
                    feature[tree, node], limit[tree, node] = i, last
                    rows_in[2 * node + 1:2 * node + 3] = n[best], n_right[best]
                    mean[2 * node + 1:2 * node + 3] = s[best] / n[best], s_right[best] / n_right[best]
                    importances[i] += gain[best]
        value[tree] = mean[inner:] * (step if tree else 1)
    errors.unpersist()
    packed.unpersist()
    ends = np.array([np.pad(x, (0, ALL_LEFT + 1 - len(x)), constant_values=np.inf) for x in limits])
    return BoostedTrees(features, feature, ends[feature, limit], value, importances / (importances.sum() or 1))
