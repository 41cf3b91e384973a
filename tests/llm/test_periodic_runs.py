"""Runs of repeating words against a plain search, on random words."""

import random

from pyspark.sql import functions as F

from ledgerlens.llm import periodic_runs

from .rows import documents, odd_documents


def plain_runs(words, least=12):
    """Start, length and period; of several periods of one stretch, the smallest."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(least, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(120))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(len(words) - start)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_and_collapsed_text(spark, monkeypatch):
    rng = random.Random(1)
    texts = [random_words(rng) for _ in range(400)]
    for places in (50, periodic_runs.PLACES):
        monkeypatch.setattr(periodic_runs, "PLACES", places)
        rows = periodic_runs.collapse([" ".join(t).encode() for t in texts]).to_pylist()
        for words, row in zip(texts, rows, strict=True):
            runs = plain_runs(words)
            assert [tuple(r.values()) for r in row["runs"]] == runs
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert row["collapsed"].split() == [w for i, w in enumerate(words) if i not in gone] and row["n_words"] == len(words)


def test_texts_of_a_table(spark):
    texts = ["\n one two\tthree " * 5, None, "", "é " * 11, "  " * 12, "a b " * 30_000]
    rows = documents(spark, texts).orderBy("doc_id").select(periodic_runs.find_runs(F.col("text")).alias("f")).select("f.*").collect()
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(0, 15, 3)], [], [], [], [(0, 12, 1)], [(0, 60_000, 2)]]
    assert [r.collapsed for r in rows] == ["one two three", "", "", " ".join("é" * 11), " ", "a b"]


def test_odd_rows(spark):
    odd = odd_documents(spark)
    for docs in (odd, odd.limit(0)):
        rows = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("f")).collect()
        assert len(rows) == docs.count()
        assert {r.doc_id for r in rows if r.f.runs} <= {5, 7}
