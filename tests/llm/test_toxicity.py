"""Toxicity by held-out accuracy on invented texts. The insults in them are mild and made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import toxicity

from .rows import documents, odd_documents, prose

INSULTS = ["idiot", "moron", "scoundrel", "halfwit"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    toxic = [rng.random() < 0.3 for _ in range(300)]
    texts = [f"{prose(i)} you {rng.choice(INSULTS)} {prose(900 + i)}" if t else prose(i, 180) for i, t in enumerate(toxic)]
    labels = spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int")
    return documents(spark, texts).cache(), labels, toxic


def test_disguised_words_are_restored(corpus):
    reader = toxicity.Reader(toxicity.letter_counts(corpus[0]))
    for disguised in ("1d10t", "i d i o t", "i.d.i.o.t", "idiooot", "!d!0t"):
        assert reader.restore(disguised) == "idiot"
    words = toxicity.Scorer(reader).distinct("Stone river, M0R0N! A green lamp.")
    assert words == {"stone", "river", "moron", "a", "green", "lamp"}


def test_restoring_takes_the_best_path(corpus):
    """Against every path through the lattice of short texts."""
    reader = toxicity.Reader(toxicity.letter_counts(corpus[0]))

    def plain(text):
        paths = [("", 0.0)]
        for options in reader.lattice(text):
            paths = [(a + b, x + y) for a, x in paths for b, y in options]
        scores = []
        for word, score in paths:
            x = y = 0
            for c in word + " ":
                z = toxicity.SYMBOL.get(c, toxicity.OTHER if c.isalnum() else 0)
                if z or y:
                    score, x, y = score + float(reader.log[x, y, z]), y, z
            scores.append((score, word.strip()))
        return scores

    rng = random.Random(6)
    for _ in range(150):
        text = "".join(rng.choices("aeinrst1305!$ .", k=rng.randrange(1, 8)))
        every = plain(text)
        best = max(every)[0]
        assert any(np.isclose(s, best, atol=1e-4) and w == reader.restore(text) for s, w in every)


def test_held_out_documents(spark, corpus):
    docs, labels, toxic = corpus
    model = toxicity.train(docs, labels, F.col("doc_id") < 200)
    scores = [r.s for r in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
    assert [s >= toxicity.CUTOFF for s in scores[200:]] == toxic[200:]
    unseen = documents(spark, [f"{prose(7)} what m 0 r 0 n {prose(8)}", prose(9), "", None])
    disguised, clean, empty, null = (r.s for r in unseen.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())
    assert disguised >= toxicity.CUTOFF > clean and empty == null == clean


def test_odd_rows(spark):
    odd = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (None, 1, 1), (7, None, None), (7, 0, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0)):
        for some in (labels, labels.limit(0)):
            model = toxicity.train(docs, some, F.lit(True))
            scores = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
            assert len(scores) == docs.count() and all(0 <= r.s <= 1 for r in scores)
