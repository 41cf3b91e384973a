"""Small document tables for the tests. All texts, addresses and numbers in them are invented."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "stone river lamp cloud table green walk slow bright winter paper glass tree road song field".split()


def prose(seed: int, words: int = 90, line: int = 12) -> str:
    rng = random.Random(seed)
    own = [rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(words)]
    return ".\n".join(" ".join(own[i:i + line]) for i in range(0, words, line))


def documents(spark: SparkSession, texts: list[str | None], source: str | None = "site") -> DataFrame:
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """NULLs in every column, empty and very long texts, repeated rows and ids, and columns named as the operators' own."""
    rows = [
        (1, prose(1), "en", "site", 9), (1, prose(1), "en", "site", 9), (2, None, None, None, None), (3, "", "en", "site", 0),
        (None, prose(2), "en", None, 5), (None, None, None, None, None), (4, " \n\t ", "en", "site", 4), (1, prose(3), "en", "site", 7),
        (5, "word " * 60_000, "en", "site", 300_000), (6, "x" * 20_000, "en", "site", 20_000), (7, "!!!\n" * 50, "de", "site", 200),
        (8, "\U0001f600 é ß 　 \x1c", "de", "site", 9),
    ]
    extra = ["quality", "row", "host", "common", "words", "bits", "component", "spans", "x", "y", "start", "end", "digest", "score"]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"cast(doc_id as string) as `{c}`" for c in extra])
