"""Passages that stand in more than one place of a corpus.

Texts are cut into lines, and these at the ends of sentences. A piece of few words says little by itself and is taken
together with its neighbours, once with those after it and once with those before it. The digests of all pieces are
grouped over the corpus; the earliest occurrence of each piece stays, by document id and then by position. Runs of later
occurrences are passages to remove if they have ``MIN_WORDS`` words together, so that single common phrases stay. Their
offsets in the original text are kept.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import written
from .corpus import corpus_table, free_name, slices

MIN_WORDS = 25
#: Pieces with fewer words are joined to their neighbours. A run goes on across fewer words than that.
PIECE_WORDS = 3
#: A piece with at least this share of all repeated ones, one in so many, is spread over several tasks.
FREQUENT = 1000
#: Rows that a task gathers before it passes them on.
BATCH = 1 << 16
STOPS = ".!?\u3002\uff01\uff1f\uff61\n"
PIECE = re.compile(f"[^{STOPS}]+[{STOPS}]*")
#: Scripts without spaces between words: Chinese and Japanese count two characters as a word, Thai, Lao, Burmese and Khmer
#: four. The latter have no full stop; there, a space ends a sentence.
PAIRS = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
FOURS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED = re.compile(f"[{PAIRS}{FOURS}]")
UNSPACED_WORD = re.compile(f"[{PAIRS}]{{1,2}}|[{FOURS}]{{1,4}}|[^\\s{PAIRS}{FOURS}]+")
SPACED_PIECE = re.compile(f"[^{STOPS}]+?(?:[{STOPS}]+|(?<=[{FOURS}])[ \\t]+|\\Z)")
PIECES = "digest binary, doc_id long, first int, last int, start int, end int, again boolean"


def joined_pieces(text: str) -> Iterator[tuple[str, int, int, int, int]]:
    """Pieces of ``PIECE_WORDS`` words at least: words, place of the first word and after the last one, start and end."""
    unspaced = UNSPACED.search(text)
    recent: deque[tuple[str, int, int]] = deque(maxlen=PIECE_WORDS + 1)
    last = 0
    for m in (SPACED_PIECE if unspaced else PIECE).finditer(text):
        words = m[0].rstrip(STOPS).lower().split()
        if not words:
            continue
        own = last
        last += len(UNSPACED_WORD.findall(m[0].rstrip(STOPS))) if unspaced else len(words)
        recent.append((" ".join(words), own, m.start()))
        joined, found = "", False
        for piece, first, start in reversed(recent):
            if found and own - first >= PIECE_WORDS:
                break
            joined = f"{piece} {joined}" if joined else piece
            if last - first >= PIECE_WORDS:
                yield joined, first, last, start, m.end()
                found = True
            if own - first >= PIECE_WORDS:
                break


def pieces(docs: DataFrame) -> DataFrame:
    """One row for each piece of each document; ``again`` if the document had it before. White space and case don't
    count. Rows without an id or a text have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
        names = ["digest", "doc_id", "first", "last", "start", "end", "again"]

        def rows(out: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)

        for batch in slices(batches):
            out: list[list] = [[] for _ in kinds]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                seen: dict[bytes, int] = {}
                for words, first, last, start, end in joined_pieces(text):
                    digest = xxhash.xxh3_128_digest(words.encode("utf-8", "surrogatepass"))
                    again = seen.setdefault(digest, last) <= first
                    for column, value in zip(out, (digest, doc_id, first, last, start, end, again)):
                        column.append(value)
                    if len(out[0]) >= BATCH:
                        yield rows(out)
                        out = [[] for _ in kinds]
            yield rows(out)

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    return own.mapInArrow(run, PIECES)


def first_places(every: DataFrame) -> DataFrame:
    """``digest``, ``kept_in`` (the earliest document) and ``salts`` for each piece that occurs more than once.

    Pieces that make up a ``FREQUENT``-th of all or more, which are at most so many, have several ``salts``: their
    occurrences are spread over so many tasks.
    """
    spark = every.sparkSession
    counted = every.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.count("*").alias("times")).where("times > 1")
    counted = written(spark, counted, "repeated-pieces")
    total = counted.agg(F.sum("times")).first()[0] or 0
    return counted.select("digest", "kept_in", F.ceil(F.col("times") * F.lit(FREQUENT / max(1, total))).cast("int").alias("salts"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``start``, ``end`` (characters, end exclusive), ``n_words`` and ``kept_in``, the
    earliest document that holds a part of it. Rows that share an id count as one document.

    A run of repeated pieces may have single words of its own in between. They count for nothing and stay, so such a run
    is several passages.
    """
    every, places = pieces(docs), first_places(pieces(docs))
    frequent = F.broadcast(places.where("salts > 1").select("digest", "salts"))
    salted = every.join(frequent, "digest", "left").withColumn("salt", F.when(F.col("salts") > 1, F.pmod(F.xxhash64("doc_id", "first"), "salts")).otherwise(0))
    every_salt = places.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts").cast("long") - 1))).drop("salts")
    later = salted.drop("salts").join(every_salt, ["digest", "salt"]).where("doc_id > kept_in OR again").dropDuplicates(["doc_id", "first", "digest"])
    inside = Window.partitionBy("doc_id").orderBy("first", "last", "start")
    before, so_far = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1)), inside.rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("first") - F.col("before")
    parts = (later.withColumn("before", F.coalesce(before, F.lit(0)))
             .withColumn("run", F.sum((gap >= PIECE_WORDS).cast("int")).over(so_far)).withColumn("part", F.sum((gap > 0).cast("int")).over(so_far))
             .withColumn("words", F.greatest(F.lit(0), F.col("last") - F.greatest("first", "before"))))
    passages = parts.groupBy("doc_id", "run", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                                                          F.min("kept_in").alias("kept_in"))
    of_run = F.sum("n_words").over(Window.partitionBy("doc_id", "run"))
    return passages.withColumn("of_run", of_run).where(F.col("of_run") >= min_words).drop("run", "part", "of_run")


@F.arrow_udf(T.StringType())
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans."""
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        at, parts = 0, []
        for s in sorted(own or [], key=lambda s: s["start"]):
            parts.append((text or "")[at:s["start"]])
            at = max(at, s["end"])
        out.append(text if not own else "".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``. A document's spans are as few as its text is long."""
    of, own = free_name(docs, "passages_of"), free_name(docs, "passage_spans")
    spans = passages.groupBy(F.col("doc_id").alias(of)).agg(F.collect_list(F.struct("start", "end")).alias(own))
    joined = docs.join(spans, F.col("doc_id") == F.col(of), "left")
    cleaned = cut_spans(F.col("text").cast("string"), F.col(own))
    return joined.select(*[cleaned.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def passages_to_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that repeats an earlier one."""
    return repeated_passages(corpus_table(spark, data_dir, "documents"))
