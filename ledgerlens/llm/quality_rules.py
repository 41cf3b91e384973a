"""Quality rules for documents, in DataFrame operations only.

Two kinds of rule decide whether a document stays:

- rules on the document alone: it needs ``MIN_WORDS`` words, and at most half of them may lie in repeated three-word
  sequences;
- a rule across documents: a line that stands in a large share of a host's documents is page furniture (menus,
  notices, licence text). Such lines are removed, and a document that consists mostly of them is rejected.

Copies of a page must not turn its own lines into furniture, nor hide the furniture of the other pages. Documents are
therefore told apart by a hash of their whole text: exact copies agree in it and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .corpus import corpus_table, free_name

BLANKS = r"[ \t\n\x0B\f\r]+"
WORD = r"[^ \t\n\x0B\f\r]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A line is furniture in at least so many documents of its host, and in at least this share of them.
LINE_MIN_DOCUMENTS = 10
LINE_MAX_SHARE = 0.1
#: A document is depleted when less than this share of its characters is left.
MIN_LEFT = 0.2


def line_hash(line: Column) -> Column:
    """Hash of a line up to case and outer spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))


def common_lines(docs: DataFrame, host: str = "source", min_documents: int = LINE_MIN_DOCUMENTS,
                 max_share: float = LINE_MAX_SHARE) -> DataFrame:
    """Lines above the limits per host: ``host``, ``common`` (array of line hashes).

    A host has at most (lines per document / ``max_share``) of them, whatever its size. A NULL host counts as one
    host. A line's documents are spread over the cluster by the hash of their text and counted there first, so no line
    or host gathers in one task.
    """
    lines = F.array_distinct(F.transform(lines_with_words(F.col("text")), line_hash))
    each = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("page"),
                       F.explode(lines).alias("line"))
    counts = (each.groupBy("host", "line", "page").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents))
    pages = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("of"), F.xxhash64("text").alias("page")).distinct()
    hosts = pages.groupBy("of").agg(F.count("*").alias("total"))
    return (counts.join(hosts, F.col("host") == F.col("of"))
            .where(F.col("documents") >= max_share * F.col("total"))
            .groupBy("host").agg(F.collect_list("line").alias("common")))


def windows(words: Column, bits: Column) -> Column:
    """The three-word windows of a text as sorted longs: a hash above, the window's position in the lowest ``bits``.

    Sorting puts equal windows side by side, in time n log n for any text. Hashes keep at least 40 bits in a text of
    16 million words.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long"))))


def repeated(at: Column, bits: Column) -> Column:
    """Those windows that have an equal neighbour."""
    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0

    return F.filter(at, lambda x, i: same(x, F.get(at, i + 1)) | same(x, F.get(at, i - 1)))


def words_within(places: Column) -> Column:
    """How many words lie in three-word windows that start at the sorted ``places``."""
    new = F.transform(places, lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get(places, i - 1))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)


def judge(docs: DataFrame, common: DataFrame, host: str = "source", min_words: int = MIN_WORDS, min_left: float = MIN_LEFT,
          name: str = "quality") -> DataFrame:
    """Every row of ``docs`` with its measures and verdict in one struct column ``name``.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``text``, the text without furniture lines. A NULL text counts as empty and fails. Repeated rows are
    judged one by one. A column of ``docs`` that is called ``name`` is replaced; other names cannot clash.
    """
    kept_columns = [c for c in docs.columns if c.lower() != name]
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept_columns]).alias("row"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("row_host"))
    rows = rows.join(common, F.col("row_host") == F.col("host"), "left")
    words = rows.select("row", "common", F.array_remove(F.split(text, BLANKS), "").alias("words"), F.split(text, "\n").alias("lines"))
    bits = F.col("window_bits")
    words = words.withColumn("window_bits", F.coalesce(F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int"), F.lit(1)))
    words = words.withColumn("windows", windows(F.col("words"), bits)).withColumn("repeated", repeated(F.col("windows"), bits))
    below = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    places = words.withColumn("places", F.sort_array(F.transform("repeated", lambda x: x.bitwiseAND(below))))
    with_word = F.filter("lines", lambda x: x.rlike(WORD))
    furniture = F.when(F.size("common") > 0, F.filter("lines", lambda x: F.coalesce(F.array_contains("common", line_hash(x)), F.lit(False))))
    measured = places.select(
        "row", "common", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.transform(with_word, lambda x: F.xxhash64(x)).alias("line_ids"),
        words_within(F.col("places")).alias("n_repeat_words"),
        F.coalesce(F.aggregate(furniture, F.lit(0).cast("long"), lambda a, x: a + F.length(x)), F.lit(0)).alias("furniture_chars"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.length(text) - F.col("furniture_chars")
    cleaned = F.when(F.col("furniture_chars") > 0, F.array_join(F.filter(
        "lines", lambda x: ~F.coalesce(F.array_contains("common", line_hash(x)), F.lit(False))), "\n")).otherwise(F.col("row.text"))
    quality = F.struct(
        "n_words", "word_chars", "n_symbols", (F.size("line_ids") - F.size(F.array_distinct("line_ids"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), (~failed & (left >= min_left * F.length(text))).alias("kept"), cleaned.alias("text"))
    return measured.select("row", quality.alias(name)).select("row.*", name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: which ones a training corpus should keep."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    judged = judge(docs, written(spark, common_lines(docs), "common-lines"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, without their furniture lines, in the columns of ``docs``; ``n_chars`` follows."""
    quality, row = free_name(docs, "quality"), free_name(docs, "quality_row")
    judged = judge(docs, written(spark, common_lines(docs), "common-lines"), name=quality)
    # Reading a row number in the filter keeps the optimiser from copying the measures into it, once for each use.
    judged = judged.withColumn(row, F.monotonically_increasing_id()).where(f"{quality}.kept AND {row} >= 0")
    changed = {"text": F.col(f"{quality}.text"), "n_chars": F.length(f"{quality}.text").cast("long")}
    return judged.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])
