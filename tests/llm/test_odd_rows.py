"""Every operator takes odd rows and empty tables, and returns a row for each that it judges."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontamination, language, near_duplicates, personal_data, quality_classifier, quality_rules
from ledgerlens.llm import repeated_passages, token_counts, url_rules

from .rows import odd_documents

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    odd = odd_documents(spark)
    return odd.cache() if request.param == "odd" else odd.limit(0)


def test_quality_rules(spark, docs):
    judged = quality_rules.judge(docs, quality_rules.common_lines(docs))
    assert judged.count() == docs.count()
    kept = quality_rules.keep_good(spark, docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {1, None}


def test_near_duplicates(spark, docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.doc_id in (2, 3, 4)} <= {2}  # no words: all alike
    kept = near_duplicates.keep_one(spark, docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 3").count() == 0


def test_decontamination(spark, docs):
    items = spark.createDataFrame([(1, None), (None, "a b c d e f"), (2, "too short"), (3, "word " * 9)], "item_id long, text string")
    held = decontamination.find_leaks(docs, items).collect()
    assert {r.doc_id for r in held} == ({5} if docs.count() else set())
    short = docs.limit(1).withColumn("text", F.lit("Too short!"))
    assert [r.item_id for r in decontamination.find_leaks(short, items).collect()] == ["2"] * short.count()
    assert decontamination.drop_leaking(docs, items).columns == docs.columns
    assert decontamination.drop_leaking(docs, items.limit(0)).count() == docs.count()


def test_personal_data(spark, docs):
    assert personal_data.mask_documents(spark, docs).columns == docs.columns
    assert docs.select(personal_data.find_personal_data("text").alias("s")).where("size(s) > 0").count() == 0


def test_repeated_passages(docs):
    passages = repeated_passages.repeated_passages(docs)
    assert {r.doc_id for r in passages.collect()} <= {1, 5}
    assert repeated_passages.remove_passages(docs, passages).count() == docs.count()


def test_quality_classifier(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0), (None, 1, 1), (7, None, 0), (7, 0, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        scores = quality_classifier.fit_and_score(quality_classifier.describe(docs), some, F.lit(True)).collect()
        assert len(scores) == docs.count()
        assert all(0 <= r.score <= 1 for r in scores)


def test_language(docs):
    network = language.train(docs)
    found = docs.select("text", language.identify(F.col("text"), network).alias("f")).select("text", "f.*").collect()
    assert len(found) == docs.count()
    assert all((r.lang == language.UNKNOWN) == (not language.has_letter(r.text)) for r in found)


def test_url_rules(spark):
    urls = ["http://EXAMPLE.org/en/12?q", "https://a.example.org/es/x", "http://example.org", "no scheme", None, "://", "http://x.com/de/", "http://x.comm/de/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = [r.u.rule for r in pages.select(url_rules.judge_url(F.col("url")).alias("u")).collect()]
    assert rules == ["example.org/en/1", "example.org/es/", None, None, None, None, "com/de/", None]
    assert pages.limit(0).select(url_rules.judge_url(F.col("url"))).count() == 0


@needs_tokenizers
def test_tokens(spark, docs):
    n = docs.count()
    assert byte_bpe.add_tokens(spark, docs).where("text IS NULL AND n_tokens > 0").count() == 0
    tokenizer, frequent = token_counts.read_tokenizer(), token_counts.frequent_pieces(docs)
    counted = docs.select(token_counts.count_tokens(F.col("text"), tokenizer, frequent).alias("n"))
    assert counted.count() == n == counted.where("n >= 0").count()


def test_columns_of_the_caller_stay(spark):
    """Names that the operators use inside, with the caller's own values."""
    names = ["quality", "quality_row", "row_number", "near_duplicates_row", "benchmark_leaks", "passages_of", "passage_spans", "counts", "ids"]
    docs = odd_documents(spark).drop(*names).selectExpr("*", *[f"concat('{n} of ', doc_id) as {n}" for n in names])
    items = spark.createDataFrame([(3, "word " * 9)], "item_id long, text string")
    steps = [lambda d: quality_rules.keep_good(spark, d), lambda d: near_duplicates.keep_one(spark, d), lambda d: decontamination.drop_leaking(d, items),
             lambda d: personal_data.mask_documents(spark, d), lambda d: repeated_passages.remove_passages(d, repeated_passages.repeated_passages(d))]
    if "TOKENIZER_DIR" in os.environ:
        steps.append(lambda d: byte_bpe.add_tokens(spark, d))
    for step in steps:
        rows = step(docs).collect()
        assert rows and all(r[n] == (None if r.doc_id is None else f"{n} of {r.doc_id}") for r in rows for n in names)
