"""The whole corpus pipeline over a few documents, each planted for one stage. All texts and addresses are invented."""

import os

import pytest

import corpus_pipeline
from ledgerlens.llm import byte_bpe

from .rows import SCHEMA, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ITEM = "which of these nine metals melts first when a candle burns right below it for an hour"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(1), prose(2), prose(1), "too short to keep", f"{prose(3)}\n{ITEM}\n{prose(4)}", f"{prose(5)}\nwrite to jo.doe@example.org soon",
             None, prose(6)]
    rows = [(i, t, "de" if i == 7 else "en", "site" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_takes_effect(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {0, 1, 5, 7}
    assert [found[i].text for i in (0, 1, 7)] == [texts[i] for i in (0, 1, 7)]
    assert "jo.doe" not in found[5].text and found[5].text.startswith(prose(5))
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(spark, byte_bpe.vocabulary_path(None)))
    for r in found.values():
        assert r.n_tokens == len(r.token_ids) > 0
        assert b"".join(vocabulary.token(i) for i in r.token_ids).decode() == r.text


def test_token_shares(spark, tables):
    shares = corpus_pipeline.language_token_shares(spark, tables[0]).collect()
    assert {(r.lang, r.source): r.documents for r in shares} == {("en", None): 1, ("en", "site"): 2, ("de", "site"): 1}
    assert sum(r.language_share * r.source_share for r in shares) == pytest.approx(1)
