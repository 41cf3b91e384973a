"""Held-out accuracy of the learned operators, and tokens against the libraries."""

import os
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language, quality_classifier, token_counts
from ledgerlens.llm.corpus import corpus_table

from .rows import documents, prose

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_quality_on_documents_never_learned_from(spark, sf_dir):
    labels = corpus_table(spark, sf_dir, "labels").select("doc_id", "quality")
    held = quality_classifier.quality_scores(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held]) >= 0.95
    assert np.mean([r.score for r in held if r.quality]) > 0.8 > 0.2 > np.mean([r.score for r in held if not r.quality])


def test_languages_never_learned_from(spark, sf_dir):
    known = corpus_table(spark, sf_dir, "documents").select("doc_id", "lang")
    held = language.document_languages(spark, sf_dir).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in held]) >= 0.95


def test_calibration_never_falls():
    ends, shares = quality_classifier.isotonic(np.arange(6.0), np.array([0, 3, 1, 2, 5, 5.0]), np.full(6, 5.0))
    assert (np.diff(ends) >= 0).all() and (np.diff(shares) >= 0).all()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = ["", "a" * 3000, "ab" * 700 + " x", " " * 900 + "x", "\n\n  \t x", "'s'S've it''s", "日本語" * 200, "x \x1c y　 z", "a <|endoftext|> b<|endoftext|>"]
    return odd + [prose(i) for i in range(20)] + ["".join(rng.choices("thein g.,'12é\n", k=400)) for _ in range(60)]


@needs_tokenizers
def test_ids_as_the_library_gives_them(spark, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(spark, byte_bpe.vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
                                mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.Vocabulary(ranks)
    docs = documents(spark, texts).withColumn("ids", byte_bpe.encode(F.col("text"), vocabulary))
    for r in docs.withColumn("back", byte_bpe.decode(F.col("ids"), vocabulary)).collect():
        assert r.ids == library.encode_ordinary(r.text)
        assert bytes(r.back).decode() == r.text


def test_both_patterns_split_alike(texts):
    split = regex.compile(byte_bpe.PRE_TOKENS).findall
    assert all(re.findall(byte_bpe.COMMON_PRE_TOKENS, t) == split(t) for t in texts)
    assert re.findall(byte_bpe.COMMON_PRE_TOKENS, every := "".join(map(chr, range(0xD800)))) == split(every)


@needs_tokenizers
def test_frequent_pre_tokens_are_merged_once(spark, monkeypatch):
    """Texts of rare words fill the memory of an encoder again and again; what all texts share stays in it."""
    monkeypatch.setattr(byte_bpe, "CACHE", 40)
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(spark, byte_bpe.vocabulary_path()))
    encoder, merged = byte_bpe.Encoder(vocabulary), []
    merge = vocabulary.encode_pieces
    monkeypatch.setattr(vocabulary, "encode_pieces", lambda pieces: merged.extend(pieces) or merge(pieces))
    for i in range(30):
        text = "𝒳qqzx zzqx qqzx" + "".join(f" rare{chr(97 + i % 26)}{chr(97 + j)}{i}" for j in range(12))
        ids, counts = encoder.encode([text, None, "qqzx"])
        assert b"".join(map(vocabulary.token, ids.tolist())).decode() == text + "qqzx" and counts[1] == 0
        assert len(encoder.index) <= 40 + 30
    assert merged.count(b" zzqx") == merged.count(b" qqzx") == 1


@needs_tokenizers
def test_counts_as_the_library_gives_them(spark, texts):
    from tokenizers import Tokenizer

    tokenizer, docs = token_counts.read_tokenizer(), documents(spark, texts)
    library = Tokenizer.from_str(tokenizer)
    for frequent in ([], token_counts.frequent_pieces(docs)):
        for r in docs.withColumn("n", token_counts.count_tokens(F.col("text"), tokenizer, frequent)).collect():
            assert r.n == len(library.encode(r.text, add_special_tokens=False).ids)
