"""Token counts against the tokenizer's own. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kirana.llm import token_counts

PIECES = ["a", "the", "'s", "'ll'd", "'", " '", "  ", " ", "\n", "\t", "\x85", "\xa0", "\x1c", "1", "42", "é", "漢字", "՘", "\U00010940", "🎉",
          "<|endoftext|>", "<|endof", "!!", "=====", "aaaaaaa", "        ", "onanorwh", "\0"]


@pytest.fixture(scope="module")
def path():
    return token_counts.default_tokenizer()


def own_counts(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_counts_match_the_tokenizer(path, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.choice([0, 1, 5, 80]))) for _ in range(3000)]
    texts += ["".join(rng.choice("etaoin ") for _ in range(500)) for _ in range(200)]
    expected = own_counts(path, texts)
    assert token_counts.TokenCounter(path).count(texts) == expected
    monkeypatch.setattr(token_counts, "BYTES_AT_ONCE", 1)
    monkeypatch.setattr(token_counts, "WORDS_KEPT", 0)
    counter = token_counts.TokenCounter(path)
    assert counter.count(texts[:500]) + counter.count(texts[:500]) == expected[:500] * 2


def test_very_long_words(path):
    texts = ["a" * 300_000, "é" * 50_000, " " * 100_001 + "x", "ab" * 70_000]
    assert token_counts.TokenCounter(path).count(texts) == own_counts(path, texts)


def test_other_tokenizers_are_refused(path):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(path.replace("byte_bpe_50k", "word_bpe_49k"))


def test_all_rows_and_columns_stay(spark, path):
    rows = [(1, None, 7), (2, "", 8), (2, "Déjà vu, isn't it?", 9), (2, "Déjà vu, isn't it?", 9), (None, "x " * 600, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    found = token_counts.with_token_counts(docs.withColumn("size", F.lit(1)), path)
    assert found.columns == ["doc_id", "text", "n_tokens", "size", "n_bytes", "over_limit"]
    texts = [t or "" for _, t, _ in rows]
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()] == [
        (len(t.encode()), n, n > 512) for t, n in zip(texts, own_counts(path, texts))]
    assert token_counts.with_token_counts(docs.limit(0), path).count() == 0


def test_documents_of_a_folder(spark, path, workdir):
    texts = ["One line.\nAnother.", None, "<|endoftext|>"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    found = token_counts.run_token_counts(spark, workdir).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), n, False) for i, (t, n) in enumerate(zip(texts, own_counts(path, [t or "" for t in texts])))]
