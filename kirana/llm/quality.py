"""Text quality from supervised subword embeddings.

A text's features are its words, pairs of neighbouring words and the character n-grams of
its words, hashed into a fixed number of buckets. Each bucket has a learned vector; a text is
the average of its features' vectors, and a softmax layer turns it into a probability. The
model is trained by stochastic gradient descent in numpy on a bounded sample of labelled texts.

As everything after the average is linear up to the softmax, each bucket's vector is folded into
one number for scoring, and a text is scored by looking up its features in one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import raw_texts, read

BUCKETS = 1 << 17
PIECE = 1 << 20                 # bytes of a text that are hashed at a time
TURN = np.uint64(0x9E3779B97F4A7C15)


def _hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    codes = np.where(space, 32, raw).astype(np.uint64)
    places = np.flatnonzero(~space)
    if not len(places):
        return np.zeros(0, dtype=np.uint64)
    # character n-grams of 2 to 4 bytes; white space may only be their first or last byte
    two = codes[:-1] | codes[1:] << np.uint64(8)
    three = (two[:-1] | codes[2:] << np.uint64(16))[~space[1:-1]]
    four = (two[:-2] | two[2:] << np.uint64(16))[~(space[1:-2] | space[2:-1])]
    # words: a sum of their bytes times powers of an odd number
    starts = np.flatnonzero(np.diff(places, prepend=-1) > 1)
    lengths = np.diff(starts, append=len(places))
    powers = np.cumprod(np.full(lengths.max(), TURN))
    words = np.add.reduceat(codes[places] * powers[np.arange(len(places)) - np.repeat(starts, lengths)], starts)
    # neighbouring words; one that follows itself is the same feature whatever the word, as repetition
    # says the same of a text in any language
    pairs = (words[:-1] * TURN) ^ (words[1:] >> np.uint64(7))
    pairs[words[:-1] == words[1:]] = TURN
    return np.concatenate([two, three, four, words, pairs]) * TURN


def features(text: bytes) -> np.ndarray:
    """The buckets of all features of a text, repeats included. Texts are hashed in pieces, so
    that a very long one takes little memory."""
    parts = [_hashes(text[k:k + PIECE]) for k in range(0, len(text), PIECE)] or [np.zeros(0, dtype=np.uint64)]
    return np.concatenate([_buckets(p) for p in parts])


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int32) & (BUCKETS - 1)


@dataclass
class Model:
    """``weight`` holds each bucket's vector, folded into its share of the decision."""
    weight: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The chance of label 1."""
        found = features(text)
        mean = float(self.weight[found].mean()) if len(found) else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.bias + mean, -30, 30))))


def train(texts: list[bytes], labels: list[int], dim: int = 16, epochs: int = 5, rate: float = 1.0, seed: int = 7) -> Model:
    """Fit the vectors and the softmax layer, one text at a time in random order with a falling
    rate. Both labels weigh the same, however rare one is."""
    rng = np.random.default_rng(seed)
    rows = []
    for t in texts:
        found, times = np.unique(features(t), return_counts=True)
        rows.append((found, (times / max(1, times.sum())).astype(np.float32)))
    y = np.array(labels, dtype=int)
    share = np.bincount(y, minlength=2) / max(1, len(y))
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    out, bias = np.zeros((dim, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    if share.min() > 0:
        steps, step = epochs * len(rows), 0
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                found, part = rows[i]
                now = rate * (1 - step / steps)
                step += 1
                mean = part @ vectors[found]
                logits = mean @ out + bias
                chance = np.exp(logits - logits.max())
                chance /= chance.sum()
                chance[y[i]] -= 1
                error = chance * (now * 0.5 / share[y[i]])
                back = out @ error
                out -= np.outer(mean, error)
                bias -= 0.1 * error
                vectors[found] -= part[:, None] * back
    turn = out[:, 1] - out[:, 0]
    return Model(vectors @ turn, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        most: int = 3000) -> Model:
    """A model from at most ``most`` labelled rows, picked by a hash of their id. Only rows with
    a label of 0 or 1 and an id count. With one label alone, every text scores one half."""
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id", F.lit(3)), "_id", "_label").limit(most).dropDuplicates(["_id"]))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(
        F.broadcast(picked), "_id").select("_id", "_text", "_label").toArrow()
    rows = rows.sort_by("_id")
    texts = raw_texts(rows.column("_text"))
    return train(texts, rows.column("_label").to_pylist())


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the chance of label 1, from 0 to 1. Null and empty texts get the
    model's score without features. All rows and columns stay; a column named ``score_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)        # a fixed number of buckets

    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = shared.value.score
        for texts in batches:
            yield pa.array([of(t) for t in raw_texts(texts)], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(values, "double", F.ArrowUDFType.SCALAR_ITER)(F.col(text_col).cast("string")))


def learnable(id_col: str = "doc_id"):
    """Rows that may be learnt from; the others are held out to measure the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is never learnt from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, root, "labels").where(learnable()))
    return score(docs, model).select("doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= 0.7).cast("int").alias("predicted"))
