"""Quality classifier: learned subword embeddings, averaged and classified.

A text is the average of the vectors of its words' features (the word itself
and its character n-grams, hashed into buckets), followed by a softmax.  The
vectors are learned by stochastic gradient descent on a bounded sample of
labelled documents.  Average and output are linear, so one number per bucket is
all that scoring needs; it is sent to the executors with the task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward._executor import ship_module

ship_module(__name__)

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
# Stand-ins: one ends every text, one is said for each word that repeats the word before it.
END, AGAIN = "</s>", "<again>"
# Longer words, such as texts in scripts without spaces, are hashed in blocks of characters and not cached.
LONG_WORD, BLOCK = 78, 1 << 16
CACHED_WORDS = 200_000
CRC_TABLE = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _block_features(text: str, n: int) -> np.ndarray:
    """Buckets of all n-grams of a text: their CRC-32, one byte of each n-gram at a time."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # of characters
    first, length = starts[:-n], starts[n:] - starts[:-n]
    state = np.full(len(first), n ^ 0xFFFFFFFF, np.uint32)
    for k in range(length.max(initial=0)):
        more = np.flatnonzero(length > k)
        now = state[more]
        state[more] = CRC_TABLE[(now ^ data[first[more] + k]) & 0xFF] ^ (now >> 8)
    return ((state ^ 0xFFFFFFFF) % BUCKETS).astype(np.int32)


def word_features(word: str) -> list[int] | np.ndarray:
    """Buckets of the word and of its character n-grams, with start and end marks."""
    marked = f"<{word}>"
    found = [crc32(word.encode()) % BUCKETS]
    if len(word) > LONG_WORD:
        return np.concatenate([np.array(found, np.int32)] + [
            _block_features(marked[at:at + BLOCK + n - 1], n) for n in SIZES for at in range(0, len(marked) - n + 1, BLOCK)])
    return found + [crc32(marked[i:i + n].encode(), n) % BUCKETS for n in SIZES for i in range(len(marked) - n + 1)]


def word_counts(text: str | None) -> Counter:
    words = (text or "").split()
    counts = Counter(words)
    counts[END] += 1
    if again := sum(map(eq, words, words[1:])):
        counts[AGAIN] += again
    return counts


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their weights, which sum to 1."""
    counts = word_counts(text)
    features = [word_features(word) for word in counts]
    times = np.repeat(np.fromiter(counts.values(), np.float64), [len(f) for f in features])
    buckets, place = np.unique(np.concatenate(features), return_inverse=True)
    weights = np.bincount(place, times)
    return buckets.astype(np.int32), (weights / weights.sum()).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Per bucket, how much it speaks for label 1, and the bias."""

    votes: np.ndarray
    bias: float

    def scorer(self):
        """A pandas UDF from texts to the probability of label 1; null counts as empty."""
        learned, bias = self.votes, self.bias

        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            votes = learned.tolist()
            known: dict[str, tuple[float, int]] = {}

            def vote(word: str) -> tuple[float, int]:
                features = word_features(word)
                if len(word) > LONG_WORD:
                    return float(learned[features].sum(dtype=float)), len(features)
                if len(known) >= CACHED_WORDS:
                    known.clear()
                known[word] = found = (sum(map(votes.__getitem__, features)), len(features))
                return found

            def one(text: str | None) -> float:
                total = n_features = 0.0
                for word, n in word_counts(text).items():
                    said, size = known.get(word) or vote(word)
                    total += n * said
                    n_features += n * size
                return 1 / (1 + np.exp(-np.clip(total / n_features + bias, -30, 30)))

            for texts in batches:
                yield pd.Series([one(t) for t in texts], dtype="float64")

        return F.pandas_udf(score, "double")


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 16, epochs: int = 6, rate: float = 0.5,
        seed: int = 7) -> QualityModel:
    """Learn from (buckets, weights, label) examples; with labels of one kind the score is near that kind."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(examples))
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, weights, label = examples[order[step % len(examples)]]
        hidden = weights @ vectors[buckets]
        raw = output @ hidden + bias
        error = np.exp(raw - raw.max())
        error /= error.sum()
        error[label] -= 1
        now = rate * (1 - step / steps)
        back = error @ output
        output -= now * np.outer(error, hidden)
        bias -= 0.1 * now * error
        # Weights are small for common texts, so each vector moves by its share of the text, scaled up.
        vectors[buckets] -= now * np.outer(weights * min(len(buckets), 200), back)
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 2000) -> QualityModel:
    """Fit on at most ``max_labelled`` documents with a label, those whose ids hash lowest.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, quality`` (0 or 1).
    Null labels are left out.  Without any labelled document all texts score 0.5.
    """
    picked = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [text_features(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "quality": rows["quality"],
                                "buckets": [b.tobytes() for b, _ in found], "weights": [w.tobytes() for _, w in found]})

    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").mapInPandas(
        extract, "doc_id long, quality int, buckets binary, weights binary").collect()
    examples.sort(key=lambda r: r["doc_id"])
    return fit([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["weights"], np.float32), r["quality"])
                for r in examples])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is worth keeping."""
    return docs.withColumn("score", model.scorer()(F.col("text")))
