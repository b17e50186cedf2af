"""A supervised text-quality classifier on subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed into a table of
learned vectors. A document is the average of its vectors; a softmax layer turns
that into the probability of each class. Training is stochastic gradient descent
in numpy on a bounded sample; scoring runs on every document in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.corpus import add_columns
from marginlens.llm.words import words_of

#: Labelled documents used for training, half of each class where there are enough.
TRAINING_DOCS = 2000
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 4
RATE = 0.5
#: Lengths of character n-grams, taken from the word between its end marks.
GRAMS = (3, 4)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The bucket shared by all words that repeat the word before them.
REPEATED = 0


def bucket(keys: np.ndarray) -> np.ndarray:
    """Hash buckets of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    return ((keys ^ (keys >> np.uint64(29))) * MIX >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words, then those of their character n-grams; and the place of the word each belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    starts, places = ends - sizes, np.arange(len(codes))
    powers = np.cumprod(np.full(max(sizes.max(), *GRAMS), MIX))
    keys, owners = [np.add.reduceat(codes * powers[places - starts[owner]], starts) + np.uint64(1)], [np.arange(len(words))]
    for n in GRAMS:
        at = np.flatnonzero(ends[owner] - places >= n)
        keys.append(sum(codes[at + j] * powers[j] for j in range(n)) + np.uint64(n))
        owners.append(owner[at])
    return bucket(np.concatenate(keys)), np.concatenate(owners)


def pair_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, given the bucket of each word."""
    a, b = words[:-1], words[1:]
    return np.where(a == b, REPEATED, bucket(a.astype(np.uint64) * MIX + b.astype(np.uint64)))


@dataclass
class QualityModel:
    """What scoring needs: each bucket's vector seen through the output layer, and its bias.

    The output is linear in the average of vectors, so one number per bucket gives
    the same result as the vectors themselves.
    """

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to the probability of class 1; empty texts get the bias alone."""

        def rows(words: list[str]) -> np.ndarray:
            buckets, owners = word_features(words)
            sums = np.bincount(owners, self.weights[buckets], len(words))
            return np.column_stack([sums, np.bincount(owners, minlength=len(words)), buckets[: len(words)]])

        def score(texts: pa.Array) -> np.ndarray:
            words = words_of(texts)
            found = words.rows(rows)[words.at]
            total = words.totals(found[:, :2])
            # A pair belongs to the text of its second word; each text's first word has none.
            pairs = np.zeros((len(found), 2))
            if len(found):
                pairs[1:, 0], pairs[1:, 1] = self.weights[pair_buckets(found[:, 2].astype(np.int64))], 1
                starts = np.cumsum(words.counts) - words.counts
                pairs[starts[words.counts > 0]] = 0
            total += words.totals(pairs)
            margin = self.bias + total[:, 0] / np.maximum(1, total[:, 1])
            return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))

        return score


def fit(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Learn vectors and output layer by stochastic gradient descent, a document a step.

    A long document spreads its gradient over many vectors, so their steps grow with
    the square root of its number of features.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    words = words_of(pa.array(texts, pa.string()))
    buckets, owners = word_features(words.distinct or [""])
    order = np.argsort(owners, kind="stable")  # the word's own bucket stays first
    buckets, counts = buckets[order], np.bincount(owners)
    first = np.cumsum(counts) - counts
    inputs = []
    for at in np.split(words.at, np.cumsum(words.counts)[:-1]):
        sizes = counts[at]
        spread = np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids, times = np.unique(np.concatenate([buckets[spread], pair_buckets(buckets[first[at]])]), return_counts=True)
        inputs.append((ids, (times / max(1, times.sum())).astype(np.float32)[:, None]))
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            ids, shares = inputs[i]
            rate = RATE * (1 - done / steps)
            hidden = (vectors[ids] * shares).sum(0)
            scores = hidden @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            vectors[ids] -= shares * ((output @ error) * np.float32(rate * len(ids) ** 0.5))
            output -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            done += 1
    seen = output[:, 1] - output[:, 0]
    return QualityModel(vectors @ seen, float(bias[1] - bias[0]))


def train_quality(labelled: DataFrame, docs: DataFrame, sample: int = TRAINING_DOCS) -> QualityModel:
    """Fit on at most ``sample`` of the documents that ``labelled`` (doc_id, quality) marks 0 or 1.

    The sample takes up to half of its size from each class, in an order fixed by a
    hash of the id. A document labelled twice counts as 0 if any of its labels is 0.
    Rows without an id, label or text are left out; with no rows at all, every text
    scores 0.5.
    """
    labels = labelled.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    halves = [
        labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for q in (0, 1)
    ]
    chosen = halves[0].unionByName(halves[1])
    # At most ``sample`` ids: small enough for every task, whatever the tables hold.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    found = sorted(rows.select("doc_id", "quality", "text").collect())
    return fit([r["text"] for r in found], [r["quality"] for r in found])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of class 1 of the whole text.

    Null and empty texts get the model's prior. Repeated rows are each scored; a
    column named ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = shared.value.scorer()
        return lambda texts: {"quality_score": score(texts)}

    return add_columns(docs, "text", "quality_score double", start)
