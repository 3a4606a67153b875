"""Toxicity scores from character n-grams.

A word is the mean of its n-grams' vectors, a text the mean of all its words, and a
linear softmax tells whether a text is toxic; vectors and softmax are trained
together. Unseen spellings of an insult share most n-grams with known ones. Only
n-grams that clearly favour toxic documents get a vector, so neutral words add
nothing, however many there are, and a long text is judged like a short one."""

from __future__ import annotations

from collections import Counter
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text, with_fields, words

TRAINING_DOCUMENTS = 4000  # labelled documents a model is fitted on, at most
TRAINING_BYTES = 16_000_000  # of text they have together, at most
BUCKETS = 1 << 17  # of n-gram vectors
LENGTHS = (4, 5, 6)  # of n-grams
WIDTH = 4  # of a vector
CLEARLY = 3.0  # standard errors by which an n-gram must favour toxic documents
SHARPNESS = 50.0  # of the softmax at the start: a few words in a hundred decide
ROUNDS = 60
RATE = 0.05  # of a step
REMEMBERED_WORDS = 800_000  # scores a Python worker keeps, about 120 MB


def ngrams(word: bytes) -> list[int]:
    """Buckets of a word's n-grams, its ends marked."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    return [crc32(marked[i:i + n].encode()) % BUCKETS
            for n in LENGTHS for i in range(max(1, len(marked) - n + 1))]


class ToxicityModel(dict):
    """Maps a word to how toxic it is, remembering words."""

    def __init__(self, weights: np.ndarray, bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):  # travels without what it remembers
        return ToxicityModel, (self.weights, self.bias)

    def __missing__(self, word: bytes) -> float:
        value = float(self.weights[ngrams(word)].mean())
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= 40:
            self[word] = value
        return value

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic."""
        found = words(text)
        mean = sum(map(self.__getitem__, found)) / len(found) if found else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))))


def fit(texts: list[bytes], toxic: list[int]) -> ToxicityModel:
    """Fits n-gram vectors and softmax together, by gradient descent on the log loss of
    the documents; both labels weigh the same. Vectors start from how much more often
    toxic documents have the n-gram."""
    labelled = [(c, y) for t, y in zip(texts, toxic) if (c := Counter(words(t)))]
    y = np.array([label for _, label in labelled], int)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -3.0)
    number: dict[bytes, int] = {}
    document = np.repeat(np.arange(len(y)), [len(c) for c, _ in labelled])
    word = np.fromiter((number.setdefault(w, len(number)) for c, _ in labelled for w in c), np.int64, len(document))
    share = np.fromiter(chain.from_iterable(c.values() for c, _ in labelled), float, len(document))
    share /= np.bincount(document, share)[document]

    grams = [ngrams(w) for w in number]
    sizes = np.array([*map(len, grams)])
    gram, of = np.fromiter(chain.from_iterable(grams), np.int64, sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)
    having = np.zeros((2, BUCKETS))
    starts = np.cumsum(sizes) - sizes
    for i, (c, label) in enumerate(labelled):
        there = word[document.searchsorted(i):document.searchsorted(i, "right")]
        having[label, np.concatenate([gram[starts[w]:starts[w] + sizes[w]] for w in there.tolist()])] += 1
    n = np.bincount(y)
    odds = np.log((having[1] + 0.5) / (n[1] + 1)) - np.log((having[0] + 0.5) / (n[0] + 1))
    telling = odds > CLEARLY * np.sqrt(1 / (having[1] + 0.5) + 1 / (having[0] + 0.5))

    # From here on only telling n-grams, and the words and documents' parts that have them.
    kept = telling[gram]
    used, gram = np.unique(gram[kept], return_inverse=True)
    of = of[kept]
    some = np.isin(word, of)
    document, word, share = document[some], word[some], share[some]
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (len(used), WIDTH))
    vectors[:, 0] = odds[used]
    softmax = random.normal(0, 0.1, (WIDTH, 2))
    softmax[0] = -SHARPNESS, SHARPNESS
    values = [vectors, softmax, np.array([1.0, -1.0])]

    def summed(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1)

    weight = (len(y) / 2 / n)[y] / len(y)
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, ROUNDS + 1):
        vectors, softmax, bias = values
        word_vectors = summed(of, vectors[gram], len(sizes)) / sizes[:, None]
        bags = summed(document, word_vectors[word] * share[:, None], len(y))
        logits = bags @ softmax + bias
        chance = np.exp(logits - np.logaddexp.reduce(logits, axis=1)[:, None])
        error = (chance - np.eye(2)[y]) * weight[:, None]
        to_words = summed(word, (error @ softmax.T)[document] * share[:, None], len(sizes)) / sizes[:, None]
        slopes = [summed(gram, to_words[of], len(used)), bags.T @ error, error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            values[i] = values[i] - RATE * means[i] / (1 - 0.9**turn) / (np.sqrt(squares[i] / (1 - 0.99**turn)) + 1e-9)
    vectors, softmax, bias = values
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, text: str = "text",
                         most_bytes: int = TRAINING_BYTES) -> ToxicityModel:
    """Model from different documents of `labels` (`doc_id`, `toxic` 0 or 1) in the order
    of a hash, at most `most` with `most_bytes` of whole text in all; a text that no
    longer fits is passed over. Without labels of both kinds every text scores low."""
    chosen = (
        labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (
        docs.select("doc_id", F.col(text).cast("binary").alias("text")).filter("text is not null")
        .join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("doc_id", "text").alias("key")))
    fitting, size = [], 0
    for r in rows.groupBy("key").agg(F.max(F.length("text")).alias("size")).orderBy("key").limit(most).collect():
        if size + r["size"] <= most_bytes:
            size += r["size"]
            fitting.append((r["key"],))
    keys = docs.sparkSession.createDataFrame(fitting, "key long")
    sample = rows.join(F.broadcast(keys), "key").groupBy("key").agg(F.first("text").alias("text"), F.first("toxic").alias("toxic"))
    sample = sample.orderBy("key").collect()
    return fit([bytes(r["text"]) for r in sample], [r["toxic"] for r in sample])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with `toxicity`, 0 to 1, of the whole text. Texts without words, null ones
    too, get the score of neutral words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_fields(docs, per_text("toxicity double", lambda t: (shared.value.score(t),))(text))
