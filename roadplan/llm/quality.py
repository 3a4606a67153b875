"""Document quality by labelling lines as content or boilerplate.

A linear-chain conditional random field scores each line's features and the step
from line to line; Viterbi decoding gives the most likely labels of the whole
text. A document stays if enough of its words stand in content lines."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplan.llm.text import per_text, with_fields

BOILERPLATE, CONTENT = 0, 1
TRAINING_DOCUMENTS = 3000  # labelled documents a model is fitted on, at most
CHAIN = 16  # lines; longer training documents are several chains
TRAINING_LINES = 13 * CHAIN  # of each of them, at most; scoring reads all lines
ROUNDS = 100

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
N_FEATURES = 11


def _has(text: bytes, some: bytes) -> int:
    return len(text) - len(text.translate(None, some))


def line_features(text: bytes) -> list[list[float]]:
    """Numbers from 0 to 1 for every line that has a word."""
    rows, seen = [], set()
    for line in text.split(b"\n"):
        if words := line.split():
            n, size = len(words), len(line)
            rows.append([
                1.0, min(1.0, n / 8), min(1.0, n / 64), len(set(words)) / n, min(1.0, _has(line, _SYMBOLS) / n),
                _has(line, _UPPER) / size, _has(line, _DIGITS) / size, min(1.0, line.count(b"!") / n),
                min(1.0, size / n / 16), float(line in seen), float(words[-1][-1:] in (b".", b"?", b"!"))])
            seen.add(line)
    return rows


class LineModel:
    """Weights of the random field: `emit` by feature and label, `step` by the labels
    of a line and the next. Without training every line is content."""

    def __init__(self, emit: np.ndarray | None = None, step: np.ndarray | None = None):
        self.emit = np.outer(np.eye(N_FEATURES)[0], [0.0, 1.0]) if emit is None else emit
        self.step = np.zeros((2, 2)) if step is None else step

    def labels(self, rows: list[list[float]]) -> list[int]:
        """Viterbi decoding: the likeliest labels of consecutive lines."""
        if not rows:
            return []
        (bb, bc), (cb, cc) = self.step.tolist()
        back = []
        b = c = 0.0
        for line, (to_b, to_c) in enumerate((np.array(rows) @ self.emit).tolist()):
            if line:
                back.append((int(c + cb > b + bb), int(c + cc >= b + bc)))
                b, c = max(b + bb, c + cb), max(b + bc, c + cc)
            b, c = b + to_b, c + to_c
        path = [int(c >= b)]
        for came in reversed(back):
            path.append(came[path[-1]])
        return path[::-1]

    def content_share(self, text: bytes) -> float:
        """Share of a text's words in content lines; 0 without words."""
        rows = line_features(text)
        lengths = [len(line.split()) for line in text.split(b"\n")]
        labels = self.labels(rows)
        inside = sum(n for n, label in zip((n for n in lengths if n), labels) if label == CONTENT)
        return inside / sum(lengths) if rows else 0.0


def fit(documents: list[list[list[float]]], good: list[int]) -> LineModel:
    """Fits a model to documents (rows of line features) whose lines all carry the
    document's label, by gradient ascent on the likelihood of the label sequences."""
    chains = [(rows[i:i + CHAIN], y) for rows, y in zip(documents, good) for i in range(0, len(rows), CHAIN)]
    if len({y for _, y in chains}) < 2:
        return LineModel()
    x = np.zeros((len(chains), CHAIN, N_FEATURES))
    there = np.zeros((len(chains), CHAIN, 1))
    for i, (rows, _) in enumerate(chains):
        x[i, :len(rows)], there[i, :len(rows)] = rows, 1
    y = np.array([label for _, label in chains])
    truth = there * np.eye(2)[y][:, None, :]
    pairs = there[:, 1:]  # a step leads to each line but the first
    # Both labels weigh the same, however rare one is.
    weight = (len(y) / 2 / np.bincount(y, minlength=2))[y]
    true_steps = np.einsum("n,nl,nm,nt->lm", weight, np.eye(2)[y], np.eye(2)[y], pairs[:, :, 0])
    values = np.zeros(2 * N_FEATURES + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, ROUNDS + 1):
        emit, step = values[:-4].reshape(-1, 2), values[-4:].reshape(2, 2)
        score = x @ emit * there
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, CHAIN):
            reached = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1)
            ahead[:, t] = np.where(there[:, t] > 0, reached, ahead[:, t - 1])
            s = CHAIN - t
            left = np.logaddexp.reduce(step + (score[:, s] + behind[:, s])[:, None, :], axis=2)
            behind[:, s - 1] = np.where(there[:, s] > 0, left, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        at = np.exp(ahead + behind - total) * there
        steps = np.exp(ahead[:, :-1, :, None] + step + (score + behind)[:, 1:, None, :] - total[..., None]) * pairs[..., None]
        slope = np.concatenate([
            np.einsum("n,ntf,ntl->fl", weight, x, truth - at).ravel(),
            (true_steps - np.einsum("n,ntlm->lm", weight, steps)).ravel()]) / len(chains) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.3 * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineModel(values[:-4].reshape(-1, 2), values[-4:].reshape(2, 2))


def sampled_lines(text: bytes, most: int) -> list[list[float]]:
    """Features of at most `most` lines: of a longer text, chains of consecutive lines
    from places all over it that a hash of the text chooses."""
    rows = line_features(text)
    starts = range(0, len(rows), CHAIN)
    if len(rows) > most:
        starts = sorted(random.Random(crc32(text)).sample(starts, -(-most // CHAIN)))
    return [row for start in starts for row in rows[start:start + CHAIN]][:most]


def train_line_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, text: str = "text",
                     most_lines: int = TRAINING_LINES) -> LineModel:
    """Model from at most `most` labelled documents, chosen by a hash of their id, and
    at most `most_lines` lines of each, from all over the text. If ids repeat, `most` rows are chosen by a
    hash of id and text, so the sample fits in memory whatever the documents are.
    `labels` has `doc_id` and `quality` (1 good, 0 bad). Only line features reach
    the Spark driver. Without labels of both kinds every line counts as content."""
    chosen = (
        labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    features = per_text("rows array<array<float>>", lambda t: (sampled_lines(t, most_lines),))
    rows = (
        docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("quality", features("text")["rows"].alias("rows"), F.xxhash64("doc_id", "text").alias("key"))
        .orderBy("key").limit(most).collect())
    return fit([r["rows"] for r in rows], [r["quality"] for r in rows])


def repeated_words(words: list[bytes], width: int) -> int:
    """Words inside windows of `width` words (a power of two) that occur more than
    once. Windows are numbered by doubling: equal pairs of equal halves are equal."""
    if len(words) <= width:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    span = 1
    while span < width:
        ids = np.unique(ids[:-span] * len(words) + ids[span:], return_inverse=True)[1]
        span *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + width] -= 1
    return int((np.cumsum(change) > 0).sum())


_NOT_IN_WORDS = bytes([*range(9, 14), 32, *range(0x80, 0xC0)])  # white space, and bytes inside a character


def text_measures(text: bytes, width: int) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words."""
    words = text.split()
    seen, again = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    return (len(words), len(text.translate(None, _NOT_IN_WORDS)), _has(text, _SYMBOLS), again, repeated_words(words, width))


def with_quality(docs: DataFrame, model: LineModel, least_share: float = 0.5, least_words: int = 20,
                 most_repeated: int = 30, width: int = 8, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `content_share`, `base_failed` and `kept`.

    A text fails with fewer than `least_words` words, or with more than
    `most_repeated` percent of them in windows that repeat; null and empty texts
    fail. Others stay if `least_share` of their words are in content lines."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measured = with_fields(docs, per_text(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double",
        lambda t: (*text_measures(t, width), shared.value.content_share(t)))(text))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_share))
