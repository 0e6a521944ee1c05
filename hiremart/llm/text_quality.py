"""Text quality scores from a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and the score's log-odds are a sum of
one table entry per feature and one per chosen pair of features.  The tables
are learned by cyclic boosting: round after round, each feature in turn gets a
shallow tree fitted to what the others leave unexplained.  Scoring is a look-up
and an addition per table, vectorised over a batch of texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, split_of, text_batches

TRAINING_ROWS = 20_000  # labelled documents that the model is fitted on, at most
FOLDS = 5
HELD_OUT_FOLD = 0
GOOD_FROM = 0.3

FEATURES = ("words", "word_length", "distinct_words", "repeated_words", "distinct_pairs", "top_word",
            "words_without_letters", "symbols", "digits", "capitals", "words_per_line", "repeated_lines")

_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'-")
_DIGITS, _CAPITALS = b"0123456789", bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def features(text: str) -> tuple[float, ...]:
    """Shape and repetition of a whole text, in the order of ``FEATURES``; all zero for one without words."""
    raw = text.encode("utf-8")
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), sum(map(len, words))
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda drop: len(raw) - len(raw.translate(None, drop))
    return (
        float(np.log2(n)), size / n, len(counts) / n ** 0.8, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / max(1, n - 1), max(counts.values()) / n,
        sum(c for w, c in counts.items() if not w.translate(None, _MARKS)) / n,
        without(_SYMBOLS) / size, without(_DIGITS) / size, without(_CAPITALS) / size,
        float(np.log2(n / len(lines))), 1 - len(set(lines)) / len(lines))


@dataclass
class AdditiveModel:
    """Log-odds as ``base`` plus one entry of each feature's table and of each pair's."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.edges and len(x):
            at = self.bins(x)
            for k, table in enumerate(self.tables):
                total += table[at[:, k]]
            for (a, b), table in self.pairs.items():
                total += table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient, weight, shrink: float = 5.0):
    return gradient / (weight + shrink)


def _gain(gradient, weight, shrink: float = 5.0):
    return gradient ** 2 / (weight + shrink)


def _line_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the tree that splits a row of bins where it explains most."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth == 0 or len(g) < 2:
        return np.full(len(g), _leaf(g[-1], w[-1]))
    cut = int(np.argmax(_gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]))) + 1
    return np.concatenate([_line_tree(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _cross_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best pair of cuts, one along each side of a grid, and their gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = []
    for s in (g, w):
        here, row, column = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        quarters.append((here, row - here, column - here, s[-1, -1] - row - column + here))
    gains = sum(_gain(a, b) for a, b in zip(*quarters))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    leaves = [_leaf(a[i, j], b[i, j]) for a, b in zip(*quarters)]
    table = np.empty(gradient.shape)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = leaves
    return table, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, rate: float = 0.1, pairs: int = 6) -> AdditiveModel:
    """Learn from features ``x`` and labels ``y`` (0 or 1); without both labels, the model is their share alone."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at, total = model.bins(x), np.full(len(y), model.base)

    def sums(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return (np.bincount(place, y - p, size).reshape(shape), np.bincount(place, p * (1 - p), size).reshape(shape))

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _line_tree(*sums(at[:, k], table.shape))
            table += step
            total += step[at[:, k]]
    grids = {(a, b): (at[:, a] * len(model.tables[b]) + at[:, b], (len(model.tables[a]), len(model.tables[b])))
             for a, b in combinations(range(x.shape[1]), 2)
             if min(len(model.tables[a]), len(model.tables[b])) > 1}
    gains = {pair: _cross_tree(*sums(*grid))[1] for pair, grid in grids.items()}
    model.pairs = {pair: np.zeros(grids[pair][1]) for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            place, shape = grids[pair]
            step = rate * _cross_tree(*sums(place, shape))[0]
            table += step
            total += step.ravel()[place]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on the ``quality`` (0 or 1) of up to ``rows`` labelled documents outside the held-out fold.

    The labels with the smallest hashed ids are taken, so the choice does not
    depend on order.  Null labels are left out, and contradictory ones both count.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & (split_of("doc_id", FOLDS) != HELD_OUT_FOLD))
             .select("doc_id", F.col("quality").cast("double").alias("quality")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")

    def measure(batches):
        for batch, strings in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t) for t in strings], pa.list_(pa.float64())), batch.column("quality")],
                names=["x", "y"])

    # A repeated id may match several documents: the bound holds for what is collected, too.
    sample = texts.mapInArrow(measure, "x array<double>, y double").limit(2 * rows).toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, sample["y"].to_numpy(float)))
    return fit(x[order], sample["y"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that each row of ``docs`` is of good quality.

    Only the text is looked at.  A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, texts in text_batches(batches):
            x = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(x))], names=["doc_id", "score"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, train(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (split_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
