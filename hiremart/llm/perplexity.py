"""Log probability of texts under a hashed maximum-entropy language model.

The next word is predicted in two factors: its class given the words before it,
and the word given its class.  The first is a softmax over classes whose inputs
are hashed features of the history (the last word, the last two, and the one
before the last alone); the second follows from word counts.  Very frequent
words are classes of their own, all others are classed by their ending, so
every word has a class, also one that was never seen.

Word counts cover all training documents.  The softmax is trained where the
documents are: each group of partitions makes gradient updates on its own
tokens, and the weights are averaged over the groups.  Texts are scored in numpy
batches.  Words too rare for the table that every task holds are looked up by a
join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, split_of, text_batches, written

FOLDS = 5
HELD_OUT_FOLD = 1

TABLE_WORDS = 200_000  # most frequent words, known to every task; the join serves the rest
OWN_CLASSES = 32  # of the most frequent words
ENDING_CLASSES = 32  # of other words, by their last two bytes
BUCKETS = 1 << 14
STEP_TOKENS = 8192
SHARD_TOKENS = 2_000_000  # that one set of weights is trained on, about
RATE = 1.0

_FLUSH = 300_000  # distinct words that a task counts before it passes them on
_GROUP = 200_000  # tokens that a task handles at once
_BLOCK = 256  # feature buckets in one row of the weights' exchange
END = b""


def tokens(text: str) -> list[bytes]:
    """Words with ASCII letters in lower case, and the end."""
    return [*text.encode("utf-8").lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes; the end is empty) and its ``count`` over all of ``docs``, stored."""

    def run(batches):
        counts: Counter[bytes] = Counter()
        for _, texts in text_batches(batches):
            for text in texts:
                counts.update(tokens(text))
                if len(counts) > _FLUSH:
                    yield _count_rows(counts)
                    counts.clear()
        yield _count_rows(counts)

    partial = docs.select("text").mapInArrow(run, "word binary, count long")
    return written(partial.groupBy("word").agg(F.sum("count").alias("count")), "words")


def _count_rows(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "count"])


@dataclass
class Vocabulary:
    """Counts and classes of words."""

    total: int
    distinct: int
    places: dict[bytes, int]  # of the frequent words, from 1
    counts: np.ndarray  # by place
    endings: dict[bytes, int]  # class of an ending; others share class OWN_CLASSES
    class_tokens: np.ndarray
    class_words: np.ndarray

    def __post_init__(self):
        self.classes = np.array(
            [0, *(k if k < OWN_CLASSES else self.class_of(w) for k, w in enumerate(self.places))], np.int64)

    def class_of(self, word: bytes) -> int:
        return self.endings.get(word[-2:], OWN_CLASSES)

    @classmethod
    def collect(cls, words: DataFrame, size: int = TABLE_WORDS) -> Vocabulary:
        """From the stored word counts; what reaches the driver is bounded by ``size`` and the 65,793 endings."""
        total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        frequent = words.orderBy(F.desc("count"), "word").limit(size).collect()
        own = [bytes(r["word"]) for r in frequent[:OWN_CLASSES]]
        ends = {bytes(r[0]): [r[1], r[2]] for r in words.groupBy(F.expr("substring(word, greatest(octet_length(word) - 1, 1), 2)"))
                .agg(F.sum("count"), F.count("*")).collect()}
        for r in frequent[:OWN_CLASSES]:
            ends[bytes(r["word"])[-2:]][0] -= r["count"]
            ends[bytes(r["word"])[-2:]][1] -= 1
        ranked = sorted(ends, key=lambda e: (-ends[e][0], e))[:ENDING_CLASSES - 1]
        endings = {e: OWN_CLASSES + 1 + k for k, e in enumerate(ranked)}
        class_tokens, class_words = np.zeros((2, OWN_CLASSES + ENDING_CLASSES))
        for k in range(len(own)):
            class_tokens[k], class_words[k] = frequent[k]["count"], 1
        for end, (n, v) in ends.items():
            class_tokens[endings.get(end, OWN_CLASSES)] += n
            class_words[endings.get(end, OWN_CLASSES)] += v
        return cls(total, distinct, {bytes(r["word"]): k + 1 for k, r in enumerate(frequent)},
                   np.array([0, *(r["count"] for r in frequent)], float), endings, class_tokens, class_words)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places (0 if not in the table) and classes."""
        places = np.fromiter(map(self.places.get, words, repeat(0)), np.int64, len(words))
        classes = self.classes[places]
        for k in np.flatnonzero(places == 0).tolist():
            classes[k] = self.class_of(words[k])
        return places, classes


def _grouped(texts: Iterable[str]) -> Iterator[list[list[bytes]]]:
    """Token lists of consecutive texts, about ``_GROUP`` tokens together."""
    group, size = [], 0
    for text in texts:
        group.append(tokens(text))
        size += len(group[-1])
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def history(places: np.ndarray, classes: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Three hashed features for each token of texts that follow each other in the arrays."""
    codes = np.where(places > 0, places, -1 - classes).astype(np.uint64)
    starts = np.cumsum([0, *lengths[:-1]])
    last = np.concatenate([[0], codes[:-1]]).astype(np.uint64)
    last[starts] = 0
    before = np.concatenate([[0], last[:-1]]).astype(np.uint64)
    before[starts] = 0
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    mixed = [last * np.uint64(2) + np.uint64(1), last * np.uint64(300_007) + before + np.uint64(7 << 40), before + np.uint64(3 << 40)]
    return np.stack([(m * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64) for m in mixed])


class ClassModel:
    """Softmax over word classes."""

    def __init__(self, vocabulary: Vocabulary):
        prior = vocabulary.class_tokens + 1
        self.bias = np.log(prior / prior.sum()).astype(np.float32)
        self.weights = np.zeros((BUCKETS, len(prior)), np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = self.bias + sum(self.weights[f] for f in features)
        z -= z.max(1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(1, keepdims=True)
        return z

    def update(self, features: np.ndarray, classes: np.ndarray, slope: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step; ``slope`` holds each bucket's squared gradients so far and ``seen`` its tokens."""
        error = self.probabilities(features)
        error[np.arange(len(classes)), classes] -= 1
        for f in features:
            order = np.argsort(f, kind="stable")
            first = np.flatnonzero(np.diff(f[order], prepend=-1))
            touched = f[order][first]
            gradient = np.add.reduceat(error[order], first, axis=0)
            slope[touched] += (gradient * gradient).sum(1)
            seen[touched] += np.diff(first, append=len(f))
            self.weights[touched] -= RATE * gradient / np.sqrt(slope[touched])[:, None]

    def log_probability(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithm for each token."""
        parts = [self.probabilities(features[:, at:at + STEP_TOKENS])[np.arange(len(classes[at:at + STEP_TOKENS])), classes[at:at + STEP_TOKENS]]
                 for at in range(0, len(classes), STEP_TOKENS)]
        return np.log(np.maximum(np.concatenate(parts), 1e-30).astype(float))


def train_classes(docs: DataFrame, vocabulary: Vocabulary) -> ClassModel:
    """Gradient updates over all tokens of ``docs``, in shards whose weights are averaged by the tokens behind them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def updates(batches):
        model = ClassModel(shared.value)
        slope, seen = np.full(BUCKETS, 0.1, np.float32), np.zeros(BUCKETS, np.int64)
        for _, texts in text_batches(batches):
            for group in _grouped(texts):
                places, classes = shared.value.encode([w for words in group for w in words])
                features = history(places, classes, [len(words) for words in group])
                for at in range(0, len(classes), STEP_TOKENS):
                    model.update(features[:, at:at + STEP_TOKENS], classes[at:at + STEP_TOKENS], slope, seen)
        for block in range(0, BUCKETS if seen.any() else 0, _BLOCK):
            part = slice(block, block + _BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([model.weights[part].astype(np.float16).tobytes()]), pa.array([seen[part].tobytes()])],
                names=["block", "weights", "seen"])

    def averages(batches):
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                seen = np.frombuffer(row["seen"], np.int64).astype(float)[:, None]
                weights = np.frombuffer(row["weights"], np.float16).reshape(_BLOCK, -1) * seen
                total = sums.setdefault(row["block"], [0.0, 0.0])
                total[0], total[1] = total[0] + weights, total[1] + seen
        for block, (weights, seen) in sums.items():
            mean = (weights / np.maximum(seen, 1)).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([mean])], names=["block", "weights"])

    shards = docs.select("text").coalesce(ceil(vocabulary.total / SHARD_TOKENS) or 1)
    trained = shards.mapInArrow(updates, "block long, weights binary, seen binary").repartition(BUCKETS // _BLOCK, "block")
    model = ClassModel(vocabulary)
    for row in trained.mapInArrow(averages, "block long, weights binary").collect():
        model.weights[row["block"]:row["block"] + _BLOCK] = np.frombuffer(row["weights"], np.float32).reshape(_BLOCK, -1)
    return model


def score_texts(docs: DataFrame, words: DataFrame, vocabulary: Vocabulary, model: ClassModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of its words counted alone, with half a count added to each.
    ``n_known`` counts the tokens seen in training.  A null text is empty and
    consists of its end alone.  Repeated rows each keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    names = ["doc_id", "n_tokens", "known", "base", "model", "rare"]

    def run(batches):
        vocabulary, model = shared.value
        for batch, texts in text_batches(batches):
            columns: list[list] = [[] for _ in names[1:]]
            for group in _grouped(texts):
                lengths = [len(words) for words in group]
                flat = [w for words in group for w in words]
                places, classes = vocabulary.encode(flat)
                starts = np.cumsum([0, *lengths[:-1]])
                counted = np.where(places > 0, np.log10(vocabulary.counts[places] + 0.5), 0.0)
                within = np.where((classes < OWN_CLASSES), 0.0, counted - np.log10(
                    vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))[classes])
                score = model.log_probability(history(places, classes, lengths), classes) / np.log(10) + within
                columns[0] += lengths
                columns[1] += np.add.reduceat((places > 0).astype(np.int64), starts).tolist()
                columns[2] += np.add.reduceat(counted, starts).tolist()
                columns[3] += np.add.reduceat(score, starts).tolist()
                rare = (places == 0).tolist()
                at = 0
                for length in lengths:
                    columns[4].append([w for w, r in zip(flat[at:at + length], rare[at:at + length]) if r])
                    at += length
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], names=names)

    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    scored = source.mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, known long, base double, model double, rare array<binary>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    # A rare word adds the logarithm of its count to both scores.
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
                 .groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"), F.count("count").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    base = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * base).alias("base_score"), (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    training = docs.where(split_of("doc_id", FOLDS) != HELD_OUT_FOLD)
    words = count_words(training)
    vocabulary = Vocabulary.collect(words)
    scores = score_texts(docs, words, vocabulary, train_classes(training, vocabulary))
    return scores.select(
        "doc_id", (split_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"), "base_score", "score")
