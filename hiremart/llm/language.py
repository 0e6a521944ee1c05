"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter pairs and triples, weighted by TF-IDF
and normalised.  Each language's training vectors are clustered into a few
centroids, so that different kinds of text in one language each have one near
them.  A text gets the language of the centroid with the largest cosine, and is
rejected if even that one is too far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, split_of, text_batches

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 500  # documents of each language that its centroids are fitted on, at most
FOLDS = 3
HELD_OUT_FOLD = 1
UNDETERMINED = "und"

# A text is accepted from this share of the cosine that nine in ten training texts with as many different n-grams reach.
NEAR_ENOUGH = 0.32

_SPACE = 32
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)
    return _letters


def gram_counts(text: str) -> np.ndarray | None:
    """Hashed counts of letter pairs and triples, word ends included; None for a text without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _letter_table()[codes]
    if not letter.any():
        return None
    codes = np.concatenate([[_SPACE], np.where(letter, codes, _SPACE), [_SPACE]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]
    pairs = codes[:-1] * np.uint64(1_000_003) + codes[1:]
    triples = pairs[:-1] * np.uint64(1_000_003) + codes[2:]
    mixed = np.concatenate([pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=DIMENSIONS)


@dataclass
class LanguageModel:
    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: np.ndarray  # numbers of different n-grams, ascending, and the cosines of known texts that have as many

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        return weighted / np.linalg.norm(weighted)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine of the nearest centroid and whether the text is rejected."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        needed = NEAR_ENOUGH * np.interp(np.count_nonzero(counts), *self.usual)
        return self.languages[best], min(1.0, max(0.0, float(near[best]))), bool(near[best] < needed)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; each new start is the vector farthest from those before."""
    centres = vectors.mean(0, keepdims=True)
    while len(centres) < min(count, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(1).argmin()]]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def _usual_cosines(model: LanguageModel, samples: list[np.ndarray]) -> np.ndarray:
    """Number of different n-grams (median) and cosine (lowest tenth) for 1, 2, 4, ... n-grams drawn out of each sampled text."""
    draw = np.random.default_rng(0)
    usual: list[tuple[float, float]] = []
    while longer := [c for c in samples if c.sum() >= 2 ** len(usual)]:
        drawn = [draw.multinomial(2 ** len(usual), c / c.sum()) for c in longer]
        near = [(model.centroids @ model.vector(c)).max() for c in drawn]
        usual.append((float(np.median([np.count_nonzero(c) for c in drawn])), float(np.quantile(near, 0.1))))
    # Few texts are very long, and they must not lower what shorter ones have shown.
    return np.maximum.accumulate(np.array(usual).T, axis=1)


def train(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the rows of ``docs`` (doc_id, text, lang) with a language, outside the held-out fold.

    How many documents hold an n-gram is counted over all of them; centroids
    are fitted on the ``sample`` documents of each language whose ids have the
    smallest hashes.  Texts without letters teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & (split_of("doc_id", FOLDS) != HELD_OUT_FOLD)).select("doc_id", "text", "lang")

    def count(batches):
        holding, total = np.zeros(DIMENSIONS, np.int64), 0
        for _, texts in text_batches(batches):
            for counts in filter(lambda c: c is not None, map(gram_counts, texts)):
                holding += counts > 0
                total += 1
        # The row after the n-grams counts the documents.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(holding, total))], names=["gram", "docs"])

    holding = np.zeros(DIMENSIONS + 1)
    for row in known.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs")).collect():
        holding[row[0]] = row[1]
    rarity = np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1

    # Hashes are spread evenly, so about twice the sample lies below the limit, and no task ranks a whole language.
    ids = known.where("doc_id is not null").select("lang", "doc_id", F.xxhash64("doc_id").alias("hash"))
    limits = ids.groupBy("lang").agg((2.0 * sample / F.count("*") * 2.0 ** 64 - 2.0 ** 63).alias("limit"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (ids.join(limits, "lang").where(F.col("hash") <= F.col("limit")).withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample).select("doc_id").distinct())

    def measure(batches):
        for batch, texts in text_batches(batches):
            counts = [gram_counts(t) for t in texts]
            has = [c is not None for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(pa.array(has, pa.bool_())), batch.column("lang").filter(pa.array(has, pa.bool_())),
                 pa.array([c.astype(np.int32).tobytes() for c in counts if c is not None], pa.binary())],
                names=["doc_id", "lang", "counts"])

    id_type = known.schema["doc_id"].dataType.simpleString()
    rows = sorted(known.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")
                  .mapInArrow(measure, f"doc_id {id_type}, lang string, counts binary").collect())
    model = LanguageModel(rarity, np.zeros((0, DIMENSIONS)), [], np.zeros((2, 1)))
    for language in sorted({r["lang"] for r in rows}):
        vectors = np.stack([model.vector(np.frombuffer(r["counts"], np.int32)) for r in rows if r["lang"] == language])
        centres = _cluster(vectors, CENTROIDS)
        model.centroids = np.concatenate([model.centroids, centres])
        model.languages += [language] * len(centres)
    if rows:
        model.usual = _usual_cosines(model, [np.frombuffer(r["counts"], np.int32) for r in rows])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the nearest centroid's cosine) and ``rejected`` for each row of ``docs``.

    Only the text is looked at.  A text that is null, or has no letter, is
    ``und`` with score 0 and rejected; so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, texts in text_batches(batches):
            found = [shared.value.predict(t) for t in texts]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "lang_pred", "score", "rejected"])

    source = docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is near a known language, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, texts in text_batches(batches):
            yield batch.filter(pa.array([not shared.value.predict(t)[2] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs)).select(
        "doc_id", (split_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "rejected")
