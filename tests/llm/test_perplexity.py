"""Language-model scores: exact word statistics, a proper distribution and held-out gain."""

from __future__ import annotations

import os
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremart.llm import perplexity


def split(text: str | None) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w] + [""]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """A real table with odd rows added."""
    path = str(tmp_path_factory.mktemp("scores"))
    odd = [(-1, None), (-2, ""), (-3, "never\x1cseen été"), (-3, "never\x1cseen été"), (None, "the of " * 9000)]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    docs.union(spark.createDataFrame(odd, "doc_id long, text string")).write.parquet(f"{path}/documents.parquet")
    return path


def test_counts_and_base_match_plain_python(spark, folder, monkeypatch):
    monkeypatch.setattr(perplexity.Vocabulary.collect.__func__, "__defaults__", (500,))  # so that most words need the join
    docs = [(r["doc_id"], split(r["text"])) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    held = lambda i: crc32(("" if i is None else str(i)).encode()) % 5 == 1
    counts = Counter(w for i, words in docs if not held(i) for w in words)
    total, distinct = sum(counts.values()), len(counts)
    result = perplexity.document_scores(spark, folder)
    rows = sorted(result.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    assert len(rows) == len(docs)
    for (doc_id, words), r in zip(sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)), rows):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            doc_id, held(doc_id), len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base)) and r["score"] < 0
    gain = result.where("held_out and n_tokens > 20").agg(F.avg((F.col("score") > F.col("base_score")).cast("double"))).first()[0]
    assert gain > 0.9


def test_probabilities_sum_to_one(spark, folder):
    """Over all known words and one unknown word per ending class, after any history."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    words = perplexity.count_words(docs)
    vocabulary = perplexity.Vocabulary.collect(words)
    model = perplexity.train_classes(docs, vocabulary)
    features = np.array([[3, 900], [17, 4], [0, 77]])
    assert np.allclose(model.probabilities(features).sum(1), 1, atol=1e-4)
    known = np.zeros(len(vocabulary.class_tokens))
    for word, place in vocabulary.places.items():
        k = vocabulary.classes[place]
        known[k] += 1 if k < perplexity.OWN_CLASSES else vocabulary.counts[place] + 0.5
    size = vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1)
    ending = slice(perplexity.OWN_CLASSES, None)
    assert np.allclose((known[ending] + 0.5) / size[ending], 1) and (known[:perplexity.OWN_CLASSES] == 1).all()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert perplexity.document_scores(spark, str(tmp_path)).count() == 0
