"""Language identification: held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from hiremart.llm import language


def test_held_out_languages_and_rejection(spark, data_dir, table):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder)
    truth = docs.select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")))
    assert right.first()[0] > 0.98
    assert found.where("rejected").count() == 0

    model = language.train(docs)
    odd = [(1, None, 1), (2, "12 + ...", 1), (3, "Это русский текст о погоде и о том, что будет завтра. " * 3, 1), (4, "the", 1),
           (4, "the", 1), (None, "The and of that " * 9000, None)]
    rows = table(odd, "doc_id long, text string, score int")
    result = {(r["doc_id"], r["lang_pred"], r["rejected"]) for r in language.identify(rows, model).drop("score").collect() if r["doc_id"] != 3}
    assert result == {(1, "und", True), (2, "und", True), (4, "en", False), (None, "en", False)}
    assert sorted(r["doc_id"] or 0 for r in language.keep_identified(rows, model).collect()) == [0, 4, 4]


def test_nothing_learned_and_no_rows(table):
    docs = table([(3, "words of nobody", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert [tuple(r) for r in language.identify(docs, model).collect()] == [(3, "und", 0.0, True)]
    assert language.identify(docs.limit(0), model).count() == 0


def test_unknown_languages_are_rejected_at_any_length(spark, data_dir):
    """Words made up for the test, in a script that the model knows and in one that it doesn't."""
    model = language.train(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")))
    draw = random.Random(5)
    for letters in ("абвгдежзийклмнопрстуфхцчшщыьэюя", "abcdefghijklmnopqrstuvwxyz"):
        words = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(3000)]
        for length in (100, 1000, 5000, 50_000):
            assert model.predict(" ".join(draw.choices(words, k=length)))[2], (letters[:3], length)


def test_sample_is_that_of_the_smallest_hashes(spark, data_dir):
    """A small sample of a table where one language holds nearly all rows still has every language."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    few = docs.where("lang = 'de' or doc_id % 20 = 0")
    assert set(language.train(few, sample=20).languages) == {"de", "en", "es", "fr"}
