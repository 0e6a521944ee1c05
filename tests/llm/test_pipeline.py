"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import os
import shutil

import corpus_pipeline
from hiremart.llm import decontaminate


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, kept = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, before, folder), name)
        assert after.schema.simpleString() == docs.schema.simpleString()
        kept.append(after.count())
        before = after
    assert kept[1] == kept[0] == kept[2] and kept[2] > kept[3] > 0.8 * kept[0] and kept[3] >= kept[4] > 0.7 * kept[0]
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontaminate.find_contamination(before, benchmark).where("size(hit_spans) > 0").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert packed.select("doc_id").distinct().count() == kept[-1]


def test_odd_documents_run_through(spark, tmp_path, data_dir):
    folder = str(tmp_path / "odd")
    rows = [(1, "The and of that is with it for the.\nSame line in two of them", "en", None, 3), (None, None, None, None, None),
            (2, "The and of that is with it for the.\nSame line in two of them", "en", "a", 3), (2, "", None, "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    shutil.copy(os.path.join(data_dir, "sf0.01", "benchmark.parquet"), f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in result.collect()} == {1, 2}
