"""From raw documents to training sequences, stage by stage.

    python -c "import corpus_pipeline as c; c.run(spark, 's3a://lake/raw/acme').write.parquet(...)"

Each stage takes what the one before it kept.  Its result is stored in the
shared folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm import decontaminate, language, lines, packing, simhash
from hiremart.llm.tables import read_table, written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in any of the languages the table is labelled with."""
    return language.keep_identified(docs, language.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that also stand in an earlier document; ``n_chars`` follows the text."""
    cut = lines.remove_repeated_lines(docs)
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, one row each, with their ids."""
    return packing.placed(packing.pack(docs, packing.default_tokenizer()))


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_repeated_lines", remove_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
