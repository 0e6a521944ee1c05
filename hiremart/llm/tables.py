"""Reading corpus tables and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.session import new_run_dir
from hiremart.sources.tenant import hadoop_fs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once under the shared folder, so later reads neither recompute it nor depend on an executor.

    Its shuffle files are of no more use then and go at once, so that a job of many steps holds those of one step only.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/rows.parquet"
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64  # what a narrow row takes in a broadcast table, however well its file is packed


def small(stored: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table, marked for broadcast if it takes at most ``limit`` bytes, both in its files and as rows in memory.

    A larger one joins by shuffle like any other.
    """
    spark = stored.sparkSession
    files = [hadoop_fs(spark, name) for name in stored.inputFiles()]
    fits = sum(fs.getFileStatus(path).getLen() for fs, path in files) <= limit and stored.count() * ROW_BYTES <= limit
    return F.broadcast(stored) if fits else stored


def split_of(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_batches(batches: Iterable, text: str = "text"):
    """Arrow batches with the text column as Python strings, null read as empty."""
    for batch in batches:
        yield batch, [t or "" for t in batch.column(text).to_pylist()]
