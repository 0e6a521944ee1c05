"""Approximate nearest neighbours by cosine with a forest of sorted hash strings.

Each tree hashes a vector to a long string of bits, one per random hyperplane,
and keeps the strings of its vectors sorted.  A search descends every tree to
the longest prefix that the query shares with any vector there, and then
ascends all trees together, one bit at a time, until they have gathered enough
candidates; these are compared with the query exactly.

Vectors are dealt into shards with a forest each, which is built once and
stored.  Queries come in blocks that meet every shard, and the best of each
shard are merged, so no task holds more than a shard and a block.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremart.llm.tables import read_table, written

TREES = 64
BITS = 32
# A search ends when the trees have gathered this share of a shard, each vector counted once.  Vectors without any
# structure need so many for a recall above 0.9; for clustered ones a smaller share does.
GATHER = 0.75
SHARD = 4096  # vectors, on average
BLOCK = 1024  # queries, on average
NEIGHBOURS = 5
EVERY = 50

_TOP = np.uint64(1 << BITS)


def _planes(dimensions: int, trees: int) -> np.ndarray:
    """Hyperplanes of all trees, orthogonal within a tree as far as the dimensions go."""
    rng = np.random.default_rng(dimensions)
    columns = []
    for _ in range(trees):
        rounds = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(ceil(BITS / dimensions))]
        columns.append(np.concatenate(rounds, axis=1)[:, :BITS])
    return np.concatenate(columns, axis=1)


def hash_strings(vectors: np.ndarray, trees: int = TREES) -> np.ndarray:
    """One row per tree: the vectors' hash strings as 32-bit numbers, the first bit highest."""
    bits = (vectors @ _planes(vectors.shape[1], trees) > 0).reshape(len(vectors), trees, BITS)
    return np.packbits(bits, axis=2).view(">u4")[:, :, 0].T.astype(np.uint64)


class Forest:
    """The sorted hash strings of a shard."""

    def __init__(self, strings: np.ndarray, order: np.ndarray):
        self.strings, self.order = strings, order

    @classmethod
    def build(cls, vectors: np.ndarray, trees: int = TREES) -> Forest:
        strings = hash_strings(vectors, trees)
        order = np.argsort(strings, axis=1, kind="stable")
        return cls(np.take_along_axis(strings, order, 1), order)

    def _gathered(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Positions that lie between ``first`` and ``last`` in any tree."""
        found = np.zeros(self.strings.shape[1], bool)
        for order, low, high in zip(self.order, first, last):
            found[order[low:high]] = True
        return np.flatnonzero(found)

    def candidates(self, query: np.ndarray, enough: np.ndarray) -> list[np.ndarray]:
        """For each query (a column of hash strings), the positions gathered when there are ``enough`` different ones."""
        found = [np.arange(self.strings.shape[1])] * query.shape[1]
        open_queries = np.arange(query.shape[1])
        # The longest shared prefix is at most BITS long; each step gives up one more bit in all trees.
        for length in range(BITS, 0, -1):
            if not len(open_queries):
                break
            width = np.uint64(1 << (BITS - length))
            start = query[:, open_queries] // width * width
            here = [(np.searchsorted(s, a), np.searchsorted(s, a + width)) for s, a in zip(self.strings, start)]
            first, last = (np.stack(side) for side in zip(*here))
            settled = np.zeros(len(open_queries), bool)
            # Repeats included, there are at least as many as different ones.
            for k in np.flatnonzero((last - first).sum(0) >= enough[open_queries]):
                at = self._gathered(first[:, k], last[:, k])
                if len(at) >= enough[open_queries[k]]:
                    found[open_queries[k]], settled[k] = at, True
            open_queries = open_queries[~settled]
        return found


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines, computed row by row so that equal vectors get equal values."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .withColumn("dimensions", F.size("embedding")))


def _grouped(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in groups of about ``size``, by a hash of their ids."""
    groups = max(1, ceil(vectors.count() / size))
    return (vectors.groupBy("dimensions", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias(name))
            .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
            .select("dimensions", name, F.col("rows.vec_id").alias("ids"), F.flatten("rows.embedding").alias("flat")))


def build_index(vectors: DataFrame, trees: int = TREES, shard: int = SHARD) -> DataFrame:
    """A stored row per shard: its ids and vectors, and the sorted hash strings of every tree."""
    shards = _grouped(vectors, shard, "shard")

    def build(batches):
        for batch in batches:
            for row in batch.to_pylist():
                forest = Forest.build(np.array(row["flat"]).reshape(-1, row["dimensions"]), trees)
                yield pa.RecordBatch.from_pylist([row | {
                    "strings": forest.strings.astype(np.uint32).tobytes(), "order": forest.order.astype(np.int32).tobytes()}],
                    schema=pa.schema([*batch.schema, ("strings", pa.binary()), ("order", pa.binary())]))

    trees_of = [T.StructField(name, T.BinaryType()) for name in ("strings", "order")]
    return written(shards.mapInArrow(build, T.StructType([*shards.schema, *trees_of])), "forest")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, trees: int = TREES,
            gather: float = GATHER) -> DataFrame:
    """For each row of ``queries`` its ``count`` nearest of ``vectors`` (both vec_id, embedding), itself excepted.

    Columns: query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id, and if there are fewer vectors,
    all are returned.  Null, zero and non-finite vectors and rows without an id
    take no part.  An id with several rows counts once, with its smallest
    vector.  Vectors are compared with those of their own length alone.
    """
    index = build_index(written(_usable(vectors), "vectors"), trees)
    asked = written(_usable(queries), "queries")
    blocks = _grouped(asked, BLOCK, "block").select("dimensions", F.col("ids").alias("query_ids"), F.col("flat").alias("query_flat"))

    def search(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                width = row["dimensions"].as_py()
                array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                ids, points = array("ids"), array("flat").reshape(-1, width)
                query_ids, queries = array("query_ids"), array("query_flat").reshape(-1, width)
                forest = Forest(np.frombuffer(row["strings"].as_py(), np.uint32).reshape(trees, -1).astype(np.uint64),
                                np.frombuffer(row["order"].as_py(), np.int32).reshape(trees, -1))
                units = points / np.linalg.norm(points, axis=1, keepdims=True)
                found = []
                # A query that is in the shard finds itself first, which is no neighbour.
                itself = np.isin(query_ids, ids)
                enough = np.minimum(max(count, ceil(gather * len(ids))) + itself, len(ids))
                for query_id, query, at in zip(query_ids.tolist(), queries, forest.candidates(hash_strings(queries, trees), enough)):
                    at = at[ids[at] != query_id]
                    rough = units[at] @ (query / np.linalg.norm(query))
                    if len(at) > count:  # keep all that may tie with the last
                        at = at[rough >= np.partition(rough, -count)[-count] - 1e-9]
                    score = _cosines(points[at], query)
                    best = np.lexsort((ids[at], -score))[:count]
                    found += zip([query_id] * len(best), ids[at[best]].tolist(), score[best].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[c] for f in found], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "score"])

    best = index.join(blocks, "dimensions").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every fiftieth id among all embeddings."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
