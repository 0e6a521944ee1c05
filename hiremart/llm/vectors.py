"""Near-duplicate vectors of one label by product quantisation.

Vectors of length 1 are dealt into inverted lists by their nearest coarse
centroid.  What is left of them is cut into subspaces, each kept as the number of
its nearest codeword.  A query probes every list that can hold a vector within
the radius, estimates distances there from tables of its distances to
the codewords, and compares what remains exactly.

No step loses a link.  A vector in another list is at least as far away as the plane
between the two centroids, so a list is skipped only if that plane is out of reach.
An estimate is off by no more than the vector's own quantisation error, which
is kept with its codes.  So the fitted index decides how fast a search is, not what it finds.

Equal vectors are searched once.  Lists are cut into blocks of bounded
size, and a task compares two blocks.  It returns only how many links each
vector has and one link towards its group, however many pairs resemble each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.components import connected_components, merge_labels
from hiremart.llm.tables import read_table, written

SIMILARITY = 0.98
BLOCK = 1024  # vectors in a block, on average at most
LISTS = 1024  # coarse centroids at most; beyond that lists have more blocks
SUBSPACES = 8
CODEWORDS = 256
SAMPLE = 16_384  # vectors that the index is fitted on, on average at most

_CELLS = 1 << 20  # comparisons that numpy handles at once
_SLACK = 1e-6  # for rounding; the exact comparison decides


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and the squared distances to all."""
    far = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
    return far.argmin(1), far


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters by Lloyd's algorithm, from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)[0]
        order = np.argsort(own, kind="stable")
        filled, first = np.unique(own[order], return_index=True)
        centres[filled] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(own)))[:, None]
    return centres


@dataclass
class Index:
    """Coarse centroids, and codewords for each subspace."""

    coarse: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        coarse = _centres(sample, lists)
        rest = sample - coarse[_nearest(sample, coarse)[0]]
        parts = np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)
        return cls(coarse, [_centres(part, CODEWORDS) for part in parts])

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([c.shape[1] for c in self.codewords])[:-1], axis=1)

    def encode(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each vector its list, its codes, its quantisation error, and whether each list is within reach."""
        own, far = _nearest(vectors, self.coarse)
        between = np.sqrt(np.maximum(_nearest(self.coarse, self.coarse)[1], 0))[own]
        # The distance to the plane between two centroids.
        beyond = far - far[np.arange(len(own)), own][:, None]
        reach = beyond <= 2 * between * radius + _SLACK
        rest = self._parts(vectors - self.coarse[own])
        codes = np.stack([_nearest(part, words)[0] for part, words in zip(rest, self.codewords)], 1).astype(np.uint8)
        kept = np.concatenate([words[c] for words, c in zip(self.codewords, codes.T)], axis=1)
        return own, codes, np.sqrt(((np.concatenate(rest, 1) - kept) ** 2).sum(1)), reach

    def estimates(self, queries: np.ndarray, chosen: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to the coded vectors of one list, summed up from a table for each subspace."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for part, words, code in zip(self._parts(queries - self.coarse[chosen]), self.codewords, codes.T):
            total += np.maximum(_nearest(part, words)[1], 0).astype(np.float32)[:, code]
        return np.sqrt(total)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _classes(vectors: DataFrame) -> DataFrame:
    """Different vectors that can have links: ``first`` (their smallest id) and the number of ``copies``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return vectors.where(usable).groupBy("label", "key", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))


def fit_indexes(classes: DataFrame) -> dict[int, Index]:
    """An index for each number of dimensions in a bounded sample of the different vectors."""
    sizes = classes.groupBy("label").agg(F.count("*").alias("n")).agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    if not sizes["all"]:
        return {}
    share = F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / sizes["all"]) * (1 << 30))
    samples: dict[int, list] = {}
    for row in classes.where(share).select("embedding").collect():
        samples.setdefault(len(row[0]), []).append(row[0])
    lists = min(LISTS, ceil(sizes["most"] / BLOCK))
    return {size: Index.fit(_unit(np.array(sorted(rows))), lists) for size, rows in samples.items()}


def _plain(size: int) -> Index:
    """One list and one codeword, for sizes that the sample lacks."""
    return Index(np.zeros((1, size)), [np.zeros((1, size))])


def _encoded(classes: DataFrame, shared, radius: float) -> DataFrame:
    """Every vector with its list, codes, error and the lists within reach."""
    def run(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            for one in np.unique(size).tolist():
                rows = batch.take(pa.array(np.flatnonzero(size == one)))
                index = shared.value.get(one) or _plain(one)
                own, codes, error, reach = index.encode(_unit(_matrix(rows.column("embedding"))), radius)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("label", "size", "first", "copies", "embedding")), pa.array(own), pa.array([c.tobytes() for c in codes]),
                     pa.array(error), pa.array([np.flatnonzero(r) for r in reach], pa.list_(pa.int64()))],
                    names=["label", "size", "first", "copies", "embedding", "list", "codes", "error", "reach"])

    source = classes.select("label", F.size("embedding").alias("size"), "first", "copies", "embedding")
    types = {f.name: f.dataType.simpleString() for f in source.schema}
    return source.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in types.items()) + ", list long, codes binary, error double, reach array<bigint>")


def _blocks(encoded: DataFrame) -> DataFrame:
    """Lists in blocks of bounded size, with their members as arrays."""
    place = ["label", "size", "list"]
    parts = encoded.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = F.collect_list(F.struct("first", "copies", "embedding", "codes", "error", "reach")).alias("members")
    return encoded.join(parts, place).groupBy(*place, F.pmod(F.xxhash64("first"), "parts").alias("part")).agg(members)


class _Side:
    """The members of a block."""

    def __init__(self, members: pa.StructArray):
        columns = {f.name: members.field(k) for k, f in enumerate(members.type)}
        self.first, self.copies = columns["first"].to_numpy(), columns["copies"].to_numpy()
        self.error = columns["error"].to_numpy()
        self.vectors = _matrix(columns["embedding"])
        self.unit = _unit(self.vectors)
        self.codes = np.frombuffer(b"".join(columns["codes"].to_pylist()), np.uint8).reshape(len(self.first), -1)
        self.reach = columns["reach"]

    def within(self, chosen: int) -> np.ndarray:
        """The members that have a list within reach."""
        lists = self.reach.flatten().to_numpy()
        of = np.repeat(np.arange(len(self.first)), np.diff(self.reach.offsets.to_numpy()))
        return of[lists == chosen]


def links_between(a: _Side, b: _Side, a_list: int, b_list: int, same: bool, index: Index, similarity: float):
    """Chunks of linked members (of ``a``, of ``b``); each pair once if both are the ``same`` block."""
    radius = sqrt(2 * (1 - similarity))
    queries, others = a.within(b_list), b.within(a_list)
    codes, limit = b.codes[others], (radius + b.error[others] + 1e-3).astype(np.float32)
    step = max(1, _CELLS // max(1, len(others)))
    for at in range(0, len(queries), step):
        i, j = np.nonzero(index.estimates(a.unit[queries[at:at + step]], b_list, codes) <= limit)
        i, j = queries[at + i], others[j]
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 15):
            p, q = i[k:k + (1 << 15)], j[k:k + (1 << 15)]
            near = np.einsum("ij,ij->i", a.unit[p], b.unit[q]) >= similarity
            yield p[near], q[near]


def _compare(shared, similarity: float):
    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                value = lambda name: batch.column(name)[row].as_py()
                a, b = (_Side(batch.column(name)[row].values) for name in ("left", "right"))
                same, size = value("same"), a.vectors.shape[1]
                first = np.concatenate([a.first, b.first])
                count, label = np.zeros(len(first), np.int64), np.arange(len(first))
                for p, q in links_between(a, b, value("left_list"), value("list"), same, shared.value.get(size) or _plain(size), similarity):
                    q_at = q if same else q + len(a.first)
                    np.add.at(count, p, b.copies[q])
                    np.add.at(count, q_at, a.copies[p])
                    merge_labels(label, p, q_at)
                linked = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[label[linked]]), pa.array(count[linked])], names=["a", "b", "n"])
    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors are linked if they have the same label and number of dimensions
    and a cosine of at least ``similarity``.  ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    vector of that id.  Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, have no links.  Rows with the same id count as one
    vector (the smallest label and components); rows without an id are left out.  An empty table gives no rows.
    """
    # Adding 0 makes a negative zero equal to zero.
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    rows = (vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("embedding"))).alias("row"))
            .select("vec_id", "row.label", "row.embedding").withColumn("key", F.xxhash64("embedding")))
    rows = written(rows, "vectors")
    classes = written(_classes(rows), "classes")
    shared = vectors.sparkSession.sparkContext.broadcast(fit_indexes(classes))
    blocks = written(_blocks(_encoded(classes, shared, sqrt(2 * (1 - similarity)))), "blocks")
    reach = F.array_distinct(F.flatten(F.transform("members", lambda m: m["reach"])))
    left = blocks.select("label", "size", F.explode(reach).alias("probed"), F.col("list").alias("left_list"), F.col("part").alias("left_part"),
                         F.col("members").alias("left")).where("probed >= left_list")
    right = blocks.select("label", "size", F.col("list").alias("probed"), "part", F.col("members").alias("right"))
    pairs = left.join(right, ["label", "size", "probed"]).where("left_list < probed or left_part <= part")
    pairs = pairs.select("left", "right", "left_list", F.col("probed").alias("list"), F.expr("left_list = probed and left_part = part").alias("same"))
    found = written(pairs.mapInArrow(_compare(shared, similarity), "a long, b long, n long"), "links")
    groups = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "first")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    classes = (classes.join(counts, "first", "left").join(groups, "first", "left")
               .select("label", "key", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["label", "key", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings with equal labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
