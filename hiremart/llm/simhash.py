"""SimHash near-duplicate documents by tiled exact comparison.

Every document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are dealt into tiles by the population counts of their four
16-bit quarters.  Each differing bit changes one of these counts by one, so two
tiles can hold a pair within the radius only if their counts differ by no more
than the radius in total; other tile pairs are skipped.  A task compares a pair
of tiles with exclusive-or and bit counts in numpy and returns a spanning forest
of the links it found, so even a group whose members all resemble each other
yields no more links than it has members.
"""

from __future__ import annotations

from array import array
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.components import connected_components
from hiremart.llm.tables import read_table, text_batches, written

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 1024  # fingerprints in a tile, on average at most

_BLOCK = 1 << 18  # comparisons, or shingles, that numpy handles at once
_QUARTERS = (48, 32, 16, 0)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 values.

    ASCII letters count as lower case, and words end at ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.frombuffer(array("Q", [xxhash.xxh64_intdigest(s, SEED) for s in shingles]), np.uint64)
    ones = sum(np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
               for at in range(0, len(hashes), _BLOCK))
    return int(np.packbits(ones * 2 > len(hashes)).view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text, telling apart rows that share an id) and ``fingerprint``."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches):
        for batch, texts in text_batches(batches):
            codes = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(codes)],
                names=["doc_id", "text_key", "fingerprint"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, text_key long, fingerprint long")


def _neighbours(radius: int) -> list[int]:
    """Steps between tile cells within the radius, each unordered pair of cells once."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0,) * 4]
    return [sum(v << (8 * k) for k, v in enumerate(reversed(d))) for d in steps]


def _tiles(codes: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints by cell (their quarters' population counts), in tiles of bounded size."""
    mask = F.lit(0xFFFF).cast("bigint")
    cell = sum((F.bit_count(F.shiftrightunsigned("fingerprint", s).bitwiseAND(mask)) + radius).cast("bigint") * (1 << (s // 2))
               for s in _QUARTERS)
    celled = codes.select("fingerprint", cell.alias("cell"))
    # At most 17 ** 4 cells exist, whatever the input.
    parts = celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    return (celled.join(F.broadcast(parts), "cell")
            .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
            .agg(F.collect_list("fingerprint").alias("codes")))


def forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) that connect what the pairs within the radius connect, without cycles."""
    nodes = left if right is None else np.concatenate([left, right])
    first = 0 if right is None else len(left)
    other = nodes[first:]
    label = np.arange(len(nodes))
    rows = max(1, _BLOCK // max(1, len(other)))
    for at in range(0, len(left), rows):
        i, j = np.nonzero(np.bitwise_count(left[at:at + rows, None] ^ other[None, :]) <= radius)
        i, j = i + at, j + first
        while len(i):
            a, b = label[i], label[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _link(radius: int):
    def run(batches):
        for batch in batches:
            same = batch.column("same").to_pylist()
            sides = []
            for name in ("left", "right"):
                lists = batch.column(name)
                sides.append((lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)))
            (at, left), (bt, right) = sides
            found = [forest(left[at[k]:at[k + 1]], None if one else right[bt[k]:bt[k + 1]], radius)
                     for k, one in enumerate(same)]
            ends = [np.concatenate([f[side] for f in found] or [np.array([], np.uint64)]).view(np.int64) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])
    return run


def links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``radius`` bits of each other."""
    tiles = written(_tiles(codes, radius), "tiles")
    left = tiles.select(
        F.explode(F.array(*map(F.lit, _neighbours(radius)))).alias("step"),
        (F.col("cell") + F.col("step")).alias("cell"), F.col("part").alias("left_part"), F.col("codes").alias("left"))
    right = tiles.select("cell", F.col("part").alias("right_part"), F.col("codes").alias("right"))
    pairs = left.join(right, "cell").where("step <> 0 or left_part <= right_part")
    return pairs.select("left", "right", F.expr("step = 0 and left_part = right_part").alias("same")).mapInArrow(
        _link(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, ``fingerprint``, ``component_id`` and ``root``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest non-null doc_id reachable over links
    (null if there is none) and ``root`` the group's smallest fingerprint.  Null and word-free texts have fingerprint 0 and
    are linked like any other.  Repeated rows and ids each keep their row.
    """
    marked = written(with_fingerprints(docs, shingle_words), "fingerprints")
    codes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(links(codes, radius)).withColumnRenamed("node", "fingerprint")
    rooted = codes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that a fingerprint shared by very many documents is a join key Spark can split.
    members = written(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"), "members")
    return marked.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    The one with the smallest id stays (null ids last).  Of repeated rows, the
    first in column order stays.  An empty table stays empty.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    chosen = groups.groupBy("root").agg(F.min(order).alias("kept"))
    repeats = groups.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    kept = written(chosen.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")), "kept")
    matches = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_key"])
    stay = docs.join(kept, matches, "left_semi")
    if repeats.isEmpty():
        return stay
    row = F.struct(*(stay[c] for c in stay.columns))
    return stay.groupBy("doc_id", F.xxhash64("text")).agg(F.min(row).alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole document table, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
