"""Benchmark decontamination: find and remove test passages in training documents.

The windows (ten consecutive words) of all benchmark items form a hash set
that every task holds; a task slides over its documents' words, looks each
window up, and confirms a hit word by word.  Documents are never shuffled.

The hash set is broadcast only up to ``BLOCK_CHARS`` characters of benchmark
text.  A larger benchmark is dealt into several such blocks and the documents
are scanned once for each, so memory stays bounded at any benchmark size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, text_batches

WINDOW = 10
BLOCK_CHARS = 8_000_000

# ASCII letters become lower case; every other ASCII character but digits separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
_MIX = 0x9E3779B97F4A7C15


def words(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_WORD_BYTES).split()


def _hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(starts), np.uint64)
    for k in range(length):
        total = total * np.uint64(_MIX) + ids[starts + k].astype(np.uint64)
    return total


class WindowIndex:
    """The windows of some benchmark items, by length, with the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.lengths: dict[int, tuple[np.ndarray, dict[bytes, set[str]]]] = {}
        found: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            tokens = words(text)
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in tokens], np.int32)
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if length else 0):
                owners = found.setdefault(length, {}).setdefault(ids[start:start + length].tobytes(), set())
                if item_id is not None:
                    owners.add(item_id)
        for length, owners in found.items():
            ids = np.frombuffer(b"".join(owners), np.int32)
            self.lengths[length] = (np.unique(_hashes(ids, np.arange(len(owners)) * length, length)), owners)

    def spans(self, tokens: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """(first word, end word, item ids) of every occurrence of a window."""
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), np.int32, len(tokens))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        spans = []
        for length, (known, owners) in self.lengths.items():
            if len(ids) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            hashes = _hashes(ids, starts, length)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in starts[known[at] == hashes].tolist():
                items = owners.get(ids[start:start + length].tobytes())
                if items is not None:
                    spans.append((start, start + length, items))
        return spans


def _blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """The benchmark dealt by hash into parts of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // block_chars) or 1
    if count == 1:
        return [items]
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) for k in range(count)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (any columns, with ``text``) plus what of them occurs in ``benchmark`` (item_id, text).

    Added columns, replacing any of the same names:

    * ``n_words``: words of the document, 0 for a null text;
    * ``hit_spans``: word ranges (start, end exclusive) covered by windows, merged and in order;
    * ``hit_items``: ids of the items with an occurring window, sorted as text.

    Items with a null or word-free text have no windows; an item with a null
    id still marks words but is not listed.  Repeated item ids are one item.
    An empty benchmark marks nothing.
    """
    added = {"n_words": "bigint", "hit_spans": "array<struct<start:bigint,end:bigint>>", "hit_items": "array<string>"}
    out = docs.drop(*added).withColumns({
        "n_words": F.lit(0).cast("bigint"), "hit_spans": F.array().cast(added["hit_spans"]),
        "hit_items": F.array().cast(added["hit_items"])})
    for block in _blocks(benchmark, block_chars):
        out = out.mapInArrow(_scanner(_broadcast_index(block)), out.schema)
    return out


def _broadcast_index(block: DataFrame):
    items = [(r["item_id"], r["text"]) for r in block.collect()]
    return block.sparkSession.sparkContext.broadcast(WindowIndex(items))


def _scanner(index):
    def scan(batches):
        for batch, texts in text_batches(batches):
            counts, spans, items = [], [], []
            earlier = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
            for text, (old_spans, old_items) in zip(texts, earlier):
                tokens = words(text)
                found = index.value.spans(tokens)
                counts.append(len(tokens))
                spans.append(_merged([(s["start"], s["end"]) for s in old_spans] + [f[:2] for f in found]))
                items.append(sorted(set(old_items).union(*(f[2] for f in found))))
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name, values in (("n_words", counts), ("hit_spans", spans), ("hit_items", items)):
                columns[name] = pa.array(values, batch.schema.field(name).type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
    return scan


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents in which no benchmark window occurs, unchanged and with their own columns only."""
    for block in _blocks(benchmark, block_chars):
        index = _broadcast_index(block)
        docs = docs.mapInArrow(_clean_rows(index), docs.schema)
    return docs


def _clean_rows(index):
    def keep(batches):
        for batch, texts in text_batches(batches):
            yield batch.filter(pa.array([not index.value.spans(words(t)) for t in texts], pa.bool_()))
    return keep


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the number and digest of the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words",
        F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))
