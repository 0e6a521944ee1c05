"""Align the tokens of two tokenizers over the same text.

The tokens of both vocabularies are intervals of bytes.  Sorted by their start, a
new group begins wherever a token starts at or after the furthest end so far: the
places where tokens of both end.  Within a group every pair of tokens that
share a byte is linked.

Tokens never cross a single space between two words, so a text's alignment is that of
its words in order.  Each word is aligned once and remembered.  The
first pass counts in how many documents two token ids are linked; the second
one looks the counts up.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, text_batches, written

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

REMEMBERED = 200_000  # words after which a worker starts its memory anew
MOST_PAIRS = 2_000_000  # linked id pairs that are sent to every worker; more of them are joined by shuffle
_GROUP = 400  # new words that are encoded as one text
_SIDE = 1 << 32  # a pair of ids is one number: the first times this, plus the second

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
# How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
            stored = json.load(file)
        alphabet, special = _byte_alphabet(), {t["content"] for t in stored["added_tokens"]}
        # Ids are in the order of the merges.  Without special tokens their strings in a text are ordinary text.
        ranks = {bytes(alphabet[c] for c in token): number for token, number in stored["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            a_bytes[number] = token
        b_bytes = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else
                   self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.b.get_piece_size())]
        self.bytes = (a_bytes, b_bytes)
        self.sizes = tuple(np.array([len(b) for b in side]) for side in self.bytes)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both sides' ids of the text after a space; None where their bytes differ from it."""
        a, b, target = self.a.encode_ordinary(" " + text), self.b.encode(text), b" " + text.encode()
        if any(b"".join(map(own.__getitem__, ids)) != target for own, ids in zip(self.bytes, (a, b))):
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@dataclass
class Aligned:
    """Groups and links of one text."""

    order: np.ndarray  # tokens by group, those of A first
    group: np.ndarray  # of each token in that order
    links: np.ndarray  # (token of A, token of B)
    starts: np.ndarray  # where each group starts, in bytes


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Align two sequences of tokens, given as lengths in bytes, that cover the same bytes."""
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_start, b_start = a_end - a_sizes, b_end - b_sizes
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    side = np.repeat([0, 1], [len(a_end), len(b_end)])
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.cumsum(opens) - 1
    # Overlaps: the tokens of B from the first that ends after a token of A starts to the last that starts before it ends.
    first = np.searchsorted(b_end, a_start, "right")
    many = np.searchsorted(b_start, a_end, "left") - first
    left = np.repeat(np.arange(len(a_end)), many)
    right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    by_group = np.lexsort((side[order], group))
    return Aligned(order[by_group], group[by_group], np.stack([left, right], 1), start[order][opens])


@dataclass
class Memory:
    """Aligned words: for each its groups as text (if asked for), its counts and its linked id pairs."""

    tokenizers: Tokenizers
    with_groups: bool
    number: dict[str, int] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)
    counts: list[tuple[int, int, int]] = field(default_factory=list)  # tokens of A, of B, groups
    pairs: list[np.ndarray] = field(default_factory=list)
    unalignable: set[int] = field(default_factory=set)
    started: int = 0  # how often the memory was started anew

    def words(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's words."""
        if len(self.number) > REMEMBERED:
            for store in (self.number, self.groups, self.counts, self.pairs, self.unalignable):
                store.clear()
            self.started += 1
        split = [_BETWEEN.split(t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.number]
        # White space at the edge of a text would merge with the space that joins words, so such words are encoded alone.
        inner = [w for w in new if w == w.strip()]
        for at in range(0, len(inner), _GROUP):
            self._learn(inner[at:at + _GROUP])
        for word in new:
            if word not in self.number:
                self._learn([word])
        return [list(map(self.number.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        ids = self.tokenizers.encode(" ".join(words))
        if ids is not None:
            self._add(words, *ids)
        elif len(words) > 1:
            half = len(words) // 2
            self._learn(words[:half])
            self._learn(words[half:])
        else:
            self.unalignable.add(len(self.counts))
            self._store(words[0], "", (0, 0, 0), np.array([], np.int64))

    def _store(self, word: str, groups: str, counts: tuple[int, int, int], pairs: np.ndarray) -> None:
        self.number[word] = len(self.counts)
        self.groups.append(groups)
        self.counts.append(counts)
        self.pairs.append(pairs)

    def _add(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        found = align(self.tokenizers.sizes[0][a], self.tokenizers.sizes[1][b])
        text = self._written(found, a, b) if self.with_groups else []
        codes = a[found.links[:, 0]] * _SIDE + b[found.links[:, 1]]
        # Every word starts a group.
        begins = np.cumsum([0] + [len(w.encode()) + 1 for w in words])
        groups = np.searchsorted(found.starts, begins)
        tokens = np.searchsorted(found.group, groups)
        a_tokens = np.searchsorted(np.cumsum(self.tokenizers.sizes[0][a]), begins, "right")
        links = np.searchsorted(found.links[:, 0], a_tokens).tolist()
        n_a = np.diff(a_tokens)
        counts = zip(n_a.tolist(), (np.diff(tokens) - n_a).tolist(), np.diff(groups).tolist())
        tokens = tokens.tolist()
        for k, (word, count) in enumerate(zip(words, counts)):
            self._store(word, "".join(text[tokens[k]:tokens[k + 1]]), count, codes[links[k]:links[k + 1]])

    @staticmethod
    def _written(found: Aligned, a: np.ndarray, b: np.ndarray) -> list[str]:
        """Every token's id with the mark behind it: a comma, a bar where its group passes from A to B, or a semicolon at the end."""
        of_a = found.order < len(a)
        ids = np.concatenate([a, b])[found.order]
        last = np.append(found.group[1:] != found.group[:-1], True)
        turns = np.append(of_a[:-1] & ~of_a[1:], False)
        return [f"{i}{m}" for i, m in zip(ids.tolist(), np.where(last, ";", np.where(turns, "|", ",")).tolist())]


_memories: dict[tuple[str, bool], Memory] = {}


def _memory(folder: str, with_groups: bool) -> Memory:
    """The memory of this Python worker, kept from task to task; one pass at a time has one."""
    if (folder, with_groups) not in _memories:
        kept = [m.tokenizers for (where, _), m in _memories.items() if where == folder]
        _memories.clear()
        _memories[folder, with_groups] = Memory(kept[0] if kept else Tokenizers(folder), with_groups)
    return _memories[folder, with_groups]


def _alignable(memory: Memory, words: list[int]) -> bool:
    return memory.unalignable.isdisjoint(words)


def _linked(memory: Memory, words: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, id pair, times) of every id pair linked in the alignable texts, given by their words' numbers."""
    words = [w if _alignable(memory, w) else [] for w in words]
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.array([k for w in words for k in w], np.int64)
    # Words that a text repeats are looked at once.
    key, times = np.unique(text * (len(memory.groups) + 1) + flat, return_counts=True)
    text, flat = np.divmod(key, len(memory.groups) + 1)
    own = [memory.pairs[k] for k in flat.tolist()]
    of = np.repeat(np.arange(len(own)), [len(p) for p in own])
    codes = np.concatenate(own) if own else np.array([], np.int64)
    order = np.lexsort((codes, text[of]))
    codes, text, times = codes[order], text[of][order], times[of][order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (text[1:] != text[:-1]))) if len(codes) else np.array([], np.int64)
    return text[first], codes[first], np.add.reduceat(times, first) if len(first) else times


def _slices(texts: list[str], size: int = 1_000_000):
    """Consecutive texts of about ``size`` characters in all, which bounds the words held at once."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def pair_counts(docs: DataFrame, folder: str) -> DataFrame:
    """``a``, ``b`` and ``documents``, the number of rows of ``docs`` in which the two ids are linked, and whether that is the ``best`` of a."""
    def run(batches):
        memory = _memory(folder, False)
        for _, texts in text_batches(batches):
            for part in _slices(texts):
                codes, documents = np.unique(_linked(memory, memory.words(part))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes // _SIDE), pa.array(codes % _SIDE), pa.array(documents)],
                                                 names=["a", "b", "documents"])

    parts = docs.select("text").mapInArrow(run, "a long, b long, documents long")
    counts = written(parts.groupBy("a", "b").agg(F.sum("documents").alias("documents")), "pairs")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return written(counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")), "pairs")


def _digest(memory: Memory, words: list[int]) -> str:
    return sha256("".join(map(memory.groups.__getitem__, words))[:-1].encode()).hexdigest()


def _described(memory: Memory, texts: list[list[int]]) -> list[tuple]:
    """The columns of ``RESULT`` for each text, given by its words' numbers."""
    counts = np.array(memory.counts, np.int64).reshape(-1, 3)
    counts = np.column_stack([counts, np.fromiter(map(len, memory.pairs), np.int64, len(memory.pairs))])
    return [(*counts[words].sum(0).tolist(), _digest(memory, words)) if words and _alignable(memory, words) else (0, 0, 0, 0, "")
            for words in texts]


class _Sums:
    """For each remembered word, over its links: how many are the best of their first id, and the sum of their counts."""

    def __init__(self, memory: Memory, table: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.memory, self.table = memory, table
        self.started, self.known = -1, np.zeros((0, 2), np.int64)

    def of(self, texts: list[list[int]]) -> list[np.ndarray]:
        """Both sums for each text, given by its words' numbers."""
        if self.started != self.memory.started:
            self.started, self.known = self.memory.started, np.zeros((0, 2), np.int64)
        new = self.memory.pairs[len(self.known):]
        if new:
            codes, documents, best = self.table
            place = np.searchsorted(codes, np.concatenate(new))
            # A word that only unalignable texts hold may have pairs that no text counts.
            place[place == len(codes)] = 0
            found = np.stack([best[place].astype(np.int64), documents[place]], 1) if len(codes) else np.zeros((len(place), 2), np.int64)
            total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(found, 0)])
            ends = np.cumsum([len(p) for p in new])
            self.known = np.concatenate([self.known, total[ends] - total[np.append(0, ends[:-1])]])
        return [self.known[words].sum(0) if words and _alignable(self.memory, words) else np.zeros(2, np.int64) for words in texts]


def _arrays(rows: list[tuple]) -> list[pa.Array]:
    columns = list(zip(*rows)) or [()] * 5
    return [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])]


_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def _looked_up(source: DataFrame, counts: DataFrame, folder: str, schema: str) -> DataFrame:
    """Both sums by way of a table of all id pairs in every worker."""
    table = counts.select((F.col("a") * _SIDE + F.col("b")).alias("code"), "documents", "best").orderBy("code").toArrow()
    shared = source.sparkSession.sparkContext.broadcast(tuple(c.to_numpy() for c in table.columns))

    def run(batches):
        memory = _memory(folder, True)
        sums = _Sums(memory, shared.value)
        for batch, texts in text_batches(batches):
            rows, totals = [], [np.zeros((0, 2), np.int64)]
            for part in _slices(texts):
                words = memory.words(part)
                rows += _described(memory, words)
                totals.append(np.stack(sums.of(words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_arrays(rows), *map(pa.array, np.concatenate(totals).T.copy())],
                                             names=["doc_id", *_NAMES, "n_best", "count_sum"])

    return source.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def _joined(source: DataFrame, counts: DataFrame, folder: str, schema: str) -> DataFrame:
    """Both sums by way of a join on the id pairs, for a table of any size."""
    links = "array<struct<a:bigint,b:bigint,times:bigint>>"
    link = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("times", pa.int64())]))

    def run(batches):
        memory = _memory(folder, True)
        for batch, texts in text_batches(batches):
            rows, found = [], []
            for part in _slices(texts):
                words = memory.words(part)
                rows += _described(memory, words)
                text, pairs, times = _linked(memory, words)
                cut = np.searchsorted(text, np.arange(1, len(part)))
                found += [[{"a": p // _SIDE, "b": p % _SIDE, "times": t} for p, t in zip(ps.tolist(), ts.tolist())]
                          for ps, ts in zip(np.split(pairs, cut), np.split(times, cut))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_arrays(rows), pa.array(found, link)], names=["doc_id", *_NAMES, "links"])

    # Stored, so that row numbers stay the same whenever the table is read.
    rows = written(source.mapInArrow(run, f"{schema}, links {links}").withColumn("row", F.monotonically_increasing_id()), "links")
    sums = (rows.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    zero = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "row", "left").drop("row").withColumns(
        {name: F.coalesce(name, zero) for name in ("n_best", "count_sum")})


def align_documents(docs: DataFrame, folder: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the byte-level and the piece vocabulary in ``folder`` cut each row's text.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, a
    digest of the groups, ``n_best`` (links to the id that the first one is linked with in
    most documents) and ``count_sum`` (over the links, the documents that
    have the same one).  Texts that are null, empty or changed by a tokenizer have no
    tokens: zeros and an empty digest.  Repeated rows and null ids each keep
    their row and count; an empty table gives no rows.
    """
    source = docs.select("doc_id", "text")
    counts = pair_counts(source, folder)
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {RESULT}"
    way = _looked_up if counts.count() <= most_pairs else _joined
    return way(source, counts, folder, schema).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document, with the vocabularies in the folder that TOKENIZER_DIR names."""
    return align_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
