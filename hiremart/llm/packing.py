"""Pack documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two (the
binary digits of n, with as many full-length pieces as fit).  Each piece is one
sequence, so no sequence crosses documents and none needs padding; batches are
formed within a bucket of equal lengths.  Cutting needs no other document, so
packing is one pass without a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.tables import read_table, text_batches

MAX_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# A cache entry holds one word's ids as bytes; at this many words a cache starts anew.
CACHED_WORDS = 600_000
# The words of this much text are in memory at once; as Python strings they take about ten times as much.
SLICE_BYTES = 2 << 20

PIECES = "start long, length long, ids binary, doc_tokens long"


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembering the ids of each word.

    The vocabulary splits text into runs of letters, single digits and runs of
    other characters, never across white space, and encodes each on its own.
    So a text's ids are those of its words in order, and a plain word's ids are
    those of its runs.  Runs that are not in the cache are encoded together; a
    token that ends a run tells them apart.  Other words are encoded whole.
    """

    _PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")  # printable ASCII without ' and <, and Latin letters
    _RUNS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^A-Za-zÀ-ÖØ-öø-ÿ0-9]+")
    _SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to Python alone
    _GROUP = 500

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        split = [[text] if self._SEPARATORS.search(text) else text.split() for text in texts]
        self._learn([word for word in set().union(*split) if word not in self.cache])
        get = self.cache.__getitem__
        return [b"".join(map(get, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        cache, plain, whole, new_runs = self.cache, [], [], {}
        for word in words:
            if self._PLAIN.fullmatch(word):
                runs = self._RUNS.findall(word)
                plain.append((word, runs))
                for run in runs:
                    if run not in cache:
                        new_runs[run] = None
            else:
                whole.append(word)
        self._learn_runs(list(new_runs))
        for word, runs in plain:
            if len(runs) > 1:
                cache[word] = b"".join([cache[run] for run in runs])
        for word, code in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            cache[word] = np.array(code.ids, "<u4").tobytes()

    def _learn_runs(self, runs: list[str]) -> None:
        groups = [runs[i:i + self._GROUP] for i in range(0, len(runs), self._GROUP)]
        codes = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, code in zip(groups, codes):
            ids = np.array(code.ids, "<u4")
            stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(stops) != len(group):
                raise ValueError("the vocabulary has no word ends at white space")
            raw, start = ids.tobytes(), 0
            for run, stop in zip(group, stops):
                self.cache[run] = raw[4 * start:4 * stop]
                start = stop


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its cache from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def sliced(batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts start within the same ``most`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, stop in zip(edges, edges[1:]):
            yield batch.slice(start, stop - start)


def cuts(n_tokens: int, max_tokens: int = MAX_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces, longest first; ``max_tokens`` is a power of two."""
    pieces, start = [], 0
    while start < n_tokens:
        length = min(max_tokens, 1 << ((n_tokens - start).bit_length() - 1))
        pieces.append((start, length))
        start += length
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: the document's id, ``start``, ``length``, ``ids``, ``doc_tokens`` and ``sequence_id``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts the
    document's ids before them.  Every row of ``docs`` is packed on its own,
    repeated rows and null ids included.  Each text gets ``end_id`` after its
    tokens, so a null or empty one gives a single sequence of one token.
    ``length`` is a power of two up to ``max_tokens`` and names the bucket to
    batch the sequence in.  An empty table gives no rows.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch, texts in text_batches(sliced(batches)):
            rows, starts, lengths, pieces, totals = [], [], [], [], []
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids += end
                for start, length in cuts(len(ids) // 4, max_tokens):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    totals.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    cut_docs = source.mapInArrow(cut, f"doc_id {id_type}, {PIECES}")
    return cut_docs.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences in one folder per length, ready to be read as batches of equal length."""
    sequences.write.partitionBy("length").parquet(path)


def placed(sequences: DataFrame) -> DataFrame:
    """Sequences with ``ids_crc32``, a CRC-32 of their ids, and ``offset``, their place in the sequence: always its start."""
    return sequences.withColumns({"ids_crc32": F.crc32("ids"), "offset": F.lit(0).cast("bigint")})


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document went, with a check sum of its token ids."""
    sequences = pack(read_table(spark, folder, "documents"), default_tokenizer())
    return placed(sequences).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
