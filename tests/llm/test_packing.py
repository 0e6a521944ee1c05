"""Packing as an exact round trip of every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hiremart.llm import packing


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_join_to_each_document(spark, data_dir, table, plain):
    odd = [(-1, None), (-2, ""), (-3, "don't <|endoftext|> 12,5 ÀÉ́ İ ½² \x1cq\x1dp 日本語。 ﬁ a`b"), (-4, "long " * 9000), (-5, " \n ")]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text").limit(300)
    texts = dict(map(tuple, docs.collect())) | dict(odd)
    pieces = defaultdict(list)
    sequences = set()
    for r in packing.pack(docs.union(table(odd, "doc_id long, text string")), packing.default_tokenizer()).collect():
        assert r["length"] <= 2048 and r["length"] & (r["length"] - 1) == 0 and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], np.frombuffer(r["ids"], "<u4").tolist()))
        assert r["sequence_id"] not in sequences
        sequences.add(r["sequence_id"])
    assert set(pieces) == set(texts)
    for doc_id, found in pieces.items():
        ids = []
        for start, total, piece in sorted(found):
            assert start == len(ids)
            ids += piece
        assert ids == plain(texts[doc_id]) and total == len(ids)


def test_repeated_rows_empty_table_and_buckets(spark, table, tmp_path):
    docs = table([(None, "same words"), (None, "same words")], "doc_id long, text string")
    packed = packing.pack(docs, packing.default_tokenizer())
    assert packed.agg({"length": "sum"}).first()[0] == 2 * packed.first()["doc_tokens"]
    assert packing.pack(docs.limit(0), packing.default_tokenizer()).count() == 0
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == packed.count()


def test_cuts():
    assert packing.cuts(5000) == [(0, 2048), (2048, 2048), (4096, 512), (4608, 256), (4864, 128), (4992, 8)]


def test_texts_are_taken_in_slices_of_bounded_size():
    texts = ["a" * 30, None, "", "b" * 40, "c" * 500, "d", "é" * 30, "e"] * 3
    batch = pa.record_batch({"doc_id": list(range(24)), "text": texts})
    slices = list(packing.sliced([batch, batch.slice(0, 0)], 100))
    assert [t for s in slices for t in s.column("text").to_pylist()] == texts
    assert all(sum(len((t or "").encode()) for t in s.column("text").to_pylist()[:-1]) <= 100 for s in slices)
    assert len(slices) > 6
