"""Periodic runs against a direct search of every period, in one piece and in tiles."""

from __future__ import annotations

import hashlib
import os
import random
import re
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from hiremart.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that agrees with itself q words on, unless a shorter period explains it."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                part = words[start:start + length]
                if not any(part[d:] == part[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found)


def plain_result(doc_id, text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    n, h = len(words), crc32(str(doc_id).encode())
    g = h // 10
    if h % 10 == 0 and n:
        a = g % n
        p = 1 + (n - a) // (3 + g % 8)
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    runs = plain_runs(words)
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs)]
    best = sorted(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))[0] if runs else (None,) * 3
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256("".join(f"{s},{length},{q}\n" for s, length, q in runs).encode()).hexdigest(),
            hashlib.sha256(" ".join(kept).encode()).hexdigest())


def loops(rng: random.Random, words: int) -> list[int]:
    """Random words with loops of random periods, some of them nested or side by side."""
    out: list[int] = []
    while len(out) < words:
        piece = [rng.randrange(3) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
        out += piece * rng.choice([1, 1, 2, 3, 4, 5, 9]) + piece[:rng.randrange(len(piece))]
        if rng.random() < 0.3:
            out = out * 4 if len(out) < words // 4 else out
    return out


def test_runs_match_a_direct_search():
    rng = random.Random(5)
    for k in range(600):
        codes = loops(rng, rng.randrange(1, 150)) if k % 3 else [rng.randrange(2) for _ in range(rng.randrange(40))]
        assert periodic.find_runs(np.array(codes, np.int64)) == plain_runs(codes), codes


def test_one_word_over_and_over_takes_no_quadratic_time():
    assert periodic.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_every_document(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    rows = {r["doc_id"]: tuple(r) for r in periodic.document_runs(spark, folder).collect()}
    assert len(rows) == len(texts)
    short = [(i, t) for i, t in texts if len(t or "") < 6000]
    assert {i: rows[i] for i, _ in short} == {i: plain_result(i, t) for i, t in short}
    assert sum(r[1] > 0 for r in rows.values()) > 5


def test_tiles_find_what_the_whole_text_has(table, monkeypatch):
    monkeypatch.setattr(periodic, "TILE", 64)
    rng = random.Random(11)
    texts = [" ".join(map(str, loops(rng, rng.randrange(200, 2000)))) for _ in range(40)]
    texts += ["a " * 3000, "a b c d e f g h i j " * 90, " ".join(map(str, range(700))) * 5, " ".join(str(k % 97) for k in range(700))]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    whole = {tuple(r) for r in periodic.periodic_runs(docs).collect()}
    tiled = {tuple(r) for r in periodic.periodic_runs(docs, long_text=100).collect()}
    assert whole == tiled and sum(r[1] for r in whole) > 100


@pytest.mark.parametrize("long_text", [0, 10_000])
def test_odd_rows(table, long_text):
    """A no-break space (row 4) ends no word."""
    rows = [(1, None, 1), (2, "", 1), (3, " \n\t", 1), (None, "x " * 9, 1), (None, "x " * 9, 1), (4, "a\u00a0b " * 6, None), (5, "one two", 2)]
    docs = table(rows, "doc_id long, text string, row int")
    found = sorted((tuple(r) for r in periodic.periodic_runs(docs, long_text).select("doc_id", "n_runs", "length", "period", "collapsed").collect()), key=str)
    assert found == sorted([(1, 0, None, None, b""), (2, 0, None, None, b""), (3, 0, None, None, b""), (None, 1, 9, 1, b"x"), (None, 1, 9, 1, b"x"),
                            (4, 1, 6, 1, "a\u00a0b".encode()), (5, 0, None, None, b"one two")], key=str)
    assert periodic.periodic_runs(docs.limit(0), long_text).count() == 0
