"""Benchmark hits against a plain search for every window."""

from __future__ import annotations

import os
import re

from hiremart.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = lowered(text), set(), set()
    for item_id, item in items:
        window = lowered(item)
        size = min(10, len(window))
        for start in range(len(window) - size + 1 if size else 0):
            piece = window[start:start + size]
            for at in range(len(words) - size + 1):
                if words[at] == piece[0] and words[at:at + size] == piece:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found - {"None"})


def marks(docs, benchmark, **options) -> list[tuple]:
    rows = decontaminate.find_contamination(docs, benchmark, **options).collect()
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["hit_spans"]), r["hit_items"]) for r in rows)


def test_hits_match_a_plain_search(spark, data_dir, table):
    folder = os.path.join(data_dir, "sf0.01")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    items += [(900, "Short item"), (900, "another short Item é1"), (None, "nameless one"), (901, None), (902, "...")]
    long = " ".join(lowered(items[3][1]))
    rows = [(i, t, 7) for i, t in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").limit(150).collect()]
    rows += [(2001, f"Before. {items[0][1].upper()} after {long}", None), (2002, None, 1), (2003, "", 1), (2004, "a SHORT-item; nameless   one", 1),
             (2004, "a SHORT-item; nameless   one", 1), (None, "another short item É1", 1), (2005, " ".join(long.split()[:9]), 1)]
    docs, benchmark = table(rows, "doc_id long, text string, n_words int"), table(items, "item_id long, text string")
    expected = sorted((i if i is not None else -1, *plain(t, items)) for i, t, _ in rows)
    assert marks(docs, benchmark) == expected
    assert marks(docs, benchmark, block_chars=2000) == expected
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(e[2] == 0 for e in expected) < len(rows)


def test_empty_tables(table):
    docs = table([(1, "some text")], "doc_id long, text string")
    none = table([], "item_id long, text string")
    assert marks(docs, none) == [(1, 2, 0, [])]
    assert marks(docs.limit(0), none) == []
