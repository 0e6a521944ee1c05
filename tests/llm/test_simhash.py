"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from hiremart.llm import simhash

SCHEMA = "doc_id long, text string, kept_id string"


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict, radius: int = 3) -> dict:
    """Smallest id reachable, by repeated comparison of all pairs."""
    root = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if root[b] < root[a] and (codes[a] ^ codes[b]).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 400]))
        rows.append((10 * i, " ".join(words), "x"))
        if i % 3 == 0:
            rows.append((10 * i + 1, " \n".join(words), "x"))
        if i % 4 == 0:
            words[-1] = "changed"
            rows.append((10 * i + 2, " ".join(words), None))
    return rows + [(5001, None, "x"), (5002, "", None), (5003, " \t\n", None)]


def test_groups_match_all_pairs(table):
    rows = made_up_documents()
    codes = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    expected = plain_components(codes)
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(table(rows, SCHEMA)).collect()}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in found.items()} == codes
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 15


def test_one_document_of_each_group_stays(table):
    rows = made_up_documents()
    expected = set(plain_components({i: plain_fingerprint(t or "") for i, t, _ in rows}).values())
    kept = simhash.keep_one_per_group(table(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "kept_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)


def test_null_and_repeated_ids(table):
    long = " ".join(f"n{i}" for i in range(50))
    rows = [(None, long, "a"), (None, long, "a"), (7, long.upper(), "b"), (8, "other words here", "c"),
            (8, "other words here", "c"), (8, "one more different text", "d"), (None, "only without id", "e")]
    groups = simhash.near_duplicate_groups(table(rows, SCHEMA)).collect()
    assert len(groups) == len(rows)
    assert sorted(r["component_id"] or 0 for r in groups) == [0, 7, 7, 7, 8, 8, 8]
    kept = simhash.keep_one_per_group(table(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["kept_id"]) for r in kept) == [(0, "e"), (7, "b"), (8, "c"), (8, "d")]


def test_empty_table(table):
    assert simhash.near_duplicate_groups(table([], SCHEMA)).count() == 0
    assert simhash.keep_one_per_group(table([], SCHEMA)).count() == 0


def test_forest_connects_what_all_links_connect():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ np.uint64(1 << s) for s in range(0, 30)] + [base]))
    for left, right in ((codes, None), (codes[::2], codes[1::2])):
        a, b = simhash.forest(left, right, 2)
        assert len(a) < len(codes)
        root = {c: c for c in codes.tolist()}

        def find(c):
            while root[c] != c:
                c = root[c]
            return c
        for x, y in zip(a.tolist(), b.tolist()):
            root[find(x)] = find(y)
        near = np.bitwise_count(left[:, None] ^ (left if right is None else right)[None, :]) <= 2
        other = left if right is None else right
        assert all(find(left[i].item()) == find(other[j].item()) for i, j in zip(*np.nonzero(near)))
