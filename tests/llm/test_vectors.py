"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import os

import numpy as np

from hiremart.llm import vectors


def plain(rows: list[tuple]) -> list[tuple]:
    """(vec_id, n_links, component_id, kept) from every pair of vectors."""
    rows = sorted(dict((r[0], r) for r in rows).values(), key=lambda r: r[0])
    links: dict[int, set[int]] = {r[0]: set() for r in rows}
    groups: dict[tuple, list] = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            groups.setdefault((label, len(vector)), []).append((vec_id, vector))
    for members in groups.values():
        ids, v = np.array([i for i, _ in members]), np.array([v for _, v in members], float)
        norm = np.sqrt((v * v).sum(1))
        for a, b in zip(*np.nonzero((v @ v.T) / np.outer(norm, norm) >= 0.98)):
            if a != b:
                links[int(ids[a])].add(int(ids[b]))
    root: dict[int, int] = {}
    for start in links:
        open_ids = [start] if start not in root else []
        while open_ids:
            at = open_ids.pop()
            if at not in root:
                root[at] = start
                open_ids += links[at]
    return [(i, len(near), root[i], root[i] == i) for i, near in links.items()]


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_every_vector(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert found(vectors.embedding_near_duplicates(spark, folder)) == plain(rows)


def test_clusters_lists_and_blocks(table, monkeypatch):
    """Chains of neighbours, copies and a label with most rows, over several lists and blocks."""
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 10))
    v = centres[rng.integers(0, 12, 900)] + 0.13 * rng.standard_normal((900, 10)) * rng.integers(0, 2, 900)[:, None]
    chain = np.stack([np.cos(np.arange(60) * 0.15), np.sin(np.arange(60) * 0.15)] + [np.zeros(60)] * 8, 1)
    rows = [(1000 - k, [float(x) for x in row], int(k % 7 == 0)) for k, row in enumerate(np.concatenate([v, chain * 7]))]
    rows += [(2000 + k, rows[5][1], rows[5][2]) for k in range(70)]
    expected = plain(rows)
    assert found(vectors.near_duplicate_vectors(table(rows, "vec_id long, embedding array<double>, label int"))) == expected
    assert len({r[2] for r in expected}) > 12 and max(r[1] for r in expected) > 70


def test_odd_rows(table):
    unit = [1.0, 0.0]
    rows = [(1, unit, 1), (2, [1e200, 0.0], 1), (3, [0.0, 0.0], 1), (4, None, 1), (5, [], 1), (6, [1.0, None], 1), (7, [1.0, float("nan")], 1),
            (8, [float("inf"), 0.0], 1), (9, unit, None), (10, unit, 2), (11, [1.0, 0.0, 0.0], 1), (12, unit, 1), (12, unit, 1), (13, [2.0, -0.0], 1), (14, [-1.0, 0.0], 1)]
    docs = table([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    expected = {1: (3, 1), 2: (3, 1), 12: (3, 1), 13: (3, 1)}
    assert found(vectors.near_duplicate_vectors(docs)) == [(i, *expected.get(i, (0, i)), i == expected.get(i, (0, i))[1]) for i in range(1, 15)]
    assert vectors.near_duplicate_vectors(docs.limit(0)).count() == 0
