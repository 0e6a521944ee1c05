"""Nearest neighbours against exact search."""

from __future__ import annotations

import os

import numpy as np

from hiremart.llm import neighbours


def exact(rows: list[tuple], queries: list[int], count: int) -> dict[int, list[int]]:
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    result = {}
    for q in queries:
        score = np.round(x @ x[ids == q][0], 12)
        result[q] = [i for i in ids[np.lexsort((ids, -score))].tolist() if i != q][:count]
    return result


def test_recall_on_all_embeddings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    truth = exact(rows, [i for i, _ in rows if i % 50 == 0], 5)
    found = neighbours.embedding_neighbours(spark, folder).collect()
    vectors = {i: np.array(v, float) for i, v in rows}
    hits = sum(r["vec_id"] in truth[r["query_id"]] for r in found)
    assert len(found) == 5 * len(truth) and hits / len(found) > 0.93
    for r in found[:200]:
        a, b = vectors[r["query_id"]], vectors[r["vec_id"]]
        assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
    for query in truth:
        own = sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [o[0] for o in own] == [1, 2, 3, 4, 5] and own == sorted(own, key=lambda o: o[1:])


def test_ties_unusable_and_repeated_rows(table):
    same = [0.5, 0.1, -0.3]
    rows = [(0, same, 1), (0, same, 1), *((i, [2 * x for x in same], 1) for i in range(1, 9)), (20, [0.0, 0.0, 0.0], 1), (21, None, 1),
            (22, [1.0, None, 2.0], 1), (23, [float("nan"), 1.0, 1.0], 1), (24, [float("inf"), 1.0, 1.0], 1), (25, [1.0, 1.0], 1),
            (None, same, 1), (26, [], None)]
    frame = table(rows, "vec_id long, embedding array<double>, score int")
    found = neighbours.nearest(frame, frame.where("vec_id = 0 or vec_id >= 20")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(0, k, k) for k in range(1, 6)]
    few = neighbours.nearest(frame.where("vec_id in (0, 3, 4)"), frame.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in few) == [(1, 3), (2, 4)]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_small_tables_lose_no_neighbours(table):
    """Each length of vector has a shard of its own; all vectors are asked for."""
    rng = np.random.default_rng(2)
    rows = []
    for dimensions, size in ((16, 4), (17, 40), (18, 80), (19, 120)):
        rows += [(len(rows) + k, rng.standard_normal(dimensions).tolist()) for k in range(size)]
    frame = table(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(frame, frame).collect()}
    best = set()
    for query_id, query in rows:
        near = sorted((-np.dot(v, query) / np.linalg.norm(v) / np.linalg.norm(query), k)
                      for k, v in rows if len(v) == len(query) and k != query_id)
        best |= {(query_id, k) for _, k in near[:5]}
    assert len(found) == len(best) == 4 * 3 + 240 * 5
    assert len(found & best) > 0.95 * len(best)
