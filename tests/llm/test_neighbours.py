"""Neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np

from alertflow.llm import neighbours


def test_graph_search_recall():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    points = centres[rng.integers(0, 40, 6000)] + 0.7 * rng.normal(size=(6000, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    levels = neighbours.build_graph(points)
    found = neighbours.search_graph(points, levels, points[::50])[:, :6]
    exact = np.argsort(-(points[::50] @ points.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found.tolist(), exact.tolist())]) >= 0.95


def test_nearest_with_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(400, 8)).tolist())]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (2004, [None] * 8), (2005, [float("inf")] + [1.0] * 7),
             (2050, [1.0, 2.0]), (2051, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    ids = np.array([i for i, v in rows if i < 2000])
    vectors = np.array([v for i, v in rows if i < 2000])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        score = unit @ unit[ids == query][0]
        best = sorted((-round(s, 12), i) for s, i in zip(score, ids) if i != query)[:5]
        assert [r for r, _, _ in got[query]] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in best} & {i for _, i, _ in got[query]})
        total += 5
        assert all(abs(s - score[ids == i][0]) < 1e-12 for _, i, s in got[query])
    assert hits / total >= 0.95
    assert [i for _, i, _ in got[1000]] == [0, 1001, 1002, 1003, 1004]
    assert [(r, i) for r, i, _ in got[2050]] == [(1, 2051)]
    assert not got.keys() & {2000}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert neighbours.nearest(table, table).count() == 0
