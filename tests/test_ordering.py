"""Distributed ranking and top-k against a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from alertflow.operators.ordering import rank_by, top_k_with_ties


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = [(rng.randint(1, 3), float(rng.randint(0, 20)), rng.randint(0, 5), f"id{rng.randint(0, 30)}") for _ in range(n)]
    rows += rows[:40]  # exact repeats tie on every key
    rows += [(1, 20.0, 0, "hot")] * 60  # one key holds many rows
    return rows


def _brute_rank(rows):
    key = lambda r: (r[0], -r[1], r[2], r[3])
    return [1 + sum(1 for o in rows if key(o) < key(r)) for r in rows]


def _order():
    return [F.col("p").asc(), F.col("s").desc(), F.col("t").asc(), F.col("id").asc()]


def test_rank_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p int, s double, t int, id string").repartition(7)
    got = sorted((r["p"], r["s"], r["t"], r["id"], r["rank"]) for r in rank_by(df, _order(), "rank", num_partitions=5).collect())
    want = sorted((*r, k) for r, k in zip(rows, _brute_rank(rows)))
    assert got == want


def test_positions_are_a_permutation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p int, s double, t int, id string")
    got = [r["pos"] for r in rank_by(df, _order(), "pos", num_partitions=3, ties=False).collect()]
    assert sorted(got) == list(range(1, len(rows) + 1))


def test_top_k_keeps_ties_at_cut(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "p int, s double, t int, id string")
    ranks = _brute_rank(rows)
    for k in (0, 1, 5, 61, 100, 1001):
        got = sorted((r["p"], r["s"], r["t"], r["id"], r["rank"]) for r in top_k_with_ties(df, _order(), ["p", "s", "t", "id"], k, "rank").collect())
        want = sorted((*r, rk) for r, rk in zip(rows, ranks) if rk <= k)
        assert got == want


def test_top_k_is_cut_in_each_task(spark):
    df = spark.createDataFrame(_rows(), "p int, s double, t int, id string")
    plan = top_k_with_ties(df, _order(), ["p", "s", "t", "id"], 100, "rank")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "p int, s double, t int, id string")
    assert rank_by(df, _order(), "rank").count() == 0
