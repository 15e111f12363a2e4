"""Approximate nearest neighbours by cosine, from small-world graphs in shards.

Vectors are dealt into shards of about ``SHARD_ROWS``. Each shard gets a
hierarchical navigable small-world graph: every point links to near points in
varied directions, a sixteenth of the points also form the next, sparser level,
and a search walks from the top level down, keeping the ``width`` best points it has
met. Graphs are rows of a table: flat arrays of vectors, levels and neighbours.
Every shard answers every query; the answers are merged and scored exactly.

Equal vectors are one point of a graph that keeps its smallest ids, since many
copies would fill each other's neighbour lists and cut the graph apart.

Results for unusual input: vectors that are null, empty, all zero or hold null or
non-finite numbers take no part; vectors of different length never meet; ties go
to the smaller id; with fewer candidates than asked for, all are returned; an
empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.llm.storage import saved

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LINKS = 24
WIDTH = 64
_STEP = 4  # points that one step of a search follows
_LEVEL_SHARE = 16
_BATCH = 512


def _varied(points: np.ndarray, centre: np.ndarray, found: np.ndarray, scores: np.ndarray, links: int) -> np.ndarray:
    """Choose neighbours from candidates (best first, -1 for none): a candidate that
    is nearer to a chosen one than to the centre is passed over, unless room is left."""
    vectors = points[found]
    between = np.einsum("bcd,bed->bce", vectors, vectors)
    chosen = np.zeros(found.shape, dtype=bool)
    for i in range(found.shape[1]):
        blocked = np.where(chosen[:, :i], between[:, i, :i], -2).max(axis=1, initial=-2) > scores[:, i]
        chosen[:, i] = (found[:, i] >= 0) & ~blocked & (chosen.sum(axis=1) < links)
    rank = np.argsort(~chosen * 2 + (found < 0), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(found, rank, axis=1)


def _search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best points of one level for many queries at once, best first; -1 where fewer were met."""
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), width), -1)
    scores = np.full((len(queries), width), -2, np.float32)
    n = min(start.shape[1], width)
    found[:, :n] = start[:, :n]
    scores[:, :n] = np.where(found[:, :n] >= 0, np.einsum("bcd,bd->bc", points[found[:, :n]], queries), -2)
    done = found < 0
    while not done.all():
        pick = np.argsort(np.where(done, 3, -scores), axis=1)[:, :_STEP]
        from_ = np.where(np.take_along_axis(done, pick, axis=1), -1, found[rows, pick])
        done[rows, pick] = True
        met = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(queries), -1)
        met = np.sort(met, axis=1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
        met[(met[:, :, None] == found[:, None, :]).any(axis=2)] = -1
        near = np.where(met >= 0, np.einsum("bcd,bd->bc", points[met], queries), -2)
        every = np.concatenate([scores, near], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :width]
        found = np.take_along_axis(np.concatenate([found, met], axis=1), best, axis=1)
        done = np.take_along_axis(np.concatenate([done, met < 0], axis=1), best, axis=1) | (found < 0)
        scores = np.take_along_axis(every, best, axis=1).astype(np.float32)
    return found, scores


def build_graph(points: np.ndarray, links: int = LINKS, width: int = WIDTH) -> list[np.ndarray]:
    """Neighbour lists of each level, lowest first; level i holds the points before len(points) / 16**i.

    ``points`` are unit vectors in random order.
    """
    sizes = [len(points)]
    while sizes[-1] > _BATCH:
        sizes.append(-(-sizes[-1] // _LEVEL_SHARE))
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((size, links), -1)
        for at in range(0, size, _BATCH):
            new = np.arange(at, min(size, at + _BATCH))
            queries = points[new]
            own = queries @ queries.T
            np.fill_diagonal(own, -2)
            near = np.argsort(-own, axis=1)[:, :min(width, len(new) - 1)]
            found, scores = new[near], np.take_along_axis(own, near, axis=1)
            if at:
                start = _enter(points, levels, queries) if levels else np.zeros((len(new), 1), int)
                start = np.where(start < at, start, 0)
                older, older_scores = _search(points, graph, queries, start, width)
                found, scores = np.concatenate([found, older], axis=1), np.concatenate([scores, older_scores], axis=1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            found, scores = np.take_along_axis(found, best, axis=1), np.take_along_axis(scores, best, axis=1)
            if not found.shape[1]:
                continue
            chosen = _varied(points, queries, found, scores, links)
            graph[new, :chosen.shape[1]] = chosen
            _link_back(points, graph, new, chosen)
        levels.insert(0, graph)
    return levels


def _link_back(points: np.ndarray, graph: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Add the new points to their neighbours' lists and choose again where a list is full."""
    links = graph.shape[1]
    to, from_ = chosen.reshape(-1), np.repeat(new, chosen.shape[1])
    to, from_ = to[to >= 0], from_[to >= 0]
    score = np.einsum("nd,nd->n", points[to], points[from_])
    order = np.lexsort((-score, to))
    to, from_ = to[order], from_[order]
    first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
    place = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
    targets = to[first]
    added = np.full((len(targets), links), -1)
    keep = place < links
    added[np.repeat(np.arange(len(targets)), np.diff(np.append(first, len(to))))[keep], place[keep]] = from_[keep]
    added[(added[:, :, None] == graph[targets][:, None, :]).any(axis=2)] = -1
    for at in range(0, len(targets), _BATCH):
        part = targets[at:at + _BATCH]
        found = np.concatenate([graph[part], added[at:at + _BATCH]], axis=1)
        scores = np.where(found >= 0, np.einsum("bcd,bd->bc", points[found], points[part]), -2)
        best = np.argsort(-scores, axis=1, kind="stable")
        graph[part] = _varied(points, points[part], np.take_along_axis(found, best, axis=1), np.take_along_axis(scores, best, axis=1), links)


def _enter(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Walk down the given levels; returns where to start on the next one."""
    start = np.zeros((len(queries), 1), int)
    for graph in reversed(levels):
        start = _search(points, graph, queries, start, 8)[0]
    return start


def search_graph(points: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The best points for each query, best first; -1 where fewer were met."""
    return _search(points, levels[0], queries, _enter(points, levels[1:], queries), width)[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its points, the smallest k + 1 ids of each, and its graph.

    ``vectors`` has vec_id and vector.
    """
    own = Window.partitionBy("vector").orderBy("vec_id")
    points = saved(vectors.withColumn("_copy", F.row_number().over(own)).filter(F.col("_copy") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    shards = max(1, math.ceil(points.count() / SHARD_ROWS))

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(3).permutation(np.argsort(np.array([x[0] for x in table.column("ids").to_pylist()])))
        table = table.take(pa.array(order))
        raw = _matrix(table.column("vector"))
        levels = build_graph(_unit(raw))
        return pa.table({"size": table.column("size")[:1], "shard": table.column("shard")[:1], "vectors": [raw.tobytes()],
                         "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "levels": pa.array([[x.astype(np.int32).tobytes() for x in levels]], pa.list_(pa.binary()))})

    dealt = points.select("vector", "ids", F.size("vector").alias("size"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"))
    return saved(dealt.groupBy("size", "shard").applyInArrow(
        build, "size int, shard int, vectors binary, ids array<array<bigint>>, levels array<binary>"), "neighbour-graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int = WIDTH) -> DataFrame:
    """The k nearest vectors of each query, itself excluded: query_id, rank, vec_id and score.

    Both tables have vec_id and vector.
    """
    as_double = lambda df: df.filter(usable(F.col("vector"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    queries = as_double(queries)
    index = build_index(as_double(vectors), k)
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    asked = asked.join(index.select(F.col("size").alias("size"), F.col("shard").alias("shard")), "size")
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        for row in graphs.to_pylist() if asked.num_rows else []:
            raw = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
            points = _unit(raw)
            levels = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["levels"]]
            wanted, names = _matrix(asked.column("vector")), asked.column("vec_id").to_pylist()
            for at in range(0, len(names), _BATCH):
                part = wanted[at:at + _BATCH]
                found = search_graph(points, levels, _unit(part), width)
                norm = np.linalg.norm(raw[found], axis=2) * np.linalg.norm(part, axis=1)[:, None]
                scores = np.einsum("bcd,bd->bc", raw[found], part) / norm
                for name, near, values in zip(names[at:at + _BATCH], found.tolist(), scores.tolist()):
                    best = sorted((-s, i) for p, s in zip(near, values) if p >= 0 for i in row["ids"][p] if i != name)[:k]
                    out["query_id"] += [name] * len(best)
                    out["vec_id"] += [i for _, i in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    found = copies.groupBy("size", "shard", "part").cogroup(asked.groupBy("size", "shard", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
