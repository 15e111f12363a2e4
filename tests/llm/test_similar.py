"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from alertflow.llm import graph, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct_groups(rows):
    sets = {i: grams(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, chains of edited copies, texts with one common passage, very short and blank ones."""
    rng = random.Random(2)
    words = lambda n: [f"W{rng.randint(0, 400)}" for _ in range(n)]
    passage = words(30)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two", "a b c d", "a b c d e", "a b c d e f"]
    for _ in range(25):
        base = words(rng.randint(5, 150))
        for _ in range(rng.randint(1, 9)):
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = f"x{rng.randint(0, 9)}"
            texts.append(" ".join(base))
    texts += [" ".join(words(rng.randint(0, 60)) + passage) for _ in range(60)]
    near = words(100)
    for _ in range(80):
        edited = list(near)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(100)] = f"y{rng.randint(0, 999)}"
        texts.append(" ".join(edited))
    texts += [texts[40]] * 20
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, mark string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got == direct_groups(rows)
    kept = similar.without_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, root) in got.items() if i == root}


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in graph.components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_rows_with_null_and_equal_ids_are_told_apart(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, words("a")), (None, words("a")), (None, words("a") + " end"), (2, words("b")), (1, words("b") + " end"),
            (2, words("c")), (None, words("b")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar.similar_groups(docs).collect())
    assert got == sorted([("None", 56, "None")] * 2 + [("None", 57, "None"), ("2", 56, "1"), ("1", 57, "1"), ("2", 56, "2"),
                                                       ("None", 56, "1"), ("None", 0, "None")])
    kept = [(r.doc_id, (r.text or "-")[0]) for r in similar.without_similar(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, "a"), (1, "b"), (2, "c"), (None, "-")], key=str)


def test_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
