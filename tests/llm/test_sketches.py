"""Near copies found by compressed registers against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from alertflow.llm import sketches
from alertflow.llm.text import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def direct_groups(rows):
    sets = {i: grams(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, chains of edited copies, texts that share half of their words, very short and blank ones."""
    rng = random.Random(5)
    words = lambda n: [f"V{rng.randint(0, 500)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "a b c d", "a b c d e", "a b c d e f g h", "a b c d e f g h i"]
    for _ in range(25):
        base = words(rng.randint(4, 200))
        for _ in range(rng.randint(1, 8)):
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = f"x{rng.randint(0, 9)}"
            texts.append(" ".join(base))
    passage = words(60)
    texts += [" ".join(words(rng.randint(10, 50)) + passage) for _ in range(70)]
    near = words(150)
    for _ in range(80):
        edited = list(near)
        for _ in range(rng.randint(0, 7)):
            edited[rng.randrange(150)] = f"y{rng.randint(0, 999)}"
        texts.append(" ".join(edited))
    texts += [texts[60]] * 20
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_equal_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, band string, set_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketches.near_copies(docs).collect()}
    assert got == direct_groups(rows)


def test_estimates_are_close_for_short_and_long_sets():
    rng = np.random.default_rng(3)
    for size in (5, 40, 3000):
        both = mix(rng.integers(0, 2**63, (200, size), dtype=np.uint64))
        cut = size * 4 // 5
        x = [np.sort(row) for row in both]
        y = [np.sort(row[:cut]) for row in both]
        got = sketches.similarity(sketches.registers(x), sketches.registers(y), np.full(200, size), np.full(200, cut))
        assert abs(got.mean() - 0.8) < 0.01
        assert got.min() > 0.6


def test_unusual_ids_and_empty_tables(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, words("a")), (None, words("a") + " end"), (2, words("b")), (1, words("b") + " end"), (2, words("c")), (None, None)]
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in
           sketches.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    want = [(None, 57, None, True), (None, 58, None, False), (2, 57, 1, False), (1, 58, 1, True), (2, 57, 2, True), (None, 0, None, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sketches.near_copies(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_a_long_text_and_its_copy(spark):
    text = " ".join(f"w{i * 7919 % 100003}" for i in range(600_000))
    rows = [("x", text), ("a", text.replace("w5 ", "v5 ")), ("b", "short")]
    got = {r.doc_id: (r.component_id, r.kept) for r in sketches.near_copies(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {"x": ("a", False), "a": ("a", True), "b": ("b", True)}
