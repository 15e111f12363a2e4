"""Benchmark items in documents against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

from alertflow.llm import leaks


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(x, y):
    return sum((x & y).values()) / sum((x | y).values())


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randint(0, 500)}" for _ in range(n)]
    items = [(i, words(rng.randint(12, 60))) for i in range(30)] + [(90, ["tiny", "item"]), (91, ["ab"] * 30)]
    docs = []
    for i in range(200):
        text = words(rng.randint(0, 200))
        if i % 3 == 0:  # whole, with changed words, or only a part
            copy = list(rng.choice(items)[1])
            for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = copy[:rng.choice([len(copy), len(copy), len(copy) // 2])]
        docs.append((i, text))
    docs += [(500, ["tiny", "item"]), (501, ["a", "tiny", "item"]), (502, ["ab"] * 40)]
    want = {}
    for doc_id, text in docs:
        for item_id, item in items:
            if item == text or len(item) >= 5 and grams(item) & grams(text):
                best = max((similarity(grams(item), grams(text[a:a + len(item)])) for a in range(max(1, len(text)))), default=0)
                if best >= 0.75:
                    want[doc_id, item_id] = best
    table = lambda rows, key: spark.createDataFrame(
        [(i, " \n ".join(w).title(), 7) for i, w in rows] + [(-1, None, 7), (-2, " \t", 7)], f"{key} long, text string, length int")
    found = leaks.leaked_items(table(docs, "doc_id"), table(items, "item_id")).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    clean = leaks.without_leaks(table(docs, "doc_id"), table(items, "item_id"))
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in want} | {-1, -2}


def test_short_items_are_found_at_every_position(spark):
    items = [(5, "one two three four five"), (6, "six seven eight nine ten eleven")]
    docs = [(10 * i + before, "x " * before + text + " y z") for i, text in items for before in range(3)]
    found = leaks.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.word) for r in found.collect()} == {(10 * i + at, i, at) for i, _ in items for at in range(3)}


def test_rows_with_null_and_equal_ids_are_told_apart(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(None, f"a {item}"), (None, "plain"), (1, f"b c {item}"), (1, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.word) for r in leaks.leaked_items(docs, items).collect()} == {(None, None, 1), (1, None, 2)}
    assert {(r.doc_id, r.text) for r in leaks.without_leaks(docs, items).collect()} == {(None, "plain"), (1, "other")}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert leaks.leaked_items(docs, items).count() == 0
    assert leaks.without_leaks(docs, items).count() == 0
