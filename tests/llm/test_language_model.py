"""Scores against a direct implementation with dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alertflow.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_scores(rows):
    counts = defaultdict(Counter)
    words = Counter()
    symbols = lambda t: [255] * lm.ORDER + list((t or "").encode()) + [255]
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    for _, text, learned in rows:
        if learned:
            data = symbols(text)
            for i in range(lm.ORDER, len(data)):
                for k in range(lm.ORDER + 1):
                    counts[tuple(data[i - k:i])][data[i]] += 1
            words.update(tokens(text))
    total = sum(words.values())

    def probability(context, symbol):
        p, ruled = 1.0, set()
        for k in range(lm.ORDER, -1, -1):
            followers = {s: n for s, n in counts.get(tuple(context[len(context) - k:]), {}).items() if s not in ruled}
            if followers:
                whole = sum(followers.values()) + len(followers)
                if symbol in followers:
                    return p * followers[symbol] / whole
                p *= len(followers) / whole
                ruled |= set(followers)
        return p / (256 - len(ruled))

    out = {}
    for doc_id, text, _ in rows:
        data, t = symbols(text), tokens(text)
        out[doc_id] = (len(t), sum(w in words for w in t), total,
                       sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in t),
                       sum(math.log10(probability(data[i - lm.ORDER:i], data[i])) for i in range(lm.ORDER, len(data))))
    return out, probability


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    syllables = ["the ", "in", "on", "Ré", "st", " ", "\n", "ation", "é"]
    texts = [None, "", "a", "\xff\xfe"] + ["".join(rng.choices(syllables, k=rng.randint(0, 200))) for _ in range(60)]
    texts += [texts[20]] * 5 + ["zq" * 40]
    return [(i, t, i % 4 != 1) for i, t in enumerate(texts)]


def test_scores_equal_a_direct_computation(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = lm.score_documents(table, F.col("train")).collect()
    want, probability = direct_scores(rows)
    assert len(got) == len(rows)
    for r in got:
        n_tokens, n_known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(score, rel=1e-5)
    for context in ([255] * 5, list(b"ation"), list(b"zzzzz")):
        assert sum(probability(context, s) for s in range(256)) == pytest.approx(1)


def test_empty_and_untrained_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_documents(empty, F.lit(True)).count() == 0
    row = lm.score_documents(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), F.lit(False)).first()
    assert row.score == pytest.approx(3 * -math.log10(256))
