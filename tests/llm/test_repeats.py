"""Repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from alertflow.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                gone[i:i + window] = [True] * window
        kept = [w for w, g in zip(words, gone) if not g]
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept)
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages at every offset, copies, repeats within a text, blanks and nulls."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [words(n) for n in (49, 50, 51, 70, 130)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "one")]
    for i in range(4, 120):
        text = words(rng.randint(0, 120))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = rng.choice(passages)
        out.append((i, rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(text)))
    out += [(200 + i, out[50][1]) for i in range(30)]
    repeated = words(60)
    out.append((300, " ".join(repeated + repeated)))
    return out


def test_every_window_of_an_earlier_document_is_removed(spark, rows):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in
           repeats.repeat_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = expected(rows, 50)
    assert got == {k: v[:3] for k, v in want.items()}
    assert sum(v[1] for v in want.values()) > 1000


def test_cleaned_texts_keep_other_columns_and_words(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, block string, n_words long")
    want = expected(rows, 50)
    cleaned = repeats.without_repeats(docs)
    assert cleaned.columns == docs.columns
    texts = dict(rows)
    for row in cleaned.collect():
        assert WORD.findall(row.text or "") == want[row.doc_id][3]
        assert row.block == "x" and row.n_words == row.doc_id
        if not want[row.doc_id][1]:
            assert row.text == texts[row.doc_id]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeat_report(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
