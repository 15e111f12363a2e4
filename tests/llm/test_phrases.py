"""Phrases of a small corpus against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from alertflow.llm import lookups, phrases


def direct(rows, min_count, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        rows = []
        for phrase, a in chosen.items():
            inside = any(len(p) > len(phrase) and 100 * b >= 80 * a and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                         for p, b in chosen.items())
            if not inside:
                score, _, l, r = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                     for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


def test_equals_a_direct_count(spark):
    """Made-up texts with set phrases, punctuation, odd blanks and control characters."""
    rng = random.Random(3)
    fixed = ["New York City", "on the other hand", "a.b", "x\x00y", "été  chaud", "ha ha ha ha ha", "one\ttwo", "U\x85V", "up,to", "end\nof line"]
    rows = [(None, "en"), ("", None), (" .,", "en"), ("word", None)]
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randint(1, 40))]
        rows.append((" ".join(words), rng.choice(["en", "en", "fr", None, "und"])))
    docs = spark.createDataFrame([(t, l, None, i) for i, (t, l) in enumerate(rows)], "text string, lang string, doc_id long, phrase long")
    assert sorted(map(tuple, phrases.collocations(docs, 8, 60).collect())) == direct(rows, 8, 60)


def test_a_long_text_counts_like_short_ones(spark):
    rng = random.Random(9)
    text = " ".join(rng.choice(["ab", "cd ef gh ij", "k,l", "mno"]) for _ in range(1_000_000))
    assert len(text) > 5 * 2**20
    docs = spark.createDataFrame([(text, "en")], "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 50, 100).collect())) == direct([(text, "en")], 50, 100)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_blocks_grow_in_number_not_in_size(spark, monkeypatch):
    """Made-up texts that hold more than the session's partitions should take at once."""
    rng = random.Random(5)
    rows = [(" ".join(rng.choice(["ab cd", "ef", "gh ij kl", "m,n"]) for _ in range(60)), "en") for _ in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(lookups, "BLOCK_BYTES", 1000)
    blocks = lookups.block_count(docs)
    assert blocks == -(-sum(len(text) for text, _ in rows) // 1000) > lookups.shuffle_partitions(docs)
    assert sorted(map(tuple, phrases.collocations(docs, 8, 60).collect())) == direct(rows, 8, 60)
