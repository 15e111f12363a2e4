"""Token counts, ids, packing, shards and chat windows on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from alertflow.llm import chats, packing, sharding, tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")

# Made-up texts with blanks of several kinds, accents, digits, symbols and special-token strings.
TEXTS = [None, "", "  \n", "Don't  stop\tIT'S 12345 näïve", "áé ́x  y z ﬁn", "x<|endoftext|>y <|endoftext|>",
         "\x1cab\x85cd \U0001f600\U0001f600 !!?", "word " * 5000, "q" * 9000, "ΣΑΣ İI"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.TokenizerFile.read(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    more = [" ".join(rng.choice(["alpha", "Beta", "gam,ma", "été", "42nd"]) for _ in range(rng.randint(0, 3000))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + more)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)


def direct_ids(tokenizer):
    encode = tokenizer.encoder()
    return lambda text: encode([text or ""])[0]


def test_counts_equal_the_library(docs, tokenizer):
    ids = direct_ids(tokenizer)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.token_counts(docs, tokenizer).collect()}
    assert got == {r.doc_id: (len((r.text or "").encode()), len(ids(r.text))) for r in docs.collect()}


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_tokenizers_that_keep_blanks_read_whole_texts(docs, name):
    other = tokens.TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], name), by_word=False)
    ids = direct_ids(other)
    got = {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, other).collect()}
    assert got == {r.doc_id: len(ids(r.text)) for r in docs.collect()}


def test_pieces_and_sequences_hold_every_token_once(docs, tokenizer):
    ids = direct_ids(tokenizer)
    want = {r.doc_id: [*ids(r.text), 0] for r in docs.collect()}
    rows = packing.packed_documents(docs, tokenizer).collect()
    used = {}
    for r in rows:
        part = want[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.start == r.piece * 2048
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    for spans in used.values():
        spans.sort()
        assert [a for a, _ in spans] == list(np.cumsum([0] + [n for _, n in spans[:-1]]))
        assert sum(n for _, n in spans) <= 2048
    sequences = packing.sequences(docs, tokenizer).collect()
    assert sum(len(r.ids) for r in sequences) == sum(map(len, want.values()))


def plain_best_fit(lengths, limit):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(free) if room >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(limit - n)
    return sorted(free)


def test_plan_packs_like_plain_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        limit = rng.randint(1, 60)
        lengths = [rng.randint(1, limit) for _ in range(rng.randint(0, 150))]
        sizes = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.best_fit_plan(sizes, limit)
        filled, seen = {}, 0
        for i, (length, rank, first, each, offset) in enumerate(plan):
            end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else sizes[length]
            for k in range(end - rank):
                sequence, at = first + k // each, offset + k % each * length
                assert filled.get(sequence, 0) == at
                filled[sequence] = at + length
                seen += 1
        assert seen == len(lengths)
        assert sorted(limit - f for f in filled.values()) == plain_best_fit(lengths, limit)


def test_empty_tables(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.token_counts(empty, tokenizer).count() == 0
    assert packing.packed_documents(empty, tokenizer).count() == 0


def test_shards_are_weighted_stable_and_gapless(spark):
    df = spark.range(20000).withColumnRenamed("id", "doc_id")
    weights = [1.0, 2.0, 1.0]
    before = {r.doc_id: r.shard for r in sharding.assign_shards(df, ["doc_id"], weights).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(df, ["doc_id"], [*weights, 1.0]).collect()}
    assert all(after[k] in (v, 3) for k, v in before.items())
    assert abs(sum(v == 1 for v in before.values()) / 20000 - 0.5) < 0.02
    slots = {}
    for r in sharding.with_positions(sharding.assign_shards(df, ["doc_id"], weights), "shard", ["doc_id"], "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_windows_read_back_to_the_conversation(spark, tokenizer):
    rng = random.Random(8)
    # Made-up turns with template strings, escapes and backslashes in them.
    parts = ["</s>", "[INST]", "[/INST]", "<s>", r"<\s>", r"[\\INST]", "hello there", "\\", "\n", "café \U0001f600", None]
    rows = []
    for conv in range(25):
        for turn in range(rng.randint(1, 60)):
            role = "system" if turn == 0 and conv % 3 else rng.choice(["user", "assistant", None, "tool</s>"])
            text = rng.choice([None, "".join(p or "" for p in rng.choices(parts, k=rng.randint(0, 40)))])
            rows.append((conv, turn, role, text))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chats.chat_windows(table, tokenizer, budget=300, history=80)
    assert windows.filter("window > 2").count() > 0
    got = {r.conv_id: r for r in chats.conversation_digests(windows).collect()}
    assert len(got) == 25
    for conv, r in got.items():
        turns = [((role or ""), (text or "")) for c, _, role, text in sorted((x for x in rows if x[0] == conv), key=lambda x: x[1])]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    encode = tokenizer.encoder()
    for row in windows.filter("window > 0").collect():
        shown = chats.read_turns(row.text)
        new = chats.read_turns(row.text, row.new_from)
        first = next(x for x in sorted(x for x in rows if x[0] == row.conv_id and x[1] == 0))
        assert (first[2] != "system") or shown[0][0] == "system"
        assert len(new) == 1 or sum(len(encode([t])[0]) for _, t in shown) <= 300
