"""Token alignment of two public vocabularies against a direct computation on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from alertflow.llm import alignment
from alertflow.llm.tokens import TokenizerFile

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="needs public tokenizer files")


@pytest.fixture(scope="module")
def files():
    return [TokenizerFile.read(os.path.join(FOLDER, name), by_word=False) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def direct(texts):
    """The same figures from whole texts, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    out, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            parts = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                     [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                ends = []
                for part, side in zip(parts, ids):
                    at, found = 0, {}
                    for token, i in zip(part, side):
                        at += len(token)
                        found[at] = i
                    ends.append(found)
                walks = [iter(found.items()) for found in ends]
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    sides = [[], []]
                    for walk, side in zip(walks, sides):
                        for at, i in walk:
                            side.append(str(i))
                            if at == cut:
                                break
                    groups.append("|".join(map(",".join, sides)))
                    links.append((ends[0][cut], ends[1][cut]))
                out.append([len(ids[0]), len(ids[1]), groups, links])
                counts.update(links)
                continue
        out.append([0, 0, [], []])
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in out]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, control strings, several scripts and long words."""
    rng = random.Random(1)
    pieces = ["the", "unhappiness", "don't", "Donaudampfschiff", "été", "你好世界", "\U0001F600", "12345", "a,b;c", "</s>", "<s>", "<|endoftext|>",
              "<0x41>", "\t", "\n", "  ", " ", "　", " ", "...", "x" * 50, "́", "\r\n", "\x00", "_", "$%"]
    made = ["".join(rng.choice(pieces) + rng.choice([" ", " ", " ", "", "  "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "  ", "a", " a", "a ", "a  b", "▁", "one ▁ two", "a 　b", "a　 b", "　 　b", *made, "a b", "a b"]


def test_equals_a_direct_computation(spark, files, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    got = {r[0]: tuple(r[1:]) for r in alignment.token_links(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == direct(texts)


def test_a_long_text_in_pieces(spark, files):
    rng = random.Random(4)
    words = ["alpha", "beta,", "  ", "gam\nma", "été", "del ta"]
    text = " ".join(rng.choice(words) for _ in range(500_000))
    docs = spark.createDataFrame([(1, text), (2, text + " ▁"), (None, "alpha")], "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in alignment.token_links(docs, *files).collect()}
    assert [got[i] for i in (1, 2, None)] == direct([text, text + " ▁", "alpha"])


def test_empty_table(spark, files):
    assert alignment.token_links(spark.createDataFrame([], "doc_id string, text string"), *files).count() == 0
