"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cover the bytes of a text (with one space before it). Where a token
of each ends at the same byte, the text is cut: the tokens between two cuts form a
group, and the two tokens that end there are linked. How often a pair of ids is
linked in the whole corpus shows which token of one vocabulary stands for which of
the other.

1. Texts are cut at single spaces, which no token of either vocabulary spans, and
   each distinct word is tokenized once per worker.
2. All documents of a batch are merged in lockstep: one vector holds where each
   document stands in its A tokens, one where it stands in its B tokens. A step
   compares the ends of all current tokens, emits a link and a cut where they are
   equal, and moves on whichever token ends first. Finished documents leave the
   vectors; a long document takes several places, each for some of its words.
3. Links are saved, counted by pair of ids, and the counts are joined to them. Of two
   linked tokens one is the end of the other, so there are at most about as many
   different pairs as the vocabularies have bytes, whatever the corpus: the counts
   are small enough to send to all tasks.

Results for unusual input: a null or empty text has no tokens, nor has one that a
tokenizer does not give back byte for byte; for these, counts are 0 and the digest is
empty. Strings of special tokens inside a text are plain text. Rows are taken one by
one, so null and repeated ids do no harm; an empty table gives an empty result.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm import lookups as lk
from alertflow.llm.storage import saved
from alertflow.llm.text import CHUNK_BYTES, Words, cut_long, slices
from alertflow.llm.tokens import TokenizerFile, WordTokens, distinct_words

LANE_WORDS = 64
CACHED_WORDS = 1 << 19  # per vocabulary and worker
JOINED_WORDS = 256
ROWS_AT_ONCE = 512
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class JoinedWords(WordTokens):
    """Remembered words of a vocabulary that are tokenized many at a time.

    Words are joined by spaces, which no token spans, and the ids cut where the words
    end. Where that fails, as for words that a tokenizer does not give back, each word
    is tokenized by itself.
    """

    def __init__(self, side: Vocabulary):
        super().__init__(side.exact_ids, CACHED_WORDS)
        self.side = side

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [words[at:at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        parts = [self._cut(group, np.array(ids, np.uint32)) or super(JoinedWords, self).encoded(group)
                 for group, ids in zip(groups, self.side.encode([" ".join(group) for group in groups]))]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([sizes for _, sizes in parts])

    def _cut(self, words: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        data = [b" " + word.encode() for word in words]
        joined = b"".join(data)
        if any(word != word.strip() for word in words) or not len(ids) or self.side.joined_bytes(ids) != joined:
            return None
        ends, wanted = np.cumsum(self.side.length[ids]), np.cumsum([len(word) for word in data])
        at = np.searchsorted(ends, wanted)
        return (ids, np.diff(at, prepend=-1)) if (ends[at] == wanted).all() else None


class Vocabulary:
    """The bytes of each token id, and exact token ids of words."""

    def __init__(self, file: TokenizerFile):
        if file.name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self.bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                          for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
            self.encode = lambda words: model.encode(words, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            content = json.loads(file.content)
            content["added_tokens"] = []
            model, letters = Tokenizer.from_str(json.dumps(content)), _byte_letters()
            self.bytes = [b""] * (1 + max(model.get_vocab().values()))
            for token, i in model.get_vocab().items():
                self.bytes[i] = bytes(letters[c] for c in token)
            self.encode = lambda words: [x.ids for x in model.encode_batch([" " + w for w in words], add_special_tokens=False)]
        self.length = np.array([len(b) for b in self.bytes])
        digits = [str(i).encode() for i in range(len(self.bytes))]
        self.digits = np.array([len(d) for d in digits])
        width = int(self.digits[-1]) + 1
        self.decimal = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in digits), np.uint8).reshape(-1, width)
        self.table = pa.array(self.bytes, pa.binary())
        self.words = JoinedWords(self)

    def joined_bytes(self, ids: np.ndarray) -> bytes:
        tokens = self.table.take(pa.array(ids))
        return tokens.buffers()[2].to_pybytes()[:int(self.length[ids].sum())]

    def exact_ids(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word after a space; none if they do not give these bytes back."""
        return [ids if b"".join([self.bytes[i] for i in ids]) == b" " + word.encode() else []
                for word, ids in zip(words, self.encode(words))]


@lru_cache(maxsize=4)
def vocabulary(file: TokenizerFile) -> Vocabulary:
    """One per worker process, with the words that it has seen."""
    return Vocabulary(file)


def _maybe_wide_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space outside ASCII."""
    one, two, three = (data[np.maximum(at - back, 0)] for back in (1, 2, 3))
    return (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (
        ((three == 0xE1) & (two == 0x9A)) | ((three == 0xE2) & ((two == 0x80) | (two == 0x81))) | ((three == 0xE3) & (two == 0x80)))


def split_at_spaces(texts: pa.Array) -> Words:
    """Texts cut at single spaces between other characters; only null and empty texts have no part."""
    joined = b"\n".join(t or b"" for t in texts.cast(pa.large_binary()).to_pylist()) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(t) if t else 0 for t in texts.cast(pa.large_binary()).to_pylist()], np.int64)
    text_end = np.cumsum(sizes + 1) - 1
    text_start = text_end - sizes
    space = np.flatnonzero(data == 0x20)
    space = space[(space > 0) & ~_BLANK[data[space - 1]] & ~_BLANK[data[space + 1]]]
    space = space[~_maybe_wide_blank(data, space)]
    some = sizes > 0
    start = np.sort(np.concatenate([text_start[some], space + 1]))
    end = np.sort(np.concatenate([text_end[some], space]))
    return Words(data, start, end, np.append(np.searchsorted(start, text_start), len(start)))


def merge_in_lockstep(end_a: np.ndarray, end_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which A and which B tokens end at a byte where the other side has an end too.

    ``a`` and ``b`` say where each place starts in the token ends, ``stop`` where its A
    tokens end. Both sides of a place end at the same byte.
    """
    cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    while len(a):
        here, there = end_a[a], end_b[b]
        equal = here == there
        cut_a[a[equal]] = True
        cut_b[b[equal]] = True
        a, b = a + (here <= there), b + (there <= here)
        left = a < stop
        if not left.all():
            a, b, stop = a[left], b[left], stop[left]
    return cut_a, cut_b


def _written(side_a: Vocabulary, side_b: Vocabulary, ids_a, ids_b, cut_a, cut_b) -> tuple[bytes, np.ndarray]:
    """Groups as text (``a,a|b;a|b,b;``) and where each group ends in it."""
    after_a, after_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    group_a, group_b = (np.cumsum(cut) - cut for cut in (cut_a, cut_b))
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], after_b])[group_a]
    place_b = np.arange(len(ids_b)) + after_a[group_b]
    width = max(side_a.decimal.shape[1], side_b.decimal.shape[1])
    letters = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
    size = np.empty(len(letters), np.int64)
    for side, ids, place, cut, mark in ((side_a, ids_a, place_a, cut_a, "|"), (side_b, ids_b, place_b, cut_b, ";")):
        letters[place, :side.decimal.shape[1]] = side.decimal[ids]
        letters[place, side.digits[ids]] = np.where(cut, ord(mark), ord(","))
        size[place] = side.digits[ids] + 1
    flat = letters.reshape(-1)
    return flat[flat > 0].tobytes(), np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], after_a + after_b])]


def _tokens(side: Vocabulary, words: Words, keys, sample, place) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of each word lie in the worker's cache, and how many there are."""
    at = side.words.find(words, keys, sample)
    return side.words.begin[at][place], side.words.length[at][place]


def _flat(side: Vocabulary, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return side.words.ids[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)].astype(np.int32)


def align(texts: pa.Array, side_a: Vocabulary, side_b: Vocabulary) -> dict:
    """Tokens, groups and links of each text.

    Counts are arrays with one entry per text; ``a`` and ``b`` hold the linked ids of all
    texts in order, ``written`` the groups as text, with ``bounds`` for each text.
    """
    words = split_at_spaces(texts)
    keys, sample, place = distinct_words(words.hashes())
    (begin_a, size_a), (begin_b, size_b) = (_tokens(side, words, keys, sample, place) for side in (side_a, side_b))
    owner = words.text_of_word()
    inexact = np.zeros(len(texts), bool)
    inexact[owner[(size_a == 0) | (size_b == 0)]] = True
    size_a, size_b = (np.where(inexact[owner], 0, size) for size in (size_a, size_b))
    ids_a, ids_b = _flat(side_a, begin_a, size_a), _flat(side_b, begin_b, size_b)
    first_a, first_b = (np.concatenate([[0], np.cumsum(size)]) for size in (size_a, size_b))
    # Each place in the state vectors takes some words of one text.
    nth = np.arange(len(owner)) - words.first[:-1][owner]
    lane = np.flatnonzero((nth % LANE_WORDS == 0) & ~inexact[owner])
    stop = np.append(first_a[lane[1:]], len(ids_a)) if len(lane) else lane
    cut_a, cut_b = merge_in_lockstep(np.cumsum(side_a.length[ids_a]), np.cumsum(side_b.length[ids_b]), first_a[lane], first_b[lane], stop)
    written, ends = _written(side_a, side_b, ids_a, ids_b, cut_a, cut_b)
    tokens_a, tokens_b = first_a[words.first], first_b[words.first]
    groups = np.concatenate([[0], np.cumsum(cut_a)])[tokens_a]
    return {"exact": ~inexact, "n_a": np.diff(tokens_a), "n_b": np.diff(tokens_b), "groups": groups, "a": ids_a[cut_a], "b": ids_b[cut_b],
            "written": memoryview(written), "bounds": ends[groups]}


def _long_pieces(text: pa.Scalar) -> Iterator[pa.Array]:
    """A long text in pieces that leave out the single space at which they were cut."""
    kept = b""
    for piece in cut_long(text):
        kept += piece.cast(pa.large_binary())[0].as_py()
        parts = split_at_spaces(pa.array([kept], pa.large_binary()))
        if len(parts.start) > 1:
            yield pa.array([kept[:parts.end[-2]]], pa.large_binary())
            kept = kept[parts.start[-1]:]
    yield pa.array([kept], pa.large_binary())


def _align_long(text: pa.Scalar, side_a: Vocabulary, side_b: Vocabulary) -> dict:
    """As ``align`` with the digest, for one text, piece by piece."""
    n_a = n_b = n_groups = 0
    digest, linked_a, linked_b = hashlib.sha256(), [], []
    for piece in _long_pieces(text):
        got = align(piece, side_a, side_b)
        if not got["exact"][0]:
            return {"n_a": [0], "n_b": [0], "groups": np.array([0, 0]), "a": np.zeros(0, np.int32), "b": np.zeros(0, np.int32), "digests": [""]}
        if n_groups:
            digest.update(b";")
        digest.update(got["written"][:-1])
        n_a, n_b, n_groups = n_a + int(got["n_a"][0]), n_b + int(got["n_b"][0]), n_groups + len(got["a"])
        linked_a.append(got["a"])
        linked_b.append(got["b"])
    return {"n_a": [n_a], "n_b": [n_b], "groups": np.array([0, n_groups]), "a": np.concatenate(linked_a), "b": np.concatenate(linked_b),
            "digests": [digest.hexdigest()]}


def aligned(docs: DataFrame, file_a: TokenizerFile, file_b: TokenizerFile) -> DataFrame:
    """For each text: doc_id, n_a, n_b, groups_sha256, and the linked ids in order, linked_a and linked_b."""
    files = docs.sparkSession.sparkContext.broadcast((file_a, file_b))

    def run(batches):
        side_a, side_b = map(vocabulary, files.value)
        for batch in slices(batches):
            texts = batch.column("text")
            if len(texts) == 1 and texts[0].is_valid and len(texts[0].as_buffer()) > 2 * CHUNK_BYTES:
                got = _align_long(texts[0], side_a, side_b)
            else:
                got = align(texts, side_a, side_b)
                spans = zip(got["bounds"].tolist(), got["bounds"][1:].tolist())
                got["digests"] = [hashlib.sha256(got["written"][x:y - 1]).hexdigest() if y > x else "" for x, y in spans]
            lists = [pa.ListArray.from_arrays(pa.array(got["groups"], pa.int32()), pa.array(got[side])) for side in ("a", "b")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(got["n_a"], pa.int64()), pa.array(got["n_b"], pa.int64()),
                                              pa.array(got["digests"], pa.string()), *lists],
                                             names=["doc_id", "n_a", "n_b", "groups_sha256", "linked_a", "linked_b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, linked_a array<int>, linked_b array<int>")


def _pairs(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows, the pair of ids of each of their links as one number, and where each row's begin."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            a, b = part.column("linked_a"), part.column("linked_b")
            first = a.offsets.to_numpy().astype(np.int64)
            yield part, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), first - first[0]


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: a, b and links."""
    def count(batches):
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, pairs, _ in _pairs(batches):
            new, times = np.unique(pairs, return_counts=True)
            both, times = np.concatenate([keys, new]), np.concatenate([counts, times])
            order, starts = lk.groups(both)
            keys = both[order][starts]
            counts = np.add.reduceat(times[order], starts) if len(keys) else counts
        yield pa.RecordBatch.from_arrays([pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)],
                                         names=["a", "b", "links"])

    counts = links.select("linked_a", "linked_b").mapInArrow(count, "a int, b int, links long")
    return counts.groupBy("a", "b").agg(F.sum("links").alias("links"))


def token_links(docs: DataFrame, file_a: TokenizerFile, file_b: TokenizerFile) -> DataFrame:
    """For each text: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``count_sum`` adds up how often the pair of each link is linked in the corpus; ``n_best``
    counts the links whose pair is the most frequent one of its B id.
    """
    links = saved(aligned(docs, file_a, file_b), "token-links")
    rows = pair_counts(links).toArrow()
    a, b, counts = (np.asarray(rows.column(c)).astype(np.int64) for c in ("a", "b", "links"))
    most = np.zeros(int(b.max()) + 1 if len(b) else 0, np.int64)
    np.maximum.at(most, b, counts)
    order = np.argsort(a << 32 | b)
    table = docs.sparkSession.sparkContext.broadcast(((a << 32 | b)[order], counts[order], (counts == most[b])[order]))

    def joined(batches):
        keys, counts, best = table.value
        for part, pairs, first in _pairs(batches):
            at = np.searchsorted(keys, pairs)
            per_row = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
            n_links = pa.array(np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_a"), part.column("n_b"), n_links, n_links,
                 pa.array(per_row(best[at]), pa.int64()), pa.array(per_row(counts[at]), pa.int64()), part.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return links.mapInArrow(joined, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                    "groups_sha256 string")


def document_token_links(spark: SparkSession, folder: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document of the corpus."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = os.environ.get("TOKENIZER_DIR", "")
    return token_links(docs, TokenizerFile.read(path_a or f"{root}/byte_bpe_50k.json", by_word=False),
                       TokenizerFile.read(path_b or f"{root}/piece_bpe_32k.model", by_word=False))
