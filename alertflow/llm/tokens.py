"""Exact token counts and ids of whole texts, word by word.

Some tokenizers drop white space, so a text's tokens are those of its words in
turn. ``WordTokens`` uses that: it tokenizes each distinct word once per worker
and looks all others up by their 64-bit hash. For counts, a compact table of the
corpus's most frequent words (hash and token count) is broadcast first; only
words outside it reach the worker's own cache. No word is ever shuffled: the
frequent words are chosen from each task's short list of its own.

Tokenizers that keep white space are run on whole texts instead.

Results for unusual input: a null text counts as empty and has no tokens;
strings of special tokens inside a text are read as the tokenizer reads them by
default; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm import lookups as lk
from alertflow.llm.text import Words, slices, split_words

FREQUENT_WORDS = 1 << 16
LISTED_PER_TASK = 1 << 13
_CACHE_WORDS = 1 << 20
_WORKER_CACHE: dict = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content, sent to the workers with the job.

    ``by_word`` says that the tokenizer drops white space, so that words can be
    tokenized one at a time.
    """

    name: str
    content: bytes
    by_word: bool

    @classmethod
    def read(cls, path: str, by_word: bool = True) -> TokenizerFile:
        with open(path, "rb") as source:
            return cls(os.path.basename(path), source.read(), by_word and path.endswith(".json"))

    def encoder(self):
        """A function from texts to their lists of token ids."""
        if self.name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(texts, num_threads=1)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        return lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


class WordTokens:
    """Token ids of words, remembered by word hash; starts afresh when full."""

    def __init__(self, encode, most_words: int = _CACHE_WORDS):
        self.encode, self.most_words = encode, most_words
        self._clear()

    def _clear(self):
        self.keys = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after another, and how many each has."""
        lists = self.encode(words)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((x for ids in lists for x in ids), np.uint32, int(sizes.sum())), sizes

    def find(self, words: Words, keys: np.ndarray, sample: np.ndarray) -> np.ndarray:
        """Places in the cache of distinct sorted keys; word ``sample[i]`` has key i."""
        known, at = lk.found(keys, self.keys)
        if not known.all():
            if len(self.keys) > self.most_words:
                self._clear()
                known = np.zeros(len(keys), dtype=bool)
            new = np.flatnonzero(~known)
            view = words.data
            ids, sizes = self.encoded([view[a:b].tobytes().decode() for a, b in
                                       zip(words.start[sample[new]].tolist(), words.end[sample[new]].tolist())])
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            joined = np.concatenate([self.keys, keys[new]])
            order = np.argsort(joined, kind="stable")
            self.keys = joined[order]
            self.begin = np.concatenate([self.begin, begin])[order]
            self.length = np.concatenate([self.length, sizes])[order]
            at = np.searchsorted(self.keys, keys)
        return at


def worker_cache(tokenizer: TokenizerFile) -> WordTokens:
    """The worker process's cache, kept from task to task."""
    key = (tokenizer.name, hash(tokenizer.content))
    if key not in _WORKER_CACHE:
        _WORKER_CACHE.clear()
        _WORKER_CACHE[key] = WordTokens(tokenizer.encoder())
    return _WORKER_CACHE[key]


def distinct_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, a word for each, and each word's place among them."""
    order, starts = lk.groups(hashes)
    place = np.empty(len(hashes), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
    return hashes[order][starts], order[starts], place


def _per_text(words: Words, values: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]


def frequent_words(docs: DataFrame, tokenizer: TokenizerFile) -> tuple[np.ndarray, np.ndarray]:
    """Hash and token count of the corpus's most frequent words, at most FREQUENT_WORDS.

    Every document is read. Each task lists its own LISTED_PER_TASK most
    frequent words, and the lists are added up. The table only saves work: a
    word that it lacks is tokenized by the workers.
    """
    def listed(batches):
        cache = worker_cache(tokenizer)
        keys, counts, lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            new, sample, place = distinct_words(words.hashes())
            at = cache.find(words, new, sample)
            both = np.concatenate([keys, new])
            order, starts = lk.groups(both)
            keys = both[order][starts]
            if len(keys):
                counts = np.add.reduceat(np.concatenate([counts, np.bincount(place, minlength=len(new))])[order], starts)
                lengths = np.concatenate([lengths, cache.length[at]])[order][starts]
            if len(keys) > 16 * LISTED_PER_TASK:
                keep = np.sort(np.argpartition(-counts, 8 * LISTED_PER_TASK)[:8 * LISTED_PER_TASK])
                keys, counts, lengths = keys[keep], counts[keep], lengths[keep]
        top = np.argsort(-counts, kind="stable")[:LISTED_PER_TASK]
        yield pa.RecordBatch.from_arrays([pa.array(keys[top].view(np.int64)), pa.array(counts[top]), pa.array(lengths[top])],
                                         names=["word", "n", "tokens"])

    lists = docs.select("text").mapInArrow(listed, "word long, n long, tokens long")
    rows = (lists.groupBy("word").agg(F.sum("n").alias("n"), F.max("tokens").alias("tokens"))
            .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow())
    keys = np.asarray(rows.column("word")).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.asarray(rows.column("tokens"))[order].astype(np.int32)


def token_counts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Bytes and tokens of each text; returns doc_id, n_bytes and n_tokens."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, tokenizer)) if tokenizer.by_word else None

    def count_words(batch: pa.RecordBatch, cache: WordTokens) -> np.ndarray:
        words = split_words(batch.column("text"))
        keys, sample, place = distinct_words(words.hashes())
        common, lengths = frequent.value
        hit, at = lk.found(keys, common)
        tokens = lengths[at].astype(np.int64) if len(lengths) else np.zeros(len(keys), np.int64)
        rest = ~hit
        if rest.any():
            at = cache.find(words, keys[rest], sample[rest])
            tokens[rest] = cache.length[at]
        return _per_text(words, tokens[place])

    def count(batches):
        cache = worker_cache(tokenizer)
        for batch in slices(batches):
            if tokenizer.by_word:
                tokens = count_words(batch, cache)
            else:
                tokens = np.fromiter(map(len, cache.encode(pc.fill_null(batch.column("text"), "").to_pylist())), np.int64)
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """How many tokens each document of the corpus has, and whether it exceeds a training sequence."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    counts = token_counts(docs, TokenizerFile.read(tokenizer_path or default_tokenizer()))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
