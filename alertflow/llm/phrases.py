"""Phrases whose words belong together, by language.

A phrase of 2 to 4 words that occurs ``a`` times is cut after each of its words; a cut
has the counts ``l`` and ``r`` of its two parts and scores 2a / (l + r). A phrase is
as good as its lowest-scoring cut: then no part of it is common elsewhere. Phrases that
mostly occur inside a longer one are left out.

1. Blocks of documents send their distinct words and word pairs with counts, as packed
   arrays of hashes, and learn which are frequent in the whole corpus. A phrase can
   only be frequent if all its pairs are, so few longer phrases need to be counted.
2. The frequent phrases and their counts form one table. Sorted by phrase it is in
   prefix order, in which a phrase follows its beginnings; sorted by what remains
   after a cut it is in suffix order. Merge joins walk both streams in lockstep and
   bring each cut its left and right count; the longer phrases on either side are
   merged in the same way. No count is kept in a hash table.

Hashes only select what is counted; counts are by the words themselves.

Results for unusual input: texts that are null or have no words add nothing; a null
language is ``und``; rows are counted one by one, so repeated rows count again; an
empty table gives an empty result. Columns other than text and lang are not read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.llm import lookups as lk
from alertflow.llm.storage import saved
from alertflow.llm.text import CHUNK_BYTES, Words, cut_long, mix, slices, split_words, window_hashes

LONGEST = 4
MIN_COUNT = 30
PER_LANGUAGE = 2000
TOP_PARTS = 256
_DROP = 2  # hashes only select candidates, so six bytes of each are enough

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x09, 0x20]] = True


class Part:
    """Words of some texts with what their phrases need.

    ``carried`` words at the start were part of the batch before; phrases count once,
    where their last word is new.
    """

    def __init__(self, texts: pa.Array, langs: list[str], carried: int = 0):
        self.words: Words = split_words(texts, lower=True, blank_bytes=_ENDS_WORD)
        self.langs, self.carried = langs, carried
        pieces = np.cumsum(_ENDS_PIECE[self.words.data], dtype=np.int64)[self.words.start]
        self.joined = pieces[1:] == pieces[:-1]  # the next word is in the same piece
        self.text = self.words.text_of_word()
        codes = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs]
        self._code = np.array(codes, np.uint64)[self.text]
        self._hashes = self.words.hashes()

    def keys(self, size: int) -> np.ndarray:
        """A hash of language and words for each run of ``size`` words."""
        runs = self._hashes if size == 1 else window_hashes(self._hashes, size)
        return mix(runs ^ self._code[:len(runs)] ^ np.uint64(size))

    def whole(self, size: int) -> np.ndarray:
        """Whether each run of ``size`` words is a phrase of one piece that counts here."""
        count = max(0, len(self.text) - size + 1)
        out = np.arange(count) + size > self.carried
        for step in range(size - 1):
            out &= self.joined[step:step + count]
        return out

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases that begin at the given words, with one space between words."""
        places = first[:, None] + np.arange(size)
        start, end = self.words.start[places].reshape(-1), self.words.end[places].reshape(-1)
        lengths = end - start + 1
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        data = self.words.data[np.minimum(np.repeat(start - ends + lengths, lengths) + np.arange(total), len(self.words.data) - 1)]
        data[ends - 1] = 0x20
        keep = np.ones(total, bool)
        keep[ends[size - 1::size] - 1] = False
        bounds = np.concatenate([[0], ends[size - 1::size] - np.arange(1, len(first) + 1)]).astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data[keep])])


def _parts(table: pa.Table):
    """A block's words, a little text at a time; a long text in pieces that overlap by a phrase."""
    for batch in slices(table.select(["text", "lang"]).combine_chunks().to_batches(), max_bytes=2 * CHUNK_BYTES):
        texts, langs = batch.column("text"), batch.column("lang").to_pylist()
        if len(texts) > 1 or not texts[0].is_valid or len(texts[0].as_buffer()) <= 4 * CHUNK_BYTES:
            yield Part(texts, langs)
            continue
        tail, carried = b"", 0
        for piece in cut_long(texts[0], 2 * CHUNK_BYTES):
            data = tail + piece.cast(pa.large_binary())[0].as_py()
            part = Part(pa.array([data], pa.large_binary()).cast(pa.large_string()), langs, carried)
            yield part
            carried = min(LONGEST - 1, len(part.text))
            tail = data[int(part.words.start[-carried]):] if carried else b""


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in _parts(table):
            for size in (1, 2):
                new, times = np.unique(part.keys(size)[part.whole(size)] >> np.uint64(8 * _DROP), return_counts=True)
                keys.append(new)
                counts.append(times)
        keys, counts = np.concatenate(keys) << np.uint64(8 * _DROP), np.concatenate(counts)
        order, starts = lk.groups(keys)
        total = np.add.reduceat(counts[order], starts) if len(keys) else counts
        return lk.by_range(lk.block_id(table), keys[order][starts], parts, [total.astype(np.uint32)], _DROP)
    return ask


def _frequent(min_count: int):
    def frequent(table: pa.Table) -> pa.Table:
        """Tell each block which of its keys occur ``min_count`` times or more in all blocks together."""
        rows = lk.ordered(table)
        sent = [lk.received_keys(r["keys"], _DROP) for r in rows]
        keys, counts = np.concatenate(sent), np.concatenate([lk.unpack(r["extra"], np.uint32) for r in rows]).astype(np.int64)
        order, starts = lk.groups(keys)
        total = np.empty(len(keys), np.int64)
        total[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.append(starts, len(keys))))
        names, at = [], 0
        for part in sent:
            chosen = part[total[at:at + len(part)] >= min_count]
            names.append(lk.pack(chosen)[_DROP * len(chosen):])
            at += len(part)
        return lk.reply([r["block"] for r in rows], rows[0]["part"], names, [b""] * len(rows))
    return frequent


def _counted(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Counts of a block's phrases that can be frequent, and of all words of each language (a null phrase)."""
    known = np.concatenate([np.zeros(0, np.uint64), *(lk.received_keys(r["keys"], _DROP) for r in lk.ordered(answers))])
    keys, counts, langs, phrases, total = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], [], {}
    for part in _parts(table):
        whole = {size: part.whole(size) for size in range(1, LONGEST + 1)}
        for text, times in enumerate(np.bincount(part.text[whole[1]], minlength=len(part.langs)).tolist()):
            total[part.langs[text]] = total.get(part.langs[text], 0) + times
        common = {size: lk.found(part.keys(size) >> np.uint64(8 * _DROP) << np.uint64(8 * _DROP), known)[0] for size in (1, 2)}
        for size, chosen in whole.items():
            chosen = chosen & common[min(size, 2)][:len(chosen)]
            for step in range(1, size - 1):
                chosen &= common[2][step:step + len(chosen)]
            places = np.flatnonzero(chosen)
            new, first, times = np.unique(part.keys(size)[places], return_index=True, return_counts=True)
            keys.append(new)
            counts.append(times)
            langs.append(pa.array(part.langs, pa.string()).take(pa.array(part.text[places[first]])))
            phrases.append(part.phrases(places[first], size))
    order, starts = lk.groups(np.concatenate(keys))
    first = pa.array(order[starts])
    times = np.concatenate(counts)
    times = np.add.reduceat(times[order], starts) if len(starts) else times
    take = lambda arrays, kind: pa.concat_arrays([a.cast(kind) for a in arrays] or [pa.array([], kind)]).take(first)
    return pa.concat_tables([
        pa.table({"lang": take(langs, pa.string()), "phrase": take(phrases, pa.large_binary()).cast(pa.binary()).cast(pa.string()), "a": times}),
        pa.table({"lang": pa.array(total, pa.string()), "phrase": pa.nulls(len(total), pa.string()), "a": pa.array(total.values(), pa.int64())})])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of 1 to 4 words that occur ``min_count`` times or more in a language, and all its words: lang, phrase, a."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    parts = lk.block_count(docs)
    blocks = lk.in_blocks(docs.select("text", lang, F.monotonically_increasing_id().alias("row")), parts, "row")
    known = (blocks.groupBy(lk.BLOCK).applyInArrow(_ask(parts), lk.ARRAYS)
             .groupBy("part").applyInArrow(_frequent(min_count), lk.ARRAYS))
    counted = blocks.groupBy(lk.BLOCK).cogroup(known.groupBy("block")).applyInArrow(_counted, "lang string, phrase string, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).filter(F.col("phrase").isNull() | (F.col("a") >= min_count))


def _best(scored: DataFrame, most: int) -> DataFrame:
    """The first rows of each language; no task ranks a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= most)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE, inside_percent: int = 80) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its lowest-scoring cut, ``n``
    all words of the language; ``score`` is in millionths, rounded down. A phrase is left out
    if ``inside_percent`` percent of it or more lie in one longer phrase.
    """
    all_counts = saved(phrase_counts(docs, min_count), "phrase-counts")
    counts = all_counts.filter("phrase is not null")
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    from_word = lambda at, length: F.array_join(F.slice(words, at, length), " ")
    longer = counts.withColumn("size", size).filter("size > 1")
    cuts = longer.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", from_word(F.lit(1), F.col("k")).alias("left"),
                       from_word(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    stream = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)).hint("merge")
    cuts = cuts.join(stream("left", "l"), ["lang", "left"]).join(stream("right", "r"), ["lang", "right"])
    # Counts may be large enough for their products to exceed 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)")
    lowest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Of the longer phrases around one, those with a single further word are the most frequent.
    grown = longer.filter("size > 2")
    around = (grown.select("lang", from_word(F.lit(1), F.col("size") - 1).alias("phrase"), "a")
              .unionByName(grown.select("lang", from_word(F.lit(2), F.col("size") - 1).alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("outer")))
    apart = lowest.join(around.hint("merge"), ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("outer").cast("decimal(20, 0)") < inside_percent * F.col("a").cast("decimal(20, 0)"), F.lit(True)))
    total = all_counts.filter("phrase is null").select("lang", F.col("a").alias("n"))
    return _best(apart, per_language).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of the corpus form phrases of their own, the best of each language."""
    return collocations(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
