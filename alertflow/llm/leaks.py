"""Benchmark items inside documents, found with built-in column functions only.

Every window of a document that is as long as a benchmark item could hold it.
Where to look is settled first: a window that is similar enough has a run of at
least ``STEP`` five-word shingles of the item, so every third shingle of a
document is looked up among the items', and each hit says where its window would
begin. Items with fewer shingles than that are looked up at every position. These windows and the items get SimHash fingerprints. A fingerprint is cut
into one block more than the allowed radius, so that two fingerprints within the
radius agree in one block at least; blocks are joined, distances checked, and the
weighted similarity of the shingles decides (a shingle weighs as much as it
occurs).

Results for unusual input: case is ignored; null and blank texts and items match
nothing; an item with fewer than five words matches only a text that consists of
just these words; repeated items are all reported; documents with a null id or the id
of another one are searched and left out each by itself; empty tables give an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm.storage import ROW, saved_with_keys

SHINGLE = 5
STEP = 3
SIMILARITY = 0.75
# Two shingle sets at a similarity of 0.75 differ in 11 of 64 bits on average, with a deviation of 3.
RADIUS = 23
_BLANKS = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    return F.split(F.lower(F.btrim(text, F.lit(_BLANKS))), r"[ \t-\r]+")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _shingles(words: Column, step: int) -> Column:
    """Position and hash of every ``step``-th run of words."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)), F.lit(step)),
                       lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at, SHINGLE)).alias("gram")))


def _hashes(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                       lambda at: F.xxhash64(F.slice(words, at, SHINGLE)))


def _fingerprint(grams: Column) -> Column:
    """SimHash: each bit as in the majority of the shingle hashes."""
    one = F.lit(1).cast("long")
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, place: bits.bitwiseOR(F.when(
        F.aggregate(grams, F.lit(0), lambda votes, g: votes + F.when(F.getbit(g, place) == 1, 1).otherwise(-1)) > 0,
        F.call_function("shiftleft", one, place)).otherwise(F.lit(0).cast("long"))))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """Number and bits of each of radius + 1 blocks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _similarity(x: Column, y: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists."""
    times = lambda grams, g: F.size(F.filter(grams, lambda other: other == g))
    common = F.aggregate(F.array_distinct(x), F.lit(0), lambda total, g: total + F.least(times(x, g), times(y, g)))
    return common / (F.size(x) + F.size(y) - common)


def leaked_items(docs: DataFrame, items: DataFrame, radius: int = RADIUS, similarity: float = SIMILARITY) -> DataFrame:
    """Each pair of document and benchmark item it holds: doc_id, item_id, word (where it begins, from 0) and similarity."""
    return _leaks(saved_with_keys(docs.select("doc_id", "text"), "leak-texts"), items, radius, similarity).drop(ROW)


def _leaks(docs: DataFrame, items: DataFrame, radius: int = RADIUS, similarity: float = SIMILARITY) -> DataFrame:
    """The leaked items of documents that have row numbers, with these numbers."""
    written = lambda df: df.filter(F.length(F.btrim("text", F.lit(_BLANKS))) > 0)
    known = (written(items.select("item_id", "text")).distinct()
             .select("item_id", F.explode(F.array(_let(_words(F.col("text")), lambda w: _let(_hashes(w), lambda g: F.struct(
                 F.size(w).alias("length"), g.alias("grams"), _fingerprint(g).alias("mark")))))).alias("item")))
    index = known.select("item_id", "item.length", F.posexplode("item.grams").alias("item_at", "gram"))
    texts = written(docs.select(ROW, "doc_id", "text"))

    def looked_up(some: DataFrame, step: int) -> DataFrame:
        runs = texts.select(ROW, F.explode(_let(_words(F.col("text")), lambda w: _shingles(w, step))).alias("run"))
        return (runs.select(ROW, F.col("run.at").alias("at"), F.col("run.gram").alias("gram")).join(some, "gram")
                .select(ROW, "item_id", "length", F.greatest(F.col("at") - F.col("item_at"), F.lit(1)).alias("start")))

    short = F.col("length") < SHINGLE + STEP - 1
    places = looked_up(index.filter(~short), STEP).unionByName(looked_up(index.filter(short), 1)).distinct()
    found = places.groupBy(ROW).agg(F.collect_set(F.struct("item_id", "length", "start")).alias("places"))
    cut = _let(_words(F.col("text")), lambda w: F.transform("places", lambda p: _let(
        _hashes(F.slice(w, p["start"], p["length"])), lambda g: F.struct(
            p["item_id"].alias("item_id"), p["start"].alias("start"), g.alias("grams"), _fingerprint(g).alias("mark")))))
    windows = texts.join(found, ROW).select(ROW, "doc_id", F.explode(cut).alias("window")).select(ROW, "doc_id", "window.*")
    blocks = known.select(F.col("item_id").alias("known_id"), F.col("item.grams").alias("item_grams"), F.col("item.mark").alias("item_mark"),
                          F.explode(_blocks(F.col("item.mark"), radius)).alias("known_part"))
    near = (windows.withColumn("part", F.explode(_blocks(F.col("mark"), radius)))
            .join(blocks, F.col("item_id").eqNullSafe(F.col("known_id")) & (F.col("part") == F.col("known_part")))
            .filter(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= radius)
            .dropDuplicates([ROW, "item_id", "start", "item_mark"]))
    return (near.withColumn("similarity", _similarity(F.col("grams"), F.col("item_grams"))).filter(F.col("similarity") >= similarity)
            .groupBy(ROW, "doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("at"))).alias("best"))
            .select(ROW, "doc_id", "item_id", (-F.col("best.at") - 1).alias("word"), F.col("best.similarity").alias("similarity")))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    keyed = saved_with_keys(docs, "leak-documents")
    return keyed.join(_leaks(keyed, items).select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus hold which benchmark items, so that they can be left out of training."""
    root = folder.rstrip("/")
    return leaked_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
