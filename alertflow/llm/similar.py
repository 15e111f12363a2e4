"""Groups of documents with similar sets of word n-grams, found exactly.

Two documents link when the Jaccard similarity of their sets of ``SHINGLE``-word
runs is at least ``threshold`` percent; a group is everything that links reach.

1. Blocks of documents learn which of their n-grams other documents have, and
   how many. A document whose own n-grams outnumber what the threshold allows
   cannot link and leaves here; equal sets become one.
2. The rest forms a sparse matrix of sets by n-grams. Rare n-grams come first,
   and only as many columns of a row are used as a linking pair must share one
   of. Multiplying by column gives the pairs and their overlap; those whose
   sizes rule out a link, given the overlap and what may follow, are discarded.
3. The remaining pairs are compared on their whole sets.

A large group of near copies would still give every pair. So each set first meets
a few partners from its columns, in several turns; sets that link share a label,
and the product then leaves out pairs with equal labels, which cannot change a
group. Every other
pair is compared, so no link between groups is lost.

Results for unusual input: a null or blank text has no n-grams and links with
nothing; a text with fewer words than an n-gram counts as one n-gram; rows are
told apart by a number of their own, so null and repeated ids neither join nor
part texts, and a null id names a group only if all its ids are null; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertflow.llm import lookups as lk
from alertflow.llm.graph import components, least_known, shortened
from alertflow.llm.storage import ROW, saved, saved_with_keys
from alertflow.llm.text import mix, slices, split_words, window_hashes

SHINGLE = 5
THRESHOLD = 75
TURNS, PARTNERS = 3, 4
_DROP = 2  # the first exchange only selects candidates, so six bytes of each hash are enough


def _sets(table: pa.Table, size: int):
    """Each document's id and sorted distinct n-gram hashes."""
    for batch in slices(table.select(["doc_id", "text"]).combine_chunks().to_batches()):
        words = split_words(batch.column("text"), lower=True)
        hashes = words.hashes()
        runs = window_hashes(hashes, size)
        first = words.first.tolist()
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first, first[1:]):
            if b - a >= size:
                yield doc_id, np.unique(runs[a:b - size + 1])
            elif b > a:
                yield doc_id, window_hashes(hashes[a:b], b - a) ^ mix(np.array([b - a], np.uint64))
            else:
                yield doc_id, runs[:0]


def _fingerprint(grams: np.ndarray) -> bytes:
    """Equal for equal sets; 16 bytes."""
    other = mix(grams)
    return np.array([grams.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes()


def _short(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(16) << np.uint64(16)


def _ask(size: int, parts: int):
    def ask(table: pa.Table) -> pa.Table:
        seen, keys = set(), [np.zeros(0, np.uint64)]
        for _, grams in _sets(table, size):
            if len(grams) and (mark := _fingerprint(grams)) not in seen:
                seen.add(mark)
                keys.append(_short(grams))
        keys = np.sort(np.concatenate(keys))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(keys)))
        return lk.by_range(lk.block_id(table), keys[starts], parts, [np.minimum(counts, 255).astype(np.uint8)], _DROP)
    return ask


def _shared(table: pa.Table) -> pa.Table:
    """Tell each block which n-grams several sets have, and a rank of how many do."""
    rows = lk.ordered(table)
    sent = [lk.received_keys(r["keys"], _DROP) for r in rows]
    keys, counts = np.concatenate(sent), np.concatenate([lk.unpack(r["extra"], np.uint8) for r in rows]).astype(np.int64)
    order, starts = lk.groups(keys)
    total = np.empty(len(keys), dtype=np.int64)
    total[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.append(starts, len(keys))))
    rank = np.minimum(8 * np.log2(total), 255).astype(np.uint8)
    names, ranks, at = [], [], 0
    for part in sent:
        chosen = total[at:at + len(part)] > 1
        names.append(lk.pack(part[chosen])[_DROP * int(chosen.sum()):])
        ranks.append(lk.pack(rank[at:at + len(part)][chosen]))
        at += len(part)
    return lk.reply([r["block"] for r in rows], rows[0]["part"], names, ranks)


def _profiles(size: int, threshold: int):
    def profiles(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = lk.ordered(answers)
        keys = np.concatenate([np.zeros(0, np.uint64), *(lk.received_keys(r["keys"], _DROP) for r in rows)])
        ranks = np.concatenate([np.zeros(0, np.uint8), *(lk.unpack(r["extra"], np.uint8) for r in rows)])
        seen, out = set(), []
        for doc_id, grams in _sets(table, size):
            mark = _fingerprint(grams) if len(grams) else None
            common = None
            if mark and mark not in seen:
                seen.add(mark)
                hit, at = lk.found(_short(grams), keys)
                if 100 * int(hit.sum()) >= threshold * len(grams):
                    common = grams[hit][np.lexsort((grams[hit], ranks[at[hit]]))].tobytes()
            out.append((doc_id, len(grams), mark, common))
        ids, sizes, marks, commons = zip(*out) if out else ((), (), (), ())
        return pa.table({"doc_id": pa.array(ids, table.schema.field("doc_id").type), "n_shingles": pa.array(sizes, pa.int64()),
                         "mark": pa.array(marks, pa.binary()), "common": pa.array(commons, pa.binary())})
    return profiles


def _columns(threshold: int):
    """The n-grams of each set of which a linking partner must have one, each with how many of the set's start there."""
    def columns(batches):
        for batch in batches:
            grams, owner, onward = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
            for size, common in zip(batch.column("n").to_pylist(), batch.column("common").to_pylist()):
                common = np.frombuffer(common, np.int64)
                used = size - -(-threshold * size // 100) + 1 - (size - len(common))
                grams.append(common[:used])
                onward.append(len(common) - np.arange(used))
                owner.append(used)
            owner = np.repeat(np.arange(batch.num_rows), owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams)), batch.column("set_id").take(pa.array(owner)), batch.column("n").take(pa.array(owner)),
                 pa.array(np.concatenate(onward))],
                names=["gram", "set_id", "n", "onward"])
    return columns


def _compared(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    def compare(batches):
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "grams_a", "grams_b"))):
                both = len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                keep.append(100 * both >= threshold * (n + m - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("common").alias(f"grams_{x}"))
    kind = sets.schema["set_id"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, f"a {kind}, b {kind}")


def _may_link(pairs: DataFrame, rows: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose sizes allow a link, given how many of their columns are equal."""
    side = lambda x: rows.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(overlap >= _least_columns("n_a", "n_b", threshold)).select("a", "b")


def _least_columns(x: str, y: str, threshold: int) -> Column:
    """How many columns two linking sets of these sizes have in common at least."""
    unused = F.greatest(*[F.ceil(threshold * F.col(n) / 100) - 1 for n in (x, y)])
    return _least_overlap(x, y, threshold) - unused


def _least_overlap(x: str, y: str, threshold: int) -> Column:
    """How many n-grams two linking sets of these sizes have in common at least."""
    return F.ceil(threshold * (F.col(x) + F.col(y)) / (100 + threshold))


def _sizes_fit(threshold: int) -> Column:
    return (100 * F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b"))


def _labelled(columns: DataFrame, links: DataFrame) -> DataFrame:
    labels = least_known(links)
    return columns.join(labels, columns["set_id"] == labels["node"], "left").select(
        "gram", "set_id", "n", "onward", F.coalesce("root", "set_id").alias("label"))


def _some_partners(known: DataFrame, turn: int, threshold: int) -> DataFrame:
    """For each set, a few others with another label that share a column with it; four times as many each turn."""
    meeting = Window.partitionBy("gram").orderBy(F.xxhash64("gram", "set_id", F.lit(turn)), "set_id")
    own = Window.partitionBy("set_id").orderBy(F.xxhash64("gram", F.lit(turn)), "gram")
    met = (known.withColumn("first", F.first(F.struct("set_id", "n", "label")).over(meeting)).filter("label != first.label")
           .withColumns({"n_a": F.col("first.n"), "n_b": F.col("n")}).filter(_sizes_fit(threshold))
           .withColumn("place", F.row_number().over(own)).filter(F.col("place") <= PARTNERS * 4**turn))
    return met.select(F.least("set_id", "first.set_id").alias("a"), F.greatest("set_id", "first.set_id").alias("b")).distinct()


def _other_pairs(known: DataFrame, threshold: int) -> DataFrame:
    """All pairs with different labels that can link, by what the sets have from their first common column on."""
    # In a column, the rows of the most frequent label need not meet each other.
    most = (known.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("gram").agg(F.max_by("label", F.struct("rows", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
            .filter("labels > 1").drop("labels"))
    mixed = known.join(most, "gram")
    side = lambda x: [F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "onward", "label"))]
    few, rest = mixed.filter("label != most").select("gram", "most", *side("x")), mixed.select("gram", *side("y"))
    # All that two sets share lies at or after their first common column, so a linking pair meets there.
    pairs = few.join(rest, (few["gram"] == rest["gram"]) & (F.col("label_x") != F.col("label_y"))
                     & ((F.col("label_y") == F.col("most")) | (F.col("x") < F.col("y")))
                     & (F.least("onward_x", "onward_y") >= _least_overlap("n_x", "n_y", threshold)))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def similar_groups(docs: DataFrame, threshold: int = THRESHOLD, size: int = SHINGLE) -> DataFrame:
    """Each document's number of n-grams and the smallest id in its group: doc_id, n_shingles, component_id."""
    groups = _groups(docs.select("doc_id", "text", F.monotonically_increasing_id().alias(ROW)), threshold, size)
    return groups.select("own.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def _groups(docs: DataFrame, threshold: int, size: int = SHINGLE) -> DataFrame:
    """For documents with row numbers: own (id and number), n_shingles, and first, the same of the group's first document."""
    # Ids in order, then those that are null.
    named = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)
    ids = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.struct("doc_id", ROW).cast(f"struct<doc_id:{ids},{ROW}:bigint>").alias("doc_id"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = lk.block_count(docs)
    blocks = lk.in_blocks(docs.select("doc_id", "text"), parts)
    shared = (blocks.groupBy(lk.BLOCK).applyInArrow(_ask(size, parts), lk.ARRAYS)
              .groupBy("part").applyInArrow(_shared, lk.ARRAYS))
    profiles = saved(blocks.groupBy(lk.BLOCK).cogroup(shared.groupBy("block")).applyInArrow(
        _profiles(size, threshold), f"doc_id {kind}, n_shingles long, mark binary, common binary")
        .select("doc_id.*", "n_shingles", "mark", "common"), "gram-profiles").withColumn("own", named)
    # Equal sets become one, known by the row of their first document.
    first = (profiles.filter("mark is not null").groupBy("mark").agg(F.min("own").alias("first"))
             .withColumn("set_id", F.col(f"first.{ROW}")))
    sets = saved(profiles.filter("common is not null").groupBy("mark").agg(F.first("n_shingles").alias("n"), F.first("common").alias("common"))
                 .join(first, "mark").select("set_id", "n", "common"), "gram-sets")
    columns = sets.mapInArrow(_columns(threshold), "gram long, set_id long, n long, onward long")
    columns = saved(columns.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("gram"))).filter("_rows > 1").drop("_rows"), "gram-columns")
    rows = saved(columns.groupBy("set_id", "n").agg(F.collect_list("gram").alias("grams")), "gram-rows")
    known, links = columns.withColumn("label", F.col("set_id")), None
    for turn in range(TURNS):
        new = _compared(_may_link(_some_partners(known, turn, threshold), rows, threshold), sets, threshold)
        links = shortened(links.unionByName(new) if links else new, rounds=2)
        known = saved(_labelled(columns, links), "labelled-columns")
    others = saved(_other_pairs(known, threshold), "other-pairs")
    more = _compared(_may_link(others, rows, threshold), sets, threshold)
    roots = components(links.unionByName(more))
    tied = saved(first.join(roots, first["set_id"] == roots["node"], "left").select("mark", "first", F.coalesce("root", "set_id").alias("root")), "tied-sets")
    named = tied.drop("first").join(tied.groupBy("root").agg(F.min("first").alias("first")), "root").select("mark", "first")
    return profiles.join(named, "mark", "left").select("own", "n_shingles", F.coalesce("first", "own").alias("first"))


def without_similar(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    keyed = saved_with_keys(docs, "similar-documents")
    others = _groups(keyed, threshold).filter(f"own.{ROW} != first.{ROW}").select(f"own.{ROW}")
    return keyed.join(others, ROW, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are copies or near copies of each other."""
    return similar_groups(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
