"""Near copies of documents, found with compressed MinHash registers.

A document's set holds its distinct ``SHINGLE``-word runs. The top bits of a run's
hash choose one of ``REGISTERS`` buckets; a bucket keeps the smallest remaining
hash, stored as its number of leading zeros and the next ``MANTISSA`` bits, 16 bits
in all (HyperMinHash). An empty bucket takes over the register of another one, in
an order of its own, so short texts are compared as reliably as long ones.

1. Documents with equal sets become one.
2. Registers are cut into bands; sets with an equal band are candidates. Two sets
   at the threshold have no equal band with a chance of about 2 in a billion.
3. The share of equal registers, corrected for registers that are equal by chance,
   estimates the similarity; pairs clearly below the threshold go.
4. The rest is compared on the full sets.

A large group of near copies would give every pair. So each set first meets a few
others of its bands, in several turns, and pairs that links already connect are then
left out: they can't change a group. All other pairs are compared, unless one of them
has so many runs of its own that it can't reach the threshold with the other.

Results for unusual input: a null or blank text has an empty set and links with
nothing; a text with fewer words than a run counts as one run; rows are told apart
by a number of their own, so null and repeated ids neither join nor part texts, and
a null id names a group only if all its ids are null; an empty table gives an empty
result. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm.graph import components, least_known, shortened
from alertflow.llm.storage import ROW, saved
from alertflow.llm.text import mix, slices, window_hashes, word_hashes

SHINGLE = 4
THRESHOLD = 80
BUCKET_BITS, MANTISSA = 8, 10
REGISTERS = 1 << BUCKET_BITS
BAND = 5
TURNS, PARTNERS = 2, 3
_REST = 64 - BUCKET_BITS
_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_REST)
_BAND_BASE = np.random.default_rng(41).integers(1, 2**63, BAND, dtype=np.uint64) | np.uint64(1)


def shingle_sets(batch: pa.RecordBatch, size: int):
    """The sorted distinct run hashes of each text."""
    hashes, first = word_hashes(batch.column("text"), lower=True)
    runs = window_hashes(hashes, size)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            yield window_hashes(hashes[a:b], b - a) ^ mix(np.array([b - a], np.uint64))
        else:
            yield runs[:0]


def _substitutes() -> np.ndarray:
    """For each bucket, the order in which the others stand in for it."""
    rng = np.random.default_rng(17)
    return np.stack([rng.permutation(REGISTERS) for _ in range(REGISTERS)]).astype(np.int32)


_SUBSTITUTES = _substitutes()


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set that is not empty."""
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, grams in enumerate(sets):
        # Hashes are sorted, so a bucket's smallest is the first at or after its start.
        at = np.searchsorted(grams, _STARTS)
        inside = at < len(grams)
        found = grams[np.minimum(at, len(grams) - 1)]
        filled[i] = inside & (found >> np.uint64(_REST) == np.arange(REGISTERS, dtype=np.uint64))
        least[i] = found
    share, power = np.frexp((least & np.uint64((1 << _REST) - 1)).astype(np.float64))
    mantissa = np.maximum(2 * share - 1, 0) * (1 << MANTISSA)
    out = ((_REST - power).astype(np.uint16) << np.uint16(MANTISSA)) | np.minimum(mantissa, (1 << MANTISSA) - 1).astype(np.uint16)
    row, bucket = np.nonzero(~filled)
    for turn in range(REGISTERS):
        if not len(row):
            break
        other = _SUBSTITUTES[bucket, turn]
        ready = filled[row, other]
        out[row[ready], bucket[ready]] = out[row[ready], other[ready]]
        row, bucket = row[~ready], bucket[~ready]
    return out


def similarity(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets from their registers, one pair a row.

    Two different minima share a register with a chance that follows from the sizes
    of the sets and the width of a register's range of hashes.
    """
    equal = (x == y).mean(axis=1)
    chance = n_x * n_y / (n_x + n_y) ** 2 / (2 * np.log(2) * 2**MANTISSA)
    return (equal - chance) / (1 - chance)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """For each row: own, text_key, n_shingles, mark (equal for equal sets) and its registers."""
    def sketch(batches):
        for batch in slices(batches):
            sets = list(shingle_sets(batch, size))
            some = [i for i, grams in enumerate(sets) if len(grams)]
            rows = iter(registers([sets[i] for i in some]))
            marks = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()), pa.array(marks, pa.binary()),
                 pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["own", "text_key", "n_shingles", "mark", "registers"])

    kind = lambda name: docs.schema[name].dataType.simpleString()
    return docs.mapInArrow(sketch, f"own {kind('own')}, text_key {kind('text_key')}, n_shingles long, mark binary, registers binary")


def _bands(batches):
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        count = REGISTERS // BAND
        parts = rows[:, :count * BAND].reshape(len(rows), count, BAND).astype(np.uint64)
        keys = mix((parts * _BAND_BASE).sum(axis=2, dtype=np.uint64) + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        owner = pa.array(np.repeat(np.arange(len(rows)), count))
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), batch.column("set_id").take(owner), batch.column("n").take(owner)],
                                         names=["band", "set_id", "n"])


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The run hashes of the wanted sets (text_key, set_id), read from one text of each."""
    def hashed(batches):
        seen = set()
        for batch in slices(batches):
            new = []
            for i, set_id in enumerate(batch.column("set_id").to_pylist()):
                if set_id not in seen:
                    seen.add(set_id)
                    new.append(i)
            batch = batch.take(pa.array(new, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array([s.tobytes() for s in shingle_sets(batch, size)], pa.binary())],
                                             names=["set_id", "grams"])

    texts = docs.select("text_key", "text").join(wanted, "text_key").select("set_id", "text")
    # Each task reads a text once, however many copies it has; the rest of the copies meet here.
    return texts.mapInArrow(hashed, "set_id long, grams binary").groupBy("set_id").agg(F.first("grams").alias("grams"))


def _likely(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose registers do not rule out that they reach the threshold."""
    share = threshold / 100
    least = share - 6 * np.sqrt(share * (1 - share) / REGISTERS)

    def estimate(batches):
        for batch in batches:
            side = lambda x: np.frombuffer(b"".join(batch.column(f"registers_{x}").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            size = lambda x: batch.column(f"n_{x}").to_numpy().astype(np.float64)
            keep = similarity(side("a"), side("b"), size("a"), size("b")) >= least
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"registers_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a long, b long")


def _confirmed(pairs: DataFrame, full: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: full.select(F.col("set_id").alias(x), F.col("grams").alias(f"grams_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def _own_runs(full: DataFrame) -> DataFrame:
    """How many runs of each set no other set has: set_id and alone."""
    def runs(batches):
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("grams")]
            owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets)), batch.column("set_id").take(owner)], names=["gram", "set_id"])

    owners = full.mapInArrow(runs, "gram long, set_id long").groupBy("gram").agg(F.count(F.lit(1)).alias("sets"), F.min("set_id").alias("set_id"))
    return owners.filter("sets = 1").groupBy("set_id").agg(F.count(F.lit(1)).alias("alone"))


def _may_link(threshold: int):
    """Whether two sets reach the threshold if they share all runs that either shares with any set."""
    most = F.least("common_a", "common_b")
    return 100 * most >= threshold * (F.col("n_a") + F.col("n_b") - most)


def _few_pairs(bands: DataFrame, turn: int, threshold: int) -> DataFrame:
    """Each set with a few others of its bands that have another label.

    In the first turn these are the sets that share the most bands: in a group of near
    copies, the texts that the others come from. Later turns take others.
    """
    place = F.xxhash64("set_id", F.lit(turn)) if turn else -F.col("mates")
    order = F.struct(place.alias("place"), "set_id", "n", "common", "label")
    hubs = bands.groupBy("band").agg(F.min(order).alias("hub"))
    met = (bands.join(hubs, "band").filter("label != hub.label").withColumns({"n_a": F.col("hub.n"), "n_b": F.col("n"), "common_a": F.col("hub.common"), "common_b": F.col("common")})
           .filter(_may_link(threshold)).groupBy("set_id").agg(F.collect_set("hub").alias("hubs")))
    hub = met.select("set_id", F.explode(F.slice(F.array_sort("hubs"), 1, PARTNERS * 4**turn)).alias("hub"))
    return hub.select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()


def _other_pairs(bands: DataFrame, threshold: int) -> DataFrame:
    """All pairs of sets with an equal band and different labels that may link."""
    # In a band, the sets of the most frequent label need not meet each other.
    most = (bands.groupBy("band", "label").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("band").agg(F.max_by("label", F.struct("rows", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
            .filter("labels > 1").drop("labels"))
    mixed = bands.join(most, "band")
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("set_id", "n", "common", "label")]
    few, rest = mixed.filter("label != most").select("band", "most", *side("a")), mixed.select("band", *side("b"))
    pairs = few.join(rest, "band").filter(
        (F.col("label_a") != F.col("label_b")) & _may_link(threshold)
        & ((F.col("label_b") == F.col("most")) | (F.col("set_id_a") < F.col("set_id_b"))))
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def near_copies(docs: DataFrame, threshold: int = THRESHOLD, size: int = SHINGLE) -> DataFrame:
    """Each document's set size and the smallest id in its group: doc_id, n_shingles, component_id, kept."""
    ids = docs.schema["doc_id"].dataType.simpleString()
    # Ids in order, then those that are null; texts are known by two hashes.
    own = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.monotonically_increasing_id().alias(ROW))
    docs = docs.select(own.cast(f"struct<unknown:boolean,doc_id:{ids},{ROW}:bigint>").alias("own"),
                       F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")).alias("text_key"), "text")
    sketched = saved(_sketched(docs, size), "sketched-documents")
    first = (sketched.filter("mark is not null").groupBy("mark", F.col("n_shingles").alias("n"))
             .agg(F.min(F.struct("own", "text_key", "registers")).alias("first")))
    sets = saved(first.select("mark", "n", "first.*", F.col(f"first.own.{ROW}").alias("set_id")), "sketched-sets")
    bands = sets.select("set_id", "n", "registers").mapInArrow(_bands, "band long, set_id long, n long")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    met = bands.join(shared, "band")
    mates = met.groupBy("set_id").agg(F.sum("rows").alias("mates"))
    bands = saved(met.drop("rows").join(mates, "set_id"), "sketch-bands")
    wanted = bands.select("set_id").distinct().join(sets.select("set_id", "text_key"), "set_id")
    full = saved(_full_sets(docs, wanted, size), "full-sets")
    common = F.col("n") - F.coalesce("alone", F.lit(0))
    bands = saved(bands.join(_own_runs(full), "set_id", "left").withColumn("common", common).drop("alone")
                  .filter(100 * F.col("common") >= threshold * F.col("n")), "linkable-bands")
    linked = lambda pairs: _confirmed(_likely(pairs, sets, threshold), full, threshold)
    known, links = bands.withColumn("label", F.col("set_id")), None
    for turn in range(TURNS):
        new = linked(_few_pairs(known, turn, threshold))
        links = shortened(links.unionByName(new) if links else new, rounds=2)
        labels = least_known(links)
        known = saved(bands.join(labels, bands["set_id"] == labels["node"], "left")
                      .select("band", "set_id", "n", "common", "mates", F.coalesce("root", "set_id").alias("label")), "labelled-bands")
    roots = components(links.unionByName(linked(_other_pairs(known, threshold))))
    tied = saved(sets.join(roots, sets["set_id"] == roots["node"], "left")
                 .select("mark", "own", F.coalesce("root", "set_id").alias("root")), "tied-sets")
    named = tied.drop("own").join(tied.groupBy("root").agg(F.min("own").alias("least")), "root").select("mark", "least")
    least = F.coalesce("least", "own")
    return (sketched.select("own", "n_shingles", "mark").join(named, "mark", "left")
            .select("own.doc_id", "n_shingles", least["doc_id"].alias("component_id"), (least[ROW] == F.col(f"own.{ROW}")).alias("kept")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of an earlier one, and which one of each group to keep."""
    return near_copies(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
