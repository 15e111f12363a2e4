"""Best-fit-decreasing packing of tokenized documents into training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Best fit
decreasing takes pieces from longest to shortest and puts each into the fullest
sequence that still has room. Pieces of equal length are interchangeable, so the
plan for the whole corpus needs only the number of pieces of each length: at most
``limit`` numbers, whatever the corpus size. A segment tree over remaining
capacities finds the tightest open sequence in logarithmic time; the plan says
which sequence and offset the k-th piece of a length gets, and every piece then
looks up its own place.

Results for unusual input: a null text counts as empty; every document ends with
the end id, so an empty one has one token; rows that share an id are packed as
separate pieces; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm.sharding import with_positions
from alertflow.llm.storage import saved
from alertflow.llm.text import slices, split_words
from alertflow.llm.tokens import TokenizerFile, default_tokenizer, distinct_words, worker_cache

SEQUENCE_TOKENS = 2048
END_ID = 0


class OpenCapacities:
    """A segment tree over remaining capacities: which is the smallest open one of at least n?"""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        if self.open[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(pieces_by_length: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, first sequence, pieces per sequence, offset).

    A row holds for the ranks of its length up to the next row's first rank.
    """
    plan, tree, sequences = [], OpenCapacities(limit), 0
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # capacity: runs of (first sequence, count)

    def put(capacity: int, first: int, count: int) -> None:
        if count and capacity:
            bins[capacity].append((first, count))
            tree.set(capacity, True)

    for length in sorted(pieces_by_length, reverse=True):
        rank, left = 0, pieces_by_length[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity = limit
                each = limit // length
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                first, count = bins[capacity].pop()
                if not bins[capacity]:
                    tree.set(capacity, False)
                each = capacity // length
            full = min(count, left // each)
            plan.append((length, rank, first, each, limit - capacity))
            put(capacity - each * length, first, full)
            rest = left - full * each if full < count else 0
            if rest:
                put(capacity - rest * length, first + full, 1)
            put(capacity, first + full + bool(rest), count - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return plan


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``limit`` token ids: doc_id, piece, start, length, ids_crc32 and, if asked, ids."""
    def tokenized(batches):
        cache = worker_cache(tokenizer)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            keys, sample, place = distinct_words(words.hashes())
            at = cache.find(words, keys, sample)
            begin, size = cache.begin[at][place], cache.length[at][place]
            # The end id stands after the last word of each text.
            begin = np.insert(begin, words.first[1:], len(cache.ids))
            size = np.insert(size, words.first[1:], 1)
            ends = np.cumsum(size)
            ids = np.append(cache.ids, np.uint32(END_ID))[np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
            bounds = np.concatenate([[0], ends])[words.first + np.arange(len(words.first))]
            count = -(-np.diff(bounds) // limit)
            doc = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * limit
            first = bounds[doc] + start
            length = np.minimum(limit, bounds[doc + 1] - first)
            spans = list(zip(first.tolist(), (first + length).tolist()))
            view = memoryview(ids.astype("<u4"))
            made = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array([zlib.crc32(view[a:b]) for a, b in spans], pa.int64())]
            if with_ids:
                made.append(pa.array([ids[a:b].astype(np.int32) for a, b in spans], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(made, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(made)])

    if not tokenizer.by_word:
        raise ValueError("packing needs a tokenizer that works word by word")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(tokenized, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence_id and its offset there. Needs doc_id, piece, start and length."""
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(best_fit_plan(sizes, limit) or np.zeros((0, 5)), dtype=np.int64)
    if len(plan):
        plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def placed(batches):
        plan = shared.value
        rank_bits = 48
        keys = (plan[:, 0] << rank_bits) | plan[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "_rank"))
            row = plan[np.searchsorted(keys, (length << rank_bits) | rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = [batch.column(c) for c in batch.schema.names if c != "_rank"]
            names = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)],
                names=[*names, "sequence_id", "offset"])

    ranked = with_positions(pieces, "length", ["doc_id", "piece"], "_rank", blocks=64)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(placed, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: TokenizerFile, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack documents; the pieces are saved, so texts are tokenized once."""
    return pack(saved(token_pieces(docs, tokenizer, limit), "token-pieces"), limit)


def sequences(docs: DataFrame, tokenizer: TokenizerFile, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed training sequences themselves: sequence_id and its token ids."""
    packed = pack(saved(token_pieces(docs, tokenizer, limit, with_ids=True), "token-ids"), limit)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def document_packing(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document of the corpus lies in the packed training sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return packed_documents(docs, TokenizerFile.read(tokenizer_path or default_tokenizer()))
