"""Document scores from prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` bytes long with counts of
the bytes that followed them. A byte is predicted from the longest known context.
If that context has never been followed by it, the model pays for an escape
(method C: as many escape counts as there are distinct followers) and turns to
the next shorter context, leaving out the followers that the longer one had
already ruled out. A text ends with an end symbol, so the probabilities of all
texts add up to one at most.

The trie is never in one place. Blocks of documents ask for the contexts that
they hold; each range of contexts works out the probabilities of its own
branches and answers. A branch is named by its last byte first, so that all
shorter forms of a context of two bytes or more lie in the same range; the two
shortest levels are a table of at most 65,536 counts that every range gets.

A word-frequency baseline with add-one smoothing comes with each score.

Results for unusual input: a null text counts as empty and consists of the end
alone; with no training text every byte is equally likely; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.llm import lookups as lk
from alertflow.llm.storage import saved
from alertflow.llm.text import slices, split_words
from alertflow.llm.tokens import distinct_words

ORDER = 5
_END = 0xFF  # never a byte of UTF-8: stands for the end of a text and for what is before its start
_END_WORD = np.uint64(1)


def _branches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Context and next byte at each position, and where each text's positions begin.

    From the top byte down, a branch holds the context from its last byte to
    its first, then the next byte.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    pad = bytes([_END]) * ORDER
    data = np.frombuffer(pad + pad.join(texts) + bytes([_END]), dtype=np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begin = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)  # of each text's own positions, less ORDER
    count = len(data) - ORDER
    branch = data[ORDER:] << np.uint64(56 - 8 * ORDER)
    for back in range(1, ORDER + 1):
        branch |= data[ORDER - back:ORDER - back + count] << np.uint64(64 - 8 * back)
    inside = np.zeros(count + 1, dtype=np.int8)
    inside[begin] = 1
    inside[np.minimum(begin + sizes, count)] -= 1
    branch = branch[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    return branch, np.concatenate([[0], np.cumsum(sizes)])


def _last_byte(branches: np.ndarray) -> np.ndarray:
    return branches >> np.uint64(56 - 8 * ORDER) & np.uint64(0xFF)


def _word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, and where each text begins."""
    words = split_words(batch.column("text"), lower=True)
    return np.insert(words.hashes(), words.first[1:], _END_WORD), words.first + np.arange(len(words.first))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    both, sums = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order, starts = lk.groups(both)
    return both[order][starts], np.add.reduceat(sums[order], starts) if len(starts) else sums


def _counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs in a learned text."""
    parts = []
    for chosen, weight in ((learned, 1), (~learned, 0)):
        ranked = np.sort(keys[chosen])
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
        parts.append((ranked[starts], weight * np.diff(np.append(starts, len(ranked)))))
    return _merged(*zip(*parts))


def _short_contexts(docs: DataFrame) -> np.ndarray:
    """Training counts of each byte after each single byte, 256 by 256."""
    def count(batches):
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in slices(batches):
            branch, _ = _branches(batch.column("text"))
            pair = branch >> np.uint64(56) << np.uint64(8) | _last_byte(branch)
            total += np.bincount(pair.astype(np.int64), minlength=1 << 16)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << 16, dtype=np.int64)
    table[np.asarray(rows.column("pair"))] = np.asarray(rows.column("n"))
    return table.reshape(256, 256)


def _ask(edges: np.ndarray, parts: int):
    def ask(table: pa.Table) -> pa.Table:
        found = {"branch": ([], []), "word": ([], [])}
        for batch in slices(table.select(["text", "learned"]).combine_chunks().to_batches()):
            learned = np.asarray(batch.column("learned").cast(pa.int8())).astype(bool)
            for kind, (keys, first) in (("branch", _branches(batch.column("text"))), ("word", _word_keys(batch))):
                distinct, counts = _counted(keys, np.repeat(learned, np.diff(first)))
                found[kind][0].append(distinct)
                found[kind][1].append(counts)
        block = lk.block_id(table)
        branches, words = _merged(*found["branch"]), _merged(*found["word"])
        return pa.concat_tables([
            lk.by_range(block, branches[0], edges, [branches[1].astype(np.uint32)]),
            lk.by_range(block, words[0], parts, [words[1].astype(np.uint32)], first_part=len(edges) + 1),
        ])
    return ask


def _level(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Followers of the contexts of one length; keys are context, then byte."""
    contexts = keys >> np.uint64(8)
    starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return {"keys": keys, "n": counts, "contexts": contexts[starts], "starts": starts,
            "total": np.add.reduceat(counts, starts) if len(keys) else counts,
            "kinds": np.diff(np.append(starts, len(keys)))}


def branch_log10(branches: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each branch's last byte after its context.

    ``branches`` are sorted and distinct and hold all that share two bytes of
    context; ``pairs`` has the counts of the two shortest levels.
    """
    last = _last_byte(branches)
    seen = counts > 0
    result = np.zeros(len(branches))
    open_ = np.ones(len(branches), dtype=bool)
    longer, longer_contexts = None, None
    for length in range(ORDER, -1, -1):
        contexts = branches >> np.uint64(64 - 8 * length) if length else np.zeros(len(branches), np.uint64)
        keys = contexts << np.uint64(8) | last
        if length >= 2:
            level = _level(*_merged([keys[seen]], [counts[seen]]))
        else:
            table = pairs.reshape(-1) if length else pairs.sum(axis=0)
            used = np.flatnonzero(table)
            level = _level(used.astype(np.uint64), table[used])
        known, at = lk.found(contexts, level["contexts"])
        if not len(level["keys"]):
            continue
        total, kinds = level["total"][at].astype(np.float64), level["kinds"][at].astype(np.float64)
        if longer is not None and len(longer["keys"]):
            parent = (longer["keys"] >> np.uint64(16) << np.uint64(8)) | (longer["keys"] & np.uint64(0xFF))
            repeated = np.add.reduceat(level["n"][lk.found(parent, level["keys"])[1]], longer["starts"])
            above, up = lk.found(longer_contexts, longer["contexts"])
            total -= np.where(above, repeated[up], 0)
            kinds -= np.where(above, longer["kinds"][up], 0)
        hit, where = lk.found(keys, level["keys"])
        coded, escaped = open_ & known & hit, open_ & known & ~hit & (kinds > 0)
        result[coded] += np.log10(level["n"][where[coded]] / (total + kinds)[coded])
        result[escaped] += np.log10(kinds[escaped] / (total + kinds)[escaped])
        open_ &= ~coded
        longer, longer_contexts = level, contexts
    unseen = 256 - np.count_nonzero(pairs.sum(axis=0))
    result[open_] -= np.log10(max(unseen, 1))
    return result


def _answer(pairs: np.ndarray, word_part: int):
    def answer(table: pa.Table) -> pa.Table:
        rows = lk.ordered(table)
        part, sent = rows[0]["part"], [lk.received_keys(r["keys"]) for r in rows]
        counts = [lk.unpack(r["extra"], np.uint32).astype(np.int64) for r in rows]
        keys, total = _merged(sent, counts)
        facts = total if part >= word_part else branch_log10(keys, total, pairs).astype(np.float32)
        replies = [lk.pack(facts[np.searchsorted(keys, x)]) for x in sent]
        blocks, names = [r["block"] for r in rows], [r["keys"] for r in rows]
        if part >= word_part:  # the number of known words, for the baseline
            blocks, names, replies = [*blocks, -1], [*names, b""], [*replies, lk.pack(np.array([np.count_nonzero(total)]))]
        return lk.reply(blocks, part, names, replies)
    return answer


_SCORES = "n_tokens long, n_known long, word_log10 double, score double, vocabulary long"


def _score(word_part: int):
    names = ["doc_id", "learned", "n_tokens", "n_known", "word_log10", "score", "vocabulary"]

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = lk.ordered(answers)
        if not table.num_rows:
            known = sum(int(lk.unpack(r["extra"], np.int64)[0]) for r in rows)
            return pa.table([pa.nulls(1, table.schema.field("doc_id").type), pa.nulls(1, pa.bool_()),
                             *[pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], pa.array([known])], names=names)
        tables = []
        for mine, kind in (([r for r in rows if r["part"] < word_part], np.float32), ([r for r in rows if r["part"] >= word_part], np.int64)):
            tables.append((np.concatenate([lk.received_keys(r["keys"]) for r in mine]), np.concatenate([lk.unpack(r["extra"], kind) for r in mine])))
        (branches, log10), (words, counts) = tables
        out = []
        for batch in slices(table.select(["doc_id", "learned", "text"]).combine_chunks().to_batches()):
            keys, first = _branches(batch.column("text"))
            distinct, _, place = distinct_words(keys)
            total = np.add.reduceat(log10[np.searchsorted(branches, distinct)].astype(np.float64)[place], first[:-1])
            keys, first = _word_keys(batch)
            distinct, _, place = distinct_words(keys)
            n = counts[np.searchsorted(words, distinct)]
            out.append(pa.table([
                batch.column("doc_id"), batch.column("learned"), pa.array(np.diff(first)),
                pa.array(np.add.reduceat((n > 0).astype(np.int64)[place], first[:-1])),
                pa.array(np.add.reduceat(np.log10(n + 1.0)[place], first[:-1])), pa.array(total), pa.nulls(batch.num_rows, pa.int64()),
            ], names=names))
        return pa.concat_tables(out)
    return score


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text; the model learns from the rows where ``learned`` holds.

    Returns doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    pairs = _short_contexts(docs.filter("learned"))
    # Ranges of contexts with about equal work, cut where the two last context bytes change.
    weight = np.cumsum(pairs.T.reshape(-1).astype(np.float64) ** 0.6)
    parts = lk.block_count(docs)
    cuts = np.unique(np.searchsorted(weight, weight[-1] * np.arange(1, parts) / parts)) if weight[-1] else np.zeros(0, np.int64)
    edges = cuts.astype(np.uint64) << np.uint64(48)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    blocks = lk.in_blocks(docs, parts)
    answers = (blocks.groupBy(lk.BLOCK).applyInArrow(_ask(edges, parts), lk.ARRAYS)
               .groupBy("part").applyInArrow(lambda table: _answer(shared.value, len(edges) + 1)(table), lk.ARRAYS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = saved(blocks.groupBy(lk.BLOCK).cogroup(answers.groupBy("block"))
                   .applyInArrow(_score(len(edges) + 1), f"doc_id {kind}, learned boolean, {_SCORES}"), "text-scores")
    totals = scores.agg(F.coalesce(F.sum(F.when(F.col("learned"), F.col("n_tokens"))), F.lit(0)).alias("tokens"),
                        F.coalesce(F.sum("vocabulary"), F.lit(0)).alias("words")).first()
    base = F.col("word_log10") - F.col("n_tokens") * F.log10(F.lit(float(totals["tokens"] + totals["words"] + 1)))
    return scores.filter("vocabulary is null").select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is for a model of the corpus, with a seventh of the documents held out."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    scores = score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
