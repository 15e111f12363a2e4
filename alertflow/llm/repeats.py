"""Removal of long passages that documents repeat from earlier documents.

A passage is a window of ``window`` consecutive words. Every word covered by a
window whose words also start somewhere in a document with a smaller id is
removed. Comparing all windows of a corpus is avoided with a difference cover:
positions whose remainder modulo 31 is in ``COVER`` are anchors, and for any two
positions of two documents there is a shift below 31 that makes both an anchor.
Two equal windows of w words therefore share an anchored run of w - 30 words.
Only windows around anchored runs that several documents have are extended to
their full length, hashed and compared.

Results for unusual input: a null or blank text has no words and loses none;
documents with fewer words than the window lose none; rows that share an id
count as one document and do not remove each other's passages; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alertflow.llm import lookups as lk
from alertflow.llm.text import slices, split_words, window_hashes, window_mask

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)  # every remainder modulo 31 is a difference of two of these
_ANCHOR_DROP = 2  # anchors only select candidates, so six of their eight bytes are enough


class _Block:
    """Word windows of the documents of one block."""

    def __init__(self, table: pa.Table, window: int):
        self.table, self.window, self.run = table, window, window - PERIOD + 1

    def chunks(self):
        for batch in slices(self.table.select(["doc_id", "text"]).combine_chunks().to_batches()):
            words = split_words(batch.column("text"))
            ids = np.asarray(batch.column("doc_id").fill_null(-1).cast(pa.int64()))
            yield ids, words, words.hashes()

    def anchors(self, words, hashes):
        """Start and key of each anchored run that lies in one text."""
        runs = window_hashes(hashes, self.run)
        place = np.arange(len(runs)) - words.first[words.text_of_word()[:len(runs)]]
        at = np.flatnonzero(np.isin(place % PERIOD, COVER) & window_mask(words.first, self.run))
        return at, runs[at] >> np.uint64(16) << np.uint64(16)

    def distinct_anchors(self):
        """Sorted anchor keys, and whether several documents of the block have them."""
        keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for ids, words, hashes in self.chunks():
            at, key = self.anchors(words, hashes)
            keys.append(key)
            docs.append(ids[words.text_of_word()[at]])
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order, starts = lk.groups(keys)
        if not len(keys):
            return keys, np.zeros(0, np.uint8)
        docs = docs[order]
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        return keys[order][starts], several.astype(np.uint8)


def _ask_anchors(window: int, parts: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, several = _Block(table, window).distinct_anchors()
        return lk.by_range(lk.block_id(table), keys, parts, [several], _ANCHOR_DROP)
    return ask


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors several documents have."""
    rows = lk.ordered(table)
    sent = [lk.received_keys(r["keys"], _ANCHOR_DROP) for r in rows]
    keys, several = np.concatenate(sent), np.concatenate([lk.unpack(r["extra"], np.uint8) for r in rows])
    order, starts = lk.groups(keys)
    sizes = np.diff(np.append(starts, len(keys)))
    shared = np.empty(len(keys), dtype=bool)
    shared[order] = np.repeat((sizes > 1) | (np.maximum.reduceat(several[order], starts) > 0), sizes)
    replies, at = [], 0
    for part in sent:
        replies.append(lk.pack(part[shared[at:at + len(part)]])[_ANCHOR_DROP * int(shared[at:at + len(part)].sum()):])
        at += len(part)
    return lk.reply([r["block"] for r in rows], rows[0]["part"], replies, [b""] * len(rows))


def _ask_windows(window: int, parts: int):
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = [lk.received_keys(r["keys"], _ANCHOR_DROP) for r in lk.ordered(answers)]
        if not table.num_rows or not sum(map(len, shared)):
            return lk.by_range(0, np.zeros(0, np.uint64), parts)
        shared = np.concatenate(shared)
        block, keys, docs = _Block(table, window), [], []
        for ids, words, hashes in block.chunks():
            full = window_hashes(hashes, window)
            if not len(full):
                continue
            at, anchor = block.anchors(words, hashes)
            at = at[lk.found(anchor, shared)[0]]
            near = np.zeros(len(hashes) + 1, dtype=np.int32)  # windows that contain a shared anchor
            np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            start = np.flatnonzero((np.cumsum(near)[:len(full)] > 0) & window_mask(words.first, window))
            keys.append(full[start])
            docs.append(ids[words.text_of_word()[start]])
        if not keys:
            return lk.by_range(0, np.zeros(0, np.uint64), parts)
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order, starts = lk.groups(keys)
        if not len(starts):
            return lk.by_range(0, keys, parts)
        docs = docs[order]
        least, most = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
        return lk.by_range(lk.block_id(table), keys[order][starts], parts, [least, most - least])
    return ask


def _first_documents(table: pa.Table) -> pa.Table:
    """Tell each block the first document of those windows that a later document of the block has."""
    rows = lk.ordered(table)
    sent = [lk.received_keys(r["keys"]) for r in rows]
    least, spread = map(np.concatenate, zip(*(lk.split_extra(r["extra"], [np.int64, np.int64]) for r in rows)))
    keys = np.concatenate(sent)
    order, starts = lk.groups(keys)
    first = np.empty(len(keys), dtype=np.int64)
    first[order] = np.repeat(np.minimum.reduceat(least[order], starts), np.diff(np.append(starts, len(keys))))
    repeated = first < least + spread
    replies, extra, at = [], [], 0
    for part in sent:
        chosen = repeated[at:at + len(part)]
        replies.append(lk.pack(part[chosen]))
        extra.append(lk.pack(first[at:at + len(part)][chosen]))
        at += len(part)
    return lk.reply([r["block"] for r in rows], rows[0]["part"], replies, extra)


def _clean(window: int, columns: list[str], with_text: bool):
    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = lk.ordered(answers)
        keys = np.concatenate([lk.received_keys(r["keys"]) for r in rows] or [np.zeros(0, np.uint64)])
        first = np.concatenate([lk.unpack(r["extra"], np.int64) for r in rows] or [np.zeros(0, np.int64)])
        counts, removed, digests, texts = [], [], [], []
        for ids, words, hashes in _Block(table, window).chunks():
            gone = np.zeros(len(hashes) + 1, dtype=np.int32)
            full = window_hashes(hashes, window)
            hit, at = lk.found(full, keys)
            start = np.flatnonzero(hit & window_mask(words.first, window))
            start = start[first[at[start]] < ids[words.text_of_word()[start]]]
            np.add.at(gone, start, 1)
            np.add.at(gone, start + window, -1)
            gone = np.cumsum(gone)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            lost = total[words.first[1:]] - total[words.first[:-1]]
            counts.append(words.counts)
            removed.append(lost)
            if with_text:
                texts += _without(words, gone, lost, table.column("text"), len(texts))
            else:
                digests += _digests(words, gone)
        made = {
            "n_words": pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]), pa.int64()),
            "n_removed": pa.array(np.concatenate(removed or [np.zeros(0, np.int64)]), pa.int64()),
            "kept_sha256": pa.array(digests, pa.string()),
        }
        if with_text:
            made = {"text": pa.array(texts, pa.string())}
        return pa.table({c: made[c] if c in made else table.column(c) for c in columns})
    return clean


def _digests(words, gone: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words, joined by one space."""
    data = words.data.copy()
    data[words.end] = 0x20
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    kept = ~gone
    edge[words.start[kept]] = 1
    edge[words.end[kept] + 1] -= 1
    data = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    sizes = np.concatenate([[0], np.cumsum((words.end - words.start + 1) * kept)])
    bounds = sizes[words.first].tolist()
    view = memoryview(data)
    return [hashlib.sha256(view[a:max(a, b - 1)]).hexdigest() for a, b in zip(bounds, bounds[1:])]


def _without(words, gone: np.ndarray, lost: np.ndarray, texts: pa.ChunkedArray, at: int) -> list[str | None]:
    """Each text without its removed words and the blanks that follow them."""
    out = []
    for i, count in enumerate(lost.tolist()):
        text = texts[at + i].as_py()
        if count:
            a, b = words.first[i], words.first[i + 1]
            begin = int(words.start[a])
            raw = text.encode()
            base = begin - (len(raw) - len(raw.lstrip(b" \t\n\v\f\r")))
            flips = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
            pieces, last = [], 0
            for x, y in flips.reshape(-1, 2).tolist():
                pieces.append(raw[last:int(words.start[a + x]) - base])
                last = int(words.start[a + y]) - base if a + y < b else len(raw)
            text = b"".join([*pieces, raw[last:]]).decode()
        out.append(text)
    return out


def _cleaned(docs: DataFrame, window: int, schema: T.StructType, with_text: bool) -> DataFrame:
    if window < PERIOD + 4:
        raise ValueError(f"a window needs {PERIOD + 4} words or more")
    parts = lk.block_count(docs)
    blocks = lk.in_blocks(docs, parts)
    shared = (blocks.groupBy(lk.BLOCK).applyInArrow(_ask_anchors(window, parts), lk.ARRAYS)
              .groupBy("part").applyInArrow(_shared_anchors, lk.ARRAYS))
    first = (blocks.groupBy(lk.BLOCK).cogroup(shared.groupBy("block")).applyInArrow(_ask_windows(window, parts), lk.ARRAYS)
             .groupBy("part").applyInArrow(_first_documents, lk.ARRAYS))
    return (blocks.groupBy(lk.BLOCK).cogroup(first.groupBy("block"))
            .applyInArrow(_clean(window, schema.names, with_text), schema))


def repeat_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words, removed words and a digest of the kept words, per document."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])
    return _cleaned(docs.select("doc_id", "text"), window, schema, with_text=False)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The same rows and columns, with repeated passages cut from ``text``."""
    return _cleaned(docs, window, docs.schema, with_text=True).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 50-word passages does to each document of the corpus."""
    return repeat_report(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
