"""Corpus-wide facts about hashed keys, asked for and answered in packed arrays.

Many text operators need, for every word window or byte sequence of a document,
one fact about the whole corpus: is it found elsewhere, where first, how likely
is it. One row per key would make the shuffle several times larger than the
text. Here documents are dealt into blocks, and

1. each block sends its *distinct* keys, as sorted arrays cut by key range;
2. each key range joins what all blocks sent and answers every block, again in
   arrays;
3. a block meets its answers in a cogroup.

A key sends at most one entry per block however often it occurs, so frequent
keys do not make any range larger than another. The blocks and ranges number
as many as the session's shuffle partitions, or more where these would hold too
much text: a task then works through several blocks, one after another, so its
memory does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"
BLOCK_BYTES = 16 * 2**20
ARRAYS = "block int, part int, keys binary, extra binary"
_ARROW = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("extra", pa.binary())])


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def block_count(docs: DataFrame) -> int:
    """How many blocks keep the text of each near BLOCK_BYTES or below; reads the length of every text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(docs), -(-size // BLOCK_BYTES))


def in_blocks(docs: DataFrame, count: int, key: str = "doc_id") -> DataFrame:
    """Deal rows into ``count`` blocks by their key; adds the column ``_block``."""
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int")).repartition(shuffle_partitions(docs), BLOCK)


def block_id(table: pa.Table) -> int:
    return table.column(BLOCK)[0].as_py()


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, grouped by significance so that they compress well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def even_edges(parts: int) -> np.ndarray:
    """Where ranges begin that hold equal shares of evenly spread keys, after the first."""
    return np.array([((i << 64) + parts - 1) // parts for i in range(1, parts)], dtype=np.uint64)


def by_range(block: int, keys: np.ndarray, parts: int | np.ndarray, extra: list[np.ndarray] = (), drop_bytes: int = 0,
             first_part: int = 0) -> pa.Table:
    """Rows of sorted unsigned keys, one row per key range.

    ``parts`` is the number of even ranges, or where each range after the first
    begins. ``extra`` arrays are packed one after another; ``drop_bytes`` zero
    bytes at the low end of each key are not sent.
    """
    edges = even_edges(parts) if isinstance(parts, int) else parts
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    rows = [(first_part + i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    sent = lambda a, b: pack(keys[a:b])[drop_bytes * (b - a):]
    return pa.Table.from_arrays([
        pa.array([block] * len(rows), pa.int32()),
        pa.array([i for i, _, _ in rows], pa.int32()),
        pa.array([sent(a, b) for _, a, b in rows], pa.binary()),
        pa.array([b"".join(pack(x[a:b]) for x in extra) for _, a, b in rows], pa.binary()),
    ], schema=_ARROW)


def received_keys(data: bytes, drop_bytes: int = 0) -> np.ndarray:
    count = len(data) // (8 - drop_bytes)
    return unpack(bytes(drop_bytes * count) + data, np.uint64)


def split_extra(data: bytes, dtypes: list) -> list[np.ndarray]:
    """The arrays that ``by_range`` packed into one value."""
    count = len(data) // sum(np.dtype(d).itemsize for d in dtypes)
    out, at = [], 0
    for dtype in dtypes:
        size = np.dtype(dtype).itemsize * count
        out.append(unpack(data[at:at + size], dtype))
        at += size
    return out


def reply(blocks: list[int], part: int, keys: list[bytes], extra: list[bytes]) -> pa.Table:
    return pa.Table.from_arrays([
        pa.array(blocks, pa.int32()), pa.array([part] * len(blocks), pa.int32()),
        pa.array(keys, pa.binary()), pa.array(extra, pa.binary()),
    ], schema=_ARROW)


def ordered(table: pa.Table) -> list[dict]:
    """The rows of one group by key range (and block)."""
    return sorted(table.to_pylist(), key=lambda row: (row["part"], row["block"]))


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the keys, and where each distinct key begins in it."""
    order = np.argsort(keys)
    ranked = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, starts


def found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a sorted table, and where."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at
