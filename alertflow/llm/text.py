"""Vectorized words and word windows over Arrow columns of text.

A word is a longest run of characters other than the ASCII blanks
(``[^\\x20\\x09-\\x0D]+``); because those blanks are single bytes, words are found
on UTF-8 bytes directly. Word and window hashes are 64-bit polynomial hashes
taken from running sums, so a window of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20_250_601).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below length."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        steps = np.full(length, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(length).bit_length())
    up, down = _powers(base, size)
    return up[:length], down[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the bytes of all texts, each followed by one line feed;
    word ``w`` is ``data[start[w]:end[w]]``; text ``t`` has the words
    ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        up, _ = powers(_BYTE_BASE, len(self.data))
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up, out=total[1:])
        down = powers(_BYTE_BASE, len(self.data) + 1)[1]
        return mix((total[self.end] - total[self.start]) * down[self.start])


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, by its first word.

    Runs that cross from one text into the next are included; see
    ``window_mask`` for those that do not.
    """
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(_WORD_BASE, len(word_hashes) + 1)
    total = np.zeros(len(word_hashes) + 1, dtype=np.uint64)
    np.cumsum(word_hashes * up[:-1], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:count])


def window_mask(first: np.ndarray, size: int) -> np.ndarray:
    """True for each window start whose ``size`` words lie in one text."""
    total = int(first[-1])
    inside = np.ones(max(0, total - size + 1), dtype=bool)
    for back in range(1, size):
        cut = first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside


def split_words(texts: pa.Array, lower: bool = False, blank_bytes: np.ndarray = _BLANK) -> Words:
    """Find the words of each text; a null text has none. Words end at ``blank_bytes``, a mask that holds the line feed."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(lengths + 1, out=bounds[1:])
    joined = "\n".encode().join(texts.cast(pa.large_binary()).to_pylist()) + b"\n" if len(texts) else b""
    data = np.frombuffer(joined, dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    blank = np.ones(len(data) + 1, dtype=bool)
    blank[1:] = blank_bytes[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[0::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, bounds))


def cut_long(text: pa.Scalar, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """A text in pieces of about ``max_bytes`` that end at an ASCII blank or with the text."""
    data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
    at = 0
    while at < len(data):
        to = at + max_bytes
        while to < len(data):
            blanks = np.flatnonzero(_BLANK[data[to:to + max_bytes]])
            if len(blanks):
                to += int(blanks[0]) + 1
                break
            to += max_bytes
        piece = data[at:to]
        yield pa.array([piece.tobytes()], pa.large_binary()).cast(pa.large_string())
        at = to


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and where each text's words begin.

    A single long text is read piece by piece, so that it needs little more
    memory than its hashes.
    """
    if len(texts) != 1 or not texts[0].is_valid or texts.nbytes <= 2 * CHUNK_BYTES:
        words = split_words(texts, lower)
        return words.hashes(), words.first
    parts = [split_words(piece, lower).hashes() for piece in cut_long(texts[0])]
    hashes = np.concatenate(parts)
    return hashes, np.array([0, len(hashes)])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
