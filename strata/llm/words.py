"""Words and their hashes for whole Arrow batches of text, without a loop per word.

A batch of texts is one byte buffer.  Every UTF-8 byte from 0x80 on belongs to
a non-ASCII character, so classes of ASCII separators can be looked up byte by
byte, and words, hashes and word sequences come from array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that separate words: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it adds no collisions."""
    x = (x ^ (x >> _SHIFT)) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> _SHIFT)


@dataclass
class Words:
    """Lower-cased words of a batch: byte spans in ``data``, the text each is from, and a hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    #: ``first[i]:first[i + 1]`` are the words of text ``i``.
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def join(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` with one space between them."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[a:b], self.end[a:b]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``inside`` bytes begin and end; the edge of a text ends a run."""
    padded = np.r_[False, inside, False]
    begins, ends = inside & ~padded[:-2], inside & ~padded[2:]
    edge = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Split texts at separator bytes after lower-casing A-Z; NULL has no words."""
    raw, offsets = text_bytes(texts)
    data = _LOWER[raw]
    start, end = word_spans(~separators[data], offsets)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, text, hash_spans(data, start, end), first)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, read eight bytes at a time."""
    if not len(start):
        return np.zeros(0, np.uint64)
    eights = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    length = end - start
    out = length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    left, at, rows = length, start, slice(None)
    while True:
        part = eights[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        out[rows] = mix(out[rows] ^ part)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        rows = more if isinstance(rows, slice) else rows[more]
        left, at = left[more] - 8, at[more] + 8


def sequence_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` neighbouring word hashes; shorter than the input by ``n - 1``."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = mix(out + hashes[i:i + size]) if i else mix(hashes[:size])
    return out


def in_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into at most 50,000 texts of about ``limit`` bytes in all, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit + np.arange(batch.num_rows) // 50_000
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
