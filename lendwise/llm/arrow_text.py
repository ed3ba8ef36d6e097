"""Words and hashes of whole texts, read straight from Arrow buffers with numpy.

The functions here run inside Spark tasks.  A batch is cut into slices of about
`SLICE_BYTES` of text so that the arrays made for it stay small; a text longer
than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SMALL_SLICE = 1 << 18
"""For work that needs many bytes of memory for each byte of text."""

WHITESPACE = np.array([0x20, *range(0x09, 0x0E)])
"""Bytes that part words when punctuation belongs to words."""
NON_LETTERS = np.array([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
"""ASCII bytes other than digits and lower-case letters; apply after lower-casing."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES[_LOWER]


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), SLICE_BYTES)
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, _BASE_INVERSE, dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash of `codes`; element i covers the first i codes."""
    _grow_powers(len(codes) + 1)
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers[: len(codes)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal contents wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _inverses[starts])


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return (_LOWER_CODES if lower else _BYTE_CODES)[data]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch, each with its texts' UTF-8 bytes and the offset of each
    text in them.  A null text counts as an empty one."""
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[at[0] : at[-1]], at - at[0]
        first = last


class Words:
    """The words of several texts: `starts` and `ends` are byte positions,
    `hashes` 64-bit hashes of their (lower-cased) bytes, and the words of text i
    are those from `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, separators: np.ndarray, hashed: bool = True):
        is_word = np.ones(256, dtype=bool)
        is_word[separators] = False
        inside = is_word[_LOWER][data] if len(data) else np.zeros(0, dtype=bool)
        bounds = text_offsets[(text_offsets > 0) & (text_offsets < len(data))]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        before[bounds] = False
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[bounds - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        if hashed:
            self._prefix = prefix_hash(byte_codes(data, lower=True))
            self.hashes = range_hash(self._prefix, self.starts, self.ends)

    def beginnings(self, n: int) -> np.ndarray:
        """Hashes of the first n bytes of each word."""
        return range_hash(self._prefix, self.starts, np.minimum(self.starts + n, self.ends))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def word_hash(word: str) -> int:
    """The hash that `Words` gives to this word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(range_hash(prefix_hash(byte_codes(data, lower=True)), np.array([0]), np.array([len(data)]))[0])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each i; 0 for an empty segment."""
    total = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype != bool else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
