"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are maximal runs without ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Spans are hashed to 64 bits with a
multiply-and-shift mix of eight bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
"""Text bytes worked on at once; a single longer text is a slice of its own."""

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_LONG = 512


class Texts(NamedTuple):
    """Consecutive texts: their bytes and, for text i, bytes ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte ranges in text order; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of a string column in order; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(texts: Texts) -> Spans:
    """The words of each text."""
    data, offsets = texts
    if not len(data):
        return Spans(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inner = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = inner.copy(), inner.copy()
    opens[1:] &= ~inner[:-1] | edge[1:-1]
    closes[:-1] &= ~inner[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def lines(texts: Texts) -> Spans:
    """The lines of each text, split at line feeds; every text has at least one."""
    data, offsets = texts
    feeds = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    before = np.searchsorted(feeds, offsets)
    bounds = before + np.arange(len(offsets))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[bounds[:-1]] = offsets[:-1]
    return Spans(starts, ends, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[1]
    values = (values ^ (values >> np.uint64(27))) * _MIX[2]
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _MIX[0])
    long = np.flatnonzero(left > _LONG)
    at, places = np.flatnonzero((left > 0) & (left <= _LONG)), None
    places, rest = starts[at], left[at]
    while len(at):
        part = eights[places]
        short = rest < 8
        part[short] &= (np.uint64(1) << (rest[short] * 8).astype(np.uint64)) - np.uint64(1)
        hashes[at] = mix(hashes[at] * _MIX[0] ^ part)
        more = rest > 8
        at, places, rest = at[more], places[more] + 8, rest[more] - 8
    for i in long:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return hashes


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def count_marked(mark: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marked bytes of each text; quick where few are marked."""
    return np.diff(np.searchsorted(np.flatnonzero(mark), offsets))
