"""Words and fingerprints of whole texts, computed over many texts at once with numpy.

A text column arrives as Arrow batches.  :func:`slices` cuts them into runs of a few
megabytes, so memory stays bounded by the slice size or by one long text.  Words are
maximal runs of characters other than space and the controls 9 to 13.  Fingerprints are
64-bit polynomial hashes, so every window of a text gets one in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input moves every bit of the output."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


#: One 64-bit code per byte value, and the same with A-Z coded as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def powers(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


def running(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash: any stretch's fingerprint is a difference of two entries."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=total[1:])
    return total


def stretches(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches [start, end) of the sequence behind ``total``."""
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(total))[starts])


def windows(total: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the window of ``length`` entries at every start."""
    count = max(0, len(total) - length)
    return mix((total[length:] - total[:count]) * powers(_INVERSE, len(total))[:count])


@dataclass
class Texts:
    """A run of texts: their UTF-8 bytes end to end, and where each begins."""

    batch: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()

    def ids(self, name: str = "doc_id") -> np.ndarray:
        return self.batch.column(name).to_numpy(zero_copy_only=False)


@dataclass
class Words:
    """Words of a run of texts: byte spans, fingerprints, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a string or binary column; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], name: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        data, bounds = buffers(batch.column(name))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
            last = min(last, batch.num_rows)
            yield Texts(batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            first = last


def words(texts: Texts, lower: bool = False) -> Words:
    """Find and fingerprint every word of a run of texts."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    solid = _SOLID[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = running((LOWER_CODES if lower else BYTE_CODES)[data])
    return Words(starts, stops, stretches(total, starts, stops), np.searchsorted(starts, bounds))


def within(bounds: np.ndarray, length: int) -> np.ndarray:
    """For every entry but the last ``length`` - 1: whether the window starting there stays in its text."""
    total = int(bounds[-1])
    fits = np.zeros(total + 1, np.int32)
    stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, stops, -1)
    return np.cumsum(fits)[: max(0, total - length + 1)] > 0


def minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each run of ``width`` neighbours, in a logarithmic number of passes."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def as_long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def lowest(grams: np.ndarray, bounds: np.ndarray, length: int, width: int) -> np.ndarray:
    """Smallest gram inside each window of ``length`` entries; 0 where the window leaves its text.

    ``width`` is the number of entries a gram spans.  Equal windows have equal smallest grams.
    """
    if len(grams) < length - width + 1:
        return grams[:0]
    return np.where(within(bounds, length), minimum(grams, length - width + 1), np.uint64(0))


def anchors(grams: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Positions of the grams that are the smallest of some window."""
    reach = len(grams) - len(low)
    if not len(low):
        return np.zeros(0, np.int64)
    edge = np.zeros(reach, np.uint64)
    high = ~minimum(~np.concatenate([edge, low, edge]), reach + 1)
    return np.flatnonzero((grams == high) & (high > 0))
