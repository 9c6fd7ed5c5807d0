"""Words and word windows of many texts at once, as NumPy arrays of 64-bit hashes.

Texts come as Arrow string columns and are read in place. A word is a run of bytes other than
space and 0x09-0x0D. Hashes are polynomials over prefix sums, so a window costs the same at any
length. Their values depend on the text alone, never on the batch or the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, size), np.uint64)
        steps[0], steps[1], steps[:, 0] = _BASE, _INVERSE, 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread each 64-bit value over all bits; different salts give independent values."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (2 * salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, the same wherever these values stand."""
    power = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[0, : len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * power[1, starts])


@dataclass
class Words:
    """Hashes of all words of some texts; text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start (as an index of all words) and hash of each window of ``size`` words in one text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        starts = np.flatnonzero(np.arange(len(last)) + size <= last)
        return starts, range_hashes(mixed(self.hashes, salt), starts, starts + size)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; with ``lower``, A-Z count as a-z."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if first == last:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets - first] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[0] = after[-1] = True
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    hashes = range_hashes((_BYTES[_LOWER] if lower else _BYTES)[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets - first))


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column ``text`` holds about ``size`` bytes, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("text")), dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column: entry ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
