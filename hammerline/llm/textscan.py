"""Vectorised scans over an Arrow text column: bytes, words and their 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of text handled at once; bounds the memory of the vectorised passes.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its ``len + 1`` offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    size = np.int64 if wide else np.int32
    ends = np.frombuffer(offsets, size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    got = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return got[ends[0] : ends[-1]], ends - ends[0]


def by_length(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` in total length, one row at least."""
    ends = np.cumsum(lengths)
    i, done = 0, 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield i, j
        i, done = j, int(ends[j - 1])


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + counts[i]]``, one after another."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


def run_hashes(data: np.ndarray, starts: np.ndarray, kept: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of bytes from one start to the next; ``kept`` masks bytes out.

    Each byte is spread together with its place before the sum. A plain polynomial would
    give some different strings of two letters the same hash, whatever its factor.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(int(starts[0]), len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = mixed((place.view(np.uint64) << np.uint64(8)) + data[starts[0] :] + np.uint64(1))
    if kept is not None:
        values *= kept[starts[0] :]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case, and the
    ``len + 1`` offsets of each text's words among them."""
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1 : len(data)]
    starts = np.flatnonzero(start)
    return run_hashes(_LOWER[data], starts, inside), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text; a text with fewer words
    has all of them as one shingle, a text without words none."""
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = gather(np.arange(len(hashes) + 1), offsets[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    out = np.zeros(len(starts), np.uint64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    for k in range(size):
        out = np.where(k < length, mixed(out + padded[starts + k]) + np.uint64(k + 1), out)
    return out, np.concatenate([[0], np.cumsum(made)])
