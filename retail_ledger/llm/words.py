"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to a word: everything but space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 9, 10, 11, 12, 13]] = False

#: Bytes that belong to a bare word: ASCII letters and digits and all multi-byte characters.
LETTERS = np.zeros(256, bool)
LETTERS[0x80:] = True
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    LETTERS[ord(_first) : ord(_last) + 1] = True

#: Maps A-Z to a-z and leaves other bytes alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any part of them is usable on its own."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``; ``offsets`` are the byte positions of the texts.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def hashes(self, ends: np.ndarray | None = None, starts: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the byte ranges given instead."""
        ends = self.ends if ends is None else ends
        starts = self.starts if starts is None else starts
        _, down = _powers(_rounded(len(self.data) + 1))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


def _rounded(n: int) -> int:
    """A length to compute powers for: few different ones, so that they stay cached."""
    return 1 << max(20, (n - 1).bit_length())


def find_words(texts: pa.Array, member: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """Find the maximal runs of ``member`` bytes in each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    offsets = offsets - first
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    # A word also ends where its text does, though the next text may go on with a letter.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, _ = _powers(_rounded(len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 900_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``, one row at least.

    Numpy work needs several times the size of the text; this bounds it whatever the batch
    size of the session is.
    """
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each ``size`` consecutive words; of the whole sequence where it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + n]) * np.uint64(0x100000001B3 + 2 * i)
        out ^= out >> np.uint64(29)
    return mix(out)
