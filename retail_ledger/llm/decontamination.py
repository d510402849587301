"""Benchmark decontamination: find benchmark passages inside documents.

Benchmark items are put into classes of about equal length, and documents are cut into
overlapping windows sized to the items of each class.  Windows get 64-bit SimHash fingerprints
of their words; items get one for each place where such a window can begin in them, so a copied
item always meets a window that lies on the same words.  The bits are split into blocks with a
radius each.  Fingerprints that differ by more than its radius in every block differ by more
than ``RADIUS`` bits, so looking up each block among the items' blocks and their near values
returns every item within ``RADIUS``, none missed.  The share of the item's weighted shingles that stands in that place of
the document decides on each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.words import ASCII_LOWER, LETTERS, find_words, shingle_hashes, text_slices

BLOCK_BITS = 16
#: Bits that may differ in each block, and thereby in all.
BLOCK_RADII = (2, 2, 2, 2)
RADIUS = sum(r + 1 for r in BLOCK_RADII) - 1
#: Longest item of a class, relative to its shortest.
GROWTH = 1.5


def bit_sums(words: np.ndarray) -> np.ndarray:
    """How many words before each place have each of the 64 hash bits set, one byte per bit.

    Eight counts share an integer and may run over into each other, but the difference over a
    window of under 256 words is exact.
    """
    sums = np.zeros((len(words) + 1, 8), np.uint64)
    np.cumsum(np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8), axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each start: each bit is the majority of theirs."""
    votes = (sums[starts + length] - sums[starts]).view(np.uint8) > length // 2
    return np.packbits(votes).view(np.uint64)


def _blocks(prints: np.ndarray) -> Iterator[np.ndarray]:
    for b in range(len(BLOCK_RADII)):
        yield (prints >> np.uint64(b * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


@dataclass(frozen=True)
class Index:
    """Fingerprints of one class of items: ``item`` and ``offset`` tell where each begins.

    Windows hold ``length`` words and begin every ``step`` words.  For a value ``v`` of block
    ``b``, ``near[b][first[b][v]:first[b][v + 1]]`` are the fingerprints whose block is within the
    block's radius of it.
    """

    length: int
    step: int
    item: np.ndarray
    offset: np.ndarray
    prints: np.ndarray
    first: list[np.ndarray]
    near: list[np.ndarray]

    @staticmethod
    def build(items: list[tuple[int, np.ndarray]], least: float) -> Index:
        """Index items (number, words).  ``least`` of the shortest always holds a whole window."""
        reach = max(1, int(least * min(len(w) for _, w in items)))
        length = min(255, max(1, 2 * reach // 3))
        item, offset, prints = [], [], []
        for i, words in items:
            starts = np.arange(len(words) - length + 1)
            item.append(np.full(len(starts), i))
            offset.append(starts)
            prints.append(fingerprints(bit_sums(words), starts, length))
        first, near = [], []
        for value, radius in zip(_blocks(np.concatenate(prints)), BLOCK_RADII, strict=True):
            flips = np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(BLOCK_BITS), r)], np.int64)
            spread = (value[:, None] ^ flips).ravel()
            order = np.argsort(spread, kind="stable")
            near.append((order // len(flips)).astype(np.int32))
            first.append(np.searchsorted(spread[order], np.arange((1 << BLOCK_BITS) + 1)))
        return Index(length, reach - length + 1, np.concatenate(item), np.concatenate(offset), np.concatenate(prints), first, near)

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, indexed fingerprint) at most ``RADIUS`` bits apart; some come twice."""
        windows, found = [], []
        for value, first, near in zip(_blocks(prints), self.first, self.near, strict=True):
            start, n = first[value], first[value + 1] - first[value]
            window = np.repeat(np.arange(len(prints)), n)
            at = near[np.arange(len(window)) + np.repeat(start - (np.cumsum(n) - n), n)]
            close = np.bitwise_count(prints[window] ^ self.prints[at]) <= RADIUS
            windows.append(window[close])
            found.append(at[close])
        return np.concatenate(windows), np.concatenate(found)


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    found = find_words(texts, LETTERS, ASCII_LOWER)
    hashes = found.hashes()
    return [hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:], strict=False)]


def _classes(words: list[np.ndarray], least: float) -> list[Index]:
    order, out = sorted((i for i, w in enumerate(words) if len(w)), key=lambda i: len(words[i])), []
    while order:
        same = [i for i in order if len(words[i]) <= GROWTH * len(words[order[0]])]
        out.append(Index.build([(i, words[i]) for i in same], least))
        order = order[len(same) :]
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Benchmark items that documents hold: ``doc_id, item_id, similarity``.

    ``docs`` has a unique ``doc_id`` and ``text``, ``benchmark`` has ``item_id, text``.  An item
    is held where ``least`` of the weight of its ``size``-word shingles stands in one place; a
    shingle weighs less the more items share it.  Case and punctuation are ignored.  Null and
    empty texts and items match nothing; an item shorter than ``size`` is one shingle.  The
    benchmark is a stated query set that must fit into a task's memory, and all of it is
    searched for in all documents.
    """
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id").toArrow()
    ids = rows.column("item_id").to_numpy()
    words = _item_words(rows.column("text").combine_chunks()) if rows.num_rows else []
    classes = _classes(words, least)
    shingles = [np.unique(shingle_hashes(w, size)) for w in words]
    values, counts = np.unique(np.concatenate(shingles), return_counts=True) if words else (None, None)
    weights = [1 / counts[np.searchsorted(values, s)] for s in shingles]

    # One bit of a shingle's hash range tells that some item may hold it; enough to pass over
    # places without any, whose share is 0.
    held = np.zeros(1 << 20, bool)
    if words:
        held[values >> np.uint64(44)] = True
    long = np.array([len(w) for w in words])

    def told(hashes: np.ndarray) -> np.ndarray:
        """How many shingles before each word may be in an item."""
        found = np.zeros(len(hashes) + 1, np.int64)
        if len(hashes) >= size:
            np.cumsum(held[shingle_hashes(hashes, size) >> np.uint64(44)], out=found[1 : len(hashes) - size + 2])
            found[len(hashes) - size + 2 :] = found[len(hashes) - size + 1]
        return found

    def share(i: int, place: np.ndarray) -> float:
        here = np.isin(shingles[i], shingle_hashes(place, min(size, len(words[i]))))
        return float(weights[i][here].sum() / weights[i].sum())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 17):
                found = find_words(part.column("text"), LETTERS, ASCII_LOWER)
                hashes = found.hashes()
                sums, before, best = bit_sums(hashes), told(hashes), {}
                for index in classes:
                    starts = np.arange(0, len(hashes) - index.length + 1, index.step)
                    doc = np.searchsorted(found.bounds, starts, side="right") - 1
                    whole = starts + index.length <= found.bounds[doc + 1]
                    starts, doc = starts[whole], doc[whole]
                    window, at = index.within(fingerprints(sums, starts, index.length))
                    item, begin = index.item[at], starts[window] - index.offset[at]
                    around = np.clip([begin - long[item] // 8, begin + long[item] + long[item] // 8], 0, len(hashes))
                    some = (before[around[1]] > before[around[0]]) | (long[item] < size)
                    for d, i, start in {*zip(doc[window[some]].tolist(), item[some].tolist(), begin[some].tolist(), strict=True)}:
                        first, last = found.bounds[d], found.bounds[d + 1]
                        # A few words around it, as words may have been put in or left out.
                        slack = len(words[i]) // 8
                        near = share(i, hashes[max(first, start - slack) : min(last, start + len(words[i]) + slack)])
                        if near >= least and near > best.get((d, i), 0.0):
                            best[d, i] = near
                if best:
                    doc_ids = part.column("doc_id").to_pylist()
                    rows = [(doc_ids[d], int(ids[i]), near) for (d, i), near in best.items()]
                    yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "item_id", "similarity"), map(list, zip(*rows, strict=True)), strict=True)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, item_id long, similarity double")
