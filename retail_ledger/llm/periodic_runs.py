"""Runs of words that repeat with a period, found on a grammar of the texts.

Texts are compressed by Re-Pair: pairs of neighbouring symbols that occur often become rules,
until no pair occurs twice; what is left is folded in twos.  Every stretch of two or more
words then lies in the expansion of some rule and crosses the boundary between its two
halves.  So each rule is searched once, for stretches across its boundary, and what is found
holds wherever the rule is used.  Repetitive texts shrink to few rules, which makes them cheap.

All texts of an Arrow batch are compressed together, with numpy; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.words import NOT_SPACE, Words, find_words, mix, text_slices

RUNS = "array<struct<start:long,length:long,period:long>>"
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Places that one step of the search looks at, which bounds its memory.
STEP = 1 << 18


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of given lengths: the row of every element and its place there, from 0."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass
class Rules:
    """Rules of the grammar, each seen as a place in the words.

    The expansion of rule ``i`` is the words ``start[i]:end[i]``, its halves meet at
    ``middle[i]``; ``used`` has a rule and a start for each place where a rule is used.
    """

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    used: tuple[np.ndarray, np.ndarray]


def _chosen(symbols: np.ndarray, text: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none overlapping, and their pairs as numbers from 0.

    Of overlapping pairs the more frequent one is taken, as Re-Pair does.  Frequencies count
    as equal within a power of two, and a hash decides then, so a few passes suffice.
    ``live`` marks the pairs to count; those that occur once are unmarked, for good.
    """
    left, right = symbols[:-1], symbols[1:]
    free = text[:-1] == text[1:]
    # In a stretch of one symbol only every other pair counts.
    place, alike = np.arange(len(left)), (left == right) & free
    since = place - np.maximum.accumulate(np.where(alike, -1, place)) - 1
    free &= ~alike | (since % 2 == 0)
    at = np.flatnonzero(free & live[:-1])
    pairs, kind, often = np.unique(left[at] << 32 | right[at], return_inverse=True, return_counts=True)
    weight = np.zeros(len(left) + 2, np.uint64)
    level = np.uint64(1) + np.log2(np.maximum(often, 1)).astype(np.uint64)
    weight[at + 1] = np.where(often > 1, level << np.uint64(57) | mix(pairs.astype(np.uint64)) >> np.uint64(7), 0)[kind]
    live[at] = often[kind] > 1
    own = weight[1:-1]
    taken = at[((own > weight[:-2]) & (own >= weight[2:]))[at]]
    return taken, kind[np.searchsorted(at, taken)]


def compress(ids: np.ndarray, text: np.ndarray) -> Rules:
    """The grammar of words ``ids``, where ``text`` tells which text a word belongs to."""
    symbols, starts, ends = ids.astype(np.int64), np.arange(len(ids)), np.arange(1, len(ids) + 1)
    following, repeated, n_rules = int(symbols.max(initial=0)) + 1, True, 0
    live = np.ones(len(ids), bool)
    first, middle, last, used_rule, used_start = [], [], [], [], []
    while True:
        if repeated:
            taken, pair = _chosen(symbols, text, live) if len(symbols) > 1 else (np.zeros(0, np.int64),) * 2
            repeated = len(taken) > 0
        if not repeated:  # fold what is left in twos
            heads = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else np.zeros(0, bool)
            place = np.arange(len(text)) - np.maximum.accumulate(np.where(heads, np.arange(len(text)), 0))
            taken = np.flatnonzero((place[:-1] % 2 == 0) & (text[:-1] == text[1:]))
            pair = np.arange(len(taken))
            if not len(taken):
                break
        _, example, rule = np.unique(pair, return_index=True, return_inverse=True)
        seen = taken[example]
        first.append(starts[seen])
        middle.append(ends[seen])
        last.append(ends[seen + 1])
        used_rule.append(rule + n_rules)
        used_start.append(starts[taken])
        n_rules += len(seen)
        symbols[taken] = following + rule
        following += len(seen)
        ends[taken] = ends[taken + 1]
        live[taken] = live[np.maximum(taken - 1, 0)] = True
        stay = np.ones(len(symbols), bool)
        stay[taken + 1] = False
        symbols, starts, ends, text, live = (x[stay] for x in (symbols, starts, ends, text, live))
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return Rules(join(first), join(middle), join(last), (join(used_rule), join(used_start)))


class _Stretches:
    """Compares stretches of words by their hashes."""

    def __init__(self, ids: np.ndarray):
        with np.errstate(over="ignore"):
            self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(ids), _BASE, np.uint64)]))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * self.power[:-1])])

    def equal(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` on equal those from ``b`` on; ``a`` is at most ``b``."""
        return (self.sums[a + n] - self.sums[a]) * self.power[b - a] == self.sums[b + n] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            shift = half if back else 0
            good = self.equal(a - shift, b - shift, half)
            low, high = np.where(good, half, low), np.where(good, high, half - 1)
        return low


def _crossing(rules: Rules, words: _Stretches, least: int, repeats: int) -> tuple[np.ndarray, ...]:
    """``rule, start, length, period`` of the stretches that cross a rule's boundary inside its expansion.

    One side of the boundary holds half of a stretch, hence ``repeats // 2`` periods that follow
    each other; one comparison of hashes per possible period finds them.
    """
    whole = max(1, repeats // 2)
    wide = np.flatnonzero(rules.end - rules.start >= least)
    found = []
    for left in (True, False):
        side = (rules.middle - rules.start if left else rules.end - rules.middle)[wide]
        periods = np.minimum(side // whole, (rules.end - rules.start)[wide] // repeats)
        cuts = np.searchsorted(np.cumsum(periods), np.arange(STEP, periods.sum() + STEP, STEP), side="left") + 1
        for part in np.split(np.arange(len(wide)), cuts):
            row, period = ragged(periods[part])
            rule, period = wide[part][row], period + 1
            at = rules.middle[rule] - whole * period if left else rules.middle[rule]
            good = words.equal(at, at + period, (whole - 1) * period) if whole > 1 else np.ones(len(at), bool)
            rule, period = rule[good], period[good]
            start, middle, end = rules.start[rule], rules.middle[rule], rules.end[rule]
            # From the boundary on, the words agree with those one period earlier or later.
            pivot = middle - period if left else middle
            ahead = words.common(pivot, pivot + period, end - pivot - period)
            behind = words.common(pivot, pivot + period, pivot - start, back=True)
            length = ahead + behind + period
            good = (length >= np.maximum(least, repeats * period)) & (pivot - behind < middle) & (pivot - behind + length > middle)
            found.append((rule[good], (pivot - behind)[good], length[good], period[good]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(4))


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge stretches of one period that overlap by a period or more, and keep smallest periods."""
    if not len(start):
        return start, end, period
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    # Longest end so far within a period: periods are told apart by a large step.
    step = int(end.max()) + 1
    rank = np.cumsum(np.concatenate([[0], period[1:] != period[:-1]]))
    reach = np.maximum.accumulate(end + rank * step) - rank * step
    fresh = np.concatenate([[True], (rank[1:] != rank[:-1]) | (start[1:] + period[1:] > reach[:-1])])
    heads = np.flatnonzero(fresh)
    start, period, end = start[heads], period[heads], np.maximum.reduceat(end, heads)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A multiple of a stretch's period is also a period of it.
    keep = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def find_runs(ids: np.ndarray, text: np.ndarray, least: int = 6, repeats: int = 4) -> tuple[np.ndarray, ...]:
    """``start, end, period`` of all runs in words ``ids`` of texts ``text``, by start, then period."""
    rules, words = compress(ids, text), _Stretches(ids)
    rule, start, length, period = _crossing(rules, words, least, repeats)
    # Every use of a rule has its stretches, at the same distance from its start.
    used_rule, used_start = rules.used
    order = np.argsort(used_rule, kind="stable")
    low, high = (np.searchsorted(used_rule[order], rule, side) for side in ("left", "right"))
    row, nth = ragged(high - low)
    at = used_start[order][low[row] + nth] + (start - rules.start[rule])[row]
    return _maximal(at, at + length[row], period[row])


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[kept]
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
    final = np.concatenate([text[1:] != text[:-1], [True]]) if len(text) else np.zeros(0, bool)
    row, place = ragged(sizes + ~final)
    data = words.data[np.minimum(starts[row] + place, len(words.data) - 1)] if len(row) else np.zeros(0, np.uint8)
    data[place == sizes[row]] = ord(" ")
    ends = np.cumsum(np.bincount(text, sizes + ~final, minlength=len(words.bounds) - 1)).astype(np.int64)
    offsets = np.concatenate([[0], ends])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    A run is a longest stretch of words that repeats with a smallest ``period``; it has
    ``least`` words and ``repeats`` periods or more.  ``runs`` lists them by start, then
    period, in words from 0.  ``collapsed`` is the text's words joined by one space, of
    each run only the first period.  A null or empty text has no runs and collapses to an
    empty text.  Other columns are ignored, and repeated rows are returned as often.

    Words are compared by 64-bit hashes.  ``repeats`` is at least 2.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"), NOT_SPACE)
                ids = np.unique(words.hashes(), return_inverse=True)[1]
                text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                start, end, period = find_runs(ids, text, least, repeats)
                dropped = np.zeros(len(ids) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, end, -1)
                bounds = np.searchsorted(start, words.bounds).astype(np.int32)
                begin = start - words.bounds[text[start]]
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin, end - start, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(bounds), runs)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, _joined(words, np.cumsum(dropped[:-1]) == 0)], ["doc_id", "runs", "collapsed"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, runs {RUNS}, collapsed string")
