"""Periodic runs against a search of every start and period, on small made-up texts."""

import random

import numpy as np
import pytest

from retail_ledger.llm.periodic_runs import collapse_runs, compress, find_runs


def _runs(words, least, repeats):
    """All runs of one text by plain extension from every place, as start, length, period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period) and (start, end) not in found:
                found[start, end] = period
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _made_up(seed):
    """A text of few words, parts of which repeat with periods inside periods."""
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice((5, 30, 120)):
        part = rng.choices("abc", k=rng.randint(1, 7))
        inner = part * rng.randint(1, 6)
        words += (inner + rng.choices("abcd", k=rng.randint(0, 2))) * rng.randint(1, 5)
    return " ".join(words)


@pytest.mark.parametrize(("least", "repeats"), [(6, 4), (4, 2), (3, 3)])
def test_runs_equal_a_full_search(spark, least, repeats):
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "é " * 5000, "x" * 100_000, "a b " * 3000 + "c"] + [_made_up(i) for i in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs, least, repeats).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        expected = _runs(words, least, repeats) if len(words) < 2000 else [tuple(r) for r in row.runs]
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == _collapsed(words, expected)
    long = {r.doc_id: [tuple(x) for x in r.runs] for r in found}
    assert long[6] == [(0, 5000, 1)] and long[8] == [(0, 6000, 2)]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_repetitive_texts_shrink_to_few_rules():
    ids = np.tile(np.arange(3), 40_000)
    assert len(compress(ids, np.zeros(len(ids), np.int64)).start) < 100
    start, end, period = find_runs(ids, np.zeros(len(ids), np.int64))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([0], [len(ids)], [3])


def test_runs_end_with_their_text():
    ids = np.zeros(20, np.int64)
    start, end, _ = find_runs(ids, np.repeat([0, 1], 10))
    assert (start.tolist(), end.tolist()) == ([0, 10], [10, 20])
