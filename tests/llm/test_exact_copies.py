"""Exact duplicates against a plain grouping, on small made-up tables."""

import hashlib
from collections import defaultdict

import pytest

from retail_ledger.llm.exact_copies import drop_copies, mark_copies

KIND = "doc_id long, text string, kept string, block string"


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most_blocks", [1, 1 << 16])
def test_copies_equal_plain_groups(spark, most_blocks):
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 300_000, "x" * 300_000]
    texts += ["hot"] * 900 + [f"text {i % 2500}" for i in range(4000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5000, "hot"), (5000, "hot"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], KIND)
    marked = mark_copies(docs, most_blocks=most_blocks)
    assert marked.columns == ["doc_id", "text", "block", "text_sha256", "keep_id", "group_size", "kept"]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in marked.collect()]
    assert sorted(found, key=repr) == _expected(rows)


def test_unique_texts_are_not_shuffled(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('text ', id) text")
    marked = mark_copies(docs)
    assert marked.where("kept and group_size = 1").count() == 20_000
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_dropping_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "p", None), (3, "a", "q", None), (2, None, "r", None)], KIND)
    assert sorted(tuple(r) for r in drop_copies(docs).collect()) == [(2, None, "r", None), (3, "a", "q", None)]
    assert drop_copies(docs).columns == docs.columns
    assert drop_copies(docs.limit(0)).count() == 0
