"""The corpus jobs against plain Python on every document of a small table, and on held-out labels."""

import hashlib
import re
import zlib

import pytest

from retail_ledger.llm import jobs
from tests.conftest import data_root

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _personal_data(text):
    """Count per kind, and the digest of all spans in order."""
    spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern) in enumerate(KINDS.items())
             for m in re.finditer(pattern, text) if _valid(kind, m[0])]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    return *(sum(s[3] == kind for s in spans) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest()


def _line_quality(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows, and the verdict on these."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = {w: 0 for w in windows}
    for w in windows:
        count[w] += 1
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def _texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_personal_data_and_line_quality_equal_plain_python(spark, folder):
    root = data_root(folder)
    texts = _texts(spark, root)
    found = jobs.personal_data(spark, root).select("doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: _personal_data(t) for i, t in texts.items()}
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rated = jobs.line_quality(spark, root).select("doc_id", *columns, "kept").collect()
    assert {r[0]: tuple(r[1:7]) for r in rated} == {i: _line_quality(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in rated)


def test_held_out_documents_are_judged_right(spark):
    root = data_root("sf0.01")
    texts = _texts(spark, root)
    known = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    named = {r.doc_id: r for r in jobs.languages(spark, root).collect()}
    assert all(named[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in texts) and len(named) == len(texts)
    unseen = [i for i, r in named.items() if r.held_out and known[i].lang and re.search(r"[^\W\d_]", texts[i])]
    assert len(unseen) > 100 and sum(named[i].lang_pred == known[i].lang for i in unseen) >= 0.98 * len(unseen)

    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").collect()}
    scored = {r.doc_id: r for r in jobs.toxicity(spark, root).collect()}
    assert all(scored[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in texts) and len(scored) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored.values())
    unseen = [i for i, r in scored.items() if r.held_out and toxic.get(i) is not None]
    hits = sum(scored[i].predicted for i in unseen if toxic[i])
    alarms = sum(scored[i].predicted for i in unseen if not toxic[i])
    assert hits >= 0.7 * sum(toxic[i] for i in unseen) and alarms <= 0.01 * len(unseen), (hits, alarms, len(unseen))
