"""What each stage of the corpus pipeline keeps, on small made-up documents with clashing columns."""

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo") for b in ("den", "fol", "gar", "lim") for c in ("a", "e", "o", "um")]


def _text(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _run(spark, folder, rows, columns):
    folder.mkdir()
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, _text("item", 40)), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_keep_clean_documents_and_replace_clashing_columns(spark, tmp_path):
    # The mail address is made up for the test.
    texts = [_text(i) for i in range(50)] + [_text(3), _text(4) + " new", f"{_text('a')} {_text('item', 40)} {_text('b')}"]
    texts += [f"{_text('c')} me@mail.example.com {_text('d')}", None, ""]
    clash = "rate string, tokens string, spans string, row string, component_id string, likely string, domains string, log_weight string"
    rows = [(i, t, "xx" if i % 2 else "yy", "host", *["own"] * 8) for i, t in enumerate(texts)]
    out = _run(spark, tmp_path / "data", rows, f"doc_id long, text string, lang string, source string, {clash}")
    assert sorted(out.columns) == sorted(["doc_id", "text", "lang", "source", *(c.split()[0] for c in clash.split(", "))])
    found = {r.doc_id: r for r in out.collect()}
    # 50 and 51 are copies, 52 holds a benchmark item.
    assert set(found) == set(range(50)) | {53, 54, 55}
    assert found[53].text == f"{_text('c')} [email] {_text('d')}" and found[54].text is None
    assert all(r.spans == r.domains == "own" and r.rate >= 0 for r in found.values())


def test_an_empty_collection_stays_empty(spark, tmp_path):
    out = _run(spark, tmp_path / "none", [], "doc_id long, text string, lang string, source string, n_chars long")
    assert out.count() == 0 and "rate" in out.columns
