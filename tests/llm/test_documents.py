"""The document operators on small made-up tables with odd rows, against plain Python versions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from retail_ledger.llm.decontamination import Index, find_leaks
from retail_ledger.llm.importance import resample, select_quality
from retail_ledger.llm.language import identify_language, learn_languages
from retail_ledger.llm.line_rules import apply_line_rules
from retail_ledger.llm.mixing import learn_domains, mix_to_targets
from retail_ledger.llm.personal_data import find_personal_data, redact
from retail_ledger.llm.similar_documents import similar_documents
from retail_ledger.llm.toxicity import learn_toxicity, score_toxicity

KIND = "doc_id long, text string, lang string, source string, score string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("den", "fol", "gar", "lim", "nos", "pra", "que", "rus")]


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n))


def _table(spark, texts):
    """Documents in order, with a column whose name clashes with one that operators make."""
    return spark.createDataFrame([(i, t, None, None if i % 3 else "a", "own") for i, t in enumerate(texts)], KIND)


ODD = [None, "", " \n\t ", "one", "Ünï ✓ 漢字 🙂", "x" * 200_000, "a b c d"]


def _all_pairs(texts, size, percent):
    """``doc_id, n_shingles, component_id`` from comparing every text with every other."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_similar_documents_equals_all_pairs(spark):
    base = [_text(i) for i in range(6)]
    texts = list(ODD)
    for i, text in enumerate(base):
        words = text.split()
        texts += [text, text, text.upper()]
        for at in range(i + 1):
            texts.append(" ".join(words[: 10 * at] + ["new"] + words[10 * at :]))
    rows = similar_documents(_table(spark, texts), 4, 85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _all_pairs(texts, 4, 85)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_short_similar_documents_equal_all_pairs(spark, size, percent):
    texts = []
    for n in range(8, 21):
        for seed in range(24):
            text = _text(100 * n + seed, n)
            texts += [text, f"{text} new"]
    rows = similar_documents(_table(spark, texts), size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == _all_pairs(texts, size, percent)


def test_line_rules_count_whole_texts_and_drop_furniture(spark):
    menu = _text("menu", 60)
    texts = [*ODD, "p q r s p q r " * 20, "a#b\na#b\n\n x"] + [f"{menu}\n{_text(i, 20)}" for i in range(6)] + [_text("own", 70)]
    docs = _table(spark, texts).selectExpr("doc_id", "text", "'host' source")
    rows = {r.doc_id: r for r in apply_line_rules(docs, limit=5).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split() if i != 2 else []
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
    assert rows[7].n_repeat_words == 140 and rows[7].base_failed
    assert (rows[8].n_symbols, rows[8].n_dup_lines) == (2, 1)
    assert not any(rows[i].kept for i in range(9, 15)) and rows[15].kept


def test_common_lines_are_taken_out_of_the_text(spark):
    own = [_text(i, 60) for i in range(6)]
    texts = [f"Menu 1\n{own[0]}\n\n menu  2\n12\nMENU\n", f"{own[1]}\nmenu", "menu", *(f"menu\n{t}\n" for t in own[2:]), None, "", "other\n\n"]
    docs = _table(spark, texts).selectExpr("doc_id", "text", "'host' source")
    rows = {r.doc_id: r for r in apply_line_rules(docs, limit=5).collect()}
    assert [rows[i].text for i in range(len(texts))] == [f"{own[0]}\n\n12\n", own[1], "", *(f"{t}\n" for t in own[2:]), None, "", "other\n\n"]
    assert [rows[i].line_words for i in range(4)] == [5, 1, 1, 1]


def test_common_lines_are_a_share_of_the_source(spark):
    rows = [(f"menu\n{_text(i, 9)}", "small") for i in range(12)] + [(f"menu\n{_text(i, 9)}" if i < 120 else _text(i, 9), "large") for i in range(1500)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = apply_line_rules(docs).where("line_words > 0").collect()
    assert {r.doc_id for r in found} == set(range(12))


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    texts = [*ODD, "é me@mail.example.com, +1 (555) 010-2030 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112", "1" * 50_000 + "@"]
    docs = _table(spark, texts)
    spans = find_personal_data(docs).where("base")
    found = {(r.doc_id, r.kind, texts[r.doc_id][r.start : r.end]) for r in spans.collect()}
    assert {x for x in found if x[0] == 7} >= {(7, "email", "me@mail.example.com"), (7, "ip", "10.0.0.255")}
    assert not {x for x in found if x[0] != 7}
    clean = {r.doc_id: r.text for r in redact(docs, spans).collect()}
    assert clean[7].startswith("é [email], ") and clean[0] is None and clean[5] == ODD[5]


def test_language_of_unseen_texts(spark):
    parts = {"xx": ["bado", "keli", "moru"], "yy": ["stran", "grift", "plock"]}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(parts[lang], k=30))
    seen = spark.createDataFrame([(make(lang, i), lang) for lang in parts for i in range(20)] + [(None, "xx"), ("bado", None)], "text string, lang string")
    new = _table(spark, [*ODD[:3], "123 !?", make("xx", 99), make("yy", 99)])
    rows = {r.doc_id: r for r in identify_language(new, learn_languages(seen)).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und"] * 4 + ["xx", "yy"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    empty = identify_language(new, learn_languages(seen.limit(0))).collect()
    assert {r.lang_pred for r in empty} == {"und"}


def test_rare_languages_and_domains_are_learned(spark):
    rows = [(_text(i, 9), "often") for i in range(3000)] + [(f"stran grift plock {i}", "rare") for i in range(5)]
    seen = spark.createDataFrame(rows, "text string, lang string")
    assert learn_languages(seen, most_docs=50).languages == ["often", "rare"]
    assert list(learn_domains(seen.withColumnRenamed("lang", "domain"), most_docs=50)) == ["often", "rare"]


def test_quality_sample_keeps_good_texts_and_draws_k(spark):
    texts = [*ODD] + [_text(i) for i in range(40)] + ["buy%%% now&&& " * 40 for _ in range(8)]
    docs = _table(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(7, 40)] + [(50, 0), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id for r in select_quality(docs, labels, prior=0.01).collect()}
    assert set(range(7, 47)) <= kept and not kept & set(range(47, 55))
    weights = spark.range(500).selectExpr("id doc_id", "0D log_weight")
    assert [resample(weights, k).count() for k in (0, 1, 123, 500, 900)] == [0, 1, 123, 500, 500]


def test_toxic_words_are_found_in_unseen_texts(spark):
    # A made-up word stands for toxic language.
    rows = [(_text(i), 0) for i in range(150)] + [(_text(i, 40) + " zorgak " + _text(-i, 40), 1) for i in range(1, 40)]
    field = learn_toxicity(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = [*ODD, _text("new"), f"é {_text('bad')}. Zorgak!"]
    found = {r.doc_id: r for r in score_toxicity(_table(spark, texts), field).collect()}
    assert len(found) == len(texts) and found[8].score > 0.7 > max(found[i].score for i in range(8))
    assert [texts[8][s.start : s.end] for s in found[8].spans] == ["Zorgak"]


def test_leaks_are_found_at_every_offset(spark):
    items = [_text(f"item{i}", n) for i, n in enumerate((3, 14, 37, 59))]
    texts = [*ODD, _text("clean", 300)] + [f"{_text(at, at)} {item} {_text(-at, 9)}" for item in items for at in range(0, 12)]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(_table(spark, texts), bench).collect()}
    want = {(8 + 12 * i + at, i) for i in range(4) for at in range(12)}
    assert want <= found and not {d for d, _ in found} & set(range(8))
    assert find_leaks(_table(spark, texts), bench.limit(0)).count() == 0


def test_fingerprints_within_eleven_bits_are_found():
    rng = np.random.default_rng(1)
    index = Index.build([(0, rng.integers(0, 1 << 63, 20, np.uint64))], 0.8)
    for _ in range(300):
        flips = sum(1 << int(b) for b in rng.choice(64, 11, replace=False))
        assert 0 in index.within(index.prints[:1] ^ np.uint64(flips))[1]


def test_mixing_meets_equal_targets(spark):
    texts = [" ".join(["bado keli"] * 20)] * 30 + [" ".join(["stran grift"] * 20)] * 10 + ODD
    docs = _table(spark, texts)
    labelled = docs.selectExpr("text", "case when doc_id < 30 then 'x' when doc_id < 40 then 'y' end domain")
    rows = mix_to_targets(docs, labelled).collect()
    assert len(rows) == len(texts) and all(r.rate >= 0 for r in rows)
    total = {d: sum(r.rate * r.tokens * r.domains[d] for r in rows) for d in ("x", "y")}
    assert total["x"] == pytest.approx(total["y"], rel=0.02)
    assert {r.rate for r in mix_to_targets(docs, labelled.limit(0)).collect()} == {1.0}


def test_empty_tables(spark):
    none = _table(spark, ["a"]).limit(0)
    assert similar_documents(none).count() == find_personal_data(none).count() == apply_line_rules(none).count() == 0
