"""Personal data found by weak supervision, in Spark SQL functions alone.

Patterns propose spans.  Three labelers vote on each: its *form* (checksums, ranges, digit
counts), a *gazetteer* of words said before such data, and its *context* (the characters
around it).  Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is and how likely each pattern marks personal data.  Those likelihoods are the
soft labels from which a naive Bayes classifier of spans learns; it decides on every span
that has no valid form of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Proposals by kind, in output order.  Possessive quantifiers and look-behinds find the same
#: spans as the plain patterns but stay linear and need no stack on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
}
#: A text without this can't hold the kind; a cheap test before the pattern runs.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BASE = ["email", "ip", "card", "phone"]

#: Words that announce personal data in English, German, French and Spanish.
GAZETTEER = (
    "mail email e-mail correo courriel phone tel telefon teléfono téléphone call mobile handy fax ip host server "
    "card visa mastercard karte carte tarjeta password passwort contraseña token secret key login account konto"
).split()
LABELERS = ["form", "gazetteer", "context"]


def propose(docs: DataFrame) -> DataFrame:
    """All pattern matches: ``doc_id, kind, start, end, span, before, after`` (code points, end exclusive)."""

    def matches(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))
        rows = F.transform(
            F.arrays_zip(found.alias("span"), F.split("text", pattern, -1).alias("gap")),
            lambda x, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("i"), x["span"].alias("span"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(24)).alias("before")
            ),
        )
        some = F.contains("text", F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
        return F.when(some & F.col("text").rlike(pattern), F.filter(rows, lambda x: x["span"].isNotNull()))

    rows = docs.select("doc_id", F.explode(F.flatten(F.array_compact(F.array(*(matches(*x) for x in PATTERNS.items()))))).alias("at"))
    sofar = "partition by doc_id, kind order by i"
    return (
        rows.select("doc_id", "at.*")
        .withColumn("end", F.expr(f"sum(gap + length(span)) over ({sofar})"))
        .select("doc_id", "kind", (F.col("end") - F.length("span")).alias("start"), "end", "span", "before")
    )


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def vote(spans: DataFrame) -> DataFrame:
    """Add the votes ``form, gazetteer, context`` (true, false or null) and ``base``.

    ``base`` marks spans of the four basic kinds whose form is valid.
    """
    digits = F.regexp_replace("span", "[^0-9]", "")
    parts = F.transform(F.split("span", r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    form = (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(F.col("span").rlike("^(?:[0-9a-f]+|[0-9A-Z]+)$"))
    )
    words = F.split(F.lower("before"), r"[^\p{L}-]+")
    told = F.arrays_overlap(words, F.array(*map(F.lit, GAZETTEER)))
    return spans.withColumns(
        {
            "form": form,
            "gazetteer": F.when(told, True),
            "context": F.when(F.col("before").rlike(r"[=:]\s*[\"']?$"), True).when(F.col("before").rlike(r"[\p{L}\d./_-]$"), False),
        }
    ).withColumn("base", F.col("kind").isin(BASE) & F.col("form"))


def estimate(patterns: list[tuple], rounds: int = 50) -> list[float]:
    """Likelihood that each vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` has ``(votes, count)``, each vote being True, False or None (no vote).  The
    labelers are taken as independent given the truth.  They start as better than chance.
    """
    hit = {True: [0.8] * len(LABELERS), False: [0.2] * len(LABELERS)}
    share, likely = 0.5, []
    for _ in range(rounds):
        likely = []
        for votes, _n in patterns:
            odds = math.log(share / (1 - share))
            for j, v in enumerate(votes):
                if v is not None:
                    odds += math.log(hit[True][j] / hit[False][j]) if v else math.log((1 - hit[True][j]) / (1 - hit[False][j]))
            likely.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        total = sum(n for _, n in patterns)
        share = (1 + sum(p * n for p, (_, n) in zip(likely, patterns, strict=True))) / (2 + total)
        for truth in (True, False):
            for j in range(len(LABELERS)):
                seen = [((p if truth else 1 - p) * n, v[j]) for p, (v, n) in zip(likely, patterns, strict=True) if v[j] is not None]
                prior = (4, 1) if truth else (1, 4)
                hit[truth][j] = (prior[0] + sum(w for w, v in seen if v)) / (sum(prior) + sum(w for w, _ in seen))
    return likely


def _lookup(values: dict[str, float], key: Column) -> Column:
    """The value of a small dictionary at ``key``; 0 where it has none."""
    if not values:
        return F.lit(0.0)
    return F.coalesce(F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[key], F.lit(0.0))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data: ``doc_id, kind, start, end, span, base, likely``.

    ``docs`` needs a unique ``doc_id`` and ``text``; null and empty texts have no spans.
    Spans with ``base`` are those of valid form; the classifier adds others it holds for at
    least half likely.  Vote patterns and features are few by construction, whatever the
    number of documents, so their counts alone reach the driver.
    """
    spans = vote(propose(docs)).checkpoint()
    pattern = F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in LABELERS))
    counts = spans.groupBy(pattern.alias("p")).agg(F.count("*").alias("n")).collect()
    votes = {"true": True, "false": False, "-": None}
    likely = dict(zip([r["p"] for r in counts], estimate([(tuple(votes[v] for v in r["p"].split(",")), r["n"]) for r in counts]), strict=True))
    spans = spans.withColumn("soft", _lookup(likely, pattern))
    features = F.array(
        F.concat(F.lit("kind "), "kind"),
        F.concat(F.lit("form "), "kind", F.lit(" "), F.col("form").cast("string")),
        F.concat(F.lit("length "), "kind", F.lit(" "), F.least(F.floor(F.log2(F.length("span"))), F.lit(9)).cast("string")),
        F.concat(F.lit("left "), F.coalesce(F.col("context").cast("string"), F.lit("-"))),
    )
    learned = spans.select("soft", F.explode(features).alias("f")).groupBy("f").agg(F.sum("soft").alias("yes"), F.sum(1 - F.col("soft")).alias("no")).collect()
    yes, no = (1 + sum(r[c] for r in learned if r["f"].startswith("kind ")) for c in ("yes", "no"))
    weight = {r["f"]: math.log((r["yes"] + 0.5) / (yes + 1) / ((r["no"] + 0.5) / (no + 1))) for r in learned}
    odds = F.aggregate(features, F.lit(math.log(yes / no)), lambda a, f: a + _lookup(weight, f))
    return spans.withColumn("likely", 1 / (1 + F.exp(-odds))).where(F.col("base") | (F.col("likely") >= 0.5)).select(
        "doc_id", "kind", "start", "end", "span", "base", "likely"
    )


def span_list(spans: DataFrame) -> DataFrame:
    """All spans of a document in one array by start, then kind: ``doc_id, spans``."""
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    row = F.struct(F.col("start"), order.alias("order"), F.col("end"), F.col("kind"), F.col("base"))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(row)).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` by its kind in brackets, such as ``[email]``.

    Where spans overlap, the one that starts first is replaced and the rest of the other is
    cut.  All other columns and rows stay as they are.
    """
    piece = lambda a, s: F.struct(
        F.when(s["end"] <= a["at"], a["out"])
        .otherwise(F.concat(a["out"], F.array(F.substring(F.col("text"), a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), F.concat(F.lit("["), s["kind"], F.lit("]")))))
        .alias("out"),
        F.greatest(a["at"], s["end"]).cast("int").alias("at"),
    )
    ints = F.transform("spans", lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"), s["kind"].alias("kind")))
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at"))
    text = F.aggregate(ints, start, piece, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).join(span_list(spans), "doc_id", "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(text)
    return rows.select(*(clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
