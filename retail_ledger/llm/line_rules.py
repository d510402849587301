"""Quality rules and cross-document line frequency, in Spark SQL functions alone.

A line that many documents of one host share is furniture of the site, not text.  Lines are
normalised and hashed, the distinct documents behind each are counted per host, lines that
a large share of them have are taken out, and documents that keep too little are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.columns import WORD, let, words
from retail_ledger.llm.joins import spread_join

def _repeated(said: Column) -> Column:
    """Words inside three-word windows that occur twice or more; each word counts once."""

    def positions(windows: Column) -> Column:
        """Places of repeated windows in order: equal hashes are neighbours once sorted."""
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = lambda s: F.filter(  # a name for the sorted array, which is used three times
            F.transform(s, lambda x, i: F.when((x["w"] == F.get(s, i - 1)["w"]) | (x["w"] == F.get(s, i + 1)["w"]), x["i"])),
            lambda i: i.isNotNull(),
        )
        return F.sort_array(let(ordered, again))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last"))
        )["n"]

    def count(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(positions(h))))

    return F.when(F.size(said) < 4, 0).otherwise(let(said, count))


def text_rules(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``.

    All count over the whole text; a null text has none of anything.  ``base_failed`` marks
    texts under 50 words and those with more than half of their words in repeated windows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words(),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(w).cast("long").alias("n_repeat_words"),
        ),
    )
    n = F.col("n_words")
    return (
        docs.withColumn("_counts", counts)
        .withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .withColumns(
            {
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
            }
        )
        .drop("_counts")
    )


def furniture(docs: DataFrame, host: str = "source", limit: int = 5, share: float = 0.1) -> DataFrame:
    """Lines of each document that more than ``share`` of its host's documents have.

    They must also be more than ``limit`` documents, as a share of a few says little.
    Lines are compared without case, digits or outer and repeated blanks; lines without a
    letter are ignored.  Documents with the same text count as one document, so a text isn't
    furniture for being copied whole.  A null host is a host of its own.  Returns
    ``doc_id, line_words, places`` with a row for each document that has such lines: their
    words, and their sorted places among its lines, from 0.
    """
    norm = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D\d]+", " "))
    lines = F.filter(
        F.transform(
            F.split("text", "\n"),
            lambda x, i: F.struct(F.xxhash64(norm(x)).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"), i.alias("place"), x.rlike(r"\p{L}").alias("said")),
        ),
        lambda x: x["said"],
    )
    # One narrow row for each document is kept; the lines are taken apart when they are read.
    found = docs.select("doc_id", F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit(""))).alias("host"), F.xxhash64("text").alias("print"), lines.alias("at"))
    found = found.select("doc_id", "host", "print", *(F.col(f"at.{c}").alias(c) for c in ("line", "words", "place"))).checkpoint()
    rows = found.select("doc_id", "host", "print", F.explode(F.arrays_zip("line", "words", "place")).alias("at")).select("doc_id", "host", "print", "at.*")
    hosts = rows.select("host", "print").distinct().groupBy("host").agg(F.count("*").alias("all"))
    often = rows.select("host", "line", "print").distinct().groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > limit)
    common = spread_join(often, hosts, ["host"], F.col("line")).where(F.col("docs") > share * F.col("all")).select("host", "line")
    return (
        spread_join(rows, common, ["host", "line"], F.col("doc_id"))
        .groupBy("doc_id")
        .agg(F.sum("words").alias("line_words"), F.sort_array(F.collect_list("place")).alias("places"))
    )


def _without(places: Column) -> Column:
    """The text without the lines at ``places``: what stands between each two of them, joined."""

    def between(lines: Column) -> Column:
        start = lambda i: F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
        return F.flatten(F.transform(F.concat(places, F.array(F.size(lines))), lambda end, i: F.slice(lines, start(i) + 1, end - start(i))))

    return F.array_join(let(F.split("text", "\n"), between), "\n")


def apply_line_rules(docs: DataFrame, host: str = "source", limit: int = 5, share: float = 0.1, least_left: float = 0.5) -> DataFrame:
    """The counts of :func:`text_rules`, ``line_words``, the verdict ``kept`` and the cleaned ``text``.

    ``docs`` has a unique ``doc_id``, ``text`` and the ``host`` column.  Every document is
    returned, its text without the host's common lines.  It is rejected where a base rule
    fails, or where less than ``least_left`` of its words are left once those lines are out.
    """
    rules = text_rules(docs.select("doc_id", "text"))
    out = rules.join(furniture(docs, host, limit, share), "doc_id", "left").withColumn("line_words", F.coalesce("line_words", F.lit(0)))
    left = F.col("n_words") - F.col("line_words") >= least_left * F.col("n_words")
    clean = F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("places")))
    return out.select(*(c for c in out.columns if c not in ("text", "places")), (~F.col("base_failed") & left).alias("kept"), clean.alias("text"))
