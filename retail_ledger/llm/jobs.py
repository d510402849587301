"""The corpus operators applied to the tables of a data folder, with their settings for production.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``, and returns one
row per document, page or conversation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.llm.decontamination import find_leaks
from retail_ledger.llm.exact_copies import mark_copies
from retail_ledger.llm.importance import select_quality
from retail_ledger.llm.language import identify_language, learn_languages
from retail_ledger.llm.line_rules import apply_line_rules
from retail_ledger.llm.mixing import mix_to_targets
from retail_ledger.llm.personal_data import BASE, find_personal_data, span_list
from retail_ledger.llm.similar_documents import similar_documents
from retail_ledger.llm.toxicity import learn_toxicity, score_toxicity
from retail_ledger.llm.warc import build_dictionary, link_copies, read_archives, remove_archives, write_archives
from retail_ledger.session import ensure_checkpoint_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document: four-word shingles, 85 % similar or more."""
    return similar_documents(_table(spark, root, "documents"), size=4, percent=85)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that is kept of all with the same text."""
    return mark_copies(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the spans of valid form."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    spans = span_list(find_personal_data(docs))
    shown = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter(F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)), lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(F.array_join(F.transform(base, shown), ","), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.transform("spans", shown), ","), F.lit("")).alias("spans"),
    )


def _split(remainder: int, parts: int) -> Column:
    """Whether a document is held out from learning: its id's checksum leaves ``remainder``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == remainder


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _split(2, 4))
    known = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), known).drop("text")


def balanced_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rate of every document so that all languages get the same number of tokens."""
    docs = _table(spark, root, "documents")
    return mix_to_targets(docs, docs.select("text", F.col("lang").alias("domain")))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, verdict and text of every document, with lines that a source repeats taken out."""
    return apply_line_rules(_table(spark, root, "documents"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn by their likeness to those labelled as good."""
    return select_quality(_table(spark, root, "documents"), _table(spark, root, "labels")).withColumn("kept", F.lit(True))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document with the offending passages, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(~_split(1, 3)).select("doc_id", "toxic")
    field = learn_toxicity(docs.join(labels, "doc_id").select("text", "toxic"))
    scores = score_toxicity(docs, field)
    return scores.select("doc_id", _split(1, 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as compressed web archives in the shared folder and read the records back.

    The archives are removed once they have been read.
    """
    pages = _table(spark, root, "pages")
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives = write_archives(link_copies(pages), build_dictionary(pages), folder)
    records = read_archives(archives, folder).checkpoint()
    remove_archives(folder)
    return records
