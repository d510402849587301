"""Prepare a training corpus: quality, duplicates, benchmark leaks, personal data, mixing.

``run(spark, folder)`` applies :data:`STAGES` to ``<folder>/documents.parquet``.  Each stage gets
what its predecessor kept as a written table, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ledger.llm.decontamination import find_leaks
from retail_ledger.llm.importance import select_quality
from retail_ledger.llm.mixing import mix_to_targets
from retail_ledger.llm.personal_data import find_personal_data, redact
from retail_ledger.llm.similar_documents import similar_documents
from retail_ledger.session import ensure_checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn by their likeness to those labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.join(select_quality(docs, labels).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = similar_documents(docs).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew."""
    clean = redact(docs, find_personal_data(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the sampling ``rate`` at which all languages give the same number of tokens.

    Columns ``tokens`` and ``rate`` that the documents already have are replaced.
    """
    rates = mix_to_targets(docs, docs.select("text", F.col("lang").alias("domain")))
    return docs.drop("tokens", "rate").join(rates.select("doc_id", "tokens", "rate"), "doc_id", "left")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's table."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
