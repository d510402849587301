"""Language identification with n-gram filters that answer for all languages at once.

Learning notes which languages contain each character trigram and stores that in one
bit-sliced Bloom filter: every slot is a bitmask with one bit per language, so a lookup
(the AND of a trigram's slots) returns all languages that contain it.  A text is scored by
how many of its trigrams each language contains, less the share that the filter's false
positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.columns import sample_each

PROBES = 3
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """All trigrams of the letters of a text as integers; words are set off by a blank.

    Case is ignored.  Empty for a null text or one without letters.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)[letter | np.append(letter[1:], False) | np.append(False, letter[:-1])]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint64) if len(codes) else codes
    if len(codes) < 3:
        return np.zeros(0, np.uint64)
    grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return grams[codes[1:-1] != 32]  # a trigram around a blank says little


def _slots(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield (grams * np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1)) % 2**64) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a row of language bits (packed in bytes) for each slot."""

    languages: list[str]
    slots: np.ndarray
    false_share: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilter:
        """Fill a filter of at least ten slots per trigram from the trigrams of each language."""
        languages = sorted(grams)
        bits = max(12, int(10 * sum(map(len, grams.values())) + 1).bit_length())
        slots = np.zeros((1 << bits, (len(languages) + 7) // 8), np.uint8)
        for i, language in enumerate(languages):
            for slot in _slots(grams[language], bits):
                slots[slot, i // 8] |= np.uint8(1 << i % 8)
        filled = np.array([(slots[:, i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
        return LanguageFilter(languages, slots, filled**PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the evidence; ``und`` and 0 for a text without letters."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        mask: np.ndarray | None = None
        for slot in _slots(grams, len(self.slots).bit_length() - 1):
            mask = self.slots[slot] if mask is None else mask & self.slots[slot]
        hits = np.unpackbits(mask, axis=1, bitorder="little")[:, : len(self.languages)].mean(axis=0)
        true = np.clip((hits - self.false_share) / (1 - self.false_share + 1e-9), 0, 1)
        best = int(true.argmax())
        return self.languages[best], float(true[best] / max(true.sum(), 1e-9))


def learn_languages(labelled: DataFrame, most_docs: int = 2_000, least_share: float = 0.002, most_ratio: float = 4.0) -> LanguageFilter:
    """Learn from ``text, lang`` rows; null languages and texts are left out.

    ``most_docs`` bounds the learning sample of each language, about: beyond it, an even share
    of its rows is taken by a hash of the text, so rare languages are learned from all theirs.  A language contains the trigrams found in
    at least ``least_share`` of its sampled texts, which bounds how many are gathered.
    Without labelled rows the filter knows no language.
    """
    sample = sample_each(labelled.where("lang is not null and text is not null").select("lang", "text"), "lang", most_docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.to_pandas()
            for lang, group in texts.groupby("lang"):
                grams, docs = np.unique(np.concatenate([np.unique(trigrams(t)) for t in group["text"]]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "docs": docs})

    docs = sample.groupBy("lang").agg(F.count("*").alias("all"))
    found = (
        sample.mapInArrow(scan, "lang string, gram long, docs long")
        .groupBy("lang", "gram")
        .agg(F.sum("docs").alias("docs"))
        .join(F.broadcast(docs), "lang")  # one row per language
        .select("lang", "gram", (F.col("docs") / F.col("all")).alias("share"))
        .where(F.col("share") >= least_share)
        .toPandas()
    )
    found = found[found["share"] * most_ratio >= found.groupby("gram")["share"].transform("max")]
    return LanguageFilter.build({lang: rows["gram"].to_numpy().view(np.uint64) for lang, rows in found.groupby("lang")})


def identify_language(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` of every row.

    A null text or one without letters is ``und`` with score 0.  Columns of these names are
    replaced; all others stay as they are.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
