"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a sentence is either toxic or not.  The field weighs hashed features of the
word (itself, its beginnings, its end) and the change of state from word to word.  Forward
and backward messages give the marginal probability of every word; runs of likely words are
the offending spans, and the marginals of a document make up its score.

Only documents carry labels.  Words become labelled by evidence: one is marked toxic where it
or its beginning is found in toxic documents far more often than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.words import ASCII_LOWER, LETTERS, Words, find_words, text_slices

WEIGHTS = 1 << 18
#: Bytes after a word that end a sentence.
STOPS = np.zeros(256, bool)
STOPS[[ord(c) for c in ".!?\n"]] = True


def features(words: Words) -> np.ndarray:
    """Hashes of each word, its first 4 and 5 bytes and its last 3, one row per word."""
    starts, ends = words.starts, words.ends
    parts = [words.hashes(), words.hashes(np.minimum(starts + 4, ends)), words.hashes(np.minimum(starts + 5, ends)), words.hashes(ends, np.maximum(ends - 3, starts))]
    return np.column_stack([p ^ np.uint64(i * 0x51ED270B) for i, p in enumerate(parts)])


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each sentence; a text's end also ends its last one."""
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    after = np.append(words.data, ord("\n"))[words.ends]
    first = np.append(True, STOPS[after[:-1]])
    first[words.bounds[:-1][words.bounds[:-1] < n]] = True
    starts = np.flatnonzero(first)
    return starts, np.diff(np.append(starts, n))


@dataclass
class Field:
    """``weights`` favour the toxic state by feature; ``change[i, j]`` weighs going from state i to j."""

    weights: np.ndarray
    change: np.ndarray
    bias: float
    scale: np.ndarray

    def emit(self, hashed: np.ndarray) -> np.ndarray:
        return self.weights[(hashed % np.uint64(WEIGHTS)).astype(np.int64)].sum(axis=1) + self.bias

    def messages(self, own: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of the toxic state from the words up to each one, and from those after it.

        All sentences advance together by one word a step, longest first.
        """
        (oo, ot), (to, tt) = np.exp(self.change)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        before, after = own.copy(), np.zeros(len(own))
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            odds = np.exp(np.clip(before[at - 1], -30, 30))
            before[at] += np.log((odds * tt + ot) / (odds * to + oo))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            odds = np.exp(np.clip(own[at] + after[at], -30, 30))
            after[at - 1] = np.log((odds * tt + to) / (odds * ot + oo))
        return before, after

    def marginals(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        before, after = self.messages(self.emit(features(words)), *sentences(words))
        return 1 / (1 + np.exp(-np.clip(before + after, -30, 30)))

    def fit(self, hashed: np.ndarray, toxic: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rounds: int = 40) -> None:
        """Raise the likelihood of the labelled words by gradient steps with a step size per weight."""
        at = (hashed % np.uint64(WEIGHTS)).astype(np.int64)
        inner = np.ones(len(toxic), bool)
        inner[starts] = False
        inner = np.flatnonzero(inner)
        seen, seen_bias, seen_change = np.full(WEIGHTS, 1e-3), 1e-3, np.full((2, 2), 1e-3)
        for _ in range(rounds):
            own = self.weights[at].sum(axis=1) + self.bias
            before, after = self.messages(own, starts, lengths)
            wrong = toxic - 1 / (1 + np.exp(-np.clip(before + after, -30, 30)))
            slope = np.bincount(at.ravel(), np.repeat(wrong, at.shape[1]), WEIGHTS) - 0.01 * self.weights
            seen += slope**2
            self.weights += 0.5 * slope / np.sqrt(seen)
            seen_bias += wrong.sum() ** 2
            self.bias += 0.5 * wrong.sum() / np.sqrt(seen_bias)
            left, right = np.clip(before[inner - 1], -30, 30), np.clip(own[inner] + after[inner], -30, 30)
            joint = np.exp(np.stack([np.zeros(len(inner)), right, left, left + right], axis=1) + self.change.ravel())
            joint /= joint.sum(axis=1, keepdims=True)
            told = np.bincount((2 * toxic[inner - 1] + toxic[inner]).astype(np.int64), minlength=4)
            slope = (told - joint.sum(axis=0)).reshape(2, 2) - 0.01 * self.change
            seen_change += slope**2
            self.change += 0.2 * slope / np.sqrt(seen_change)


def _summary(likely: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: the log odds of its likeliest word, and how many likely words it has (log)."""
    out = np.zeros((len(bounds) - 1, 2))
    out[:, 0] = -1.0
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        top = np.clip(np.maximum.reduceat(likely, bounds[some]), 1e-9, 1 - 1e-9)
        out[some, 0] = np.clip(np.log(top / (1 - top)), -8, 8) / 8
        out[some, 1] = np.log1p(np.add.reduceat(np.where(likely >= 0.5, likely, 0), bounds[some]))
    return out


def _mark(hashed: np.ndarray, doc: np.ndarray, toxic_doc: np.ndarray, least: float = 8.0) -> np.ndarray:
    """Words that, or whose beginnings, tell toxic documents apart: ``least`` nats beyond chance."""
    chance = np.clip(toxic_doc.mean(), 1e-6, 1 - 1e-6)
    marked = np.zeros(len(doc), bool)
    for column in range(3):
        values, code = np.unique(hashed[:, column], return_inverse=True)
        pair = np.unique(code.astype(np.int64) * len(toxic_doc) + doc)
        value, label = pair // len(toxic_doc), toxic_doc[pair % len(toxic_doc)]
        docs, bad = np.bincount(value, minlength=len(values)), np.bincount(value, label, len(values))
        share = np.clip(bad / docs, 1e-9, 1 - 1e-9)
        gain = docs * (share * np.log(share / chance) + (1 - share) * np.log((1 - share) / (1 - chance)))
        marked |= ((share > 0.9) & (gain >= least))[code]
    return marked


def learn_toxicity(labelled: DataFrame, most_docs: int = 2_500) -> Field:
    """Fit a field to ``text, toxic`` rows (1 is toxic); null labels and texts are left out.

    ``most_docs`` bounds the sample that is fitted on the driver, about; it is drawn evenly by
    a hash of the text, each distinct text once.  Without toxic rows every score is 0.
    """
    rows = labelled.where("toxic is not null and text is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_docs / max(1, labelled.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy(F.xxhash64("text")).toArrow()
    field = Field(np.zeros(WEIGHTS), np.zeros((2, 2)), -4.0, np.array([-9.0, 0.0, 0.0]))
    label = sample.column("toxic").to_numpy().astype(float) if sample.num_rows else np.zeros(0)
    if not label.any():
        return field
    words = find_words(sample.column("text").combine_chunks(), LETTERS, ASCII_LOWER)
    hashed, doc = features(words), np.repeat(np.arange(len(label)), np.diff(words.bounds))
    toxic = _mark(hashed, doc, label) & (label[doc] > 0)
    starts, lengths = sentences(words)
    # All sentences with a marked word, and as many others as make up a tenth of the rest.
    part = np.repeat(np.arange(len(starts)), lengths)
    use = (np.bincount(part, toxic, len(starts)) > 0) | (np.arange(len(starts)) % 10 == 0)
    word = use[part]
    field.fit(hashed[word], toxic[word].astype(float), np.cumsum(lengths[use]) - lengths[use], lengths[use])
    x = np.column_stack([np.ones(len(label)), _summary(field.marginals(words), words.bounds)])
    field.scale, ridge = np.zeros(3), np.diag([0.01, 0.1, 0.1])
    for _ in range(25):  # Newton steps of a logistic regression, held small where classes part fully
        p = 1 / (1 + np.exp(-np.clip(x @ field.scale, -30, 30)))
        field.scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ field.scale)
    return field


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, score, spans`` of every document.

    ``score`` is the probability of a toxic label, low for null and empty texts.  ``spans``
    are the offending passages as ``start, end`` in characters, end exclusive: runs of words
    that are toxic more likely than not.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS, ASCII_LOWER)
                likely = field.marginals(words)
                x = np.column_stack([np.ones(part.num_rows), _summary(likely, words.bounds)])
                bad = np.flatnonzero(likely >= 0.5)
                doc = np.searchsorted(words.bounds, bad, side="right") - 1
                new = np.append(True, (np.diff(bad) > 1) | (np.diff(doc) > 0))[: len(bad)]
                first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(bad)) - 1
                chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                zero = chars[words.offsets[doc[first]]] if len(bad) else np.zeros(0, np.int64)
                spans = pa.StructArray.from_arrays(
                    [pa.array(chars[words.starts[bad[first]]] - zero, pa.int64()), pa.array(chars[words.ends[bad[last]]] - zero, pa.int64())], ["start", "end"]
                ) if len(bad) else pa.array([], pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                ends = np.searchsorted(doc[first] if len(bad) else doc, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-x @ field.scale))), pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "score", "spans"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, score double, spans array<struct<start: long, end: long>>")
