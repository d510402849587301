"""Groups of near-duplicate documents by an exact Jaccard join over word shingles.

Every document is the set of hashes of its word shingles, sorted by hash.  That one global
order lets all sets be paths of a prefix tree.  The tree is spread over the cluster:

1. *Copies.*  Documents with equal sets form one class, which goes on as a single set.
2. *Shared path pieces.*  Sets that hold the same few elements in a row, near the start of
   their paths, may be similar.  Connected classes of such sets are the parts of the tree
   that must be searched together.
3. *Search.*  Each part is built as a :class:`~retail_ledger.llm.prefix_tree.PrefixTree`
   in a task and searched for each of its sets.  A part too large for one task is cut by
   set size and hash; only blocks whose sizes allow a link meet.  A task returns a spanning
   forest of the links that it finds, never all pairs.
4. *Components.*  The forests of all parts are joined into components.

The elements that only one of two sets has cut their common ones into rows.  A longest row
has a least length, which follows from the size of the union and the similarity asked for; at
80 % it is ``RUN`` in unions of 16 elements or more, but down to two in smaller ones.  Each set
offers pieces of all lengths that its possible unions call for, so short sets are found like
long ones.  Up to ``STARTS`` elements no link can be missed.  Hash order is random, so the first
``STARTS`` places of longer paths miss every common row with a probability under 1e-8 for a pair
that is just 80 % similar, and less for closer ones.  All links that the search reports are
checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.joins import connected, spread_join
from retail_ledger.llm.prefix_tree import forest
from retail_ledger.llm.words import ASCII_LOWER, find_words, shingle_hashes, text_slices

#: Longest path piece, and how many places of a path pieces begin at.
RUN = 4
STARTS = 84
#: Set elements that one block of a part holds, about; a task holds two blocks.
BLOCK = 300_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in text_slices(batch, "text"):
        words = find_words(part.column("text"), fold=ASCII_LOWER)
        hashes = words.hashes()
        ends = words.bounds.tolist()
        yield part, [np.unique(shingle_hashes(hashes[a:b], size)) for a, b in zip(ends, ends[1:], strict=False)]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


@lru_cache(maxsize=1 << 16)
def run_lengths(n: int, percent: int) -> tuple[int, ...]:
    """Lengths of the pieces by which a set of ``n`` elements meets every similar, unequal one."""
    union = np.arange(n, 100 * n // percent + 1)
    apart = union * (100 - percent) // 100
    longest = -(-(union - apart) // (apart + 1))
    return tuple(np.unique(np.minimum(longest, RUN)[apart > 0]).tolist())


def _runs(ordered: np.ndarray, percent: int) -> np.ndarray:
    runs = [shingle_hashes(ordered[: STARTS + n - 1], n) for n in run_lengths(len(ordered), percent)]
    return np.concatenate(runs) if runs else ordered[:0]


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, print, runs``: set size, hash of the whole set, first path pieces."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, size):
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        _lists([_runs(s, percent) for s in sets]),
                    ],
                    ["doc_id", "n_shingles", "print", "runs"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, print long, runs array<long>")


def _blocks(parts: DataFrame, percent: int) -> DataFrame:
    """Deal each set to the blocks it must be searched in: ``doc_id, cluster, low, high``.

    A class holds sets of about equal size: similar sets are in the same class or the next.
    ``low`` and ``high`` name two blocks of a part that meet in one task.
    """
    step = float(np.log(100 / percent))
    sized = parts.withColumn("class", F.floor(F.log("n_shingles") / F.lit(step)).cast("int"))
    counts = (
        sized.groupBy("cluster", "class")
        .agg(F.sum("n_shingles").alias("n"))
        .groupBy("cluster")
        .agg(
            F.sum("n").alias("all"),
            F.map_from_entries(F.collect_list(F.struct("class", F.ceil(F.col("n") / BLOCK).cast("int")))).alias("blocks"),
        )
    )
    joined = spread_join(sized, counts, ["cluster"], F.col("doc_id"))
    count = lambda shift: F.coalesce(F.element_at("blocks", F.col("class") + shift), F.lit(0))
    own = F.pmod(F.xxhash64("doc_id"), count(0)).cast("int")
    name = lambda shift, block: (F.col("class") + shift).cast("long") * 1_000_000 + block
    numbers = lambda n: F.filter(F.sequence(F.lit(0), n), lambda i: i < n)
    mine = name(0, own)
    meets = F.concat(
        F.transform(numbers(count(0)), lambda i: F.struct(F.least(mine, name(0, i)).alias("low"), F.greatest(mine, name(0, i)).alias("high"))),
        F.transform(numbers(count(1)), lambda i: F.struct(mine.alias("low"), name(1, i).alias("high"))),
        F.transform(numbers(count(-1)), lambda i: F.struct(name(-1, i).alias("low"), mine.alias("high"))),
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    return joined.select("doc_id", "cluster", F.explode(F.when(F.col("all") <= BLOCK, whole).otherwise(meets)).alias("at")).select(
        "doc_id", "cluster", "at.low", "at.high"
    )


def _search(docs: DataFrame, blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of each block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, size):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("at"), _lists(sets)], ["doc_id", "at", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()])
        order = np.argsort(ids)
        root = forest([values[ends[i] : ends[i + 1]] for i in order], percent)
        ids, child = ids[order], np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[root[child]], "b": ids[child]})

    at = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("cluster", "low", "high")).alias("at"))
    kind = "array<struct<cluster: long, low: long, high: long>>"
    return (
        docs.select("doc_id", "text")
        .join(at, "doc_id")
        .mapInArrow(read, f"doc_id long, at {kind}, shingles array<long>")
        .select("doc_id", "shingles", F.explode("at").alias("at"))
        .select("doc_id", "shingles", "at.*")
        .groupBy("cluster", "low", "high")
        .applyInArrow(link, "a long, b long")
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % similar.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id`` for every document, ``component_id`` being the
    smallest ``doc_id`` it reaches through links.  A text with fewer words than ``size`` is
    one shingle; a null text or one without words has none and is linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = shingle_sets(docs, size, percent).checkpoint()
    classes = (
        sets.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min(F.struct("doc_id", "runs")).alias("first")).select("n_shingles", "print", "first.*").checkpoint()
    )
    pieces = classes.select("doc_id", F.explode("runs").alias("run"))
    shared = pieces.groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").drop("z")
    near = connected(spread_join(pieces, shared, ["run"], F.col("doc_id")).select("a", F.col("doc_id").alias("b")))
    parts = classes.select("doc_id", "n_shingles").join(near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    links = connected(_search(docs, _blocks(parts, percent), size, percent))
    found = classes.drop("runs").join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    found = found.select("n_shingles", "print", F.coalesce("component", "doc_id").alias("component_id"))
    return spread_join(sets.drop("runs"), found, ["n_shingles", "print"], F.col("doc_id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
