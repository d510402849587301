"""Exact duplicates by two-pass Bloom filtering, in Spark SQL functions alone.

The first pass counts the filter bits that all texts set and keeps those set twice or more.
The second pass tests every text against them: a text with a bit that no other one sets is
unique and passes straight through.  Only the others are shuffled and compared exactly, so
in a corpus with few copies hardly any text moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ledger.llm.joins import spread_join

#: Bits of one filter block, as :func:`pyspark.sql.functions.bitmap_construct_agg` makes them.
BLOCK = 1 << 15


def _bit(bits: Column, place: Column) -> Column:
    """Whether the bit at ``place`` of a binary value is set."""
    byte = F.ascii(F.decode(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    return F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1


def _places(n_blocks: int) -> dict[str, Column]:
    """The filter block of a text's hash and its two bits there."""
    seed = F.xxhash64("sha")
    return {
        "block": F.pmod(seed, F.lit(n_blocks)),
        "first": F.pmod(F.xxhash64("sha", F.lit(1)), F.lit(BLOCK)),
        "second": F.pmod(F.xxhash64("sha", F.lit(2)), F.lit(BLOCK)),
    }


def repeated_bits(prints: DataFrame) -> DataFrame:
    """``block, bits`` of the filter: the bits that two or more rows of ``block, first, second`` set."""
    places = prints.select("block", F.explode(F.array("first", "second")).alias("place"))
    often = places.groupBy("block", "place").agg(F.count("*").alias("n")).where("n > 1")
    return often.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def mark_copies(docs: DataFrame, bits_per_text: int = 16, most_blocks: int = 1 << 16) -> DataFrame:
    """Add ``text_sha256, keep_id, group_size`` and ``kept`` to every row of ``docs``.

    Rows are copies when their ``text`` is identical, a null text counting as an empty one.
    Of each group the row with the largest ``doc_id`` is kept.  Rows that repeat this id are
    all kept, and so is a group without any id; ``keep_id`` is then null.  Columns of ``docs``
    with the names of new ones are replaced.

    The filter has ``bits_per_text`` bits for each row, in blocks of 4 kB.  It is broadcast, so
    ``most_blocks`` bounds its size (256 MB).  A fuller filter takes more unique rows for
    possible copies; they are then shuffled too, and the result stays the same.
    """
    n_blocks = max(1, min(most_blocks, docs.count() * bits_per_text // BLOCK))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    rows = rows.withColumns(_places(n_blocks))
    tested = rows.join(F.broadcast(repeated_bits(rows)), "block", "left")
    unique = ~F.coalesce(_bit(F.col("bits"), F.col("first")) & _bit(F.col("bits"), F.col("second")), F.lit(False))
    tested = tested.select("row", "sha", F.col("row.doc_id").alias("doc_id"), unique.alias("unique"))

    alone = tested.where("unique").select("row", "sha", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    perhaps = tested.where(~F.col("unique"))
    groups = perhaps.groupBy("sha").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = alone.unionByName(spread_join(perhaps, groups, ["sha"], F.col("doc_id")).select(alone.columns))
    new = {
        "text_sha256": F.col("sha"),
        "keep_id": F.col("keep_id"),
        "group_size": F.col("group_size"),
        "kept": F.col("row.doc_id").eqNullSafe(F.col("keep_id")),
    }
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in new]
    return found.select(*own, *(value.alias(name) for name, value in new.items()))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, as :func:`mark_copies` chooses it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return mark_copies(rows).where("kept").select("row.*")
