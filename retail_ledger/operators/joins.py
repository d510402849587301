"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_ledger.operators.dimensions import proven_small


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only when it is proven to hold at most ``max_rows`` rows.

    Dimensions such as the tender map are small, but nothing guarantees it; above the
    bound the join is left to a shuffle (and to adaptive execution, which can still
    broadcast once it has measured the side).
    """
    return F.broadcast(df) if proven_small(df, max_rows) else df


#: Words of 64 bits in the filter of :func:`with_likely_match`; it is broadcast and has at most this many rows.
FILTER_WORDS = 1 << 20


def with_likely_match(df: DataFrame, keys: DataFrame, columns: list[str], match: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``columns`` may be among ``keys``, or with ``match=False`` the other rows.

    A row that has its key in ``keys`` always counts as a likely match; few others do unless there
    are tens of millions of keys.  The keys become a bounded bit filter that goes to every task, so a large table
    loses most rows without a partner before an exact join shuffles it.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_WORDS * 64))
    word = F.shiftright(place, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    hit = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return df.join(F.broadcast(bits), hit, "left_semi" if match else "left_anti")
