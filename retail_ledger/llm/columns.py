"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sample_each(rows: DataFrame, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each group by a hash of ``text``, and all rows of smaller groups.

    The number of groups must be small.
    """
    sizes = F.broadcast(rows.groupBy(group).agg(F.count("*").alias("_all")))
    return rows.join(sizes, group).where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("_all") < F.lit(most << 20)).drop("_all")


def words(text: str = "text") -> Column:
    """The words of a text, set off by blanks and control characters; none for a null text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
