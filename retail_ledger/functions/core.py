"""Scalar rules of the sync, as ``Column -> Column`` expressions.

All of them stay inside the JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Characters that Unicode counts as white space, but for the four separators at 28 to 31.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 28 <= ord(c) <= 31)


def trimmed(c: ColumnOrName) -> Column:
    """Text without white space of any kind at both ends; tabs and no-break spaces come with pasted codes."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def is_blank(c: ColumnOrName) -> Column:
    """Null, empty or only white space."""
    c = _c(c)
    return c.isNull() | (trimmed(c) == F.lit(""))


def has_text(c: ColumnOrName) -> Column:
    """Not null and not only white space; written so that the null test reaches the Parquet scan."""
    c = _c(c)
    return c.isNotNull() & (trimmed(c) != F.lit(""))


def txn_key(store: ColumnOrName, drawer: ColumnOrName, seq: ColumnOrName) -> Column:
    """Transaction key: store, drawer and sequence joined with no separator; null parts are empty."""
    return F.concat_ws("", _c(store), _c(drawer), _c(seq).cast("string"))


def ticket_no(site: ColumnOrName, drawer: ColumnOrName, ticket: ColumnOrName) -> Column:
    """Ticket number printed on documents: site, drawer and ticket joined with no separator."""
    return F.concat_ws("", _c(site), _c(drawer), _c(ticket).cast("string"))


def int_or_zero(c: ColumnOrName) -> Column:
    """A store or branch number read from text: an optionally signed integer after trimming, else 0."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), F.coalesce(t.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def normalize_duty(c: ColumnOrName) -> Column:
    """``DF`` for ``DutyFree`` or ``DF`` in any case (not trimmed); anything else, null included, is ``DP``."""
    return F.when(F.upper(_c(c)).isin("DUTYFREE", "DF"), F.lit("DF")).otherwise(F.lit("DP"))


def duty_label(trans_type: ColumnOrName) -> Column:
    """Document type label: ``Duty Paid`` for DP, else ``Duty Free``."""
    return F.when(_c(trans_type) == "DP", F.lit("Duty Paid")).otherwise(F.lit("Duty Free"))


def sku_code(c: ColumnOrName) -> Column:
    """SKU as the ERP knows it: trimmed and upper-cased."""
    return F.upper(trimmed(c))


def sku_in(c: ColumnOrName, codes: Iterable[str] | str) -> Column:
    """True when the trimmed SKU equals one of ``codes`` ignoring case; no codes match nothing."""
    if isinstance(codes, str):
        codes = [codes]
    wanted = sorted({x.strip().upper() for x in codes if x and x.strip()})
    if not wanted:
        return F.lit(False)
    return F.coalesce(sku_code(c).isin(*wanted), F.lit(False))


def round_half_even(c: ColumnOrName, scale: int, precision: int) -> Column:
    """Round a decimal half to even (banker's rounding) and fix its type."""
    return F.bround(_c(c), scale).cast(f"decimal({precision},{scale})")


def unit_price(ext_amount: ColumnOrName, qty: ColumnOrName, list_price: ColumnOrName) -> Column:
    """``abs(ext) / abs(qty)`` half-even to 6 places; the list price unchanged when qty is 0."""
    q = F.abs(_c(qty).cast("decimal(18,4)"))
    e = F.abs(_c(ext_amount).cast("decimal(18,4)"))
    price = F.when(q != 0, F.bround(F.try_divide(e, q), 6))
    return F.coalesce(price, _c(list_price)).cast("decimal(24,6)")


def expense_amount(c: ColumnOrName) -> Column:
    """Expense line total: absolute value half-even to 2 places."""
    return round_half_even(F.abs(_c(c)), 2, 18)


def doc_key(card_code: ColumnOrName, doc_date: ColumnOrName, trans_type: ColumnOrName) -> Column:
    """Key of a daily document: ``card_code|yyyy-MM-dd|trans_type``."""
    return F.concat_ws("|", _c(card_code), F.date_format(_c(doc_date), "yyyy-MM-dd"), _c(trans_type))


def fixed_time(at: datetime) -> Column:
    """A given time as a zone-less timestamp, whatever the zone of the host or session is."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
