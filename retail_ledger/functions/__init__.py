"""Column expressions built from Spark's own functions."""

from retail_ledger.functions.core import (
    doc_key,
    duty_label,
    expense_amount,
    has_text,
    int_or_zero,
    is_blank,
    normalize_duty,
    round_half_even,
    sku_code,
    sku_in,
    ticket_no,
    trimmed,
    txn_key,
    unit_price,
)

__all__ = [
    "doc_key",
    "duty_label",
    "expense_amount",
    "has_text",
    "int_or_zero",
    "is_blank",
    "normalize_duty",
    "round_half_even",
    "sku_code",
    "sku_in",
    "ticket_no",
    "trimmed",
    "txn_key",
    "unit_price",
]
