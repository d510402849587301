"""Run settings shared by every job.

Jobs never read the wall clock: the business date of a run (``as_of``) and the time
stamped on rows it writes (``run_ts``) are settings, so a run can be repeated exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class Config:
    # POS view rows that the sync reads.
    view_type: str = "RetailTransactionStockView"
    # SKU whose amount becomes a recycling-fee expense and never a document line.
    fee_sku: str = "ECOFEE"
    # Service SKUs placed on documents without a stock check.
    exempt_skus: tuple[str, ...] = ("GIFTWRAP", "SVC-ASSEMBLY")
    # Expense codes of the sales-tax and recycling-fee expenses.
    sales_tax_code: int = 1
    fee_code: int = 2
    # Lines taken by a bounded extract.
    batch_size: int = 500
    # Business date of the run; invoicing looks back ``days_back`` days, ending yesterday.
    as_of: date = date(2026, 1, 1)
    days_back: int = 30
    # Time stamped on rows written by the run.
    run_ts: datetime = datetime(2026, 1, 1, 6, 0, 0)
    # Release every error row for retry, not only ERP rejections.
    release_all_errors: bool = False
    # A dimension is broadcast only when it holds at most this many rows.
    max_broadcast_rows: int = 250_000
    # Buckets of the kept keys of loaded lines; about one per core of the cluster.
    key_buckets: int = 64
    # doc_entry value that excludes a posted line from invoicing.
    excluded_doc_entry: int = 99999999
    # Folder that keeps the tables and documents runs write; unset: a new one per run in the checkpoint folder.
    output: str | None = None
    # Tender types an incoming payment can carry, upper-cased.
    payment_types: tuple[str, ...] = field(default=("CASH", "CREDITCARD", "CHECK", "TRANSFER"))

    @property
    def window_start(self) -> date:
        return self.as_of - timedelta(days=self.days_back)

    @property
    def window_end(self) -> date:
        return self.as_of - timedelta(days=1)


DEFAULT = Config()
