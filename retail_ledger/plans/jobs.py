"""Index of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from retail_ledger.plans import backfills, closing, deliveries, ingest, invoices, payments, reports, runs, saved, tracing

JOBS = {
    "ingest_sales": ingest.ingest_sales,
    "take_batch": ingest.take_batch,
    "ingest_sales_bounded": ingest.ingest_sales_bounded,
    "scan_pos_lines": ingest.scan_pos_lines_job,
    "duty_conflict_lines": ingest.duty_conflict_lines,
    "unmapped_store_keys": ingest.unmapped_store_keys,
    "duplicate_pos_lines": ingest.duplicate_pos_lines,
    "txn_key_collisions": ingest.txn_key_collisions,
    "ticket_conflicts": ingest.ticket_conflicts,
    "late_pos_lines": ingest.late_pos_lines,
    "unmapped_pos_lines": ingest.unmapped_pos_lines,
    "warehouse_assignment": deliveries.warehouse_assignment,
    "assign_with_reservation": deliveries.assign_with_reservation,
    "delivery_outcomes": deliveries.delivery_outcomes,
    "delivery_lines": deliveries.delivery_lines,
    "delivery_expenses": deliveries.delivery_expenses,
    "stock_shortages": deliveries.stock_shortages,
    "warehouse_fill_rate": deliveries.warehouse_fill_rate,
    "warehouse_lists": deliveries.warehouse_lists,
    "store_mapping_conflicts": deliveries.store_mapping_conflicts,
    "parse_stock": deliveries.parse_stock,
    "release_stock_errors": deliveries.release_stock_errors,
    "release_erp_errors": deliveries.release_erp_errors,
    "parse_erp_replies": deliveries.parse_erp_replies,
    "apply_delivery_results": deliveries.apply_delivery_results,
    "plan_invoices": invoices.plan_invoices,
    "invoice_base_lines": invoices.invoice_base_lines,
    "invoice_expenses": invoices.invoice_expenses,
    "parse_base_docs": invoices.parse_base_docs,
    "apply_invoice_results": invoices.apply_invoice_results,
    "apply_payment_results": invoices.apply_payment_results,
    "stranded_lines": invoices.stranded_lines,
    "daily_sales_by_account": invoices.daily_sales_by_account,
    "base_doc_reconciliation": invoices.base_doc_reconciliation,
    "unpaid_invoices": invoices.unpaid_invoices,
    "scan_pos_tenders": payments.scan_pos_tenders_job,
    "ingest_payments": payments.ingest_payments,
    "validate_tender_map": payments.validate_tender_map,
    "plan_payments": payments.plan_payments,
    "payment_allocations": payments.payment_allocations,
    "tender_mix": payments.tender_mix,
    "tender_sale_reconciliation": payments.tender_sale_reconciliation,
    "orphan_tenders": payments.orphan_tenders,
    "invoice_payment_reconciliation": payments.invoice_payment_reconciliation,
    "backfill_doc_entry": backfills.backfill_doc_entry,
    "parse_doc_lookups": backfills.parse_doc_lookups,
    "backfill_ticket_no": backfills.backfill_ticket_no,
    "migrate_duty_type": backfills.migrate_duty_type,
    "repair_duty_type": backfills.repair_duty_type,
    "duty_distribution": backfills.duty_distribution,
    "backfill_sales_tax": backfills.backfill_sales_tax,
    "rekey_transactions": backfills.rekey_transactions,
    "sample_rekeyed": backfills.sample_rekeyed,
    "shared_doc_numbers": backfills.shared_doc_numbers,
    "mixed_transactions": backfills.mixed_transactions,
    "document_totals": backfills.document_totals,
    "error_backlog": reports.error_backlog,
    "pending_backlog": reports.pending_backlog,
    "store_day_sales": reports.store_day_sales,
    "returns_by_store": reports.returns_by_store,
    "top_skus_by_store": reports.top_skus_by_store,
    "line_tax_audit": reports.line_tax_audit,
    "approx_distinct_skus": reports.approx_distinct_skus,
    "approx_basket_quantiles": reports.approx_basket_quantiles,
    "run_summary": reports.run_summary,
    "posting_latency": reports.posting_latency,
    "stock_cover": reports.stock_cover,
    "order_to_cash": tracing.order_to_cash,
    "trace_returns": tracing.trace_returns,
    "verify_loaded_sales": tracing.verify_loaded_sales,
    "invoice_blockers": tracing.invoice_blockers,
    "backfill_summary": backfills.backfill_summary,
    "plan_deliveries": runs.plan_deliveries,
    "sync_run": runs.sync_run,
    "invoice_run": runs.invoice_run,
    "due_documents": saved.due_documents,
    "write_outbox": saved.write_outbox,
    "save_sync": saved.save_sync,
    "nightly_close": saved.nightly_close,
    "repair_history": saved.repair_history,
    "archive_settled": closing.archive_settled,
    "bill_stranded": closing.bill_stranded,
    "close_payments": saved.close_payments,
    "take_replies": saved.take_replies,
}
