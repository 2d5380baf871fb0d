"""Each query with an SQL statement of its result gives the same rows as DuckDB over the feeds."""

from __future__ import annotations

import pytest

from ledgerline.operators.merge import DuplicateKeyError
from ledgerline.plans import bronze, gold, jobs, reports, silver, tables_jobs
from tests.conftest import assert_same_rows

CASES = {
    "invoice_summary": (reports.invoice_summary_report, reports.INVOICE_SUMMARY_SQL),
    "inventory_summary": (reports.inventory_summary_report, reports.INVENTORY_SUMMARY_SQL),
    "low_stock_summary": (reports.low_stock_summary_report, reports.LOW_STOCK_SUMMARY_SQL),
    "shipment_summary": (reports.shipment_summary_report, reports.SHIPMENT_SUMMARY_SQL),
    "registry_stats": (reports.registry_stats_report, reports.REGISTRY_STATS_SQL),
    "duplicate_invoices": (reports.duplicate_invoice_report, reports.DUPLICATE_INVOICES_SQL),
    "late_arrivals": (reports.late_arrival_report, reports.LATE_ARRIVALS_SQL),
    "overdue_unpaid": (reports.overdue_report, reports.OVERDUE_UNPAID_SQL),
    "monthly_spend": (reports.monthly_spend_report, reports.MONTHLY_SPEND_SQL),
    "watchlist_exposure": (reports.watchlist_report, reports.WATCHLIST_EXPOSURE_SQL),
    "shipment_delays": (reports.shipment_delay_report, reports.SHIPMENT_DELAYS_SQL),
    "key_conformance": (reports.key_conformance_report, reports.KEY_CONFORMANCE_SQL),
    "coverage": (reports.coverage_report, reports.COVERAGE_SQL),
    "quality_checks": (reports.quality_report, reports.QUALITY_CHECKS_SQL),
    "unmapped_invoices": (reports.unmapped_invoice_report, reports.UNMAPPED_INVOICES_SQL),
    "latest_audit": (reports.latest_audit_report, reports.LATEST_AUDIT_SQL),
    "low_stock_items": (reports.low_stock_items_report, reports.LOW_STOCK_ITEMS_SQL),
    "payment_terms": (reports.payment_terms_report, reports.PAYMENT_TERMS_SQL),
    "delivery_flags": (reports.delivery_flag_report, reports.DELIVERY_FLAG_MISMATCHES_SQL),
    "credit_notes": (reports.credit_note_report, reports.CREDIT_NOTES_SQL),
    "bronze_invoices": (bronze.load_bronze_invoices, bronze.BRONZE_INVOICES_SQL),
    "bronze_shipments": (bronze.load_bronze_shipments, bronze.BRONZE_SHIPMENTS_SQL),
    "bronze_web_forms": (bronze.load_bronze_web_forms, bronze.BRONZE_WEB_FORMS_SQL),
    "compliance_clean": (jobs.compliance_table, silver.COMPLIANCE_CLEAN_SQL),
    "finance_vendor": (jobs.finance_vendor_table, silver.FINANCE_WITH_VENDOR_SQL),
    "summary_prep": (jobs.summary_prep_table, silver.SUMMARY_PREP_SQL),
    "inventory_shipments": (jobs.inventory_shipments_table, silver.INVENTORY_SHIPMENTS_SQL),
    "shipment_detail": (jobs.shipment_detail_table, silver.SHIPMENT_DETAIL_SQL),
    "web_forms": (jobs.web_forms_table, silver.WEB_FORMS_CLEAN_SQL),
    "operations_summary": (jobs.operations_summary_table, gold.OPERATIONS_SUMMARY_SQL),
    "vendor_fingerprints": (tables_jobs.vendor_fingerprints, tables_jobs.VENDOR_FINGERPRINTS_SQL),
    "audit_key_hashes": (tables_jobs.audit_key_hashes, tables_jobs.AUDIT_KEY_HASHES_SQL),
    "run_labels": (tables_jobs.registry_run_labels, tables_jobs.REGISTRY_RUN_LABELS_SQL),
    "validated_registry": (tables_jobs.validated_registry, tables_jobs.VALIDATED_REGISTRY_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_its_sql(case, spark, sf001, duck):
    run, sql = CASES[case]
    df = run(spark, sf001)
    res = duck.execute(sql)
    sql_cols = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    assert df.columns == sql_cols
    assert_same_rows(df.collect(), sql_rows, df.columns)


# Jobs that must fail when one key carries differing rows, and the SQL that finds such keys.
CONFLICTS = {
    "inventory_shipments": "SELECT item_id FROM (SELECT DISTINCT * FROM inventory_feed) GROUP BY item_id HAVING count(*) > 1",
    "shipment_detail": "SELECT item_id FROM (SELECT DISTINCT * FROM inventory_feed) GROUP BY item_id HAVING count(*) > 1",
    "watchlist_exposure": (
        "SELECT vendor_id FROM (SELECT DISTINCT vendor_id, industry, headquarters, on_watchlist, "
        "year(registration_date), tier FROM vendor_registry WHERE vendor_id IS NOT NULL) "
        "GROUP BY vendor_id HAVING count(*) > 1"
    ),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_its_sql_on_odd_rows(case, spark, odd, duck_odd):
    run, sql = CASES[case]
    if case in CONFLICTS and duck_odd.execute(CONFLICTS[case]).fetchall():
        with pytest.raises(DuplicateKeyError):
            run(spark, odd).collect()
        return
    df = run(spark, odd)
    res = duck_odd.execute(sql)
    sql_rows = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert_same_rows(df.collect(), sql_rows, df.columns)
