"""Gold: per-vendor summaries (pure DataFrame transforms).

Facts are aggregated before they meet the dimensions: maxima and distinct counts ignore
duplicates, so reducing invoices to one row per vendor first gives the same result as joining
first, while the joins then touch one row per vendor instead of one per invoice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.backfill import backfill_date
from ledgerline.functions.dates import timestamp_literal
from ledgerline.operators.aggregates import pick_per_key
from ledgerline.operators.columns import fill_zero
from ledgerline.plans.silver import CLEAN_INVOICES_CTE_SQL
from ledgerline.session import as_utc

VENDOR_SUMMARY_COLUMNS = [
    "vendor_id", "vendor_name", "total_invoices", "latest_due_date", "latest_invoice_date",
    "last_audit_date", "compliance_score", "compliance_status", "industry", "headquarters",
    "onwatchlist", "registration_date", "tier", "pipeline_run_timestamp",
]
OPERATIONS_COLUMNS = [
    "vendor_id", "name", "total_inventory_items", "total_quantity_on_hand", "low_stock_items",
    "total_shipments", "delivered_shipments", "pending_shipments", "last_shipment_date",
]


def invoice_summary(finance: DataFrame) -> DataFrame:
    """Per (vendor_id, vendor_name): distinct non-NULL invoices and the latest dates."""
    return finance.groupBy("vendor_id", "vendor_name").agg(
        F.countDistinct("invoice_id").alias("total_invoices"),
        F.max("due_date").alias("latest_due_date"),
        F.max("invoice_date").alias("latest_invoice_date"),
    )


def vendor_summary(
    prep: DataFrame, registry: DataFrame, compliance: DataFrame,
    run_time: _dt.datetime | None = None, audits_from: str = "maxima",
) -> DataFrame:
    """The flagship gold table: one row per (vendor_id, vendor_name) with invoices, the
    vendor's audit standing (as stored in bronze), the maxima of its registry columns and the
    run time.

    ``audits_from="maxima"`` takes each audit column's maximum separately (one row may mix
    audits); ``"latest"`` takes the most recent audit as one consistent row (latest date,
    then highest score, then greatest status).
    """
    facts = invoice_summary(prep)
    if audits_from == "latest":
        audits = pick_per_key(
            compliance, ["vendor_id"], ["last_audit_date", "compliance_score", "status"],
            keep_null_keys=False,
        ).select("vendor_id", "last_audit_date", "compliance_score",
                 F.col("status").alias("compliance_status"))
    elif audits_from == "maxima":
        audits = compliance.groupBy("vendor_id").agg(
            F.max("last_audit_date").alias("last_audit_date"),
            F.max("compliance_score").alias("compliance_score"),
            F.max("status").alias("compliance_status"),
        )
    else:
        raise ValueError(f"unknown audits_from {audits_from!r}")
    reg = registry.groupBy("vendor_id").agg(
        F.max("industry").alias("industry"),
        F.max("headquarters").alias("headquarters"),
        F.max("onwatchlist").alias("onwatchlist"),
        F.max("registrationdate").alias("registration_date"),
        F.max("tier").alias("tier"),
    )
    out = facts.join(reg, on="vendor_id", how="left").join(audits, on="vendor_id", how="left")
    return out.withColumn(
        "pipeline_run_timestamp", timestamp_literal(as_utc(run_time))
    ).select(*VENDOR_SUMMARY_COLUMNS)


def shipment_totals(shipments: DataFrame) -> DataFrame:
    """Per stored vendor id (NULL is its own group): shipments, exact 'Delivered' and
    'Pending' counts and the latest backfilled shipment date. Re-sends count."""
    dated = backfill_date(shipments)
    return dated.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("status") == "Delivered").alias("delivered_shipments"),
        F.count_if(F.col("status") == "Pending").alias("pending_shipments"),
        F.max("shipment_date").alias("last_shipment_date"),
    )


def inventory_totals(assigned: DataFrame) -> DataFrame:
    """Per vendor: inventory rows, summed quantity and rows below their reorder level, in one
    pass over the inventory."""
    return assigned.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("total_inventory_items"),
        F.sum("quantity_on_hand").cast("bigint").alias("total_quantity_on_hand"),
        F.count_if(F.col("quantity_on_hand") < F.col("reorder_level")).alias("low_stock_items"),
    )


def _with_name(df: DataFrame, vendors: DataFrame) -> DataFrame:
    names = vendors.select("vendor_id", "name")
    return df.join(names, on="vendor_id", how="left")


def inventory_summary(assigned: DataFrame, vendors: DataFrame) -> DataFrame:
    totals = inventory_totals(assigned).drop("low_stock_items")
    return _with_name(totals, vendors).select(
        "vendor_id", "name", "total_inventory_items", "total_quantity_on_hand"
    )


def low_stock_summary(assigned: DataFrame, vendors: DataFrame) -> DataFrame:
    low = assigned.filter(F.col("quantity_on_hand") < F.col("reorder_level"))
    counts = low.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("low_stock_items"))
    return _with_name(counts, vendors).select("vendor_id", "name", "low_stock_items")


def shipment_summary(shipments: DataFrame, vendors: DataFrame) -> DataFrame:
    return _with_name(shipment_totals(shipments), vendors).select(
        "vendor_id", "name", "total_shipments", "delivered_shipments", "pending_shipments",
        "last_shipment_date",
    )


def operations_summary(assigned: DataFrame, shipments: DataFrame, vendors: DataFrame) -> DataFrame:
    """Inventory and shipment totals per vendor id from either side; missing counts and sums
    are 0, missing dates NULL."""
    both = inventory_totals(assigned).join(shipment_totals(shipments), on="vendor_id", how="full_outer")
    filled = fill_zero(both, [
        "total_inventory_items", "total_quantity_on_hand", "low_stock_items",
        "total_shipments", "delivered_shipments", "pending_shipments",
    ])
    return _with_name(filled, vendors).select(*OPERATIONS_COLUMNS)


# --- the same results as SQL (DuckDB, over the landed feeds registered as views) ----------

OPERATIONS_SUMMARY_SQL = """
WITH inv AS (
    SELECT coalesce(m.vendor_id, 'V0000000000') AS vendor_id, i.quantity_on_hand, i.reorder_level
    FROM inventory_feed i LEFT JOIN item_vendor_map m ON m.item_id = i.item_id
),
it AS (
    SELECT vendor_id, count(*) AS total_inventory_items, sum(quantity_on_hand) AS total_quantity_on_hand,
           count(*) FILTER (WHERE quantity_on_hand < reorder_level) AS low_stock_items
    FROM inv GROUP BY vendor_id
),
st AS (
    SELECT vendor_id, count(*) AS total_shipments,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (WHERE status = 'Pending') AS pending_shipments,
           max(DATE '2025-06-01' + CAST(CAST('0x' || substr(md5(shipment_id), 1, 8) AS BIGINT) % 15 AS INTEGER))
               AS last_shipment_date
    FROM shipment_feed GROUP BY vendor_id
),
j AS (
    SELECT coalesce(it.vendor_id, st.vendor_id) AS vendor_id, it.total_inventory_items,
           it.total_quantity_on_hand, it.low_stock_items, st.total_shipments,
           st.delivered_shipments, st.pending_shipments, st.last_shipment_date
    FROM it FULL OUTER JOIN st ON it.vendor_id = st.vendor_id
)
SELECT j.vendor_id, v.name,
       CAST(coalesce(total_inventory_items, 0) AS BIGINT) AS total_inventory_items,
       CAST(coalesce(total_quantity_on_hand, 0) AS BIGINT) AS total_quantity_on_hand,
       CAST(coalesce(low_stock_items, 0) AS BIGINT) AS low_stock_items,
       CAST(coalesce(total_shipments, 0) AS BIGINT) AS total_shipments,
       CAST(coalesce(delivered_shipments, 0) AS BIGINT) AS delivered_shipments,
       CAST(coalesce(pending_shipments, 0) AS BIGINT) AS pending_shipments,
       last_shipment_date
FROM j LEFT JOIN vendor_master v ON v.vendor_id = j.vendor_id
"""

# The flagship summary without its run-time column (the run time is not data).
VENDOR_SUMMARY_SQL = f"""
WITH {CLEAN_INVOICES_CTE_SQL},
registry AS (
    SELECT DISTINCT vendor_id, industry, headquarters, on_watchlist AS onwatchlist,
           CAST(year(registration_date) AS INTEGER) AS registrationdate, tier
    FROM vendor_registry WHERE vendor_id IS NOT NULL
),
facts AS (
    SELECT vendor_id, vendor_name, count(DISTINCT invoice_id) AS total_invoices,
           max(due_date) AS latest_due_date, max(invoice_date) AS latest_invoice_date
    FROM finance_vendor GROUP BY vendor_id, vendor_name
),
audits AS (
    SELECT vendor_id, max(last_audit_date) AS last_audit_date, max(compliance_score) AS compliance_score,
           max(status) AS compliance_status
    FROM compliance_audits GROUP BY vendor_id
),
reg AS (
    SELECT vendor_id, max(industry) AS industry, max(headquarters) AS headquarters,
           max(onwatchlist) AS onwatchlist, max(registrationdate) AS registration_date, max(tier) AS tier
    FROM registry GROUP BY vendor_id
)
SELECT f.vendor_id, f.vendor_name, f.total_invoices, f.latest_due_date, f.latest_invoice_date,
       a.last_audit_date, a.compliance_score, a.compliance_status, r.industry, r.headquarters,
       r.onwatchlist, r.registration_date, r.tier
FROM facts f LEFT JOIN reg r ON r.vendor_id = f.vendor_id LEFT JOIN audits a ON a.vendor_id = f.vendor_id
"""
