"""Silver: cleaned, resolved and joined tables (pure DataFrame transforms).

Each function takes its inputs as DataFrames and returns the rows of one silver table; the
persisted upserts around them live in ``plans.flow``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.backfill import backfill_date
from ledgerline.functions.dates import (
    extract_year,
    parse_epoch_or_iso,
    parse_iso_date,
    timestamp_literal,
)
from ledgerline.functions.hashing import row_fingerprint
from ledgerline.functions.text import normalize_key, yes_flag
from ledgerline.operators.aggregates import collapse_by_max, distinct_or_fail, pick_per_key
from ledgerline.operators.columns import stamp_run
from ledgerline.operators.joins import key_spread, lookup, rejects, salted_join
from ledgerline.session import as_utc

# Columns of the clean invoice table that its fingerprint covers, in order.
INVOICE_COLUMNS = [
    "vendor_id", "vendor", "invoice_id", "amount_usd", "invoice_date", "due_date",
    "paid_flag", "source_file", "ingestion_type",
]
FINANCE_VENDOR_COLUMNS = [
    "invoice_id", "vendor_id", "amount_usd", "invoice_date", "due_date", "paid_flag",
    "vendor_name", "location", "rating",
]
REGISTRY_COLUMNS = ["vendor_id", "industry", "headquarters", "onwatchlist", "registrationdate", "tier"]
FINANCE_REGISTRY_COLUMNS = FINANCE_VENDOR_COLUMNS + REGISTRY_COLUMNS[1:]
SUMMARY_PREP_COLUMNS = FINANCE_VENDOR_COLUMNS + [
    "compliance_score", "last_audit_date", "status", "ingestion_type",
]
INVENTORY_SHIPMENT_COLUMNS = [
    "vendor_id", "item_id", "item_name", "quantity_on_hand", "reorder_level", "last_updated",
    "shipment_id", "ship_date", "shipment_date", "destination", "status", "vendor_name",
    "location", "rating",
]
SHIPMENT_DETAIL_COLUMNS = [
    "shipment_id", "vendor_id", "vendor_name", "shipment_date", "shipment_destination",
    "shipment_status", "item_id", "item_name", "inventory_quantity_on_hand",
    "inventory_reorder_level", "inventory_last_updated",
]
WEB_FORM_COLUMNS = [
    "submission_id", "full_name", "email", "phone", "address", "comments", "submitted_at",
    "source_file",
]
COMPLIANCE_COLUMNS = ["vendor_id", "compliance_score", "last_audit_date", "status"]

# Vendor of items that have no entry in the item-to-vendor map.
DEFAULT_ITEM_VENDOR = "V0000000000"
REGISTRY_SOURCE_TAG = "vendor_registry_adf"


# --- invoices -----------------------------------------------------------------------------

def normalize_vendor_names(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("vendor", normalize_key("vendor"))


def resolve_invoices(bronze: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Invoices with their vendor name normalised and resolved to a vendor id. Rows whose name
    is not in the map (or is NULL) are dropped; ``unmapped_invoices`` lists them."""
    return lookup(normalize_vendor_names(bronze), vendor_map.select("vendor", "vendor_id"), "vendor")


def unmapped_invoices(bronze: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Feed rows that name resolution drops, with the compared (normalised) name."""
    norm = bronze.withColumn("normalized_vendor", normalize_key("vendor"))
    m = vendor_map.select(F.col("vendor").alias("normalized_vendor"))
    return rejects(norm, m, "normalized_vendor").select(
        "invoice_id", "vendor", "normalized_vendor", "source_file"
    )


def clean_invoices(
    bronze: DataFrame, vendor_map: DataFrame, run_time: _dt.datetime | None = None
) -> DataFrame:
    """The clean invoice table: resolved vendor, parsed dates, paid flag and fingerprint,
    one row per invoice id (latest landed, then greatest fingerprint); NULL ids all kept."""
    resolved = resolve_invoices(bronze, vendor_map)
    parsed = resolved.select(
        "vendor_id", "vendor", "invoice_id", "amount_usd",
        parse_iso_date("invoice_date").alias("invoice_date"),
        parse_iso_date("due_date").alias("due_date"),
        yes_flag("paid").alias("paid_flag"),
        "source_file", "ingestion_type", "landed_at",
    ).withColumn("hashstring", F.unhex(row_fingerprint(INVOICE_COLUMNS)))  # half as long, in the same order
    one = pick_per_key(parsed, ["invoice_id"], ["landed_at", "hashstring"])
    return one.select(
        *INVOICE_COLUMNS, F.lower(F.hex("hashstring")).alias("hashstring"),
        timestamp_literal(as_utc(run_time)).alias("ingestion_timestamp"),
    )


def finance_with_vendor(invoices: DataFrame, vendors: DataFrame, name_from: str = "invoice") -> DataFrame:
    """Every clean invoice with master location and rating, matched on normalised vendor ids.

    ``vendor_name`` is the invoice's normalised vendor text, or the master name with
    ``name_from="master"``.
    """
    v = vendors.select(
        normalize_key("vendor_id").alias("__k"), F.col("name").alias("__master_name"),
        "location", "rating",
    )
    f = invoices.withColumn("__k", normalize_key("vendor_id"))
    joined = f.join(v, on="__k", how="left")
    name = F.col("vendor") if name_from == "invoice" else F.col("__master_name")
    return joined.select(
        "invoice_id", "vendor_id", "amount_usd", "invoice_date", "due_date", "paid_flag",
        name.alias("vendor_name"), "location", "rating",
    )


def collapse_compliance(compliance: DataFrame) -> DataFrame:
    """One row per normalised vendor id, each audit column's maximum taken separately."""
    norm = compliance.withColumn("vendor_id", normalize_key("vendor_id"))
    return collapse_by_max(norm, ["vendor_id"], ["compliance_score", "last_audit_date", "status"])


def summary_prep(finance: DataFrame, compliance: DataFrame) -> DataFrame:
    """Every invoice with its vendor's collapsed compliance standing."""
    c = collapse_compliance(compliance).withColumn("ingestion_type", F.lit("vendor_compliance"))
    return finance.join(c, on="vendor_id", how="left").select(*SUMMARY_PREP_COLUMNS)


def finance_with_registry(finance: DataFrame, registry: DataFrame) -> DataFrame:
    """Every invoice with registry attributes (exact vendor id match) and a new fingerprint."""
    r = registry.select(*REGISTRY_COLUMNS)
    joined = finance.select(*FINANCE_VENDOR_COLUMNS).join(r, on="vendor_id", how="left")
    return joined.select(*FINANCE_REGISTRY_COLUMNS).withColumn(
        "hashstring", row_fingerprint(FINANCE_REGISTRY_COLUMNS)
    )


# --- registry -----------------------------------------------------------------------------

def prepare_registry(
    validated: DataFrame, run_id: str, run_time: _dt.datetime | None = None,
    source_tag: str = REGISTRY_SOURCE_TAG,
) -> DataFrame:
    """The registry dataflow: rename two columns, reduce the date to its year, stamp the run."""
    shaped = validated.select(
        "vendor_id", "industry", "headquarters",
        F.col("on_watchlist").alias("onwatchlist"),
        extract_year("registration_date").alias("registrationdate"),
        "tier",
    )
    return stamp_run(shaped, run_id, source_tag, run_time)


def clean_registry(prepared: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """One row per vendor id: business columns only, NULL ids dropped, exact repeats once;
    fails when one id still has differing rows."""
    rows = prepared.select(*REGISTRY_COLUMNS).dropna(subset=["vendor_id"])
    unique = distinct_or_fail(rows, ["vendor_id"], "registry rows")
    return unique.withColumn("hashstring", row_fingerprint(REGISTRY_COLUMNS)).withColumn(
        "ingestion_timestamp", timestamp_literal(as_utc(run_time))
    )


# --- compliance ---------------------------------------------------------------------------

def clean_compliance(bronze: DataFrame) -> DataFrame:
    """Normalised vendor id, numeric score, parsed audit date; status text unchanged."""
    date = F.col("last_audit_date")
    if dict(bronze.dtypes).get("last_audit_date") == "string":
        date = parse_iso_date(date)
    return bronze.select(
        normalize_key("vendor_id").alias("vendor_id"),
        F.col("compliance_score").cast("double").alias("compliance_score"),
        date.cast("date").alias("last_audit_date"),
        "status",
    )


# --- inventory and shipments --------------------------------------------------------------

def assign_items(inventory: DataFrame, item_vendor: DataFrame,
                 default_vendor: str = DEFAULT_ITEM_VENDOR) -> DataFrame:
    """Inventory rows with the vendor supplying each item, or the default vendor."""
    m = item_vendor.select("item_id", F.col("vendor_id").alias("__vendor"))
    return inventory.join(m, on="item_id", how="left").withColumn(
        "vendor_id", F.coalesce(F.col("__vendor"), F.lit(default_vendor))
    ).drop("__vendor")


def unique_items(inventory: DataFrame) -> DataFrame:
    """Exact repeated inventory rows once, whichever files they came in; fails when one item id
    has differing rows."""
    if "source_file" in inventory.columns:
        own = [name for name in inventory.columns if name != "source_file"]
        first = inventory.groupBy(*own).agg(F.min("source_file").alias("source_file"))
        inventory = first.select(inventory.columns)
    return distinct_or_fail(inventory, ["item_id"], "inventory rows")


def current_shipments(shipments: DataFrame) -> DataFrame:
    """Each shipment's latest-landed row (ties: greatest status text)."""
    return pick_per_key(shipments, ["shipment_id"], ["landed_at", "status"])


def vendor_details(vendors: DataFrame) -> DataFrame:
    return vendors.select("vendor_id", F.col("name").alias("vendor_name"), "location", "rating")


def inventory_shipments(
    inventory: DataFrame, shipments: DataFrame, vendors: DataFrame, item_vendor: DataFrame
) -> DataFrame:
    """Each vendor's items paired with each of its shipments (equal vendor ids), with vendor
    details and the backfilled shipment date."""
    items = assign_items(unique_items(inventory), item_vendor).select(
        "vendor_id", "item_id", "item_name", "quantity_on_hand", "reorder_level", "last_updated"
    )
    ships = backfill_date(current_shipments(shipments)).select(
        "vendor_id", "shipment_id", "ship_date", "shipment_date", "destination", "status"
    )
    # A vendor may hold a large share of all pairs. How many tasks it needs is found on the raw
    # feeds' key columns.
    spread = key_spread(shipments, assign_items(inventory, item_vendor), "vendor_id")
    paired = salted_join(ships, items, "vendor_id", spread_by="shipment_id", how="inner", spread=spread)
    return paired.join(vendor_details(vendors), on="vendor_id", how="left").select(
        *INVENTORY_SHIPMENT_COLUMNS
    )


def shipment_detail(
    shipments: DataFrame, inventory: DataFrame, vendors: DataFrame, item_vendor: DataFrame
) -> DataFrame:
    """Every shipment with each item of its vendor, or one row without item if there is none."""
    items = assign_items(unique_items(inventory), item_vendor).select(
        "vendor_id", "item_id", "item_name",
        F.col("quantity_on_hand").alias("inventory_quantity_on_hand"),
        F.col("reorder_level").alias("inventory_reorder_level"),
        F.col("last_updated").alias("inventory_last_updated"),
    )
    ships = backfill_date(current_shipments(shipments)).select(
        "shipment_id", "vendor_id", "shipment_date",
        F.col("destination").alias("shipment_destination"),
        F.col("status").alias("shipment_status"),
    )
    names = vendors.select("vendor_id", F.col("name").alias("vendor_name"))
    spread = key_spread(shipments, assign_items(inventory, item_vendor), "vendor_id")
    out = salted_join(ships, items, "vendor_id", spread_by="shipment_id", how="left", spread=spread).join(
        names, on="vendor_id", how="left"
    )
    return out.select(*SHIPMENT_DETAIL_COLUMNS)


# --- web forms ----------------------------------------------------------------------------

def parse_web_forms(bronze: DataFrame) -> DataFrame:
    """Parsed submission time; records without id or valid time dropped."""
    parsed = bronze.withColumn("submitted_at", parse_epoch_or_iso("submitted_at", "millis"))
    return parsed.dropna(subset=["submission_id", "submitted_at"])


def clean_web_forms(bronze: DataFrame) -> DataFrame:
    """One row per submission: the latest landed copy (ties: greatest source file)."""
    one = pick_per_key(parse_web_forms(bronze), ["submission_id"], ["landed_at", "source_file"])
    return one.select(*WEB_FORM_COLUMNS)


# --- the same results as SQL (DuckDB, over the landed feeds registered as views) ----------

# Common table expressions: resolved invoices, then one row per invoice id (NULL ids kept).
CLEAN_INVOICES_CTE_SQL = """
resolved AS (
    SELECT m.vendor_id, upper(trim(f.vendor)) AS vendor, f.invoice_id, f.amount_usd,
           CASE WHEN regexp_full_match(f.invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f.invoice_date, '%Y-%m-%d') AS DATE) END AS invoice_date,
           CASE WHEN regexp_full_match(f.due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f.due_date, '%Y-%m-%d') AS DATE) END AS due_date,
           CAST(CASE WHEN f.paid = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS paid_flag,
           f.source_file, 'finances_invoices' AS ingestion_type, f.landed_at
    FROM invoice_feed f JOIN vendor_name_map m ON upper(trim(f.vendor)) = m.vendor
),
hashed AS (
    SELECT *, sha256(concat_ws('||', vendor_id, vendor, coalesce(invoice_id, ''),
        coalesce(CAST(amount_usd AS VARCHAR), ''), coalesce(CAST(invoice_date AS VARCHAR), ''),
        coalesce(CAST(due_date AS VARCHAR), ''), CAST(paid_flag AS VARCHAR),
        source_file, ingestion_type)) AS hashstring
    FROM resolved
),
clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY landed_at DESC, hashstring DESC) AS rn
        FROM hashed)
    WHERE invoice_id IS NULL OR rn = 1
),
finance_vendor AS (
    SELECT c.invoice_id, c.vendor_id, c.amount_usd, c.invoice_date, c.due_date, c.paid_flag,
           c.vendor AS vendor_name, v.location, v.rating
    FROM clean c LEFT JOIN vendor_master v ON upper(trim(v.vendor_id)) = upper(trim(c.vendor_id))
)"""

# Shipment date backfill: 2025-06-01 plus (first 8 hex digits of md5(shipment_id)) mod 15 days.
SHIPMENT_DATE_SQL = (
    "DATE '2025-06-01' + CAST(CAST('0x' || substr(md5(shipment_id), 1, 8) AS BIGINT) % 15 AS INTEGER)"
)

# Each shipment's latest-landed row (ties: greatest status).
CURRENT_SHIPMENTS_CTE_SQL = """
current_shipments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id
                                     ORDER BY landed_at DESC, status DESC NULLS LAST) AS rn
        FROM shipment_feed)
    WHERE rn = 1
),
items AS (
    SELECT coalesce(m.vendor_id, 'V0000000000') AS vendor_id, i.*
    FROM (SELECT DISTINCT * FROM inventory_feed) i LEFT JOIN item_vendor_map m ON m.item_id = i.item_id
)"""

FINANCE_WITH_VENDOR_SQL = f"""
WITH {CLEAN_INVOICES_CTE_SQL}
SELECT * FROM finance_vendor
"""

SUMMARY_PREP_SQL = f"""
WITH {CLEAN_INVOICES_CTE_SQL},
audits AS (
    SELECT upper(trim(vendor_id)) AS vendor_id, max(compliance_score) AS compliance_score,
           max(last_audit_date) AS last_audit_date, max(status) AS status
    FROM compliance_audits GROUP BY 1
)
SELECT f.*, a.compliance_score, a.last_audit_date, a.status,
       CASE WHEN a.vendor_id IS NOT NULL THEN 'vendor_compliance' END AS ingestion_type
FROM finance_vendor f LEFT JOIN audits a ON a.vendor_id = f.vendor_id
"""

COMPLIANCE_CLEAN_SQL = """
SELECT upper(trim(vendor_id)) AS vendor_id, CAST(compliance_score AS DOUBLE) AS compliance_score,
       last_audit_date, status
FROM compliance_audits
"""

INVENTORY_SHIPMENTS_SQL = f"""
WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT i.vendor_id, i.item_id, i.item_name, i.quantity_on_hand, i.reorder_level, i.last_updated,
       s.shipment_id, s.ship_date, {SHIPMENT_DATE_SQL} AS shipment_date, s.destination, s.status,
       v.name AS vendor_name, v.location, v.rating
FROM items i JOIN current_shipments s ON s.vendor_id = i.vendor_id
LEFT JOIN vendor_master v ON v.vendor_id = i.vendor_id
"""

SHIPMENT_DETAIL_SQL = f"""
WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT s.shipment_id, s.vendor_id, v.name AS vendor_name, {SHIPMENT_DATE_SQL} AS shipment_date,
       s.destination AS shipment_destination, s.status AS shipment_status, i.item_id, i.item_name,
       i.quantity_on_hand AS inventory_quantity_on_hand, i.reorder_level AS inventory_reorder_level,
       i.last_updated AS inventory_last_updated
FROM current_shipments s LEFT JOIN items i ON i.vendor_id = s.vendor_id
LEFT JOIN vendor_master v ON v.vendor_id = s.vendor_id
"""

WEB_FORMS_CLEAN_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(submitted_at, '[0-9]+') THEN epoch_ms(CAST(submitted_at AS BIGINT))
                   WHEN contains(submitted_at, 'T')
                   THEN CAST(try_cast(submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS ts
    FROM web_form_submissions
)
SELECT submission_id, full_name, email, phone, address, comments, ts AS submitted_at, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY landed_at DESC, source_file DESC) AS rn
      FROM parsed WHERE submission_id IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""

# Clean invoice rows without their load time (the fingerprint of amounts of 1e7 and more is
# spelled differently by DuckDB and Spark, so compare it only below that).
CLEAN_INVOICE_ROWS_SQL = f"""
WITH {CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, vendor, invoice_id, amount_usd, invoice_date, due_date, paid_flag, source_file,
       ingestion_type, hashstring
FROM clean
"""

# Registry rows as the dataflow shapes them, without the run stamps.
REGISTRY_DATAFLOW_ROWS_SQL = """
SELECT vendor_id, industry, headquarters, on_watchlist AS onwatchlist,
       CAST(year(registration_date) AS INTEGER) AS registrationdate, tier
FROM vendor_registry
"""

# The silver registry's business columns: one row per vendor id, NULL ids dropped.
REGISTRY_ROWS_SQL = f"""
SELECT DISTINCT * FROM ({REGISTRY_DATAFLOW_ROWS_SQL}) WHERE vendor_id IS NOT NULL
"""

# Invoices with registry attributes, without their fingerprint.
FINANCE_REGISTRY_ROWS_SQL = f"""
WITH {CLEAN_INVOICES_CTE_SQL}, registry AS ({REGISTRY_ROWS_SQL})
SELECT f.*, r.industry, r.headquarters, r.onwatchlist, r.registrationdate, r.tier
FROM finance_vendor f LEFT JOIN registry r ON r.vendor_id = f.vendor_id
"""
