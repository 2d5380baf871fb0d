"""Bronze: land each raw feed unchanged, stamped with provenance, replacing the table.

Every feed keeps its columns, types and values byte for byte; rows are never filtered,
trimmed or deduplicated here. ``source_file`` is the landing file name the feed carries, or
the name of the file a row was read from; ``ingestion_type`` labels the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.context import Feeds, RunContext
from ledgerline.plans.schemas import INVOICE_FEED
from ledgerline.sources.deliveries import read_deliveries
from ledgerline.sources.files import read_csv, read_json, stamp_source
from ledgerline.sources.jdbc import read_jdbc
from ledgerline.tables.storage import remove_own, sibling
from ledgerline.tables.writer import read_table, require_columns, stage, write_table

# Bronze table name and ingestion label of each landed feed.
BRONZE_TABLES = {
    "invoice_feed": ("finances_invoices", "finances_invoices"),
    "inventory_feed": ("inventory", "inventory"),
    "shipment_feed": ("shipments", "shipments"),
    "vendor_master": ("vendors", "vendors"),
    "web_form_submissions": ("web_forms", "web_forms"),
}
COMPLIANCE_TABLE = "vendor_compliance"
COMPLIANCE_REQUIRED = ("vendor_id", "compliance_score", "last_audit_date", "status")


def ingest(ctx: RunContext, df: DataFrame, table: str, label: str,
           source_file: bool = True) -> DataFrame:
    """Stamp provenance, overwrite ``bronze.<table>`` and register it; returns the table."""
    stamped = stamp_source(df, label, source_file)
    path = ctx.path("bronze", table)
    write_table(stamped, path, mode="overwrite", staged=True, table=ctx.name("bronze", table),
                audit=ctx.audit)
    return read_table(ctx.spark, path)


def ingest_csv(ctx: RunContext, path: str, table: str, label: str,
               schema=None) -> DataFrame:
    """Land a headered CSV feed (types inferred unless ``schema`` is given)."""
    return ingest(ctx, read_csv(ctx.spark, path, schema=schema), table, label)


def ingest_json(ctx: RunContext, path: str, table: str, label: str,
                multiline: bool = True, schema=None) -> DataFrame:
    """Land JSON records (by default documents holding one top-level array each)."""
    return ingest(ctx, read_json(ctx.spark, path, multiline=multiline, schema=schema), table, label)


def ingest_feed(ctx: RunContext, feeds: Feeds, feed: str) -> DataFrame:
    table, label = BRONZE_TABLES[feed]
    return ingest(ctx, feeds.read(feed), table, label)


def land_drifting_invoices(ctx: RunContext, path: str) -> DataFrame:
    """Land invoice CSV files whose columns drift. No file is refused: what does not fit the feed's
    columns and types is kept as text in ``rescued`` (see ``sources.deliveries``)."""
    rows = read_deliveries(ctx.spark, path, INVOICE_FEED, rescued="rescued")
    table, label = BRONZE_TABLES["invoice_feed"]
    return ingest(ctx, rows, table, label).select(*rows.columns)


def ingest_database_table(
    ctx: RunContext,
    url: str,
    db_table: str,
    *,
    required: Sequence[str] = COMPLIANCE_REQUIRED,
    table: str = COMPLIANCE_TABLE,
    label: str = "vendor_compliance",
    properties: dict[str, str] | None = None,
    partition: dict | None = None,
) -> DataFrame:
    """Pull a whole database table into bronze.

    The rows are staged once as Parquet, so the checks and the write below do not query the
    database again; every missing required column is named before anything is written.
    There is no ``source_file`` for database rows.
    """
    raw = read_jdbc(ctx.spark, url, db_table, properties=properties, **(partition or {}))
    snapshot = sibling(ctx.path("bronze", table), "snapshot")
    staged = stage(raw, snapshot)
    try:
        require_columns(staged, required)
        landed = ingest(ctx, staged, table, label, source_file=False)
    finally:
        remove_own(ctx.spark, snapshot)
    return landed


def land_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Land one feed of ``source_dir`` in a fresh warehouse and return the bronze table."""
    ctx = RunContext.create(spark, label=f"bronze-{BRONZE_TABLES[feed][0]}")
    return ingest_feed(ctx, Feeds(spark, source_dir), feed)


def load_bronze_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the invoice feed in bronze.finances_invoices and return the table."""
    return land_feed(spark, source_dir, "invoice_feed")


def load_bronze_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the inventory snapshot in bronze.inventory and return the table."""
    return land_feed(spark, source_dir, "inventory_feed")


def load_bronze_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the shipment feed in bronze.shipments and return the table."""
    return land_feed(spark, source_dir, "shipment_feed")


def load_bronze_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the vendor master in bronze.vendors and return the table."""
    return land_feed(spark, source_dir, "vendor_master")


def load_bronze_web_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the web-form records in bronze.web_forms and return the table."""
    return land_feed(spark, source_dir, "web_form_submissions")


# --- the same results as SQL (DuckDB, over the landed feeds registered as views) ----------

BRONZE_INVOICES_SQL = """
SELECT invoice_id, vendor, amount_usd, invoice_date, due_date, paid, source_file,
       CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at, 'finances_invoices' AS ingestion_type
FROM invoice_feed
"""

BRONZE_SHIPMENTS_SQL = """
SELECT shipment_id, vendor_id, ship_date, expected_delivery_date, destination, status, carrier,
       delivered, source_file, CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at,
       'shipments' AS ingestion_type
FROM shipment_feed
"""

BRONZE_WEB_FORMS_SQL = """
SELECT submission_id, full_name, email, phone, address, submitted_at, comments, source_file,
       CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at, 'web_forms' AS ingestion_type
FROM web_form_submissions
"""
