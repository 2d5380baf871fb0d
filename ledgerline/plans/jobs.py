"""Job entry points: each takes a Spark session and the folder of landed feeds, runs one job
against a fresh warehouse under the session's storage root and returns its table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import gold, silver
from ledgerline.plans.flow import VendorFlow


def silver_invoices_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, resolve and upsert invoices into silver.finances_invoices_clean_new."""
    return VendorFlow.fresh(spark, source_dir, "silver-invoices").silver_invoices()


def finance_vendor_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices with vendor master attributes, upserted into silver.finance_with_vendor_info."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-finance-vendor")
    return flow.silver_finance_vendor().select(*silver.FINANCE_VENDOR_COLUMNS)


def finance_registry_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices with registry attributes, upserted into silver.finance_with_vendors_enriched."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-finance-registry")
    return flow.silver_finance_registry().select(*silver.FINANCE_REGISTRY_COLUMNS, "hashstring")


def summary_prep_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices with collapsed compliance standing, upserted into silver.final_vendor_summary_prep."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-summary-prep")
    return flow.silver_summary_prep().select(*silver.SUMMARY_PREP_COLUMNS)


def registry_dataflow_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, reshape and stamp the registry drop; written as Snappy Parquet."""
    return VendorFlow.fresh(spark, source_dir, "registry-dataflow").registry_dataflow()


def registry_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared registry upserted into silver.vendor_registry_clean, one row per vendor."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-registry")
    return flow.silver_registry().select(*silver.REGISTRY_COLUMNS, "hashstring", "ingestion_timestamp")


def compliance_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised compliance audits in silver.vendor_compliance_clean."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-compliance")
    return flow.silver_compliance().select(*silver.COMPLIANCE_COLUMNS)


def inventory_shipments_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's items paired with its shipments, upserted into
    silver.inventory_shipments_joined_clean."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-inventory-shipments")
    return flow.silver_inventory_shipments().select(*silver.INVENTORY_SHIPMENT_COLUMNS)


def shipment_detail_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shipment with its vendor's items, in silver.shipment_detail."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-shipment-detail")
    return flow.silver_shipment_detail().select(*silver.SHIPMENT_DETAIL_COLUMNS)


def enriched_tables_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids in the stored tables inventory_enriched, shipments_enriched and vendors_clean, one row
    per stored row."""
    ids = {"inventory_enriched": "item_id", "shipments_enriched": "shipment_id", "vendors_clean": "vendor_id"}
    tables = VendorFlow.fresh(spark, source_dir, "silver-enriched").enriched_tables()
    dates = {"shipments_enriched": F.col("shipment_date")}
    rows = [
        table.select(
            F.lit(name).alias("table_name"), F.col(ids[name]).alias("record_id"), "vendor_id",
            dates.get(name, F.lit(None)).cast("date").alias("shipment_date"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def web_forms_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid web-form submissions, one per id, upserted into silver.web_forms_clean."""
    flow = VendorFlow.fresh(spark, source_dir, "silver-web-forms")
    return flow.silver_web_forms().select(*silver.WEB_FORM_COLUMNS)


def vendor_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship gold.final_vendor_summary (laid out by tier), plus one run-log row."""
    return VendorFlow.fresh(spark, source_dir, "gold-vendor-summary").gold_vendor_summary()


def operations_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory, low-stock and shipment totals per vendor in gold.vendor_summary."""
    flow = VendorFlow.fresh(spark, source_dir, "gold-operations-summary")
    return flow.gold_operations_summary().select(*gold.OPERATIONS_COLUMNS)
