"""The vendor flow: bronze, silver and gold stages persisted to one warehouse.

``VendorFlow`` runs each stage at most once and hands later stages the stored table (as the
stages exchange data only through tables). With ``land_bronze=True`` the feeds are first
landed in bronze tables; otherwise silver reads the feeds directly, stamped as bronze would
stamp them, which gives the same rows without the extra copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.backfill import backfill_date
from ledgerline.functions.dates import timestamp_literal
from ledgerline.operators.aggregates import run_metrics
from ledgerline.operators.merge import MergeResult
from ledgerline.plans import gold, silver
from ledgerline.plans.bronze import BRONZE_TABLES, COMPLIANCE_REQUIRED, COMPLIANCE_TABLE, ingest, ingest_feed
from ledgerline.plans.context import Feeds, RunContext
from ledgerline.plans.schemas import VENDOR_REGISTRY
from ledgerline.sources.files import stamp_source
from ledgerline.sources.validated import read_validated
from ledgerline.tables.upsert import write_silver_upsert
from ledgerline.tables.writer import read_partitioned, require_columns, write_table

# Silver upsert tables: name, merge key and the columns their fingerprint covers.
SILVER_UPSERTS = {
    "finances_invoices_clean_new": (["invoice_id"], silver.INVOICE_COLUMNS),
    "finance_with_vendor_info": (["invoice_id"], silver.FINANCE_VENDOR_COLUMNS),
    "vendor_registry_clean": (["vendor_id"], silver.REGISTRY_COLUMNS),
    "finance_with_vendors_enriched": (["invoice_id"], silver.FINANCE_REGISTRY_COLUMNS),
    "final_vendor_summary_prep": (["invoice_id"], silver.SUMMARY_PREP_COLUMNS),
    "inventory_shipments_joined_clean": (["shipment_id", "item_id"], silver.INVENTORY_SHIPMENT_COLUMNS),
    "web_forms_clean": (["submission_id"], silver.WEB_FORM_COLUMNS),
}


class VendorFlow:
    def __init__(self, ctx: RunContext, feeds: Feeds, land_bronze: bool = False):
        self.ctx = ctx
        self.feeds = feeds
        self.land_bronze = land_bronze
        self.merges: dict[str, MergeResult] = {}
        self._done: dict[str, DataFrame] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, source_dir: str, label: str, **kw) -> VendorFlow:
        return cls(RunContext.create(spark, label=label), Feeds(spark, source_dir), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.ctx.spark

    def _once(self, key: str, make: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._done:
            self._done[key] = make()
        return self._done[key]

    def _read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.ctx.path(layer, table))

    # --- bronze -------------------------------------------------------------------------

    def bronze(self, feed: str) -> DataFrame:
        table, label = BRONZE_TABLES[feed]
        if self.land_bronze:
            return self._once(f"bronze.{table}", lambda: ingest_feed(self.ctx, self.feeds, feed))
        return stamp_source(self.feeds.read(feed), label)

    def bronze_compliance(self) -> DataFrame:
        def land() -> DataFrame:
            audits = self.feeds.compliance_audits
            require_columns(audits, COMPLIANCE_REQUIRED)
            return ingest(self.ctx, audits, COMPLIANCE_TABLE, "vendor_compliance", source_file=False)

        if self.land_bronze:
            return self._once(f"bronze.{COMPLIANCE_TABLE}", land)
        return self.feeds.compliance_audits.withColumn("ingestion_type", F.lit("vendor_compliance"))

    def land_all_bronze(self) -> None:
        for feed in BRONZE_TABLES:
            self.bronze(feed)
        self.bronze_compliance()

    # --- silver -------------------------------------------------------------------------

    def _upsert(self, table: str, rows: DataFrame, check_unique: bool = False) -> DataFrame:
        """Merge ``rows`` into a silver table. The transforms already give one row per
        non-NULL key (or, for invoice enrichments, one per master match), so the extra
        duplicate-key scan is off unless asked for."""
        keys, columns = SILVER_UPSERTS[table]
        if "ingestion_timestamp" not in rows.columns:
            rows = rows.withColumn("ingestion_timestamp", timestamp_literal(self.ctx.run_time))
        self.merges[table] = write_silver_upsert(
            rows, self.ctx.path("silver", table), self.ctx.name("silver", table), keys,
            required_columns=columns, audit=self.ctx.audit, check_unique=check_unique,
            mostly_stored=True,  # every run reads its feeds whole
        )
        return self._read("silver", table)

    def silver_invoices(self) -> DataFrame:
        def run() -> DataFrame:
            rows = silver.clean_invoices(
                self.bronze("invoice_feed"), self.feeds.vendor_name_map, self.ctx.run_time
            )
            return self._upsert("finances_invoices_clean_new", rows)

        return self._once("silver.finances_invoices_clean_new", run)

    def silver_finance_vendor(self) -> DataFrame:
        def run() -> DataFrame:
            vendors = self.bronze("vendor_master")
            return self._upsert(
                "finance_with_vendor_info",
                silver.finance_with_vendor(self.silver_invoices(), vendors),
            )

        return self._once("silver.finance_with_vendor_info", run)

    def registry_dataflow(self) -> DataFrame:
        def run() -> DataFrame:
            validated = read_validated(self.spark, self.feeds.path("vendor_registry"), VENDOR_REGISTRY)
            prepared = silver.prepare_registry(validated, self.ctx.run_id, self.ctx.run_time)
            path = self.ctx.path("silver", "registry_adf")
            write_table(prepared, path, mode="overwrite", compression="snappy", staged=True,
                        table=self.ctx.name("silver", "registry_adf"), audit=self.ctx.audit)
            return self.spark.read.parquet(path)

        return self._once("silver.registry_adf", run)

    def silver_registry(self) -> DataFrame:
        def run() -> DataFrame:
            # clean_registry already failed on differing rows per vendor id.
            rows = silver.clean_registry(self.registry_dataflow(), self.ctx.run_time)
            return self._upsert("vendor_registry_clean", rows)

        return self._once("silver.vendor_registry_clean", run)

    def silver_finance_registry(self) -> DataFrame:
        def run() -> DataFrame:
            rows = silver.finance_with_registry(self.silver_finance_vendor(), self.silver_registry())
            return self._upsert("finance_with_vendors_enriched", rows.drop("hashstring"))

        return self._once("silver.finance_with_vendors_enriched", run)

    def silver_compliance(self) -> DataFrame:
        def run() -> DataFrame:
            path = self.ctx.path("silver", "vendor_compliance_clean")
            write_table(silver.clean_compliance(self.bronze_compliance()), path, mode="overwrite",
                        staged=True, table=self.ctx.name("silver", "vendor_compliance_clean"),
                        audit=self.ctx.audit)
            return self.spark.read.parquet(path)

        return self._once("silver.vendor_compliance_clean", run)

    def silver_summary_prep(self) -> DataFrame:
        def run() -> DataFrame:
            rows = silver.summary_prep(self.silver_finance_vendor(), self.bronze_compliance())
            return self._upsert("final_vendor_summary_prep", rows)

        return self._once("silver.final_vendor_summary_prep", run)

    def silver_inventory_shipments(self) -> DataFrame:
        def run() -> DataFrame:
            rows = silver.inventory_shipments(
                self.bronze("inventory_feed"), self.bronze("shipment_feed"),
                self.bronze("vendor_master"), self.feeds.item_vendor_map,
            )
            # Items are unique per item id and shipments per shipment id, so pairs are unique.
            return self._upsert("inventory_shipments_joined_clean", rows)

        return self._once("silver.inventory_shipments_joined_clean", run)

    def silver_shipment_detail(self) -> DataFrame:
        def run() -> DataFrame:
            rows = silver.shipment_detail(
                self.bronze("shipment_feed"), self.bronze("inventory_feed"),
                self.bronze("vendor_master"), self.feeds.item_vendor_map,
            )
            path = self.ctx.path("silver", "shipment_detail")
            write_table(rows, path, mode="overwrite", staged=True,
                        table=self.ctx.name("silver", "shipment_detail"), audit=self.ctx.audit)
            return self.spark.read.parquet(path)

        return self._once("silver.shipment_detail", run)

    def enriched_tables(self) -> dict[str, DataFrame]:
        """Replace the stored inputs of supply jobs: items with their vendor, shipments with a date, and
        the vendor master; each keeps every row and column of its feed."""
        def store(table: str, rows: DataFrame) -> DataFrame:
            path = self.ctx.path("silver", table)
            write_table(rows, path, staged=True, table=self.ctx.name("silver", table), audit=self.ctx.audit)
            return self.spark.read.parquet(path)

        items = silver.assign_items(self.feeds.inventory_feed, self.feeds.item_vendor_map)
        rows = {
            "inventory_enriched": items.select(*self.feeds.inventory_feed.columns, "vendor_id"),
            "shipments_enriched": backfill_date(self.feeds.shipment_feed),
            "vendors_clean": self.feeds.vendor_master,
        }
        return {table: self._once(f"silver.{table}", partial(store, table, df)) for table, df in rows.items()}

    def silver_web_forms(self) -> DataFrame:
        def run() -> DataFrame:
            # One row per submission id by construction.
            rows = silver.clean_web_forms(self.bronze("web_form_submissions"))
            return self._upsert("web_forms_clean", rows)

        return self._once("silver.web_forms_clean", run)

    def run_silver(self) -> None:
        """Every silver table, in lineage order."""
        self.registry_dataflow()
        self.silver_compliance()
        self.silver_invoices()
        self.silver_finance_vendor()
        self.silver_registry()
        self.silver_finance_registry()
        self.silver_summary_prep()
        self.silver_inventory_shipments()
        self.silver_web_forms()

    # --- gold ---------------------------------------------------------------------------

    def gold_vendor_summary(self) -> DataFrame:
        def run() -> DataFrame:
            summary = gold.vendor_summary(
                self.silver_summary_prep(), self.silver_registry(), self.bronze_compliance(),
                self.ctx.run_time,
            )
            path = self.ctx.path("gold", "final_vendor_summary")
            write_table(summary, path, mode="overwrite", partition_by=["tier"], staged=True,
                        table=self.ctx.name("gold", "final_vendor_summary"), audit=self.ctx.audit)
            stored = read_partitioned(self.spark, path, {"tier": summary.schema["tier"].dataType})
            self.log_run(stored)
            return stored.select(*gold.VENDOR_SUMMARY_COLUMNS)

        return self._once("gold.final_vendor_summary", run)

    def log_run(self, summary: DataFrame) -> DataFrame:
        """Append the run's metrics row (computed from the written summary) to the run log."""
        path = self.ctx.path("gold", "final_vendor_summary_runs")
        write_table(run_metrics(summary, self.ctx.run_time), path, mode="append",
                    table=self.ctx.name("gold", "final_vendor_summary_runs"), audit=self.ctx.audit)
        return self.spark.read.parquet(path)

    def run_log(self) -> DataFrame:
        return self._read("gold", "final_vendor_summary_runs")

    def gold_operations_summary(self) -> DataFrame:
        def run() -> DataFrame:
            assigned = silver.assign_items(self.bronze("inventory_feed"), self.feeds.item_vendor_map)
            rows = gold.operations_summary(assigned, self.bronze("shipment_feed"), self.bronze("vendor_master"))
            path = self.ctx.path("gold", "vendor_summary")
            write_table(rows, path, mode="overwrite", staged=True,
                        table=self.ctx.name("gold", "vendor_summary"), audit=self.ctx.audit)
            return self.spark.read.parquet(path)

        return self._once("gold.vendor_summary", run)

    def run_gold(self) -> None:
        self.gold_vendor_summary()
        self.gold_operations_summary()


# Every table a full run writes, in lineage order.
MEDALLION_TABLES: Sequence[str] = (
    "bronze.finances_invoices", "bronze.inventory", "bronze.shipments", "bronze.vendors",
    "bronze.web_forms", "bronze.vendor_compliance",
    "silver.registry_adf", "silver.vendor_compliance_clean", "silver.finances_invoices_clean_new",
    "silver.finance_with_vendor_info", "silver.vendor_registry_clean",
    "silver.finance_with_vendors_enriched", "silver.final_vendor_summary_prep",
    "silver.inventory_shipments_joined_clean", "silver.web_forms_clean",
    "gold.final_vendor_summary", "gold.vendor_summary", "gold.final_vendor_summary_runs",
)
