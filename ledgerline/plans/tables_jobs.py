"""Jobs that exercise the table layer on the landed feeds: run logs, write audits,
partitioned layouts, exports, fingerprints and incremental loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.hashing import key_hash, row_fingerprint
from ledgerline.functions.labels import run_label
from ledgerline.plans import silver
from ledgerline.plans.context import Feeds, RunContext
from ledgerline.plans.flow import VendorFlow
from ledgerline.plans.schemas import VENDOR_MASTER, VENDOR_REGISTRY
from ledgerline.sources.files import read_csv
from ledgerline.sources.validated import read_validated
from ledgerline.tables.audit import recent_writes
from ledgerline.tables.storage import data_files
from ledgerline.tables.upsert import append_unseen
from ledgerline.tables.writer import export_extract, export_parquet, from_folder_text, write_table

RUN_LABEL_TIME = _dt.datetime(2025, 6, 1, 12, 0, 0)


def _later(ctx: RunContext, seconds: int) -> RunContext:
    return ctx.at(ctx.run_time + _dt.timedelta(seconds=seconds))


def repeated_gold_runs(spark: SparkSession, source_dir: str, runs: int) -> DataFrame:
    ctx = RunContext.create(spark, label="gold-runs")
    feeds = Feeds(spark, source_dir)
    flow = None
    for i in range(runs):
        flow = VendorFlow(_later(ctx, i), feeds)
        flow.gold_vendor_summary()
    return flow.run_log()


def run_log_after_two_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold run log after two summary runs: one metrics row per run."""
    return repeated_gold_runs(spark, source_dir, 2)


def newest_first(log: DataFrame, by: str = "run_time") -> DataFrame:
    return log.orderBy(F.col(by).desc())


def run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log after three summary runs, most recent run first."""
    return newest_first(repeated_gold_runs(spark, source_dir, 3))


def invoice_table_writes(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The latest writes to silver.finances_invoices_clean_new after three upserts."""
    ctx = RunContext.create(spark, label="write-audit")
    feeds = Feeds(spark, source_dir)
    for i in range(3):
        VendorFlow(_later(ctx, i), feeds).silver_invoices()
    return recent_writes(ctx.audit.read(), "silver.finances_invoices_clean_new", k)


def registry_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the registry laid out by tier, register it and read it back by name."""
    ctx = RunContext.create(spark, label="registry-by-tier")
    name = ctx.name("silver", "vendor_registry_by_tier")
    write_table(Feeds(spark, source_dir).vendor_registry, ctx.path("silver", "vendor_registry_by_tier"),
                mode="overwrite", partition_by=["tier"], table=name, audit=ctx.audit)
    return from_folder_text(spark.table(name), ["tier"]).select(*VENDOR_REGISTRY.fieldNames())


def inventory_parquet_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the inventory feed as one Snappy Parquet file; report files and rows."""
    ctx = RunContext.create(spark, label="inventory-export")
    path = ctx.path("exports", "inventory")
    export_parquet(Feeds(spark, source_dir).inventory_feed, path, files=1)
    rows = spark.read.parquet(path).count()
    return spark.range(1).select(
        F.lit(len(data_files(spark, path))).cast("bigint").alias("data_files"),
        F.lit(rows).cast("bigint").alias("rows"),
    )


def vendor_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export at most 100 vendor rows as headered CSV and read the export back."""
    ctx = RunContext.create(spark, label="vendor-extract")
    path = ctx.path("exports", "vendors_csv")
    export_extract(Feeds(spark, source_dir).vendor_master, path, "csv", limit=100)
    return read_csv(spark, path, schema=VENDOR_MASTER)


def validated_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry drop, read only if it matches its declared schema."""
    feeds = Feeds(spark, source_dir)
    return read_validated(spark, feeds.path("vendor_registry"), VENDOR_REGISTRY)


def vendor_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor row's change-detection fingerprint."""
    vm = Feeds(spark, source_dir).vendor_master
    return vm.select("vendor_id", row_fingerprint(vm.columns).alias("hashstring"))


def audit_key_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy key hashes of the audits (NULL values skipped)."""
    ca = Feeds(spark, source_dir).compliance_audits
    cols = ["vendor_id", "last_audit_date", "status"]
    return ca.select(*cols, key_hash(cols).alias("key_hash"))


def registry_run_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run label on every registry dataflow row, for a fixed run time and id."""
    validated = validated_registry(spark, source_dir)
    prepared = silver.prepare_registry(validated, "debug_test", RUN_LABEL_TIME)
    return prepared.select("vendor_id", run_label("debug_test", RUN_LABEL_TIME).alias("run_label"))


def registry_loaded_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the registry twice into an empty table, adding only unseen key hashes."""
    ctx = RunContext.create(spark, label="registry-incremental")
    path = ctx.path("silver", "vendor_registry_incremental")
    registry = Feeds(spark, source_dir).vendor_registry
    for _ in range(2):
        append_unseen(registry, path, ["vendor_id"], table=ctx.name("silver", "vendor_registry_incremental"),
                      audit=ctx.audit)
    return spark.read.parquet(path).select(*VENDOR_REGISTRY.fieldNames(), "hashstring")


# --- the same results as SQL (DuckDB, over the landed feeds registered as views) ----------

VENDOR_FINGERPRINTS_SQL = """
SELECT vendor_id,
       sha256(concat_ws('||', coalesce(vendor_id, ''), coalesce(name, ''), coalesce(contact_email, ''),
                        coalesce(location, ''), coalesce(CAST(rating AS VARCHAR), ''),
                        coalesce(registration_date, ''), coalesce(CAST(is_active AS VARCHAR), ''))) AS hashstring
FROM vendor_master
"""

AUDIT_KEY_HASHES_SQL = """
SELECT vendor_id, last_audit_date, status,
       sha256(concat_ws('||', vendor_id, CAST(last_audit_date AS VARCHAR), status)) AS key_hash
FROM compliance_audits
"""

REGISTRY_RUN_LABELS_SQL = """
SELECT vendor_id, '2025-06-01 12:00:00-debug_test' AS run_label FROM vendor_registry
"""

VALIDATED_REGISTRY_SQL = """
SELECT vendor_id, industry, headquarters, on_watchlist, registration_date, tier FROM vendor_registry
"""
