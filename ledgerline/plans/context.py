"""Where a run reads its feeds, where it writes, and the one clock all its stages share."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.schemas import FEEDS
from ledgerline.session import as_utc, run_folder
from ledgerline.sources.deliveries import read_deliveries
from ledgerline.sources.files import read_json
from ledgerline.sources.jdbc import read_jdbc
from ledgerline.tables.audit import WriteAudit
from ledgerline.tables.storage import Warehouse

DEFAULT_RUN_ID = "debug_test"
CSV_DELIVERIES = ("invoice_feed", "shipment_feed", "inventory_feed", "vendor_master")


@dataclass
class Feeds:
    """Landed feeds in a folder, one ``<name>.parquet`` each, read with declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(FEEDS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return self.read(name)
        raise AttributeError(name)


@dataclass
class RawFeeds(Feeds):
    """Feeds as they are delivered to ``folder``, each as a file or a folder of files under its name.

    Invoices, shipments, inventory and the vendor master are headered CSV, web forms are JSON arrays
    and the registry is Parquet. Audits lie in a database table, read in ranges of their date. The
    tables that assign vendor ids are no deliveries: they are read from ``<lookups>/<name>.parquet``.
    """

    lookups: str
    database_url: str
    audit_table: str
    database_options: dict[str, str] = field(default_factory=dict)
    database_reads: int = 8

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        if name in CSV_DELIVERIES:
            return read_deliveries(self.spark, self.path(name), FEEDS[name])
        if name == "web_form_submissions":
            return read_json(self.spark, self.path(name), multiline=True, schema=FEEDS[name])
        if name == "compliance_audits":
            return read_jdbc(
                self.spark, self.database_url, self.audit_table, partition_column="last_audit_date",
                num_partitions=self.database_reads, properties=self.database_options,
            )
        if name == "vendor_registry":
            return super().read(name)
        return Feeds(self.spark, self.lookups).read(name)


@dataclass
class RunContext:
    """Everything a job run needs besides its inputs."""

    spark: SparkSession
    warehouse: Warehouse
    run_time: _dt.datetime
    run_id: str = DEFAULT_RUN_ID
    audit: WriteAudit | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str | None = None,
        run_time: _dt.datetime | None = None,
        run_id: str = DEFAULT_RUN_ID,
        label: str = "run",
    ) -> RunContext:
        root = root or run_folder(spark, label)
        wh = Warehouse(spark, root)
        return cls(spark, wh, as_utc(run_time), run_id, WriteAudit(spark, wh.audit_path))

    def at(self, run_time: _dt.datetime) -> RunContext:
        """The same storage with another run time (for reruns)."""
        return RunContext(self.spark, self.warehouse, as_utc(run_time), self.run_id, self.audit)

    def path(self, layer: str, table: str) -> str:
        return self.warehouse.path(layer, table)

    def name(self, layer: str, table: str) -> str:
        self.warehouse.ensure_layer(layer)
        return self.warehouse.name(layer, table)
