"""The vendor registry kept from quarterly vendor files: each adds the vendors that are not there yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.hashing import key_hash
from ledgerline.plans.context import RunContext
from ledgerline.plans.schemas import VENDOR_FILE
from ledgerline.sources.files import file_name, read_csv
from ledgerline.tables.storage import data_files, has_data
from ledgerline.tables.upsert import append_unseen
from ledgerline.tables.writer import read_partitioned

TABLE = "vendor_registry_from_files"
KEY = ["vendor_id", "vendor_name"]
COLUMNS = [*VENDOR_FILE.fieldNames(), "source_file", "hashstring"]


def delivered_files(ctx: RunContext, folder: str) -> list[str]:
    """The vendor files in ``folder``, oldest first: their names sort in landing order."""
    return sorted(data_files(ctx.spark, folder), key=lambda path: path.rpartition("/")[2])


def read_vendor_file(ctx: RunContext, path: str) -> DataFrame:
    """The rows of one file as delivered, empty text and NULL told apart, with the file's name."""
    rows = read_csv(ctx.spark, path, schema=VENDOR_FILE, empty_text=True)
    return rows.select("*", file_name().alias("source_file"))


def stored_vendors(ctx: RunContext) -> DataFrame:
    """The registry as loaded so far, without rows before the first load."""
    path = ctx.path("silver", TABLE)
    if not has_data(ctx.spark, path):
        return ctx.spark.createDataFrame([], ", ".join(f"{name} string" for name in COLUMNS))
    return read_partitioned(ctx.spark, path, {"vendor_type": StringType()}).select(*COLUMNS)


def load_vendor_file(ctx: RunContext, path: str) -> int:
    """Add the vendors of one file whose id and name are not in the registry yet; returns how many.
    Stored rows never change. The table is laid out by vendor type and registered by name."""
    return append_unseen(
        read_vendor_file(ctx, path), ctx.path("silver", TABLE), KEY,
        table=ctx.name("silver", TABLE), partition_by=["vendor_type"], audit=ctx.audit,
    )


def preview_load(ctx: RunContext, path: str) -> DataFrame:
    """What ``load_vendor_file`` would do with a file, per vendor type, without writing anything: rows
    delivered, would_add and already_known, and target_rows, the size of the whole registry."""
    stored = stored_vendors(ctx)
    known = stored.select("hashstring").distinct().withColumn("known", F.lit(True))
    rows = read_vendor_file(ctx, path).withColumn("hashstring", key_hash(KEY)).join(known, "hashstring", "left")
    return rows.groupBy("vendor_type").agg(
        F.count("*").alias("delivered"),
        F.count_if(F.col("known").isNull()).alias("would_add"),
        F.count_if("known").alias("already_known"),
        F.lit(stored.count()).cast("bigint").alias("target_rows"),
    )
