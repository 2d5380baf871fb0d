"""Invoice files merged into the silver invoice table as they land.

Each micro-batch is cleaned and resolved like the batch job (one row per invoice id within
the batch: latest landed, then greatest fingerprint) and merged by invoice id, replacing rows
whose fingerprint changed. Files are taken in landing order, so after all files the table
equals the batch job's result however files are grouped. A batch whose merge committed is
recorded, and a replay of it after a crash is skipped, so NULL-id rows are inserted once.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import silver
from ledgerline.plans.schemas import INVOICE_FEED
from ledgerline.session import utc_now
from ledgerline.sources.files import stamp_source
from ledgerline.streaming.common import batch_done, mark_batch, read_landing, run_available
from ledgerline.tables.upsert import write_silver_upsert


def stream_invoice_upserts(
    spark: SparkSession,
    landing: str,
    vendor_map: DataFrame,
    target: str,
    checkpoint: str,
    *,
    table: str | None = None,
    files_per_batch: int | None = 500,
    clock=utc_now,
) -> None:
    """Process every invoice file not yet committed in ``checkpoint``, then stop."""
    markers = f"{checkpoint}/merged_batches"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, markers, batch_id):
            return
        bronze = stamp_source(batch, "finances_invoices")
        rows = silver.clean_invoices(bronze, vendor_map, clock())
        write_silver_upsert(rows, target, table, ["invoice_id"],
                            required_columns=silver.INVOICE_COLUMNS, check_unique=False)
        mark_batch(spark, markers, batch_id)

    query = (
        read_landing(spark, landing, INVOICE_FEED, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/source")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
