"""Current status of every shipment, kept as streaming state.

A stateful aggregation keeps, per shipment id, the row with the latest landing time (ties:
greatest status text, then delivered true over false over NULL) and the number of rows seen.
Updated keys of each micro-batch are merged into the status table; the state lives in the
checkpoint, so a restart continues where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.schemas import SHIPMENT_FEED
from ledgerline.streaming.common import read_landing, run_available
from ledgerline.tables.upsert import upsert_table

STATUS_COLUMNS = ["shipment_id", "vendor_id", "status", "delivered", "last_landed", "versions"]


def current_status(shipments: DataFrame) -> DataFrame:
    """Per shipment id: the winning row's vendor, status and delivered flag, its landing time
    and the number of rows seen. Works on batch and streaming frames alike."""
    order = F.struct("landed_at", "status", "delivered")
    row = F.struct("vendor_id", "status", "delivered", "landed_at")
    return (
        shipments.groupBy("shipment_id")
        .agg(F.max_by(row, order).alias("__r"), F.count(F.lit(1)).alias("versions"))
        .select(
            "shipment_id", "__r.vendor_id", "__r.status", "__r.delivered",
            F.col("__r.landed_at").alias("last_landed"), "versions",
        )
    )


def stream_shipment_status(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    *, table: str | None = None, files_per_batch: int | None = 500,
) -> None:
    """Fold every shipment file not yet committed into the status table, then stop."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Merging updated keys is idempotent, so a replayed batch writes the same rows.
        upsert_table(batch.select(*STATUS_COLUMNS), target, ["shipment_id"], hash_col=None,
                     table=table, check_unique=False)

    query = (
        current_status(read_landing(spark, landing, SHIPMENT_FEED, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
