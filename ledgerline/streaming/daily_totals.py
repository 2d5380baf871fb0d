"""Daily invoice totals by invoice date, with late rows dropped behind a watermark.

The event time is the invoice date (``yyyy-MM-dd``; invalid or NULL dates are dropped). Each
landing file is one step of event time: the watermark for a file is the greatest event date in
all earlier files minus ``delay_days``, and a row dated before its file's watermark is dropped
as late and counted for its date. Spark's built-in watermark advances once per micro-batch and
does not report what it drops, so the watermark is kept here, per file, which also makes the
result independent of how many files a micro-batch holds.

State is the output itself: every micro-batch writes its per-day counts and its files' maxima
into its own ``batch_id`` partition (a replay after a crash overwrites that partition), and the
watermark of the next batch starts from the greatest date recorded so far. A day's totals are
final once the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_iso_date
from ledgerline.plans.schemas import INVOICE_FEED
from ledgerline.streaming.common import read_landing, run_available
from ledgerline.tables.storage import has_data

TOTAL_COLUMNS = ["invoice_day", "rows", "amount", "late_dropped"]


def batch_totals(batch: DataFrame, prior_max_date, delay_days: int = 30) -> DataFrame:
    """Per-day kept rows, kept amount and late rows of one micro-batch, plus the batch's
    greatest event date (``batch_max``). ``prior_max_date`` is a date Column (or NULL)."""
    dated = batch.select(
        "source_file", "amount_usd", parse_iso_date("invoice_date").alias("invoice_day")
    ).filter(F.col("invoice_day").isNotNull())
    per_file = dated.groupBy("source_file").agg(F.max("invoice_day").alias("file_max"))
    # Greatest event date of every earlier file in this batch (files in landing order); the
    # window runs over one row per file, not per invoice.
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select(
        "source_file", "file_max",
        F.date_sub(F.greatest(F.max("file_max").over(earlier), prior_max_date), delay_days).alias("watermark"),
    )
    # One row per landing file of the batch: broadcast once its size is proven.
    judged = dated.join(marks.select("source_file", "watermark"), "source_file")
    late = F.col("watermark").isNotNull() & (F.col("invoice_day") < F.col("watermark"))
    totals = judged.groupBy("invoice_day").agg(
        F.count_if(~late).alias("rows"),
        F.coalesce(F.sum(F.when(~late, F.col("amount_usd"))), F.lit(0.0)).alias("amount"),
        F.count_if(late).alias("late_dropped"),
    )
    return totals, marks.agg(F.max("file_max").alias("batch_max"))


def daily_invoice_totals(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    *, delay_days: int = 30, files_per_batch: int | None = 500,
) -> None:
    """Fold every invoice file not yet committed into the daily totals, then stop."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        prior_date = None
        if has_data(spark, target):
            earlier = spark.read.parquet(target).filter(F.col("batch_id") < batch_id)
            prior_date = earlier.agg(F.max("batch_max")).first()[0]
        totals, batch_max = batch_totals(batch, F.lit(prior_date).cast("date"), delay_days)
        this_max = batch_max.first()[0]
        known = [d for d in (prior_date, this_max) if d is not None]
        running = max(known) if known else None
        out = totals.withColumns(
            {"batch_max": F.lit(running).cast("date"), "batch_id": F.lit(batch_id)}
        )
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    query = (
        read_landing(spark, landing, INVOICE_FEED, files_per_batch)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{checkpoint}/source")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def final_totals(spark: SparkSession, target: str) -> DataFrame:
    """One row per invoice day across all micro-batches."""
    return (
        spark.read.parquet(target)
        .groupBy("invoice_day")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("amount").alias("amount"),
            F.sum("late_dropped").cast("bigint").alias("late_dropped"),
        )
    )
