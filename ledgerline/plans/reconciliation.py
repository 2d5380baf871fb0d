"""What became of every delivered row.

For each landing file: how many rows it delivered, how many of them silver holds, how many it
refused for their own values, and how many gave way to another row of the same id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import silver
from ledgerline.plans.flow import VendorFlow

COUNTS = ("delivered", "accepted", "kept")


def reconcile(feed: str, delivered: DataFrame, accepted: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per ``source_file`` of ``feed``. ``accepted`` holds the delivered rows that pass the
    rules for single rows, ``kept`` those in the final table; all three have ``source_file``.

    In every row ``delivered = kept + rejected + replaced``. A missing file name is a file of its own.
    """
    counted = [
        rows.groupBy("source_file").agg(*[F.count(F.lit(1) if c == name else F.lit(None)).alias(c) for c in COUNTS])
        for name, rows in zip(COUNTS, (delivered, accepted, kept), strict=True)
    ]
    # Added up instead of joined, so that missing names meet too.
    files = reduce(DataFrame.unionByName, counted).groupBy("source_file").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return files.select(
        F.lit(feed).alias("feed"), "source_file", "delivered", "kept",
        (F.col("delivered") - F.col("accepted")).alias("rejected"),
        (F.col("accepted") - F.col("kept")).alias("replaced"),
    )


def reconcile_deliveries(flow: VendorFlow) -> DataFrame:
    """Invoices and web forms, followed from their files into silver."""
    invoices, forms = flow.bronze("invoice_feed"), flow.bronze("web_form_submissions")
    resolved = silver.resolve_invoices(invoices, flow.feeds.vendor_name_map)
    return reconcile("invoice_feed", invoices, resolved, flow.silver_invoices()).unionByName(
        reconcile("web_form_submissions", forms, silver.parse_web_forms(forms), flow.silver_web_forms())
    )


def reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill both silver tables from the feeds in ``source_dir`` and account for every delivered row."""
    return reconcile_deliveries(VendorFlow.fresh(spark, source_dir, "reconciliation"))
