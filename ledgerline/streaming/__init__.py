"""Structured Streaming loads of landed feed files.

Each stream reads a landing folder of feed files (Parquet, one file per landing file name)
with a checkpoint, so a restart skips files already committed. Files are taken oldest first;
``files_per_batch`` bounds a micro-batch, and results do not depend on how files are grouped.
"""

from ledgerline.streaming.bronze import land_new_files
from ledgerline.streaming.daily_totals import daily_invoice_totals
from ledgerline.streaming.invoices import stream_invoice_upserts
from ledgerline.streaming.shipments import stream_shipment_status
from ledgerline.streaming.web_forms import stream_web_form_appends

__all__ = [
    "daily_invoice_totals",
    "land_new_files",
    "stream_invoice_upserts",
    "stream_shipment_status",
    "stream_web_form_appends",
]
