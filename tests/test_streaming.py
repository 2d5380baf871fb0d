"""Streams over small made-up landing files: watermark drops, first-arrival appends, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from ledgerline.plans.schemas import INVOICE_FEED, WEB_FORM_SUBMISSIONS
from ledgerline.streaming.daily_totals import daily_invoice_totals, final_totals
from ledgerline.streaming.web_forms import stream_web_form_appends, written_submissions


def land(spark, folder, name, rows, schema, order):
    """Write one landing file and date it so files are taken in ``order``."""
    part = f"{os.path.dirname(folder)}/parts-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    src = [f for f in os.listdir(part) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    dst = f"{folder}/{name}.parquet"
    os.rename(f"{part}/{src}", dst)
    stamp = time.time() - 100 + order
    os.utime(dst, (stamp, stamp))


def test_daily_totals_drop_rows_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = f"{root}/landing"
    t = dt.datetime(2024, 1, 1)
    # Made-up invoice rows for the test: file 2 raises the watermark to 2024-02-01.
    files = [
        ("invoices_1", [("I1", "A", 10.0, "2024-01-05", None, "Yes", "invoices_1", t)]),
        ("invoices_2", [("I2", "A", 20.0, "2024-03-02", None, "Yes", "invoices_2", t)]),
        ("invoices_3", [("I3", "A", 5.0, "2024-01-31", None, "No", "invoices_3", t),
                        ("I4", "A", 7.0, "2024-02-01", None, "No", "invoices_3", t),
                        ("I5", "A", None, "2024-13-01", None, "No", "invoices_3", t)]),
    ]
    for i, (name, rows) in enumerate(files):
        land(spark, landing, name, rows, INVOICE_FEED, i)
    target = f"{root}/totals"
    # One file per micro-batch and all files in one batch must give the same totals.
    for per_batch, out in ((1, target), (None, f"{root}/totals_one_batch")):
        daily_invoice_totals(spark, landing, out, f"{out}_checkpoint", files_per_batch=per_batch)
        got = {r["invoice_day"]: (r["rows"], r["amount"], r["late_dropped"]) for r in final_totals(spark, out).collect()}
        assert got == {
            dt.date(2024, 1, 5): (1, 10.0, 0),
            dt.date(2024, 3, 2): (1, 20.0, 0),
            dt.date(2024, 1, 31): (0, 0.0, 1),
            dt.date(2024, 2, 1): (1, 7.0, 0),
        }


def test_web_form_appends_keep_the_first_arrival_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = f"{root}/landing"
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)
    # Made-up web-form records for the test; S1 is re-sent a day later with other comments.
    land(spark, landing, "web_forms_1", [
        ("S1", "Ann", "a@example.org", "555-0101", "1 Main St", "1704099600000", "first", "web_forms_1", t1),
        (None, "Bo", "b@example.org", "555-0102", "2 Main St", "1704099600000", "no id", "web_forms_1", t1),
        ("S2", "Cy", "c@example.org", "555-0103", "3 Main St", "unknown", "bad time", "web_forms_1", t1),
    ], WEB_FORM_SUBMISSIONS, 0)
    target, checkpoint = f"{root}/out", f"{root}/checkpoint"
    stream_web_form_appends(spark, landing, target, checkpoint)
    land(spark, landing, "web_forms_2", [
        ("S1", "Ann", "a@example.org", "555-0101", "1 Main St", "1704099600000", "again", "web_forms_2", t2),
        ("S3", "Di", "d@example.org", "555-0104", "4 Main St", "2024-01-02T09:00:00Z", "new", "web_forms_2", t2),
    ], WEB_FORM_SUBMISSIONS, 1)
    stream_web_form_appends(spark, landing, target, checkpoint)
    got = {r["submission_id"]: (r["comments"], r["source_file"]) for r in written_submissions(spark, target).collect()}
    assert got == {"S1": ("first", "web_forms_1"), "S3": ("new", "web_forms_2")}


def test_shipment_status_keeps_state_across_restarts(spark):
    from ledgerline.plans.schemas import SHIPMENT_FEED
    from ledgerline.streaming.shipments import STATUS_COLUMNS, stream_shipment_status

    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing = f"{root}/landing"
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 9)
    # Made-up shipments for the test: SHP1 is re-sent as delivered in the second file.
    land(spark, landing, "shipments_1", [
        ("SHP1", "V1", "1/1/2024", "1/5/2024", "Town", "In Transit", "Carrier", False, "shipments_1", t1),
        ("SHP2", None, "1/1/2024", "1/5/2024", "Town", "Pending", "Carrier", None, "shipments_1", t1),
    ], SHIPMENT_FEED, 0)
    target, checkpoint = f"{root}/status", f"{root}/checkpoint"
    stream_shipment_status(spark, landing, target, checkpoint, table="silver.status_stream_test")
    land(spark, landing, "shipments_2", [
        ("SHP1", "V1", "1/1/2024", "1/5/2024", "Town", "Delivered", "Carrier", True, "shipments_2", t2),
    ], SHIPMENT_FEED, 1)
    stream_shipment_status(spark, landing, target, checkpoint, table="silver.status_stream_test")
    got = {r["shipment_id"]: tuple(r) for r in spark.read.parquet(target).select(*STATUS_COLUMNS).collect()}
    assert got == {
        "SHP1": ("SHP1", "V1", "Delivered", True, t2, 2),
        "SHP2": ("SHP2", None, "Pending", None, t1, 1),
    }
