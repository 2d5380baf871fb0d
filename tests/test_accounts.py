"""Accounts of delivered rows, stored supply tables and web forms without personal data."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

from pyspark.sql import functions as F

from ledgerline.plans import jobs, reconciliation, sharing
from ledgerline.plans.context import Feeds


def test_every_delivered_row_is_accounted_for(spark, sf0001, odd):
    for folder in (sf0001, odd):
        found = reconciliation.reconciliation_report(spark, folder)
        feeds = Feeds(spark, folder)
        known = {row.vendor for row in feeds.vendor_name_map.collect()}
        expected, versions = {}, {}
        for row in feeds.invoice_feed.collect():
            count = expected.setdefault(("invoice_feed", row.source_file), [0, 0])
            count[0] += 1
            if row.vendor is None or row.vendor.strip(" ").upper() not in known:
                count[1] += 1
            elif row.invoice_id is not None:
                versions.setdefault(row.invoice_id, []).append(row)
        rows = {(r.feed, r.source_file): r for r in found.collect()}
        assert all(r.delivered == r.kept + r.rejected + r.replaced and r.replaced >= 0 for r in rows.values())
        assert {key: [r.delivered, r.rejected] for key, r in rows.items() if key[0] == "invoice_feed"} == expected
        replaced = sum(len(v) - 1 for v in versions.values())
        assert sum(r.replaced for key, r in rows.items() if key[0] == "invoice_feed") == replaced > 0
        assert sum(r.delivered for key, r in rows.items() if key[0] != "invoice_feed") == feeds.web_form_submissions.count()


def test_missing_file_names_are_a_file_of_their_own(spark):
    schema = "source_file string"
    delivered = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], schema)
    accepted, kept = spark.createDataFrame([("a",), (None,), (None,)], schema), spark.createDataFrame([(None,)], schema)
    found = reconciliation.reconcile("f", delivered, accepted, kept)
    assert {tuple(r) for r in found.collect()} == {("f", "a", 2, 0, 1, 1), ("f", None, 2, 1, 0, 1), ("f", "b", 1, 0, 1, 0)}


def test_enriched_tables_keep_every_row(spark, odd):
    found, feeds = jobs.enriched_tables_report(spark, odd), Feeds(spark, odd)
    counts = {r.table_name: r["count"] for r in found.groupBy("table_name").count().collect()}
    assert counts == {
        "inventory_enriched": feeds.inventory_feed.count(),
        "shipments_enriched": feeds.shipment_feed.count(),
        "vendors_clean": feeds.vendor_master.count(),
    }
    for row in found.filter("table_name = 'shipments_enriched'").collect():
        days = int(hashlib.md5(row.record_id.encode()).hexdigest()[:8], 16) % 15
        assert row.shipment_date == dt.date(2025, 6, 1) + dt.timedelta(days=days)
    suppliers = {r.item_id: r.vendor_id for r in feeds.item_vendor_map.collect()}
    for row in found.filter("table_name = 'inventory_enriched'").collect():
        assert row.vendor_id == suppliers.get(row.record_id, "V0000000000")


def test_shared_forms_hold_no_personal_data(spark):
    """All persons are made up."""
    rows = [
        ("1", "Ann Lee", " Ann@X.org ", "555-1", "1 Road", "ann lee (ANN@x.org, 555-1) of 1 ROAD wrote; Lee too"),
        ("2", "Ann", "ann@x.org", None, " ", "Ann, ann@x.org and Annette"),
        ("3", "a.*\\E$1", None, "", None, "A.*\\e$1 is no pattern: abc"),
        ("4", "removed", "  ", None, None, "removed [removed]"),
        ("5", None, "b@x.org", None, None, None),
    ]
    forms = spark.createDataFrame(rows, "submission_id string, full_name string, email string, phone string, address string, comments string")
    forms = forms.withColumn("submitted_at", F.current_timestamp())
    shared = sharing.pseudonymous_forms(forms, "made-up secret")
    assert shared.columns == ["submission_id", "submitted_at", "person_key", "comments"]
    found = {r.submission_id: r for r in shared.collect()}
    key = hmac.new(b"made-up secret", b"ann@x.org", "sha256").hexdigest()
    assert found["1"].person_key == found["2"].person_key == key != found["5"].person_key
    assert found["3"].person_key is None and found["4"].person_key is None
    assert [found[i].comments for i in "12345"] == [
        "[removed] ([removed], [removed]) of [removed] wrote; Lee too",
        "[removed], [removed] and [removed]ette",
        "[removed] is no pattern: abc",
        "[removed] [[removed]]",
        None,
    ]
    long = "s" * 100
    digest = spark.range(1).select(sharing.keyed_hash(F.lit("é"), long)).first()[0]
    assert digest == hmac.new(long.encode(), "é".encode(), "sha256").hexdigest()


def test_stored_shared_forms_name_nobody(spark, sf0001):
    shared = sharing.shared_forms_table(spark, sf0001, "made-up secret")
    senders = {r.submission_id: r for r in jobs.web_forms_table(spark, sf0001).collect()}
    rows = shared.collect()
    assert len(rows) == len(senders)
    for row in rows:
        for value in (senders[row.submission_id][name] for name in sharing.PERSONAL):
            if value and value.strip(" ") and row.comments:
                assert not re.search(re.escape(value.strip(" ")), row.comments.replace(sharing.REMOVED, ""), re.I)
