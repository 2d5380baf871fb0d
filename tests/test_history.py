"""Invoice versions, audits in force, changes between runs and vendor file loads, on made-up rows and
against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans import vendor_files
from ledgerline.plans.context import RunContext

DAY = dt.datetime(2025, 1, 1)


def nulls_low(*values):
    return tuple((value is not None, value if value is not None else 0) for value in values)


def test_vendor_files_add_only_unseen_vendors(spark):
    # Made-up vendor files for the test.
    root = tempfile.mkdtemp(prefix="run-vendor-files-", dir="/tmp")
    files = {
        "vendor_data_1.csv": 'V1,"Ann, Bob",""\nV1,"Ann, Bob",""\nV2,,Parts\n,Cy,\nV3, Dee ,01\n',
        "vendor_data_2.csv": 'V1,"Ann, Bob",Parts\nV2,New name,Parts\n,V2,1\nV3,Dee,"=x"\n',
    }
    for name, lines in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write("vendor_id,vendor_name,vendor_type\n" + lines)
    ctx = RunContext.create(spark, root=f"{root}/warehouse")
    first, second = [path for path in vendor_files.delivered_files(ctx, root) if path.endswith(".csv")]
    assert vendor_files.load_vendor_file(ctx, first) == 5
    preview = {tuple(row) for row in vendor_files.preview_load(ctx, second).collect()}
    # a missing id or name leaves no trace in the key, so "V2" alone is known
    assert preview == {("Parts", 2, 1, 1, 5), ("1", 1, 0, 1, 5), ("=x", 1, 1, 0, 5)}
    assert vendor_files.load_vendor_file(ctx, second) == 2
    assert [vendor_files.load_vendor_file(ctx, path) for path in (first, second)] == [0, 0]
    one, two = files
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [
        ("V1", "Ann, Bob", "", one, sha("V1||Ann, Bob")), ("V1", "Ann, Bob", "", one, sha("V1||Ann, Bob")),
        ("V2", None, "Parts", one, sha("V2")), (None, "Cy", None, one, sha("Cy")), ("V3", " Dee ", "01", one, sha("V3|| Dee ")),
        ("V2", "New name", "Parts", two, sha("V2||New name")), ("V3", "Dee", "=x", two, sha("V3||Dee")),
    ]
    assert Counter(tuple(row) for row in vendor_files.stored_vendors(ctx).collect()) == Counter(expected)
    assert spark.table("silver." + vendor_files.TABLE).filter(F.col("vendor_id") == "V3").count() == 2
