"""Building blocks on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import pick_per_key
from ledgerline.operators.columns import (
    ColumnCollisionError,
    drop_incomplete,
    fill_zero,
    below_threshold,
    preview,
    project,
    stamp_run,
    standardize_columns,
)
from ledgerline.operators.joins import enrich, enrich_many, lookup, rejects
from ledgerline.operators.quality import check_quality, in_range, not_null, unique
from ledgerline.operators.sketches import approx_distinct
from ledgerline.plans import gold
from ledgerline.plans.bronze import ingest_csv, ingest_json
from ledgerline.plans.context import RunContext
from ledgerline.tables.writer import save_as_table


def test_project_renames_reorders_and_ignores_absent_drops(spark):
    df = spark.createDataFrame([(1, "a", "x")], "n int, s string, t string")
    out = project(df, {"name": "s", "number": "n"}, drop=["missing"])
    assert out.columns == ["name", "number"]


def test_standardize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Invoice ID` int, `Due Date` int")
    assert standardize_columns(df).columns == ["invoice_id", "due_date"]
    with pytest.raises(ColumnCollisionError):
        standardize_columns(spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int"))


def test_fill_zero_leaves_dates_strings_and_booleans(spark):
    df = spark.createDataFrame([(None, None, None, None)], "n bigint, d date, s string, b boolean")
    assert tuple(fill_zero(df).first()) == (0, None, None, None)


def test_below_threshold_excludes_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (None, 2), (3, None), (-5, 0)], "q int, r int")
    assert sorted(r[0] for r in below_threshold(df, "q", "r").collect()) == [-5, 1]


def test_drop_incomplete(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "k string, v int")
    assert drop_incomplete(df, ["k", "v"]).count() == 1


def test_stamp_run_uses_one_time(spark):
    df = spark.range(3)
    when = dt.datetime(2025, 6, 1, 12, 0, 0, 123456)
    out = stamp_run(df, "run-1", "tag", when).select("ingestion_timestamp", "source_tag", "pipeline_run_metadata").distinct().collect()
    assert [tuple(r) for r in out] == [(when, "tag", "run-1")]


def test_preview_with_and_without_order(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k int")
    assert [r[0] for r in preview(df, 3, ["k"]).collect()] == [0, 1, 2]
    assert preview(df, 20).count() == 10


def test_lookup_rejects_partition_the_input(spark):
    facts = spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("A", 4)], "name string, n int")
    m = spark.createDataFrame([("A", "V1")], "name string, vendor_id string")
    kept = {r["n"] for r in lookup(facts, m, "name").collect()}
    dropped = {r["n"] for r in rejects(facts, m, "name").collect()}
    assert kept == {1, 4} and dropped == {2, 3}


def test_enrich_normalised_and_many(spark):
    facts = spark.createDataFrame([(" v1", 10), ("V2", 20)], "vendor_id string, amount int")
    dim = spark.createDataFrame([("V1", "North")], "vendor_id string, region string")
    got = {r["amount"]: r["region"] for r in enrich(facts, dim, "vendor_id", normalize=True).collect()}
    assert got == {10: "North", 20: None}
    d2 = spark.createDataFrame([("V2", "gold", "x")], "vendor_id string, tier string, amount string")
    out = enrich_many(facts.withColumn("vendor_id", F.upper(F.trim("vendor_id"))),
                      [(dim, "vendor_id", ["region"]), (d2, "vendor_id", ["tier"])])
    assert sorted(out.columns) == ["amount", "region", "tier", "vendor_id"]
    assert {r["vendor_id"]: (r["region"], r["tier"]) for r in out.collect()} == {
        "V1": ("North", None), "V2": (None, "gold")}


def test_quality_rules_count_failures(spark):
    df = spark.createDataFrame([("a", 50.0), ("a", 101.0), ("b", None), (None, -1.0), ("c", 100.0)], "id string, score double")
    got = {(r["column_name"], r["rule"]): (r["checked"], r["failed"]) for r in
           check_quality(df, "t", [not_null("id"), unique("id"), in_range("score", 0, 100)]).collect()}
    assert got == {("id", "not_null"): (5, 1), ("id", "unique"): (5, 2), ("score", "range"): (5, 2)}


def test_save_as_table_managed_and_dry_run(spark):
    df = spark.createDataFrame([("a", 1)], "name string, value bigint")
    assert save_as_table(df, "gold.managed_test", required_columns=["name"], dry_run=True) == "gold.managed_test"
    assert not spark.catalog.tableExists("gold.managed_test")
    save_as_table(df, "gold.managed_test")
    assert spark.table("gold.managed_test").count() == 1


def test_vendor_summary_can_take_the_latest_audit(spark):
    prep = spark.createDataFrame([("I1", "V1", "ACME", dt.date(2024, 1, 1), dt.date(2024, 2, 1))],
                                 "invoice_id string, vendor_id string, vendor_name string, invoice_date date, due_date date")
    registry = spark.createDataFrame([], "vendor_id string, industry string, headquarters string, onwatchlist boolean, registrationdate int, tier string")
    # Two audits where the older one scores higher: maxima mix them, latest keeps one.
    audits = spark.createDataFrame([("V1", 95.0, dt.date(2023, 1, 1), "Compliant"), ("V1", 40.0, dt.date(2024, 6, 1), "At Risk")],
                                   "vendor_id string, compliance_score double, last_audit_date date, status string")
    mixed = gold.vendor_summary(prep, registry, audits).first()
    assert (mixed["compliance_score"], mixed["last_audit_date"], mixed["compliance_status"]) == (95.0, dt.date(2024, 6, 1), "Compliant")
    latest = gold.vendor_summary(prep, registry, audits, audits_from="latest").first()
    assert (latest["compliance_score"], latest["last_audit_date"], latest["compliance_status"]) == (40.0, dt.date(2024, 6, 1), "At Risk")


def test_operations_summary_on_empty_and_tied_inputs(spark):
    inv = spark.createDataFrame([("V1", 5, 5), ("V1", None, 3)], "vendor_id string, quantity_on_hand int, reorder_level int")
    ships = spark.createDataFrame([], "shipment_id string, vendor_id string, status string")
    vendors = spark.createDataFrame([("V1", "Acme")], "vendor_id string, name string")
    row = gold.operations_summary(inv, ships, vendors).first()
    assert (row["total_inventory_items"], row["total_quantity_on_hand"], row["low_stock_items"],
            row["total_shipments"], row["last_shipment_date"]) == (2, 5, 0, 0, None)


def test_ingest_csv_and_json_arrays(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    # Made-up invoice rows for the test: a quoted comma and mixed-case names.
    with open(f"{folder}/invoices_20250101.csv", "w") as fh:
        fh.write('invoice_id,vendor,amount_usd,paid\nINV1,"Acme, Tools",10.5,Yes\nINV2,  acme tools ,-3.0,\n')
    ctx = RunContext.create(spark, root=f"{folder}/wh")
    ctx.warehouse.create_layers()
    rows = ingest_csv(ctx, f"{folder}/invoices_20250101.csv", "finances_invoices", "finances_invoices").collect()
    assert {r["vendor"] for r in rows} == {"Acme, Tools", "  acme tools "}
    assert {r["source_file"] for r in rows} == {"invoices_20250101.csv"}
    assert {r["ingestion_type"] for r in rows} == {"finances_invoices"}
    # Made-up web-form records for the test, with a line break inside a comment.
    docs = [{"submission_id": "S1", "comments": "line one\nline two", "submitted_at": 1672673538737},
            {"submission_id": None, "comments": "café", "submitted_at": None}]
    with open(f"{folder}/web_forms_20250101.json", "w") as fh:
        json.dump(docs, fh, indent=2)
    forms = ingest_json(ctx, f"{folder}/web_forms_20250101.json", "web_forms", "web_forms").collect()
    assert sorted((r["comments"] for r in forms)) == ["café", "line one\nline two"]


def test_finance_vendor_name_from_invoice_or_master(spark):
    from ledgerline.plans.silver import finance_with_vendor

    inv = spark.createDataFrame([("I1", "V1", "ACME TOOLS", 1.0, None, None, 1)],
                                "invoice_id string, vendor_id string, vendor string, amount_usd double, invoice_date date, due_date date, paid_flag int")
    vendors = spark.createDataFrame([(" v1", "Acme Tools Ltd", "North", 4.5)],
                                    "vendor_id string, name string, location string, rating double")
    assert finance_with_vendor(inv, vendors).first()["vendor_name"] == "ACME TOOLS"
    row = finance_with_vendor(inv, vendors, name_from="master").first()
    assert (row["vendor_name"], row["location"], row["rating"]) == ("Acme Tools Ltd", "North", 4.5)


def test_overwrite_replaces_the_schema(spark):
    from ledgerline.tables.writer import write_table

    path = tempfile.mkdtemp(prefix="run-schema-", dir="/tmp") + "/t"
    write_table(spark.createDataFrame([("a", 1)], "x string, y int"), path, table="silver.overwrite_schema_test")
    write_table(spark.createDataFrame([(2.5,)], "z double"), path, table="silver.overwrite_schema_test")
    assert spark.table("silver.overwrite_schema_test").columns == ["z"]
    assert spark.read.parquet(path).columns == ["z"]


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    from ledgerline.operators.joins import key_spread, salted_join

    # Made-up shipments: one vendor holds most rows; NULL and unmatched keys included.
    big = spark.createDataFrame(
        [(f"S{i}", "HOT" if i % 3 else f"V{i % 7}") for i in range(600)] + [("SN", None), ("SX", "NOPE")],
        "shipment_id string, vendor_id string")
    small = spark.createDataFrame([("HOT", "I1"), ("HOT", "I2"), ("V1", "I3"), ("V2", "I4"), (None, "I5")],
                                  "vendor_id string, item_id string")
    spread = key_spread(big, small, "vendor_id", pairs_per_task=50)  # 800 pairs of HOT, and under 30 of each other vendor
    assert [tuple(r) for r in spread.collect()] == [("HOT", 16)]
    for how in ("inner", "left"):
        plain = big.join(small, "vendor_id", how).select("shipment_id", "vendor_id", "item_id")
        salted = salted_join(big, small, "vendor_id", "shipment_id", how=how, spread=spread).select(
            "shipment_id", "vendor_id", "item_id")
        key = lambda r: tuple(str(x) for x in r)
        assert sorted(salted.collect(), key=key) == sorted(plain.collect(), key=key)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3),
                               st.sampled_from(["x", "y", None])), max_size=12))
def test_pick_per_key_matches_a_brute_force_choice(spark, rows):
    from ledgerline.operators.aggregates import pick_per_key

    df = spark.createDataFrame(rows, "k string, t int, s string")
    got = sorted((tuple(r) for r in pick_per_key(df, ["k"], ["t", "s"]).collect()), key=str)
    best = {}
    for k, t, s in rows:
        if k is None:
            continue
        cand = (t, "" if s is None else "\x01" + s)  # NULL sorts lowest
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, t, s))
    want = [v[1] for v in best.values()] + [r for r in rows if r[0] is None]
    assert got == sorted(want, key=str)


def test_distinct_counts_of_small_groups_are_exact(spark):
    # A small group's sketch lists its values, so it takes little memory and makes no error.
    rows = spark.range(60_000).selectExpr("id % 40 AS g", "string(id div 2) AS v")
    exact = dict(rows.groupBy("g").agg(F.countDistinct("v")).collect())
    assert dict(approx_distinct(rows, ["g"], "v").collect()) == exact
    large = spark.range(200_000).selectExpr("1 AS g", "string(id) AS v")
    assert abs(approx_distinct(large, ["g"], "v").first()[1] - 200_000) < 0.03 * 200_000


def test_rows_of_other_keys_are_left_out_before_the_shuffle(spark, capsys):
    rows = spark.range(100).selectExpr("if(id % 10 = 9, null, string(id % 10)) AS k", "id AS v", "id % 3 AS w")
    few = pick_per_key(rows, ["k"], ["v"]).filter("k = '3' or k is null")
    assert few.columns == ["k", "v", "w"]
    assert {r["v"] for r in few.collect()} == {93, *range(9, 100, 10)}
    few.explain()
    plan = capsys.readouterr().out
    assert "Filter" not in plan[: plan.index("Exchange")] and "Filter" in plan
