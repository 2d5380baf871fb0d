"""Whole jobs checked against exact answers: the flagship summary, sketch error bounds,
alias resolution, risk scores, reruns, tags and physical plan shape."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import aliases, gold, jobs, reports, risk, tables_jobs
from tests.conftest import assert_same_rows


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


def test_vendor_summary_matches_sql_and_carries_one_run_time(spark, sf001, duck):
    df = jobs.vendor_summary_table(spark, sf001)
    assert df.select("pipeline_run_timestamp").distinct().count() == 1
    res = duck.execute(gold.VENDOR_SUMMARY_SQL)
    cols = [d[0] for d in res.description]
    assert cols == df.columns[:-1]
    assert_same_rows(df.select(*cols).collect(), res.fetchall(), cols)


def test_run_log_gains_one_row_per_run(spark, sf0001):
    log = tables_jobs.run_history(spark, sf0001).collect()
    assert len(log) == 3
    assert log[0]["run_time"] > log[1]["run_time"] > log[2]["run_time"]
    assert len({(r["vendor_count"], r["vendor_name_count"]) for r in log}) == 1


def test_approx_distinct_within_stated_error(spark, sf001, duck):
    exact = dict(duck.execute(
        "SELECT m.vendor_id, count(DISTINCT f.invoice_id) FROM invoice_feed f "
        "JOIN vendor_name_map m ON upper(trim(f.vendor)) = m.vendor "
        "WHERE f.invoice_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.approx_invoices_per_vendor(spark, sf001).collect()}
    assert set(got) == set(exact)
    for v, n in exact.items():
        assert abs(got[v] - n) <= max(2, 0.05 * n), (v, got[v], n)


def test_approx_quantiles_within_rank_error(spark, sf001, duck):
    from ledgerline.plans.silver import CLEAN_INVOICES_CTE_SQL

    amounts = defaultdict(list)
    for v, a in duck.execute(f"WITH {CLEAN_INVOICES_CTE_SQL} SELECT vendor_id, amount_usd FROM clean "
                             "WHERE amount_usd IS NOT NULL").fetchall():
        amounts[v].append(a)
    got = {r["vendor_id"]: r for r in reports.amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(amounts)
    for v, xs in amounts.items():
        xs.sort()
        n = len(xs)
        assert got[v]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[v][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (v, col)


def test_top_vendor_names_meet_the_share_bounds(spark, sf001, duck):
    n = duck.execute("SELECT count(*) FROM invoice_feed").fetchone()[0]
    exact = dict(duck.execute("SELECT upper(trim(vendor)), count(*) FROM invoice_feed "
                              "WHERE vendor IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.top_vendors_report(spark, sf001).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
    for name, c in got.items():
        assert exact[name] >= 0.005 * n
        assert abs(c - exact[name]) <= 0.001 * n


def test_alias_resolution_matches_exact_squashed_names(spark, sf001):
    out = aliases.alias_report(spark, sf001).collect()
    variants = [r["vendor_variant"] for r in out]
    assert len(variants) == len(set(variants))
    for r in out:
        if r["match_rule"] == "squashed_name":
            assert "".join(ch for ch in r["vendor_variant"] if ch.isalnum()) == \
                "".join(ch for ch in r["master_name"] if ch.isalnum())


def test_alias_resolution_on_made_up_names(spark):
    # Made-up vendor names for the test.
    inv = spark.createDataFrame(
        [("Acme Tools Ltd",), ("ACME TOOLS LTD\t",), ("acme  tools, ltd",), ("Acme Tools",), ("Tools Acme Ltd",),
         ("Zenith Café GmbH",), ("ZENITH CAFE GMBH",), ("Nobody Inc",), (None,)], "vendor string")
    vmap = spark.createDataFrame([("ACME TOOLS LTD", "V1")], "vendor string, vendor_id string")
    master = spark.createDataFrame([("V1", "Acme Tools Ltd"), ("V2", "Zenith Café GmbH")], "vendor_id string, name string")
    got = {r["vendor_variant"]: (r["vendor_id"], r["match_rule"]) for r in
           aliases.resolve_aliases(inv, vmap, master).collect()}
    assert got == {
        "ACME TOOLS LTD\t": ("V1", "squashed_name"),
        "ACME  TOOLS, LTD": ("V1", "squashed_name"),
        "ACME TOOLS": ("V1", "core_name"),
        "TOOLS ACME LTD": ("V1", "same_words"),
        "ZENITH CAFÉ GMBH": ("V2", "squashed_name"),
        "ZENITH CAFE GMBH": ("V2", "squashed_name"),
        "NOBODY INC": (None, None),
    }


def test_risk_scores_follow_their_components(spark):
    # Made-up vendors, audits, invoices and shipments for the test.
    vendors = spark.createDataFrame([("V1",), ("v2 ",), ("V3",)], "vendor_id string")
    audits = risk.audit_standing(spark.createDataFrame(
        [("V1", 90.0, "2024-01-01", "Compliant"), ("V1", 50.0, "2023-01-01", "Suspended"),
         ("V2", 40.0, "2024-02-01", "suspended ")], "vendor_id string, compliance_score double, last_audit_date string, status string"
    ).withColumn("last_audit_date", F.to_date("last_audit_date")))
    invoices = spark.createDataFrame([("V1", 0, "2024-01-01"), ("V1", 1, "2024-01-01")],
                                     "vendor_id string, paid_flag int, due_date string").withColumn("due_date", F.to_date("due_date"))
    ships = spark.createDataFrame([("S1", "V2", "Delayed", "2024-01-01 00:00:00")],
                                  "shipment_id string, vendor_id string, status string, landed_at string"
                                  ).withColumn("landed_at", F.to_timestamp("landed_at"))
    registry = spark.createDataFrame([("V3", True)], "vendor_id string, on_watchlist boolean")
    import datetime as dt
    out = {r["vendor_id"]: r for r in risk.score(
        vendors, audits, risk.invoice_standing(invoices, dt.date(2025, 1, 1)),
        risk.shipment_standing(ships), risk.watchlist(registry)).collect()}
    assert out["V1"]["risk_score"] == pytest.approx(4.0 + 10.0)       # latest audit 90, half overdue
    assert out["V2"]["risk_score"] == pytest.approx(24.0 + 15.0 + 15.0)
    assert out["V3"]["risk_score"] == pytest.approx(40.0 + 10.0)      # never audited, watch-listed
    assert out["V2"]["risk_band"] == "medium" and out["V3"]["risk_band"] == "medium"


@pytest.mark.parametrize("make", [
    reports.invoice_summary_report, reports.late_arrival_report, reports.shipment_delay_report,
    reports.key_conformance_report, reports.coverage_report, reports.quality_report,
    reports.watchlist_report, reports.latest_audit_report, jobs.operations_summary_table,
])
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, make):
    text = plan_text(spark, make(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_prune_columns_and_push_filters(spark, sf001):
    text = plan_text(spark, reports.low_stock_items_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(quantity_on_hand), IsNotNull(reorder_level)]" in text
    text = plan_text(spark, reports.late_arrival_report(spark, sf001))
    assert "ReadSchema: struct<invoice_date:string,landed_at:timestamp>" in text


def _small_amount_hashes(rows, amount_at, hash_at):
    """Rows with the fingerprint blanked where the amount is 1e7 or more."""
    out = []
    for r in rows:
        r = list(r)
        if r[amount_at] is not None and abs(r[amount_at]) >= 1e7:
            r[hash_at] = None
        out.append(tuple(r))
    return out


def test_silver_invoices_match_sql_apart_from_load_time(spark, sf001, duck):
    from ledgerline.plans.silver import CLEAN_INVOICE_ROWS_SQL, INVOICE_COLUMNS

    df = jobs.silver_invoices_table(spark, sf001)
    assert df.select("ingestion_timestamp").distinct().count() == 1
    got = df.select(*INVOICE_COLUMNS, "hashstring").collect()
    want = duck.execute(CLEAN_INVOICE_ROWS_SQL).fetchall()
    assert_same_rows(_small_amount_hashes(got, 3, 9), _small_amount_hashes(want, 3, 9))


def test_registry_jobs_match_sql_apart_from_stamps(spark, sf001, duck):
    from ledgerline.plans.silver import REGISTRY_COLUMNS, REGISTRY_DATAFLOW_ROWS_SQL, REGISTRY_ROWS_SQL

    registry = jobs.registry_table(spark, sf001)
    assert_same_rows(registry.select(*REGISTRY_COLUMNS).collect(), duck.execute(REGISTRY_ROWS_SQL).fetchall())
    dataflow = jobs.registry_dataflow_output(spark, sf001)
    assert dataflow.select("ingestion_timestamp", "source_tag", "pipeline_run_metadata").distinct().count() == 1
    assert_same_rows(dataflow.select(*REGISTRY_COLUMNS).collect(),
                     duck.execute(REGISTRY_DATAFLOW_ROWS_SQL).fetchall())


def test_finance_registry_matches_sql_apart_from_fingerprint(spark, sf001, duck):
    from ledgerline.plans.silver import FINANCE_REGISTRY_COLUMNS, FINANCE_REGISTRY_ROWS_SQL

    df = jobs.finance_registry_table(spark, sf001)
    assert_same_rows(df.select(*FINANCE_REGISTRY_COLUMNS).collect(),
                     duck.execute(FINANCE_REGISTRY_ROWS_SQL).fetchall())


def test_vendor_extract_rows_come_back_whole(spark, sf001, duck):
    rows = tables_jobs.vendor_extract(spark, sf001).collect()
    master = {tuple(r) for r in duck.execute("SELECT * FROM vendor_master").fetchall()}
    got = [tuple(r) for r in rows]
    assert len(got) == min(100, len(master)) == len(set(got))
    assert all(r in master for r in got)


def test_inventory_export_is_one_file_with_every_row(spark, sf001, duck):
    row = tables_jobs.inventory_parquet_export(spark, sf001).first()
    assert row["data_files"] == 1
    assert row["rows"] == duck.execute("SELECT count(*) FROM inventory_feed").fetchone()[0]
