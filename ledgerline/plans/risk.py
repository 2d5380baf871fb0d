"""Compliance risk scoring per vendor from audits, invoices, shipments and the registry.

Every input is reduced to one row per normalised vendor id before the joins, so each join
touches one row per vendor whatever the fact volume. The score (0-100) adds up:

=========================  ======  =============================================================
component                  points  from
=========================  ======  =============================================================
audit standing             0-40    ``(100 - latest score) / 100 * 40``; 40 when never audited
latest status              0-15    15 for a suspension, 8 for at-risk (trimmed, any case)
overdue invoices           0-20    share of clean invoices unpaid and past due at ``as_of``
troubled shipments         0-15    share of current shipments delayed or cancelled
watch list                 0-10    10 when any registry row flags the vendor
=========================  ======  =============================================================

Bands: ``high`` from 60, ``medium`` from 30, else ``low``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_key
from ledgerline.operators.aggregates import pick_per_key
from ledgerline.plans import silver
from ledgerline.plans.context import Feeds
from ledgerline.plans.reports import OVERDUE_AS_OF, bronze_invoices

RISK_COLUMNS = [
    "vendor_id", "audits", "latest_score", "latest_status", "invoices", "overdue_share",
    "shipments", "troubled_shipment_share", "on_watchlist", "risk_score", "risk_band",
]


def _norm(df: DataFrame) -> DataFrame:
    return df.withColumn("vendor_id", normalize_key("vendor_id")).filter(F.col("vendor_id").isNotNull())


def audit_standing(compliance: DataFrame) -> DataFrame:
    audits = _norm(compliance)
    latest = pick_per_key(audits, ["vendor_id"], ["last_audit_date", "compliance_score", "status"],
                          keep_null_keys=False)
    counts = audits.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("audits"))
    return counts.join(
        latest.select("vendor_id", F.col("compliance_score").alias("latest_score"),
                      F.col("status").alias("latest_status")),
        "vendor_id", "left",
    )


def invoice_standing(invoices: DataFrame, as_of: _dt.date) -> DataFrame:
    overdue = (F.col("paid_flag") == 0) & F.col("due_date").isNotNull() & (F.col("due_date") < F.lit(as_of))
    return _norm(invoices).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        (F.count_if(overdue) / F.count(F.lit(1))).alias("overdue_share"),
    )


def shipment_standing(shipments: DataFrame) -> DataFrame:
    current = silver.current_shipments(shipments)
    s = F.lower(F.trim(F.col("status")))
    return _norm(current).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        (F.count_if(s.isin("delayed", "cancelled")) / F.count(F.lit(1))).alias("troubled_shipment_share"),
    )


def watchlist(registry: DataFrame) -> DataFrame:
    return _norm(registry).groupBy("vendor_id").agg(
        F.coalesce(F.max("on_watchlist"), F.lit(False)).alias("on_watchlist")
    )


def score(vendors: DataFrame, audits: DataFrame, invoices: DataFrame, shipments: DataFrame,
          listed: DataFrame) -> DataFrame:
    base = vendors.select(normalize_key("vendor_id").alias("vendor_id")).dropna().distinct()
    out = (base.join(audits, "vendor_id", "left").join(invoices, "vendor_id", "left")
           .join(shipments, "vendor_id", "left").join(listed, "vendor_id", "left"))
    clipped = F.least(F.greatest(F.col("latest_score"), F.lit(0.0)), F.lit(100.0))
    status = F.lower(F.trim(F.col("latest_status")))
    points = (
        F.coalesce((F.lit(100.0) - clipped) / 100.0 * 40.0, F.lit(40.0))
        + F.when(status == "suspended", 15.0).when(status == "at risk", 8.0).otherwise(0.0)
        + F.coalesce(F.col("overdue_share"), F.lit(0.0)) * 20.0
        + F.coalesce(F.col("troubled_shipment_share"), F.lit(0.0)) * 15.0
        + F.when(F.col("on_watchlist"), 10.0).otherwise(0.0)
    )
    scored = out.select(
        "vendor_id",
        F.coalesce("audits", F.lit(0)).cast("bigint").alias("audits"),
        "latest_score", "latest_status",
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("overdue_share", F.lit(0.0)).alias("overdue_share"),
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        F.coalesce("troubled_shipment_share", F.lit(0.0)).alias("troubled_shipment_share"),
        F.coalesce("on_watchlist", F.lit(False)).alias("on_watchlist"),
        F.round(points, 2).alias("risk_score"),
    )
    band = F.when(F.col("risk_score") >= 60, "high").when(F.col("risk_score") >= 30, "medium").otherwise("low")
    return scored.withColumn("risk_band", band).select(*RISK_COLUMNS)


def risk_report(spark: SparkSession, source_dir: str, as_of: _dt.date = OVERDUE_AS_OF) -> DataFrame:
    """Risk score and band for every master vendor."""
    f = Feeds(spark, source_dir)
    invoices = silver.clean_invoices(bronze_invoices(f), f.vendor_name_map)
    return score(
        f.vendor_master, audit_standing(f.compliance_audits), invoice_standing(invoices, as_of),
        shipment_standing(f.shipment_feed), watchlist(f.vendor_registry),
    )
