"""Operational reports over the raw feeds and the clean invoice rows.

Each report is a function of DataFrames; the ``*_report`` functions at the bottom read the
landed feeds and run it. Reports that need clean invoices use the same transforms as the
silver jobs (without persisting them), so they agree with the silver tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_iso_date, parse_us_date, utc_date
from ledgerline.functions.text import VENDOR_ID_PATTERN, normalize_key
from ledgerline.operators.aggregates import pick_per_key, table_stats
from ledgerline.operators.columns import preview
from ledgerline.operators.quality import check_quality, in_range, not_null, unique
from ledgerline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from ledgerline.plans import gold, silver
from ledgerline.plans.context import Feeds
from ledgerline.plans.schemas import VENDOR_REGISTRY
from ledgerline.sources.files import stamp_source
from ledgerline.sources.validated import read_validated

OVERDUE_AS_OF = _dt.date(2025, 12, 31)
LATE_AFTER_DAYS = 90


# --- reusable inputs ----------------------------------------------------------------------

def bronze_invoices(feeds: Feeds) -> DataFrame:
    return stamp_source(feeds.invoice_feed, "finances_invoices")


def clean_invoices(feeds: Feeds) -> DataFrame:
    return silver.clean_invoices(bronze_invoices(feeds), feeds.vendor_name_map)


def finance_vendor(feeds: Feeds) -> DataFrame:
    return silver.finance_with_vendor(clean_invoices(feeds), feeds.vendor_master)


def registry_rows(feeds: Feeds) -> DataFrame:
    validated = read_validated(feeds.spark, feeds.path("vendor_registry"), VENDOR_REGISTRY)
    return silver.clean_registry(silver.prepare_registry(validated, "report"))


def finance_registry(feeds: Feeds) -> DataFrame:
    return silver.finance_with_registry(finance_vendor(feeds), registry_rows(feeds))


# --- reports ------------------------------------------------------------------------------

def duplicate_invoices(feed: DataFrame) -> DataFrame:
    """Invoice ids on more than one row: copies, distinct versions of the business values
    (NULL equal to NULL), distinct landing files and the landing time range."""
    version = F.struct("vendor", "amount_usd", "invoice_date", "due_date", "paid")
    per_id = feed.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(version).alias("versions"),
        F.countDistinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_id.filter(F.col("copies") > 1)


def late_arrivals(feed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC landing month: rows, rows with a valid ISO invoice date, and those landing more
    than ``days`` days after it."""
    landed = utc_date("landed_at")
    inv = parse_iso_date("invoice_date")
    return (
        feed.select(F.trunc(landed, "month").alias("landing_month"), landed.alias("__landed"),
                    inv.alias("__inv"))
        .groupBy("landing_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("__inv").alias("dated_rows"),
            F.count_if(F.datediff("__landed", "__inv") > days).alias("late_rows"),
        )
    )


def overdue_unpaid(invoices: DataFrame, as_of: _dt.date = OVERDUE_AS_OF) -> DataFrame:
    """Per vendor: unpaid invoices due before ``as_of``, their amount and oldest due date."""
    overdue = invoices.filter(
        (F.col("paid_flag") == 0) & F.col("due_date").isNotNull() & (F.col("due_date") < F.lit(as_of))
    )
    return overdue.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("overdue_invoices"),
        F.sum("amount_usd").alias("overdue_amount"),
        F.min("due_date").alias("oldest_due_date"),
    )


def monthly_spend(invoices: DataFrame) -> DataFrame:
    """Per vendor and invoice month: invoices, invoiced amount and paid amount."""
    dated = invoices.filter(F.col("invoice_date").isNotNull())
    paid = F.when(F.col("paid_flag") == 1, F.col("amount_usd"))
    return dated.groupBy("vendor_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount_usd").alias("total_amount"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_amount"),
    )


def watchlist_exposure(finance_reg: DataFrame) -> DataFrame:
    """Per tier: watch-listed vendors with invoices, their distinct invoices and amount."""
    listed = finance_reg.filter(F.col("onwatchlist") == F.lit(True))
    return listed.groupBy("tier").agg(
        F.countDistinct("vendor_id").alias("vendors"),
        F.countDistinct("invoice_id").alias("invoices"),
        F.sum("amount_usd").alias("amount"),
    )


def shipment_delays(shipments: DataFrame) -> DataFrame:
    """Per carrier and ship month: current shipments and how many ended delayed, cancelled or
    delivered (status compared trimmed and case-insensitively)."""
    current = pick_per_key(shipments, ["shipment_id"], ["landed_at", "status"])
    status = F.lower(F.trim(F.col("status")))
    month = F.trunc(parse_us_date("ship_date"), "month")
    dated = current.select("carrier", month.alias("ship_month"), status.alias("__s")).filter(
        F.col("ship_month").isNotNull()
    )
    return dated.groupBy("carrier", "ship_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("__s") == "delayed").alias("delayed"),
        F.count_if(F.col("__s") == "cancelled").alias("cancelled"),
        F.count_if(F.col("__s") == "delivered").alias("delivered"),
    )


def shipment_lead_times(shipments: DataFrame) -> DataFrame:
    """Per carrier and ship month: least, mean and greatest days from ship date to expected
    delivery, over each shipment's latest row; rows without both dates are left out."""
    order = ["landed_at", "status", "carrier", "ship_date", "expected_delivery_date"]
    current = pick_per_key(shipments, ["shipment_id"], order)
    shipped, expected = parse_us_date("ship_date"), parse_us_date("expected_delivery_date")
    dated = current.select(
        "carrier", F.trunc(shipped, "month").alias("ship_month"), F.date_diff(expected, shipped).alias("days")
    ).filter("days is not null")
    return dated.groupBy("carrier", "ship_month").agg(
        F.count("*").alias("shipments"),
        F.min("days").alias("min_days"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def master_ids(master: DataFrame) -> DataFrame:
    """Distinct normalised, non-NULL master vendor ids."""
    return master.select(normalize_key("vendor_id").alias("vendor_id")).dropna().distinct()


def vendor_key_conformance(id_columns: dict[str, DataFrame], master: DataFrame) -> DataFrame:
    """Profile vendor id columns: NULLs, non-canonical forms, forms fixed by trimming and
    upper-casing, and normalised ids unknown to the master. ``id_columns`` maps a table name
    to a one-column frame of its vendor ids."""
    tagged = None
    for name, frame in id_columns.items():
        part = frame.select(F.lit(name).alias("table_name"), F.col(frame.columns[0]).alias("id"))
        tagged = part if tagged is None else tagged.unionByName(part)
    known = master_ids(master).select(F.col("vendor_id").alias("__known"), F.lit(True).alias("__k"))
    norm = normalize_key("id")
    joined = tagged.withColumn("__norm", norm).join(known, F.col("__norm") == F.col("__known"), "left")
    canonical = F.col("id").rlike(VENDOR_ID_PATTERN)
    return joined.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_values"),
        F.count_if(F.col("id").isNotNull() & ~canonical).alias("noncanonical"),
        F.count_if(F.col("id").isNotNull() & ~canonical & F.col("__norm").rlike(VENDOR_ID_PATTERN)).alias("fixable"),
        F.count_if(
            F.col("__norm").isNotNull() & F.col("__k").isNull() & (F.col("table_name") != "vendor_master")
        ).alias("unknown"),
    )


def vendor_coverage(
    master: DataFrame, invoices_resolved: DataFrame, item_vendor: DataFrame,
    shipments: DataFrame, compliance: DataFrame, registry: DataFrame,
) -> DataFrame:
    """For every master vendor, which feeds mention it (ids compared normalised).

    All feeds' ids go through one union and one grouped aggregate (combined per task before
    the shuffle), then meet the master ids in a single join.
    """
    feeds = {
        "has_invoices": invoices_resolved, "has_items": item_vendor, "has_shipments": shipments,
        "has_audit": compliance, "in_registry": registry,
    }
    tagged = None
    for flag, df in feeds.items():
        part = df.select(normalize_key("vendor_id").alias("vendor_id"), F.lit(flag).alias("__feed"))
        tagged = part if tagged is None else tagged.unionByName(part)
    seen = tagged.dropna(subset=["vendor_id"]).groupBy("vendor_id").agg(
        *[F.max(F.col("__feed") == flag).alias(flag) for flag in feeds]
    )
    out = master_ids(master).join(seen, on="vendor_id", how="left")
    return out.select("vendor_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in feeds])


def latest_audit(compliance: DataFrame) -> DataFrame:
    """Each normalised vendor's most recent audit as one row: latest date, then highest score,
    then greatest status; NULLs last at each level."""
    norm = compliance.withColumn("vendor_id", normalize_key("vendor_id"))
    return pick_per_key(
        norm, ["vendor_id"], ["last_audit_date", "compliance_score", "status"], keep_null_keys=False
    ).select(*silver.COMPLIANCE_COLUMNS)


def feed_quality(feeds: Feeds) -> DataFrame:
    """The critical-field rules over the raw feeds."""
    checks = [
        check_quality(feeds.invoice_feed, "invoice_feed",
                      [not_null("invoice_id"), unique("invoice_id"), not_null("invoice_date")]),
        check_quality(feeds.shipment_feed, "shipment_feed",
                      [unique("shipment_id"), not_null("vendor_id")]),
        check_quality(feeds.compliance_audits, "compliance_audits",
                      [in_range("compliance_score", 0, 100)]),
        check_quality(feeds.vendor_registry, "vendor_registry",
                      [not_null("vendor_id"), unique("vendor_id")]),
        check_quality(feeds.web_form_submissions, "web_form_submissions",
                      [not_null("submission_id"), unique("submission_id")]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def top_vendor_names(feed: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Normalised vendor names holding at least ``min_share`` of all invoice rows."""
    return heavy_hitters(feed, normalize_key("vendor"), min_share,
                         value_name="vendor_name", count_name="approx_rows")


def payment_terms(invoices: DataFrame) -> DataFrame:
    """Per vendor: invoices with both dates, and the least, mean and greatest number of days
    from invoice date to due date (negative when due before invoiced)."""
    days = F.datediff("due_date", "invoice_date")
    dated = invoices.filter(F.col("invoice_date").isNotNull() & F.col("due_date").isNotNull())
    return dated.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("dated_invoices"),
        F.min(days).alias("min_term_days"),
        F.avg(days).alias("avg_term_days"),
        F.max(days).alias("max_term_days"),
    )


def delivery_flag_mismatches(shipments: DataFrame) -> DataFrame:
    """Per carrier and ship month: current shipments whose delivered flag disagrees with their
    status (status 'delivered', trimmed and any case, versus the flag); NULL flags do not
    count as disagreeing, and undated shipments are left out."""
    current = pick_per_key(shipments, ["shipment_id"], ["landed_at", "status"])
    says_delivered = F.lower(F.trim(F.col("status"))) == "delivered"
    month = F.trunc(parse_us_date("ship_date"), "month")
    flagged = current.select(
        "carrier", month.alias("ship_month"),
        (F.col("delivered") & ~says_delivered).alias("__flag_only"),
        (~F.col("delivered") & says_delivered).alias("__status_only"),
    ).filter(F.col("ship_month").isNotNull())
    return flagged.groupBy("carrier", "ship_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("__flag_only")).alias("flagged_not_delivered"),
        F.count_if(F.col("__status_only")).alias("delivered_not_flagged"),
    )


# Invoice amounts at or above this are reported as outliers (ordinary invoices are far below).
OUTLIER_AMOUNT = 1_000_000.0


def credit_notes(invoices: DataFrame, outlier_amount: float = OUTLIER_AMOUNT) -> DataFrame:
    """Per vendor and invoice month (dated invoices): invoices, credit notes (negative
    amounts) and their total, outliers (amounts at or above ``outlier_amount``) and their
    total, and the total of the ordinary invoices in between."""
    amount = F.col("amount_usd")
    credit = amount < 0
    outlier = amount >= F.lit(outlier_amount)
    ordinary = (amount >= 0) & (amount < F.lit(outlier_amount))
    dated = invoices.filter(F.col("invoice_date").isNotNull())
    return dated.groupBy("vendor_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(credit).alias("credit_notes"),
        F.coalesce(F.sum(F.when(credit, amount)), F.lit(0.0)).alias("credit_amount"),
        F.count_if(outlier).alias("outliers"),
        F.coalesce(F.sum(F.when(outlier, amount)), F.lit(0.0)).alias("outlier_amount"),
        F.coalesce(F.sum(F.when(ordinary, amount)), F.lit(0.0)).alias("ordinary_amount"),
    )


# --- entry points over landed feeds -------------------------------------------------------

def invoice_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: distinct invoices and latest due and invoice dates."""
    return gold.invoice_summary(finance_vendor(Feeds(spark, source_dir)))


def inventory_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: inventory rows and total quantity on hand (items without a supplier go to the default vendor)."""
    f = Feeds(spark, source_dir)
    return gold.inventory_summary(silver.assign_items(f.inventory_feed, f.item_vendor_map), f.vendor_master)


def low_stock_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor with any: inventory rows below their reorder level."""
    f = Feeds(spark, source_dir)
    return gold.low_stock_summary(silver.assign_items(f.inventory_feed, f.item_vendor_map), f.vendor_master)


def shipment_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored vendor id: shipments, delivered and pending counts, latest backfilled shipment date."""
    f = Feeds(spark, source_dir)
    return gold.shipment_summary(f.shipment_feed, f.vendor_master)


def registry_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of the registry drop: rows, distinct vendors, registration date range."""
    return table_stats(Feeds(spark, source_dir).vendor_registry, "vendor_id", "registration_date")


def invoice_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` invoice rows, for a look at the data."""
    return preview(Feeds(spark, source_dir).invoice_feed, n)


def duplicate_invoice_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice ids landed more than once, with how their copies differ."""
    return duplicate_invoices(Feeds(spark, source_dir).invoice_feed)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing month: invoice rows, rows with a valid date, rows landing over 90 days late."""
    return late_arrivals(Feeds(spark, source_dir).invoice_feed)


def overdue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: unpaid invoices past due at the cut-off, their amount and oldest due date."""
    return overdue_unpaid(clean_invoices(Feeds(spark, source_dir)))


def monthly_spend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and invoice month: invoices, invoiced amount and paid amount."""
    return monthly_spend(clean_invoices(Feeds(spark, source_dir)))


def watchlist_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registry tier: watch-listed vendors with invoices, their invoices and amount."""
    return watchlist_exposure(finance_registry(Feeds(spark, source_dir)))


def shipment_delay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and ship month: current shipments and how many ended delayed, cancelled or delivered."""
    return shipment_delays(Feeds(spark, source_dir).shipment_feed)


def lead_time_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and ship month: how many days carriers promise to take."""
    return shipment_lead_times(Feeds(spark, source_dir).shipment_feed)


def key_conformance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: how its vendor ids deviate from the canonical form and from the master."""
    f = Feeds(spark, source_dir)
    ids = {
        t: f.read(t).select("vendor_id")
        for t in ("vendor_master", "vendor_name_map", "item_vendor_map", "shipment_feed",
                  "compliance_audits", "vendor_registry")
    }
    return vendor_key_conformance(ids, f.vendor_master)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every master vendor: which feeds mention it."""
    f = Feeds(spark, source_dir)
    resolved = silver.resolve_invoices(f.invoice_feed, f.vendor_name_map)
    return vendor_coverage(f.vendor_master, resolved, f.item_vendor_map, f.shipment_feed,
                           f.compliance_audits, f.vendor_registry)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked and failing rows for each critical-field rule on the raw feeds."""
    return feed_quality(Feeds(spark, source_dir))


def unmapped_invoice_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows that name resolution drops, so the loss is visible."""
    f = Feeds(spark, source_dir)
    return silver.unmapped_invoices(f.invoice_feed, f.vendor_name_map)


def latest_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's most recent audit as one consistent row."""
    return latest_audit(Feeds(spark, source_dir).compliance_audits)


def low_stock_items_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory rows whose quantity on hand is below their reorder level."""
    inv = Feeds(spark, source_dir).inventory_feed
    return inv.filter(F.col("quantity_on_hand") < F.col("reorder_level"))


def approx_invoices_per_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct invoice ids per vendor (HyperLogLog, about 1 % error)."""
    f = Feeds(spark, source_dir)
    resolved = silver.resolve_invoices(f.invoice_feed, f.vendor_name_map)
    return approx_distinct(resolved, ["vendor_id"], "invoice_id", rsd=0.01, alias="approx_invoices")


def amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: exact count and approximate median, 90th and 99th percentile of amounts."""
    return approx_quantiles(clean_invoices(Feeds(spark, source_dir)), ["vendor_id"], "amount_usd")


def top_vendors_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised vendor names that dominate the invoice feed (skew check)."""
    return top_vendor_names(Feeds(spark, source_dir).invoice_feed)


def payment_terms_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: spread of days from invoice date to due date."""
    return payment_terms(clean_invoices(Feeds(spark, source_dir)))


def credit_note_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and invoice month: credit notes and huge outliers next to ordinary invoices."""
    return credit_notes(clean_invoices(Feeds(spark, source_dir)))


def delivery_flag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and ship month: shipments whose delivered flag contradicts their status."""
    return delivery_flag_mismatches(Feeds(spark, source_dir).shipment_feed)


# --- the same results as SQL (DuckDB, over the landed feeds registered as views) ----------

_SHIPMENT_DATE = silver.SHIPMENT_DATE_SQL

INVOICE_SUMMARY_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, vendor_name, count(DISTINCT invoice_id) AS total_invoices,
       max(due_date) AS latest_due_date, max(invoice_date) AS latest_invoice_date
FROM finance_vendor GROUP BY vendor_id, vendor_name
"""

INVENTORY_SUMMARY_SQL = """
WITH inv AS (
    SELECT coalesce(m.vendor_id, 'V0000000000') AS vendor_id, i.quantity_on_hand
    FROM inventory_feed i LEFT JOIN item_vendor_map m ON m.item_id = i.item_id
), t AS (
    SELECT vendor_id, count(*) AS total_inventory_items,
           CAST(sum(quantity_on_hand) AS BIGINT) AS total_quantity_on_hand
    FROM inv GROUP BY vendor_id
)
SELECT t.vendor_id, v.name, t.total_inventory_items, t.total_quantity_on_hand
FROM t LEFT JOIN vendor_master v ON v.vendor_id = t.vendor_id
"""

LOW_STOCK_SUMMARY_SQL = """
WITH inv AS (
    SELECT coalesce(m.vendor_id, 'V0000000000') AS vendor_id
    FROM inventory_feed i LEFT JOIN item_vendor_map m ON m.item_id = i.item_id
    WHERE i.quantity_on_hand < i.reorder_level
), t AS (SELECT vendor_id, count(*) AS low_stock_items FROM inv GROUP BY vendor_id)
SELECT t.vendor_id, v.name, t.low_stock_items
FROM t LEFT JOIN vendor_master v ON v.vendor_id = t.vendor_id
"""

SHIPMENT_SUMMARY_SQL = f"""
WITH t AS (
    SELECT vendor_id, count(*) AS total_shipments,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (WHERE status = 'Pending') AS pending_shipments,
           max({_SHIPMENT_DATE}) AS last_shipment_date
    FROM shipment_feed GROUP BY vendor_id
)
SELECT t.vendor_id, v.name, t.total_shipments, t.delivered_shipments, t.pending_shipments,
       t.last_shipment_date
FROM t LEFT JOIN vendor_master v ON v.vendor_id = t.vendor_id
"""

REGISTRY_STATS_SQL = """
SELECT count(*) AS total_records, count(DISTINCT vendor_id) AS distinct_vendors,
       min(registration_date) AS earliest_registration, max(registration_date) AS latest_registration
FROM vendor_registry
"""

DUPLICATE_INVOICES_SQL = """
SELECT invoice_id, count(*) AS copies,
       count(DISTINCT {'v': vendor, 'a': amount_usd, 'i': invoice_date, 'd': due_date, 'p': paid}) AS versions,
       count(DISTINCT source_file) AS files,
       CAST(min(landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_landed,
       CAST(max(landed_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_landed
FROM invoice_feed WHERE invoice_id IS NOT NULL
GROUP BY invoice_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
WITH x AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed,
           CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE) END AS inv
    FROM invoice_feed
)
SELECT CAST(date_trunc('month', landed) AS DATE) AS landing_month, count(*) AS "rows",
       count(inv) AS dated_rows, count(*) FILTER (WHERE landed - inv > 90) AS late_rows
FROM x GROUP BY 1
"""

OVERDUE_UNPAID_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, count(*) AS overdue_invoices, sum(amount_usd) AS overdue_amount,
       min(due_date) AS oldest_due_date
FROM clean WHERE paid_flag = 0 AND due_date IS NOT NULL AND due_date < DATE '2025-12-31'
GROUP BY vendor_id
"""

MONTHLY_SPEND_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoices,
       sum(amount_usd) AS total_amount,
       coalesce(sum(amount_usd) FILTER (WHERE paid_flag = 1), 0.0) AS paid_amount
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

WATCHLIST_EXPOSURE_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL},
registry AS (
    SELECT DISTINCT vendor_id, on_watchlist, tier FROM vendor_registry WHERE vendor_id IS NOT NULL
)
SELECT r.tier, count(DISTINCT f.vendor_id) AS vendors, count(DISTINCT f.invoice_id) AS invoices,
       sum(f.amount_usd) AS amount
FROM finance_vendor f JOIN registry r ON r.vendor_id = f.vendor_id
WHERE r.on_watchlist GROUP BY r.tier
"""

SHIPMENT_DELAYS_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, status DESC NULLS LAST) AS rn
        FROM shipment_feed) WHERE rn = 1
), d AS (
    SELECT carrier,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS sd,
           lower(trim(status)) AS s
    FROM cur
)
SELECT carrier, CAST(date_trunc('month', sd) AS DATE) AS ship_month, count(*) AS shipments,
       count(*) FILTER (WHERE s = 'delayed') AS delayed,
       count(*) FILTER (WHERE s = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE s = 'delivered') AS delivered
FROM d WHERE sd IS NOT NULL GROUP BY 1, 2
"""

KEY_CONFORMANCE_SQL = """
WITH ids AS (
    SELECT 'vendor_master' AS table_name, vendor_id AS id FROM vendor_master
    UNION ALL SELECT 'vendor_name_map', vendor_id FROM vendor_name_map
    UNION ALL SELECT 'item_vendor_map', vendor_id FROM item_vendor_map
    UNION ALL SELECT 'shipment_feed', vendor_id FROM shipment_feed
    UNION ALL SELECT 'compliance_audits', vendor_id FROM compliance_audits
    UNION ALL SELECT 'vendor_registry', vendor_id FROM vendor_registry
), known AS (
    SELECT DISTINCT upper(trim(vendor_id)) AS k FROM vendor_master WHERE vendor_id IS NOT NULL
)
SELECT table_name, count(*) AS "rows", count(*) FILTER (WHERE id IS NULL) AS null_values,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, 'V[0-9]{10}')) AS noncanonical,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(id, 'V[0-9]{10}')
                        AND regexp_full_match(upper(trim(id)), 'V[0-9]{10}')) AS fixable,
       count(*) FILTER (WHERE table_name <> 'vendor_master' AND id IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM known WHERE k = upper(trim(id)))) AS unknown
FROM ids GROUP BY table_name
"""

COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT upper(trim(vendor_id)) AS vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL),
inv AS (SELECT DISTINCT upper(trim(n.vendor_id)) AS v
        FROM invoice_feed f JOIN vendor_name_map n ON upper(trim(f.vendor)) = n.vendor),
itm AS (SELECT DISTINCT upper(trim(vendor_id)) AS v FROM item_vendor_map),
shp AS (SELECT DISTINCT upper(trim(vendor_id)) AS v FROM shipment_feed),
aud AS (SELECT DISTINCT upper(trim(vendor_id)) AS v FROM compliance_audits),
reg AS (SELECT DISTINCT upper(trim(vendor_id)) AS v FROM vendor_registry)
SELECT m.vendor_id,
       EXISTS (SELECT 1 FROM inv WHERE v = m.vendor_id) AS has_invoices,
       EXISTS (SELECT 1 FROM itm WHERE v = m.vendor_id) AS has_items,
       EXISTS (SELECT 1 FROM shp WHERE v = m.vendor_id) AS has_shipments,
       EXISTS (SELECT 1 FROM aud WHERE v = m.vendor_id) AS has_audit,
       EXISTS (SELECT 1 FROM reg WHERE v = m.vendor_id) AS in_registry
FROM m
"""

QUALITY_CHECKS_SQL = """
WITH dup_inv AS (SELECT count(*) AS n FROM invoice_feed WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1),
dup_shp AS (SELECT count(*) AS n FROM shipment_feed WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1),
dup_reg AS (SELECT count(*) AS n FROM vendor_registry WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1),
dup_web AS (SELECT count(*) AS n FROM web_form_submissions WHERE submission_id IS NOT NULL GROUP BY submission_id HAVING count(*) > 1)
SELECT 'invoice_feed' AS table_name, 'invoice_id' AS column_name, 'not_null' AS rule,
       (SELECT count(*) FROM invoice_feed) AS checked,
       (SELECT count(*) FROM invoice_feed WHERE invoice_id IS NULL) AS failed
UNION ALL SELECT 'invoice_feed', 'invoice_id', 'unique', (SELECT count(*) FROM invoice_feed),
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_inv)
UNION ALL SELECT 'invoice_feed', 'invoice_date', 'not_null', (SELECT count(*) FROM invoice_feed),
       (SELECT count(*) FROM invoice_feed WHERE invoice_date IS NULL)
UNION ALL SELECT 'shipment_feed', 'shipment_id', 'unique', (SELECT count(*) FROM shipment_feed),
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_shp)
UNION ALL SELECT 'shipment_feed', 'vendor_id', 'not_null', (SELECT count(*) FROM shipment_feed),
       (SELECT count(*) FROM shipment_feed WHERE vendor_id IS NULL)
UNION ALL SELECT 'compliance_audits', 'compliance_score', 'range', (SELECT count(*) FROM compliance_audits),
       (SELECT count(*) FROM compliance_audits WHERE compliance_score < 0 OR compliance_score > 100)
UNION ALL SELECT 'vendor_registry', 'vendor_id', 'not_null', (SELECT count(*) FROM vendor_registry),
       (SELECT count(*) FROM vendor_registry WHERE vendor_id IS NULL)
UNION ALL SELECT 'vendor_registry', 'vendor_id', 'unique', (SELECT count(*) FROM vendor_registry),
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_reg)
UNION ALL SELECT 'web_form_submissions', 'submission_id', 'not_null', (SELECT count(*) FROM web_form_submissions),
       (SELECT count(*) FROM web_form_submissions WHERE submission_id IS NULL)
UNION ALL SELECT 'web_form_submissions', 'submission_id', 'unique', (SELECT count(*) FROM web_form_submissions),
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM dup_web)
"""

UNMAPPED_INVOICES_SQL = """
SELECT f.invoice_id, f.vendor, upper(trim(f.vendor)) AS normalized_vendor, f.source_file
FROM invoice_feed f
WHERE NOT EXISTS (SELECT 1 FROM vendor_name_map m WHERE m.vendor = upper(trim(f.vendor)))
"""

LATEST_AUDIT_SQL = """
SELECT vendor_id, compliance_score, last_audit_date, status FROM (
    SELECT upper(trim(vendor_id)) AS vendor_id, compliance_score, last_audit_date, status,
           row_number() OVER (PARTITION BY upper(trim(vendor_id))
               ORDER BY last_audit_date DESC NULLS LAST, compliance_score DESC NULLS LAST,
                        status DESC NULLS LAST) AS rn
    FROM compliance_audits)
WHERE rn = 1
"""

LOW_STOCK_ITEMS_SQL = """
SELECT * FROM inventory_feed WHERE quantity_on_hand < reorder_level
"""

PAYMENT_TERMS_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, count(*) AS dated_invoices, CAST(min(due_date - invoice_date) AS INTEGER) AS min_term_days,
       avg(due_date - invoice_date) AS avg_term_days, CAST(max(due_date - invoice_date) AS INTEGER) AS max_term_days
FROM clean WHERE invoice_date IS NOT NULL AND due_date IS NOT NULL GROUP BY vendor_id
"""

DELIVERY_FLAG_MISMATCHES_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, status DESC NULLS LAST) AS rn
        FROM shipment_feed) WHERE rn = 1
), d AS (
    SELECT carrier,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(ship_date, '%m/%d/%Y') AS DATE) END AS sd,
           lower(trim(status)) = 'delivered' AS says_delivered, delivered
    FROM cur
)
SELECT carrier, CAST(date_trunc('month', sd) AS DATE) AS ship_month, count(*) AS shipments,
       count(*) FILTER (WHERE delivered AND NOT says_delivered) AS flagged_not_delivered,
       count(*) FILTER (WHERE NOT delivered AND says_delivered) AS delivered_not_flagged
FROM d WHERE sd IS NOT NULL GROUP BY 1, 2
"""

CREDIT_NOTES_SQL = f"""
WITH {silver.CLEAN_INVOICES_CTE_SQL}
SELECT vendor_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoices,
       count(*) FILTER (WHERE amount_usd < 0) AS credit_notes,
       coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0.0) AS credit_amount,
       count(*) FILTER (WHERE amount_usd >= 1000000) AS outliers,
       coalesce(sum(amount_usd) FILTER (WHERE amount_usd >= 1000000), 0.0) AS outlier_amount,
       coalesce(sum(amount_usd) FILTER (WHERE amount_usd >= 0 AND amount_usd < 1000000), 0.0) AS ordinary_amount
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""
