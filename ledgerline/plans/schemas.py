"""Declared schemas of the landed feeds. Reading with them skips schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, B, DT, TS = StringType(), DoubleType(), IntegerType(), BooleanType(), DateType(), TimestampType()

INVOICE_FEED = _schema(
    ("invoice_id", S), ("vendor", S), ("amount_usd", D), ("invoice_date", S), ("due_date", S),
    ("paid", S), ("source_file", S), ("landed_at", TS),
)
VENDOR_MASTER = _schema(
    ("vendor_id", S), ("name", S), ("contact_email", S), ("location", S), ("rating", D),
    ("registration_date", S), ("is_active", B),
)
VENDOR_NAME_MAP = _schema(("vendor", S), ("vendor_id", S))
INVENTORY_FEED = _schema(
    ("item_id", S), ("item_name", S), ("category", S), ("quantity_on_hand", I),
    ("unit_price", D), ("reorder_level", I), ("location", S), ("last_updated", S),
)
ITEM_VENDOR_MAP = _schema(("item_id", S), ("vendor_id", S))
SHIPMENT_FEED = _schema(
    ("shipment_id", S), ("vendor_id", S), ("ship_date", S), ("expected_delivery_date", S),
    ("destination", S), ("status", S), ("carrier", S), ("delivered", B), ("source_file", S),
    ("landed_at", TS),
)
COMPLIANCE_AUDITS = _schema(
    ("vendor_id", S), ("compliance_score", D), ("last_audit_date", DT), ("status", S),
)
# The registry drop's declared schema; a drop that differs is rejected.
VENDOR_REGISTRY = _schema(
    ("vendor_id", S), ("industry", S), ("headquarters", S), ("on_watchlist", B),
    ("registration_date", DT), ("tier", S),
)
WEB_FORM_SUBMISSIONS = _schema(
    ("submission_id", S), ("full_name", S), ("email", S), ("phone", S), ("address", S),
    ("submitted_at", S), ("comments", S), ("source_file", S), ("landed_at", TS),
)
# The vendor list of a quarter, one CSV file each.
VENDOR_FILE = _schema(("vendor_id", S), ("vendor_name", S), ("vendor_type", S))

FEEDS = {
    "invoice_feed": INVOICE_FEED,
    "manual_invoices": INVOICE_FEED,
    "vendor_master": VENDOR_MASTER,
    "vendor_name_map": VENDOR_NAME_MAP,
    "inventory_feed": INVENTORY_FEED,
    "item_vendor_map": ITEM_VENDOR_MAP,
    "shipment_feed": SHIPMENT_FEED,
    "compliance_audits": COMPLIANCE_AUDITS,
    "vendor_registry": VENDOR_REGISTRY,
    "web_form_submissions": WEB_FORM_SUBMISSIONS,
}
