"""Column expressions used by the vendor jobs; all are native Spark expressions (no UDFs)."""

from ledgerline.functions.backfill import backfill_date, backfill_offset
from ledgerline.functions.dates import (
    extract_year,
    parse_date,
    parse_epoch_or_iso,
    parse_iso_date,
    parse_us_date,
    timestamp_literal,
    utc_date,
)
from ledgerline.functions.hashing import key_hash, row_fingerprint, strict_fingerprint
from ledgerline.functions.labels import run_label
from ledgerline.functions.text import (
    canonical_vendor_id,
    flag,
    map_values,
    normalize_key,
    yes_flag,
)

__all__ = [
    "backfill_date",
    "backfill_offset",
    "canonical_vendor_id",
    "extract_year",
    "flag",
    "key_hash",
    "map_values",
    "normalize_key",
    "parse_date",
    "parse_epoch_or_iso",
    "parse_iso_date",
    "parse_us_date",
    "row_fingerprint",
    "run_label",
    "strict_fingerprint",
    "timestamp_literal",
    "utc_date",
    "yes_flag",
]
