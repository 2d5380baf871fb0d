"""Readers for raw feeds and stored tables."""
from ledgerline.sources.files import read_csv, read_json, read_parquet, stamp_source
from ledgerline.sources.validated import SchemaDriftError, read_validated
from ledgerline.tables.writer import read_table

__all__ = [
    "SchemaDriftError",
    "read_csv",
    "read_json",
    "read_parquet",
    "read_table",
    "read_validated",
    "stamp_source",
]
