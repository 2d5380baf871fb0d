"""Repeatable backfill of a missing shipment date.

A shipment without a date gets ``base + (h mod days)`` where ``h`` is the first eight hex
digits of the MD5 of its key, read as an unsigned number. The offset depends only on the key,
so reruns produce the same date and unchanged rows keep their fingerprints.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE = _dt.date(2025, 6, 1)
DEFAULT_DAYS = 15


def backfill_offset(key: str | Column, days: int = DEFAULT_DAYS) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    h = F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(days)).cast("int")


def backfill_date(
    df: DataFrame,
    column: str = "shipment_date",
    key: str = "shipment_id",
    base: _dt.date = DEFAULT_BASE,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Add ``column`` when the frame lacks it; an existing column is left alone, NULLs too."""
    if column in df.columns:
        return df
    return df.withColumn(column, F.date_add(F.lit(base), backfill_offset(key, days)))
