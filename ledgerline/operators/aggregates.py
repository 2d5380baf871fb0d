"""Grouped reductions.

One-row-per-key choices use ``max_by``/``min_by`` over a struct ordering instead of a window:
the aggregate combines partially on the map side, so a key holding a third of all rows is
reduced in every task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import timestamp_literal
from ledgerline.session import as_utc


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def collapse_by_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key; each column's maximum taken separately (NULLs ignored), so one output
    row may mix values from several input rows."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    latest: bool = True,
    keep_null_keys: bool = True,
) -> DataFrame:
    """One whole row per non-NULL key: the greatest (``latest``) or least row by ``order_by``.

    Ordering compares the ``order_by`` values left to right; NULL sorts lowest. Rows with a
    NULL key are passed through unchanged when ``keep_null_keys``, else dropped. They go
    through the same single pass, each under its own group id, so the input is read once and
    NULL-key rows spread over all tasks instead of gathering under one key. Keys are taken from the
    groups, so a later filter on them is applied before the rows are shuffled.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest or df.columns])
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    groups = [F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]
    source = df
    if keep_null_keys:
        # A row id unique within the input, deterministic for a given input partitioning.
        groups.append(F.when(_any_null(keys), F.monotonically_increasing_id()).alias("__null_row"))
    else:
        source = df.filter(~_any_null(keys))
    picked = source.groupBy(*groups).agg(pick.alias("__row"))
    return picked.select(
        *[F.col(f"__key_{keys.index(c)}" if c in keys else f"__row.`{c}`").alias(c) for c in df.columns]
    )


def distinct_or_fail(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """Exact repeated rows count once; fail if one key still has differing rows."""
    from ledgerline.operators.merge import DuplicateKeyError, duplicate_keys

    out = df.dropDuplicates()
    dup = duplicate_keys(out, keys)
    if dup is not None:
        raise DuplicateKeyError(f"differing {what} share the key {dict(zip(keys, dup))}")
    return out


def table_stats(df: DataFrame, key: str, range_col: str) -> DataFrame:
    """One row: rows, distinct non-NULL keys, least and greatest non-NULL ``range_col``."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct(key).alias("distinct_vendors"),
        F.min(range_col).alias("earliest_registration"),
        F.max(range_col).alias("latest_registration"),
    )


def run_metrics(
    summary: DataFrame, now: _dt.datetime | None = None, keys: Sequence[str] = ("vendor_id", "vendor_name")
) -> DataFrame:
    """One row per run: the run time and distinct counts of the summary's key columns."""
    return summary.agg(
        *[F.countDistinct(k).alias(f"{k.replace('_id', '')}_count") for k in keys]
    ).select(timestamp_literal(as_utc(now)).alias("run_time"), "*")
