"""Projections, column-name hygiene, provenance stamps and row filters."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import timestamp_literal
from ledgerline.session import as_utc


class ColumnCollisionError(ValueError):
    """Two columns would end up with the same name."""


def project(
    df: DataFrame,
    mapping: Mapping[str, str | Column] | Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, reorder and rename in one projection; dropping an absent column is harmless.

    ``mapping`` maps output names to source column names or expressions, in output order.
    """
    out = df
    if mapping is not None:
        if isinstance(mapping, Mapping):
            exprs = [
                (F.col(src) if isinstance(src, str) else src).alias(name)
                for name, src in mapping.items()
            ]
        else:
            exprs = [F.col(c) for c in mapping]
        out = out.select(*exprs)
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def standardized_names(columns: Sequence[str]) -> list[str]:
    """Lower-case each name and turn each space into ``_``; nothing else changes.

    Raises ``ColumnCollisionError`` when two names would become equal.
    """
    new = [c.lower().replace(" ", "_") for c in columns]
    seen: dict[str, str] = {}
    for old, n in zip(columns, new):
        if n in seen:
            raise ColumnCollisionError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return new


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns at once (one projection) to their standardised names."""
    return df.toDF(*standardized_names(df.columns))


def stamp_run(
    df: DataFrame,
    run_id: str,
    source_tag: str,
    now: _dt.datetime | None = None,
    time_column: str = "ingestion_timestamp",
) -> DataFrame:
    """Add the run's load time (one value for all rows), a source tag and the run id."""
    return df.withColumns(
        {
            time_column: timestamp_literal(as_utc(now)),
            "source_tag": F.lit(source_tag),
            "pipeline_run_metadata": F.lit(run_id),
        }
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return df.dropna(how="any", subset=list(columns))


def below_threshold(df: DataFrame, value: str, threshold: str) -> DataFrame:
    """Rows where ``value < threshold``; ties and NULLs are out."""
    return df.filter(F.col(value) < F.col(threshold))


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Numeric NULLs become 0; other types keep their NULLs."""
    return df.fillna(0, subset=list(columns)) if columns else df.fillna(0)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows for a look at the data; with ``order_by`` (a unique key) the choice is
    repeatable, otherwise any ``n`` rows."""
    out = df.orderBy(*order_by) if order_by else df
    return out.limit(n)
