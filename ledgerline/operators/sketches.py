"""Cheap estimates over large inputs, each with a stated error.

* ``approx_distinct``: HyperLogLog distinct counts per group (relative standard error at most
  ``rsd``), merged from per-task sketches, so no group's values are ever gathered in one place. A
  sketch grows with the values it has seen, so many small groups take little memory.
* ``approx_quantiles``: Greenwald-Khanna style percentiles per group with rank error about
  ``1/accuracy`` of the group size.
* ``heavy_hitters``: values holding at least a given share of all rows. Counts are combined
  per task before the shuffle (one partial count per value and task), so a value holding a
  third of all rows costs no more than any other; the reported counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, group: Sequence[str], column: str, rsd: float = 0.01, alias: str | None = None
) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per group (groups with at least one)."""
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # log2 of the registers of a full sketch
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, size)).alias(alias or f"approx_{column}"))
    )


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    column: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact count ``n`` of non-NULL values and approximate quantiles per group."""
    names = list(names or [f"p{int(round(q * 100))}" for q in quantiles])
    qs = F.percentile_approx(column, list(quantiles), accuracy)
    out = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group)
        .agg(F.count(column).alias("n"), qs.alias("__q"))
    )
    return out.select(
        *group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(
    df: DataFrame,
    value: Column,
    min_share: float,
    total_rows: int | None = None,
    value_name: str = "value",
    count_name: str = "approx_rows",
) -> DataFrame:
    """Values whose row count reaches ``min_share`` of all rows (NULL values not reported).

    ``total_rows`` defaults to the row count of ``df``.
    """
    n = df.count() if total_rows is None else total_rows
    counts = (
        df.select(value.alias(value_name))
        .filter(F.col(value_name).isNotNull())
        .groupBy(value_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counts.filter(F.col(count_name) >= F.lit(min_share * n))
