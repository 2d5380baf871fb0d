"""Critical-field quality rules: one output row per rule with checked and failed row counts.

Rules on one table are evaluated together: the not-null and range rules in a single global
aggregate, each uniqueness rule as one grouped count of its column (partially aggregated per
task, so a hot value does not concentrate in one task).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "column_name", "rule", "checked", "failed"]


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str  # "not_null", "unique" or "range"
    low: float | None = None
    high: float | None = None


def not_null(column: str) -> Rule:
    return Rule(column, "not_null")


def unique(column: str) -> Rule:
    return Rule(column, "unique")


def in_range(column: str, low: float, high: float) -> Rule:
    return Rule(column, "range", low, high)


def check_quality(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Checked = rows in the table. Failed: NULLs for ``not_null``; rows whose non-NULL value
    occurs on more than one row for ``unique``; non-NULL values outside [low, high] for
    ``range``."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    scalar = [r for r in rules if r.rule in ("not_null", "range")]
    aggs = [F.count(F.lit(1)).alias("__checked")]
    for i, r in enumerate(scalar):
        c = F.col(r.column)
        bad = c.isNull() if r.rule == "not_null" else c.isNotNull() & ~c.between(r.low, r.high)
        aggs.append(F.count_if(bad).alias(f"__f{i}"))
    totals = df.agg(*aggs)
    if scalar:
        stack = ", ".join(
            f"'{r.column}', '{r.rule}', __f{i}" for i, r in enumerate(scalar)
        )
        parts.append(
            totals.selectExpr(
                f"stack({len(scalar)}, {stack}) as (column_name, rule, failed)", "__checked as checked"
            ).select(F.lit(table_name).alias("table_name"), "column_name", "rule", "checked", "failed")
        )
    for r in rules:
        if r.rule != "unique":
            continue
        # Group by the value (NULL included): the group sizes add up to the row count, and
        # the groups of non-NULL values seen more than once are the failures.
        per_value = df.groupBy(F.col(r.column).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
        failing = F.when(F.col("__v").isNotNull() & (F.col("n") > 1), F.col("n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
                F.coalesce(F.sum(failing), F.lit(0)).cast("bigint").alias("failed"),
            ).select(
                F.lit(table_name).alias("table_name"), F.lit(r.column).alias("column_name"),
                F.lit("unique").alias("rule"), "checked", "failed",
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, rule string, checked bigint, failed bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RESULT_COLUMNS)
