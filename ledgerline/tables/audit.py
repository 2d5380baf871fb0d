"""The write audit: one row per table write (time, table, operation, rows afterwards).

Our tables are plain Parquet and keep no history of their own, so the writers append to this
audit table instead; ``recent_writes`` answers "what happened to this table lately".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerline.functions.dates import timestamp_literal
from ledgerline.session import utc_now

AUDIT_SCHEMA = StructType(
    [
        StructField("write_time", TimestampType()),
        StructField("table_name", StringType()),
        StructField("operation", StringType()),
        StructField("rows_after", LongType()),
    ]
)


class WriteAudit:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last: _dt.datetime | None = None

    def record(self, table_name: str, operation: str, rows_after: int,
               when: _dt.datetime | None = None) -> None:
        when = when or utc_now()
        if self._last is not None and when <= self._last:
            when = self._last + _dt.timedelta(microseconds=1)
        self._last = when
        row = self.spark.range(1).select(
            timestamp_literal(when).alias("write_time"),
            F.lit(table_name).alias("table_name"),
            F.lit(operation).alias("operation"),
            F.lit(int(rows_after)).cast("bigint").alias("rows_after"),
        )
        row.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)


def recent_writes(audit: DataFrame, table_name: str, k: int = 5) -> DataFrame:
    """The ``k`` latest audit rows of one table, newest first (a top-k report)."""
    return (
        audit.filter(F.col("table_name") == table_name)
        .orderBy(F.col("write_time").desc())
        .limit(k)
    )
