"""Shared stream plumbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.tables.storage import path_exists


def read_landing(spark: SparkSession, folder: str, schema: StructType,
                 files_per_batch: int | None = 500) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first.

    A file counts however much older than the newest one it is: late deliveries keep old times.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def batch_done(spark: SparkSession, marker_root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{marker_root}/batch_id={batch_id}")


def mark_batch(spark: SparkSession, marker_root: str, batch_id: int) -> None:
    """Record that a micro-batch's side effects are committed (checked before replaying it)."""
    spark.range(1).selectExpr(f"{batch_id} AS committed").write.mode("overwrite").parquet(
        f"{marker_root}/batch_id={batch_id}"
    )
