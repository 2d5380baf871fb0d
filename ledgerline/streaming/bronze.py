"""Incremental bronze landing: only files not yet landed, each exactly once.

A file stream over the landing folder feeds Spark's Parquet file sink. The sink records every
committed batch in the table's ``_spark_metadata`` log and readers of the table path follow
that log, so a batch that failed halfway is never visible and a restart neither skips nor
repeats a file. Rows are stamped like the full bronze load (``source_file``, ``ingestion_type``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.files import stamp_source
from ledgerline.streaming.common import read_landing, run_available


def land_new_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: StructType,
    label: str,
    *,
    files_per_batch: int | None = 500,
) -> None:
    """Append every landed file not yet in ``target`` (declared ``schema``), then stop."""
    rows = stamp_source(read_landing(spark, landing, schema, files_per_batch), label)
    query = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def landed_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The committed rows of an incrementally landed bronze table."""
    return spark.read.schema(schema).parquet(target)
