"""Valid web-form submissions appended as files land, each submission once.

Within a micro-batch each submission id keeps its first arrival (earliest landing time, then
least source file, then least comment text); ids already written by earlier batches are
discarded however late a copy arrives. Each batch appends into its own ``batch_id``
partition, so replaying a batch after a crash rewrites only that batch's rows and never
duplicates or touches earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import pick_per_key
from ledgerline.plans import silver
from ledgerline.plans.schemas import WEB_FORM_SUBMISSIONS
from ledgerline.streaming.common import read_landing, run_available
from ledgerline.tables.storage import has_data


def stream_web_form_appends(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    *, files_per_batch: int | None = 500,
) -> None:
    def append(batch: DataFrame, batch_id: int) -> None:
        valid = silver.parse_web_forms(batch)
        first = pick_per_key(valid, ["submission_id"], ["landed_at", "source_file", "comments"],
                             latest=False, keep_null_keys=False)
        rows = first.select(*silver.WEB_FORM_COLUMNS)
        if has_data(spark, target):
            written = spark.read.parquet(target).filter(F.col("batch_id") != batch_id)
            # Only ids of this batch matter: a semi-join against the batch keys (broadcast
            # when proven small) narrows the written table before the anti-join.
            seen = written.select("submission_id").join(
                rows.select("submission_id"), "submission_id", "left_semi"
            )
            rows = rows.join(seen, "submission_id", "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    query = (
        read_landing(spark, landing, WEB_FORM_SUBMISSIONS, files_per_batch)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{checkpoint}/source")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def written_submissions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*silver.WEB_FORM_COLUMNS)
