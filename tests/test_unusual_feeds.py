"""Feeds in many files, late files, unusual names and values, and tables that Spark manages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_epoch_or_iso
from ledgerline.plans.reports import shipment_lead_times
from ledgerline.plans.silver import unique_items
from ledgerline.sources.files import file_name
from ledgerline.streaming.common import read_landing, run_available
from ledgerline.tables.writer import export_extract, register_table


def test_registering_never_drops_a_managed_table(spark, tmp_path):
    spark.range(3).write.mode("overwrite").saveAsTable("managed_numbers")
    place = spark.sql("DESCRIBE TABLE EXTENDED managed_numbers").filter("col_name = 'Location'").first().data_type
    register_table(spark, place, "managed_numbers")
    assert spark.table("managed_numbers").count() == 3
    spark.range(5).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, f"{tmp_path}/other", "managed_numbers")
    assert spark.table("managed_numbers").count() == 3


def test_stream_reads_files_far_older_than_the_newest(spark, tmp_path):
    for day in (0, 10):
        spark.range(day, day + 1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    files = sorted((tmp_path / "in").glob("part-*"))
    os.utime(files[0], (1_700_000_000, 1_700_000_000))
    for name in files[1:]:
        os.utime(name, (1_700_000_000 + 864_000, 1_700_000_000 + 864_000))
    stream = read_landing(spark, f"{tmp_path}/in", spark.range(1).schema, files_per_batch=1)
    out = stream.writeStream.option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True)
    run_available(out.format("parquet").start(f"{tmp_path}/out"))
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_submission_times_in_all_iso_forms(spark):
    texts = ["2023-01-01T13:01Z", "2023-01-01T15:01:00+0200", "2023-01-01T15:01:00+02", "1672578060000", "9" * 17, "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_epoch_or_iso("t").cast("long")).collect()
    at = int(dt.datetime(2023, 1, 1, 13, 1, tzinfo=dt.timezone.utc).timestamp())
    assert [row[0] for row in rows] == [at] * 4 + [None] * 2


def test_extract_keeps_quotes(spark, tmp_path):
    export_extract(spark.createDataFrame([('Acme "Best", Ltd',)], "name string"), f"{tmp_path}/x")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{tmp_path}/x")
    assert back.first().name == 'Acme "Best", Ltd'


def test_file_names_keep_plus_signs(spark, tmp_path):
    (tmp_path / "a+b c.csv").write_text("1\n")
    assert spark.read.csv(f"{tmp_path}/a+b c.csv").select(file_name()).first()[0] == "a+b c.csv"


def test_repeated_items_in_two_files_count_once(spark):
    rows = [("ITM1", 2, "a.csv"), ("ITM1", 2, "b.csv"), ("ITM2", None, "b.csv")]
    found = unique_items(spark.createDataFrame(rows, "item_id string, quantity int, source_file string"))
    assert sorted(tuple(r) for r in found.collect()) == [("ITM1", 2, "a.csv"), ("ITM2", None, "b.csv")]
    assert found.filter(F.col("item_id") == "ITM1").count() == 1


def test_lead_times_use_the_latest_row_and_real_dates(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [
        ("S1", "A", "1/31/2024", "2/2/2024", "Pending", day),
        ("S1", "A", "1/31/2024", "2/5/2024", "Delivered", day + dt.timedelta(1)),
        ("S2", "A", "1/2/2024", "1/1/2024", "Pending", day),
        ("S3", "A", "2/30/2024", "3/1/2024", "Pending", day),
        ("S4", None, "3/1/2024", "3/1/2024", "Pending", day),
    ]
    names = "shipment_id string, carrier string, ship_date string, expected_delivery_date string, status string, landed_at timestamp"
    found = {tuple(r) for r in shipment_lead_times(spark.createDataFrame(rows, names)).collect()}
    assert found == {("A", dt.date(2024, 1, 1), 2, -1, 2.0, 5), (None, dt.date(2024, 3, 1), 1, 0, 0.0, 0)}
