"""Column functions: hashing encodings, date parsing, flags, key normalisation, backfill."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ledgerline.functions import (
    backfill_date,
    key_hash,
    map_values,
    normalize_key,
    parse_epoch_or_iso,
    parse_iso_date,
    parse_us_date,
    row_fingerprint,
    run_label,
    strict_fingerprint,
    timestamp_literal,
    utc_date,
    yes_flag,
)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_row_fingerprint_treats_null_as_empty_text(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "", "b"), ("a", "x||y", None)], "c1 string, c2 string, c3 string")
    got = [r[0] for r in df.select(row_fingerprint(["c1", "c2", "c3"])).collect()]
    assert got[0] == got[1] == sha("a||||b")
    assert got[2] == sha("a||x||y||")


def test_row_fingerprint_depends_on_column_order(spark):
    df = spark.createDataFrame([("a", "b")], "c1 string, c2 string")
    r = df.select(row_fingerprint(["c1", "c2"]), row_fingerprint(["c2", "c1"])).first()
    assert r[0] != r[1]


def test_key_hash_skips_nulls_so_positions_collide(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "c1 string, c2 string, c3 string")
    got = [r[0] for r in df.select(key_hash(["c1", "c2", "c3"])).collect()]
    assert got[0] == got[1] == sha("a||b")


def test_strict_fingerprint_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b")], "c1 string, c2 string, c3 string")
    got = [r[0] for r in df.select(strict_fingerprint(["c1", "c2", "c3"])).collect()]
    assert len(set(got)) == 3


def test_fingerprint_casts_booleans_dates_and_doubles(spark):
    df = spark.createDataFrame([(True, dt.date(2024, 2, 29), 2.5)], "b boolean, d date, x double")
    assert df.select(row_fingerprint(["b", "d", "x"])).first()[0] == sha("true||2024-02-29||2.5")


def test_parse_iso_date_rejects_impossible_and_other_shapes(spark):
    rows = [("2024-02-29",), ("2024-02-30",), ("2024-13-05",), ("3/7/2024",), ("",), (None,), ("2024-1-05",), ("2024-01-05\n",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_parse_us_date(spark):
    df = spark.createDataFrame([("3/7/2024",), ("12/31/2023",), ("2/30/2024",), ("2024-03-07",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_us_date("t")).collect()]
    assert got == [dt.date(2024, 3, 7), dt.date(2023, 12, 31), None, None, None]


def test_parse_epoch_or_iso(spark):
    rows = [("1672673538737",), ("1672673538",), ("2023-01-01T13:01:37Z",), ("2023-01-01T13:01:37",),
            ("unknown",), ("",), (None,), ("2023-01-01T13:01:37+02:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_epoch_or_iso("t")).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 15, 32, 18, 737000)
    assert got[1] == dt.datetime(1970, 1, 20, 8, 37, 53, 538000)  # ten digits read as milliseconds
    assert got[2] == dt.datetime(2023, 1, 1, 13, 1, 37)
    assert got[3] == dt.datetime(2023, 1, 1, 13, 1, 37)
    assert got[4:7] == [None, None, None]
    assert got[7] == dt.datetime(2023, 1, 1, 11, 1, 37)


def test_yes_flag_is_exact(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("Y",), (" Yes",), (None,), ("No",)], "p string")
    assert [r[0] for r in df.select(yes_flag("p")).collect()] == [1, 0, 0, 0, 0, 0]


def test_normalize_key_trims_spaces_only(spark):
    df = spark.createDataFrame([("  acme co ",), ("acme\t",), (None,)], "v string")
    assert [r[0] for r in df.select(normalize_key("v")).collect()] == ["ACME CO", "ACME\t", None]


def test_map_values_with_default(spark):
    df = spark.createDataFrame([("ITM001",), ("ITM002",), ("ITM999",), (None,)], "i string")
    got = [r[0] for r in df.select(map_values("i", {"ITM001": "V001", "ITM002": "V002"}, "V010")).collect()]
    assert got == ["V001", "V002", "V010", "V010"]


def test_backfill_matches_md5_rule_and_keeps_existing_column(spark):
    ids = ["SHP00100002520", "SHP1", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "shipment_id string")
    got = {r[0]: r[1] for r in backfill_date(df).collect()}
    for i in ids:
        offset = int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 15
        assert got[i] == dt.date(2025, 6, 1) + dt.timedelta(days=offset)
    already = df.withColumn("shipment_date", F.lit(None).cast("date"))
    assert backfill_date(already).filter(F.col("shipment_date").isNotNull()).count() == 0


def test_utc_date_ignores_session_zone(spark):
    df = spark.range(1).select(timestamp_literal(dt.datetime(2024, 3, 31, 23, 30)).alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_run_label(spark):
    got = spark.range(1).select(run_label("debug_test", dt.datetime(2025, 6, 1, 12, 0, 0))).first()[0]
    assert got == "2025-06-01 12:00:00-debug_test"
