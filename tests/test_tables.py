"""The table writer: required columns, dry runs, appends and schema evolution, partitioned
layouts, registration, snapshots, staged replacement and compaction."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.validated import SchemaDriftError, read_validated
from ledgerline.tables import storage
from ledgerline.tables.audit import WriteAudit, recent_writes
from ledgerline.tables.writer import (
    MissingColumnsError,
    SchemaMismatchError,
    compact_table,
    register_table,
    replace_table,
    snapshot_table,
    write_table,
)


def fresh(name="t"):
    return f"{tempfile.mkdtemp(prefix='run-tables-', dir='/tmp')}/{name}"


def test_missing_required_columns_are_all_named_and_nothing_is_written(spark):
    path = fresh()
    df = spark.createDataFrame([("a", 1)], "name string, value bigint")
    with pytest.raises(MissingColumnsError) as err:
        write_table(df, path, required_columns=["name", "tax_id", "iban"])
    assert err.value.missing == ["tax_id", "iban"]
    assert not storage.path_exists(spark, path)


def test_dry_run_validates_without_side_effects(spark):
    path = fresh()
    df = spark.createDataFrame([("a", 1)], "name string, value bigint")
    assert write_table(df, path, required_columns=["name"], dry_run=True, table="silver.never") == "silver.never"
    assert not storage.path_exists(spark, path)
    assert not spark.catalog.tableExists("silver.never")


def test_write_and_read_back_one_row(spark):
    path = fresh()
    write_table(spark.createDataFrame([("a", 1)], "name string, value bigint"), path)
    assert spark.read.parquet(path).count() == 1


def test_append_with_extra_column_needs_schema_merging(spark):
    path = fresh()
    base = spark.createDataFrame([("a", 1)], "name string, value bigint")
    write_table(base, path, table="silver.evolving_test")
    wider = base.withColumn("extra_column", F.lit("x"))
    with pytest.raises(SchemaMismatchError):
        write_table(wider, path, mode="append", merge_schema=False, table="silver.evolving_test")
    assert spark.read.parquet(path).count() == 1
    write_table(wider, path, mode="append", merge_schema=True, table="silver.evolving_test")
    got = sorted((tuple(r) for r in spark.table("silver.evolving_test").collect()), key=str)
    assert got == sorted([("a", 1, None), ("a", 1, "x")], key=str)


def test_append_with_retyped_column_fails(spark):
    path = fresh()
    write_table(spark.createDataFrame([("a", 1)], "name string, value bigint"), path)
    with pytest.raises(SchemaMismatchError):
        write_table(spark.createDataFrame([("a", "1")], "name string, value string"), path, mode="append")


def test_partitioned_write_keeps_null_and_look_alike_values(spark):
    path = fresh()
    rows = [("a", "Tier 2"), ("b", "tier 2"), ("c", None), ("d", "01"), ("e", "Tier 1")]
    df = spark.createDataFrame(rows, "id string, tier string")
    name = write_table(df, path, partition_by=["tier"], table="silver.tiers_test")
    assert name == "silver.tiers_test"
    got = sorted((r["id"], r["tier"]) for r in spark.table(name).collect())
    assert got == sorted(rows)
    dirs = {p.rsplit("/", 2)[-2] for p in storage.data_files(spark, path)}
    assert len(dirs) == 5


def test_overwrite_of_a_table_read_by_the_same_plan_is_staged(spark):
    path = fresh()
    write_table(spark.createDataFrame([(i,) for i in range(10)], "n int"), path)
    doubled = spark.read.parquet(path).select((F.col("n") * 2).alias("n"))
    write_table(doubled, path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [i * 2 for i in range(10)]


def test_failed_replacement_leaves_old_table_readable(spark):
    path = fresh()
    write_table(spark.createDataFrame([(i,) for i in range(5)], "n int"), path)
    bad = spark.read.parquet(path).select(
        F.when(F.col("n") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("n")).alias("n")
    )
    with pytest.raises(Exception):
        replace_table(bad, path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_snapshot_copies_only_while_the_name_is_free(spark):
    path = fresh()
    write_table(spark.createDataFrame([("a", 1.0)], "id string, rating double"), path)
    assert snapshot_table(spark, path, "silver.snapshot_test_once")
    write_table(spark.createDataFrame([("a", None)], "id string, rating double"), path)
    assert not snapshot_table(spark, path, "silver.snapshot_test_once")
    assert spark.table("silver.snapshot_test_once").first()["rating"] == 1.0


def test_compaction_keeps_rows_and_reduces_files(spark):
    path = fresh()
    df = spark.createDataFrame([(i % 7, str(i)) for i in range(500)], "g int, v string")
    write_table(df, path, files=50)
    assert len(storage.data_files(spark, path)) == 50
    after = compact_table(spark, path)
    assert after < 50
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, df.collect()))


def test_compaction_takes_in_whole_files(spark):
    path = fresh()
    write_table(spark.range(6000).selectExpr("id", "sha2(string(id), 256) AS v"), path, files=24)
    old = {r["id"]: r["f"] for r in spark.read.parquet(path).selectExpr("id", "input_file_name() AS f").collect()}
    size = sum(os.path.getsize(f.removeprefix("file:")) for f in storage.data_files(spark, path))
    assert 1 < compact_table(spark, path, target_file_bytes=size // 3) < 24
    new = spark.read.parquet(path).selectExpr("id", "input_file_name() AS f").collect()
    assert len(new) == 6000
    assert len({(old[r["id"]], r["f"]) for r in new}) == 24


def test_write_audit_records_every_write_newest_first(spark):
    root = tempfile.mkdtemp(prefix="run-audit-", dir="/tmp")
    audit = WriteAudit(spark, f"{root}/audit")
    path = f"{root}/t"
    df = spark.createDataFrame([("a",)], "x string")
    write_table(df, path, audit=audit)
    write_table(df, path, mode="append", audit=audit)
    write_table(df, path, mode="append", audit=audit)
    got = [(r["operation"], r["rows_after"]) for r in recent_writes(audit.read(), path, 2).collect()]
    assert got == [("append", 3), ("append", 2)]


def test_validated_read_rejects_drift_and_empty_locations(spark):
    path = fresh()
    df = spark.createDataFrame([("a", 1)], "id string, n int")
    with pytest.raises(SchemaDriftError):
        read_validated(spark, path, df.schema)
    write_table(df, path)
    assert read_validated(spark, path, df.schema).count() == 1
    with pytest.raises(SchemaDriftError):
        read_validated(spark, path, spark.createDataFrame([], "id string, n bigint").schema)
    with pytest.raises(SchemaDriftError):
        read_validated(spark, path, spark.createDataFrame([], "id string").schema)
    with pytest.raises(SchemaDriftError):
        read_validated(spark, path, spark.createDataFrame([], "id string, n int, extra string").schema)


def test_register_table_exposes_existing_files(spark):
    path = fresh()
    write_table(spark.createDataFrame([("a", "x"), ("b", "y")], "id string, p string"), path, partition_by=["p"])
    register_table(spark, path, "silver.registered_test", partition_by=["p"])
    assert spark.table("silver.registered_test").count() == 2


def test_staged_overwrite_failure_keeps_previous_table(spark):
    path = fresh()
    write_table(spark.createDataFrame([(i,) for i in range(5)], "n int"), path)
    bad = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("int").alias("n")
    )
    with pytest.raises(Exception):
        write_table(bad, path, staged=True)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]
    write_table(spark.createDataFrame([(9,)], "n int"), path, staged=True)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [9]


def test_append_with_fewer_columns_reads_null_for_the_missing_ones(spark):
    path = fresh()
    write_table(spark.createDataFrame([("a", 1)], "name string, value bigint"), path, table="silver.narrow_append_test")
    write_table(spark.createDataFrame([("b",)], "name string"), path, mode="append", table="silver.narrow_append_test")
    got = sorted((tuple(r) for r in spark.table("silver.narrow_append_test").collect()), key=str)
    assert got == sorted([("a", 1), ("b", None)], key=str)
