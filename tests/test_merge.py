"""The merge rules: inserts, updates gated by fingerprints, keeps, NULL keys, schema
alignment, duplicate source keys, and agreement with a dictionary model."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.merge import (
    ACTION,
    DuplicateKeyError,
    differing_groups,
    in_groups,
    insert_if_absent,
    plan_merge,
)
from ledgerline.tables.storage import data_files, partition_columns
from ledgerline.tables.upsert import fingerprint, upsert_table
from ledgerline.tables.writer import compact_table, read_partitioned, write_table

SCHEMA = "k string, v string, hashstring string"


def actions(df):
    return {(r["k"], r[ACTION]) for r in df.collect()}


def test_first_merge_inserts_everything(spark):
    src = spark.createDataFrame([("a", "1", "h1"), (None, "2", "h2")], SCHEMA)
    out = plan_merge(None, src, ["k"])
    assert sorted(r[ACTION] for r in out.collect()) == ["inserted", "inserted"]


def test_merge_rules_case_by_case(spark):
    target = spark.createDataFrame(
        [("same", "1", "h"), ("changed", "1", "h1"), ("only_t", "1", "h"), ("null_hash", "1", None),
         (None, "t", "h")], SCHEMA)
    source = spark.createDataFrame(
        [("same", "2", "h"), ("changed", None, "h2"), ("only_s", "3", "h"), ("null_hash", "9", None),
         (None, "s", "h")], SCHEMA)
    out = plan_merge(target, source, ["k"])
    rows = {(r["k"], r["v"], r[ACTION]) for r in out.collect()}
    assert ("same", "1", "unchanged") in rows            # equal hashes: target row kept as is
    assert ("changed", None, "updated") in rows          # source value wins, even a NULL
    assert ("only_t", "1", "kept") in rows               # nothing is deleted
    assert ("only_s", "3", "inserted") in rows
    assert ("null_hash", "1", "unchanged") in rows       # NULL equals NULL
    assert (None, "t", "kept") in rows and (None, "s", "inserted") in rows  # NULL keys never match
    assert out.count() == 7


def test_null_and_present_hash_counts_as_changed(spark):
    target = spark.createDataFrame([("a", "1", None)], SCHEMA)
    source = spark.createDataFrame([("a", "2", "h")], SCHEMA)
    assert actions(plan_merge(target, source, ["k"])) == {("a", "updated")}


def test_no_hash_on_either_side_updates_every_match(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "1")], "k string, v string")
    source = spark.createDataFrame([("a", "1"), ("c", "2")], "k string, v string")
    got = {(r["k"], r["v"], r[ACTION]) for r in plan_merge(target, source, ["k"]).collect()}
    assert got == {("a", "1", "updated"), ("b", "1", "kept"), ("c", "2", "inserted")}


def test_schema_alignment_writes_shared_columns_and_adds_hash(spark):
    target = spark.createDataFrame([("a", "1", "x")], "k string, v string, t_only string")
    source = spark.createDataFrame([("a", "2", "s", "h"), ("b", "3", "s", "h")],
                                   "k string, v string, s_only string, hashstring string")
    out = plan_merge(target, source, ["k"])
    assert out.columns == ["k", "v", "t_only", "hashstring", ACTION]
    got = {r["k"]: (r["v"], r["t_only"], r["hashstring"]) for r in out.collect()}
    assert got == {"a": ("2", "x", "h"), "b": ("3", None, "h")}


def test_composite_keys(spark):
    s = "k1 string, k2 int, v string, hashstring string"
    target = spark.createDataFrame([("a", 1, "x", "h1"), ("a", 2, "y", "h2")], s)
    source = spark.createDataFrame([("a", 1, "z", "h9"), ("a", 3, "w", "h3"), ("a", None, "n", "h")], s)
    got = {(r["k1"], r["k2"], r[ACTION]) for r in plan_merge(target, source, ["k1", "k2"]).collect()}
    assert got == {("a", 1, "updated"), ("a", 2, "kept"), ("a", 3, "inserted"), ("a", None, "inserted")}


def _path():
    return tempfile.mkdtemp(prefix="run-merge-", dir="/tmp") + "/t"


def test_upsert_table_rejects_duplicate_source_keys(spark):
    src = spark.createDataFrame([("a", "1", "h1"), ("a", "2", "h2")], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        upsert_table(src, _path(), ["k"])


def test_rerun_changes_nothing_but_null_keys(spark):
    path = _path()
    src = fingerprint(spark.createDataFrame([("a", "1"), ("b", "2"), (None, "3")], "k string, v string"))
    first = upsert_table(src, path, ["k"])
    assert (first.inserted, first.rewritten) == (3, True)
    second = upsert_table(src, path, ["k"])
    assert (second.inserted, second.updated, second.unchanged, second.kept) == (1, 0, 2, 1)
    assert spark.read.parquet(path).count() == 4


def test_unchanged_upsert_leaves_files_untouched(spark):
    path = _path()
    src = fingerprint(spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string"))
    upsert_table(src, path, ["k"])
    before = sorted(spark.read.parquet(path).inputFiles())
    again = upsert_table(src, path, ["k"])
    assert not again.rewritten
    assert sorted(spark.read.parquet(path).inputFiles()) == before


def test_insert_if_absent_never_updates_and_keeps_batch_repeats(spark):
    s = "k string, v string"
    target = insert_if_absent(None, spark.createDataFrame([("a", "1")], s), ["k"])
    source = spark.createDataFrame([("a", "changed"), ("b", "2"), ("b", "2"), (None, "n")], s)
    out = insert_if_absent(target, source, ["k"])
    assert sorted(((r["k"], r["v"]) for r in out.collect()), key=str) == sorted(
        [(None, "n"), ("b", "2"), ("b", "2")], key=str)


keys = st.sampled_from(["a", "b", "c", "d", None])
vals = st.sampled_from(["1", "2", None])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    t=st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), vals, max_size=4),
    s=st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), vals, max_size=4),
    null_rows=st.integers(0, 2),
)
def test_merge_agrees_with_dictionary_model(spark, t, s, null_rows):
    schema = "k string, v string"
    tdf = fingerprint(spark.createDataFrame(list(t.items()) or [], schema))
    sdf = fingerprint(spark.createDataFrame(list(s.items()) + [(None, "n")] * null_rows, schema))
    out = plan_merge(tdf if t else None, sdf, ["k"])
    got = sorted(((r["k"], r["v"]) for r in out.collect()), key=str)
    model = dict(t)
    model.update(s)
    expected = sorted(list(model.items()) + [(None, "n")] * null_rows, key=str)
    assert got == expected


def test_merge_result_does_not_depend_on_partitioning(spark):
    t = spark.createDataFrame([(str(i), str(i % 3)) for i in range(50)], "k string, v string")
    s = spark.createDataFrame([(str(i), str(i % 5)) for i in range(25, 75)], "k string, v string")
    one = plan_merge(fingerprint(t.coalesce(1)), fingerprint(s.coalesce(1)), ["k"])
    many = plan_merge(fingerprint(t.repartition(7)), fingerprint(s.repartition(5)), ["k"])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def _numbered(spark, first, last, value, partition="0"):
    ids = spark.range(first, last).select(F.col("id").cast("string").alias("k"), F.lit(value).alias("v"))
    return fingerprint(ids.withColumn("part", F.lit(partition)))


def _files(spark, path):
    return {f.rpartition("/")[2] for f in spark.read.parquet(path).inputFiles()}


def test_merge_after_a_small_first_load_runs_in_many_tasks(spark):
    path = _path()
    upsert_table(_numbered(spark, 0, 10, "1"), path, ["k"])
    result = upsert_table(_numbered(spark, 5, 40_000, "2").repartition(6), path, ["k"])
    assert (result.inserted, result.updated, result.kept) == (39_990, 5, 5)
    assert spark.read.parquet(path).count() == 40_000
    assert len(_files(spark, path)) > 1


def test_unchanged_rerun_writes_no_file(spark):
    path = _path()
    rows = _numbered(spark, 0, 300, "1")
    upsert_table(rows, path, ["k"])
    before = _files(spark, path)
    result = upsert_table(rows, path, ["k"])
    assert (result.unchanged, result.kept, result.rewritten) == (300, 0, False)
    assert _files(spark, path) == before


def test_change_in_one_partition_rewrites_only_that_partition(spark):
    path = _path()
    rows = _numbered(spark, 0, 100, "1", "01").unionByName(_numbered(spark, 100, 200, "1", "02"))
    upsert_table(rows, path, ["k"], partition_by=["part"])
    before = {part: _files(spark, f"{path}/part={part}") for part in ("01", "02")}
    result = upsert_table(_numbered(spark, 50, 60, "2", "01"), path, ["k"], partition_by=["part"])
    assert (result.inserted, result.updated, result.kept) == (0, 10, 190)
    assert _files(spark, f"{path}/part=02") == before["02"]
    assert not _files(spark, f"{path}/part=01") & before["01"]
    assert spark.read.parquet(path).groupBy("v").count().orderBy("v").collect() == [("1", 190), ("2", 10)]


def test_merged_table_can_be_appended_to_compacted_and_merged_again(spark):
    root = tempfile.mkdtemp(prefix="run-merged-", dir="/tmp")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS silver LOCATION '{root}/silver'")
    path, name = f"{root}/t", "silver.merged_layout_test"
    upsert_table(_numbered(spark, 0, 100, "1", "01"), path, ["k"], table=name, partition_by=["part"])
    write_table(_numbered(spark, 100, 150, "1", "02"), path, mode="append", table=name, partition_by=["part"])
    compact_table(spark, path, partition_by=["part"])
    upsert_table(_numbered(spark, 90, 160, "2", "02"), path, ["k"], table=name, partition_by=["part"])
    counts = spark.table(name).groupBy("part", "v").count().orderBy("part", "v").collect()
    assert counts == [("01", "1", 90), ("02", "2", 70)]


def test_any_text_survives_as_a_partition(spark):
    path, values = _path(), ["", "=", "=x", "01", "1", "a/b c", None]
    rows = fingerprint(spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(values)], "k string, part string"))
    stored = lambda: dict(read_partitioned(spark, path, {"part": rows.schema["part"].dataType}).select("k", "part").collect())
    upsert_table(rows, path, ["k"], partition_by=["part"])
    assert stored() == {f"k{i}": v for i, v in enumerate(values)}
    compact_table(spark, path)  # finds the layout by itself
    assert partition_columns(spark, path) == ["part"]
    moved = fingerprint(spark.createDataFrame([("k0", "1"), ("k3", ""), ("k9", "=x")], "k string, part string"))
    upsert_table(moved, path, ["k"], partition_by=["part"])
    assert stored() == {f"k{i}": v for i, v in enumerate(values)} | {"k0": "1", "k3": "", "k9": "=x"}


def test_rows_that_share_a_key_are_compared_and_replaced_together(spark):
    path = _path()

    def rows(*pairs):
        return fingerprint(spark.createDataFrame(pairs, "k string, v string"))

    stored = lambda: sorted(spark.read.parquet(path).select("k", "v").collect())
    first = upsert_table(rows(("a", "1"), ("a", "2"), ("b", "3"), ("b", "3")), path, ["k"], check_unique=False)
    assert first.inserted == 4
    before = _files(spark, path)
    again = upsert_table(rows(("b", "3"), ("a", "2"), ("b", "3"), ("a", "1")), path, ["k"], check_unique=False)
    assert (again.unchanged, again.rows_after, _files(spark, path)) == (4, 4, before)
    fewer = upsert_table(rows(("b", "3"), ("a", "2"), ("a", "2")), path, ["k"], check_unique=False)
    assert (fewer.updated, fewer.kept, fewer.rows_after) == (3, 0, 3)
    assert stored() == [("a", "2"), ("a", "2"), ("b", "3")]


def test_new_rows_leave_old_files_in_place(spark):
    path = _path()
    upsert_table(_numbered(spark, 0, 300, "1"), path, ["k"])
    before = _files(spark, path)
    unkeyed = _numbered(spark, 0, 1, "1").withColumn("k", F.lit(None).cast("string"))
    for check_unique in (True, False):
        result = upsert_table(_numbered(spark, 0, 300, "1").unionByName(unkeyed), path, ["k"], check_unique=check_unique)
        assert (result.inserted, result.unchanged, result.rewritten) == (1, 300, False)
        assert before < _files(spark, path)
    assert spark.read.parquet(path).count() == 302


def test_full_refresh_replaces_instead_of_merging(spark):
    from ledgerline.tables.upsert import write_silver_upsert

    path = _path()
    old = spark.createDataFrame([("a", "1"), ("gone", "2")], "k string, v string")
    write_silver_upsert(old, path, None, "k")
    new = spark.createDataFrame([("a", "9")], "k string, v string")
    result = write_silver_upsert(new, path, None, "k", full_refresh=True)
    assert result.inserted == 1
    assert [(r["k"], r["v"]) for r in spark.read.parquet(path).collect()] == [("a", "9")]


def test_empty_source_changes_nothing(spark):
    path = _path()
    upsert_table(fingerprint(spark.createDataFrame([("a", "1")], "k string, v string")), path, ["k"])
    before = sorted(spark.read.parquet(path).inputFiles())
    result = upsert_table(fingerprint(spark.createDataFrame([], "k string, v string")), path, ["k"])
    assert (result.inserted, result.updated, result.kept, result.rewritten) == (0, 0, 1, False)
    assert sorted(spark.read.parquet(path).inputFiles()) == before


def test_row_moving_between_partitions_leaves_no_copy_behind(spark):
    path = _path()
    s = "k string, region string"
    upsert_table(fingerprint(spark.createDataFrame([("a", "north"), ("b", "south")], s)), path, ["k"],
                 partition_by=["region"])
    upsert_table(fingerprint(spark.createDataFrame([("a", "south")], s)), path, ["k"], partition_by=["region"])
    got = sorted((r["k"], r["region"]) for r in spark.read.parquet(path).collect())
    assert got == [("a", "south"), ("b", "south")]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    first=st.dictionaries(st.sampled_from(list("abcdefgh")), vals, max_size=6),
    second=st.dictionaries(st.sampled_from(list("abcdefgh")), vals, max_size=6),
)
def test_stored_upserts_agree_with_dictionary_model(spark, first, second):
    path = _path()
    schema = "k string, v string"
    for batch in (first, second):
        upsert_table(fingerprint(spark.createDataFrame(list(batch.items()), schema)), path, ["k"])
    model = dict(first)
    model.update(second)
    if not model:
        return
    got = sorted(((r["k"], r["v"]) for r in spark.read.parquet(path).collect()), key=str)
    assert got == sorted(model.items(), key=str)


def test_empty_first_load(spark):
    path = _path()
    result = upsert_table(fingerprint(spark.createDataFrame([], "k string, v string")), path, ["k"])
    assert result.inserted == 0
    later = upsert_table(fingerprint(spark.createDataFrame([("a", "1")], "k string, v string")), path, ["k"])
    assert later.inserted == 1
    assert [(r["k"], r["v"]) for r in spark.read.parquet(path).collect()] == [("a", "1")]


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    first=st.lists(st.tuples(keys, vals), min_size=1, max_size=8),
    second=st.lists(st.tuples(keys, vals), max_size=8),
)
def test_comparing_digests_first_gives_the_same_merge(spark, first, second):
    schema, results = "k string, v string", []
    for mostly_stored in (False, True):
        path = _path()
        for batch in (first, first + second, second):
            rows = fingerprint(spark.createDataFrame(batch, schema))
            result = upsert_table(rows, path, ["k"], check_unique=False, mostly_stored=mostly_stored)
        results.append((result, sorted(spark.read.parquet(path).collect(), key=str)))
    assert results[0] == results[1]


def test_only_groups_with_a_difference_are_merged_again(spark):
    stored = _numbered(spark, 0, 5000, "1")
    assert differing_groups(stored, stored.repartition(5), ["k"], "hashstring") == ([], 5000)
    unkeyed = _numbered(spark, 0, 2, "1").withColumn("k", F.lit(None).cast("string"))
    changed = _numbered(spark, 1, 5000, "1").unionByName(_numbered(spark, 0, 1, "2")).unionByName(unkeyed)
    groups, same = differing_groups(stored, changed, ["k"], "hashstring")
    assert len(groups) == 2 and None in groups
    again = in_groups(changed, ["k"], groups)
    assert again.count() == 5002 - same < 20
    assert again.filter("k is null").count() == 2 and again.filter("k = '0'").count() == 1


def test_merged_tables_store_fingerprints_compactly(spark):
    """A hex fingerprint has 64 characters but only 32 bytes of information; first loads and appends keep to it."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = fingerprint(spark.range(20_000).withColumnRenamed("id", "k"))
    for part in (rows.filter("k < 10000"), rows):
        upsert_table(part, path, ["k"])
        stored = sum(os.path.getsize(file.removeprefix("file:")) for file in data_files(spark, path))
        assert stored < 50 * part.count()
    assert spark.read.parquet(path).exceptAll(rows).isEmpty()


def test_merge_of_many_columns_is_planned_quickly(spark):
    columns = [f"c{k}" for k in range(16)]
    rows = spark.createDataFrame([[None, *map(str, range(15))], ["a", *map(str, range(15))]], ", ".join(f"{c} string" for c in columns))
    path = _path()
    upsert_table(fingerprint(rows), path, [columns[0]], check_unique=False)
    start = time.monotonic()
    again = upsert_table(fingerprint(spark.read.schema(rows.schema).parquet(path)), path, [columns[0]], check_unique=False)
    assert (again.inserted, again.updated, again.unchanged) == (1, 0, 1)
    assert time.monotonic() - start < 15  # about a second; with all columns renamed it doubles with each column
