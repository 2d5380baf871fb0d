"""Persisting merges: the hash-gated upsert into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.hashing import row_fingerprint
from ledgerline.operators.merge import (
    ACTION,
    ACTIONS,
    DuplicateKeyError,
    MergeResult,
    changed_groups,
    changed_rows,
    differing_groups,
    duplicate_keys,
    in_groups,
    insert_if_absent,
    observe_actions,
    plan_merge,
)
from ledgerline.tables import storage
from ledgerline.tables.audit import WriteAudit
from ledgerline.tables.writer import (
    append_rows,
    read_partitioned,
    register_table,
    replace_partitions,
    require_columns,
    stage,
    write_table,
)

EXCLUDED_FROM_FINGERPRINT = ("ingestion_timestamp",)


def fingerprint(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    hash_col: str = "hashstring",
    exclude: Sequence[str] = EXCLUDED_FROM_FINGERPRINT,
) -> DataFrame:
    """Add ``hash_col``: SHA-256 over ``columns`` (default: all, in order) less the hash itself
    and load-time columns, NULL hashed as empty text. An incoming hash is replaced."""
    cols = [c for c in (columns or df.columns) if c != hash_col and c not in exclude]
    return df.withColumn(hash_col, row_fingerprint(cols))


def upsert_table(
    source: DataFrame,
    path: str,
    keys: str | Sequence[str],
    *,
    hash_col: str | None = "hashstring",
    table: str | None = None,
    audit: WriteAudit | None = None,
    check_unique: bool = True,
    partition_by: Sequence[str] | None = None,
    mostly_stored: bool = False,
) -> MergeResult:
    """Merge ``source`` into the table at ``path`` by ``keys`` (see ``operators.merge``).

    The first load writes the source as the table. Later loads first write the rows that are new
    or changed to a hidden folder, reading only keys and fingerprints of the table. Without such
    rows the table's files are left untouched, and rows that are only new are appended to them. Where
    stored rows change, the others are copied next to the new ones: in a table with ``partition_by``
    only those of partitions that gain or lose a row, else all. ``check_unique`` fails on duplicate
    non-NULL source keys before anything is written; without it, rows that share a key belong together
    and replace the stored rows of that key together (see ``operators.merge.changed_groups``). The
    table is registered by location when ``table`` is given.

    ``mostly_stored`` is for a source that repeats most of what is stored, such as a rerun. Both sides are
    then first compared by digests of groups of keys, and only rows of groups that differ are shuffled.
    The result is the same; the source is computed twice if any group differs.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    partition_by = list(partition_by or [])
    spark = source.sparkSession
    if check_unique:
        _refuse_duplicates(source, keys)
    if storage.has_data(spark, path):
        types = {c: source.schema[c].dataType for c in partition_by if c in source.columns}
        target = read_partitioned(spark, path, types)
        compared, same = target, 0
        if mostly_stored and hash_col and _same_types(target, source, [*keys, hash_col]):
            groups, same = differing_groups(target, source, keys, hash_col)
            compared, source = in_groups(target, keys, groups), in_groups(source, keys, groups)
        merged = (changed_rows if check_unique else changed_groups)(compared, source, keys, hash_col)
        result, schema = _merge(target, merged, path, keys, partition_by, same)
    else:
        merged = plan_merge(None, source, keys, hash_col)
        counted, obs = observe_actions(merged)
        write_table(counted.drop(ACTION), path, mode="overwrite", partition_by=partition_by)
        result, schema = MergeResult(**_action_counts(obs, merged), rewritten=True), source.schema
    if table:
        register_table(spark, path, table, schema, partition_by)
    if audit is not None:
        audit.record(table or path, "merge", result.rows_after)
    return result


def _refuse_duplicates(source: DataFrame, keys: Sequence[str]) -> None:
    dup = duplicate_keys(source, keys)
    if dup is not None:
        raise DuplicateKeyError(f"several source rows share the key {dict(zip(keys, dup))}")


def _same_types(target: DataFrame, source: DataFrame, columns: Sequence[str]) -> bool:
    stored, given = dict(target.dtypes), dict(source.dtypes)
    return all(c in stored and stored[c] == given.get(c) for c in columns)


def _merge(
    target: DataFrame, merged: DataFrame, path: str, keys: list[str], partition_by: list[str], same: int = 0
) -> tuple[MergeResult, StructType]:
    """Bring the ``merged`` source rows into a table that has rows; returns the counts and the table's
    schema afterwards. ``same`` further source rows are known to be stored already."""
    spark = target.sparkSession
    counted, obs = observe_actions(merged)
    staging = storage.sibling(path, "changes")
    try:
        changes = stage(counted.filter(F.col(ACTION).isin("inserted", "updated")), staging)
        result = MergeResult(**_action_counts(obs, merged))
        result.unchanged += same
        new = changes.drop(ACTION)
        widened = new.columns != target.columns
        updated = changes.filter(F.col(ACTION) == "updated").select(*keys).distinct()
        replaced = target.join(updated, keys, "left_semi").count() if result.updated else 0
        # Parquet answers a plain count from file metadata, so this costs no scan.
        result.kept = target.count() - replaced - result.unchanged
        if result.updated or widened:
            if widened or not partition_by or not _merge_partitions(target, new, updated, path, keys, partition_by):
                rows = target.join(updated, keys, "left_anti").unionByName(new, allowMissingColumns=True)
                write_table(rows.select(*new.columns), path, partition_by=partition_by, staged=True)
            result.rewritten = True
        elif result.inserted:
            append_rows(new, path, partition_by)
    finally:
        storage.remove_own(spark, staging)
    return result, new.schema


def _merge_partitions(
    target: DataFrame, new: DataFrame, updated: DataFrame, path: str, keys: list[str], partition_by: list[str]
) -> bool:
    """Rewrite only the partitions, by their first column, that gain or lose a row. Does nothing
    and returns False if one of them would be left without rows, as its files would then stay."""
    first = partition_by[0]
    gone = target.join(updated, keys, "left_semi").select(first)
    values = [row[0] for row in new.select(first).union(gone).distinct().collect()]  # one a folder
    part = target.filter(F.col(first).isin([v for v in values if v is not None]) | F.lit(None in values) & F.col(first).isNull())
    rows = part.join(updated, keys, "left_anti").select(*new.columns).unionByName(new)
    if not part.select(*partition_by).distinct().subtract(rows.select(*partition_by)).isEmpty():
        return False
    replace_partitions(rows, path, partition_by)
    return True


def _action_counts(obs, merged: DataFrame) -> dict[str, int]:
    """Per-action row counts observed during the write. When the optimizer proves the input
    empty it drops the observation with the rest of the plan; count the actions then."""
    try:
        counts = obs.get
        return {a: int(counts[a]) for a in ACTIONS}
    except Exception:
        got = {r[0]: int(r[1]) for r in merged.groupBy(ACTION).count().collect()}
        return {a: got.get(a, 0) for a in ACTIONS}


def write_silver_upsert(
    df: DataFrame,
    path: str,
    table: str | None,
    primary_key: str | Sequence[str],
    *,
    hash_col: str = "hashstring",
    required_columns: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
    audit: WriteAudit | None = None,
    check_unique: bool = True,
    full_refresh: bool = False,
    mostly_stored: bool = False,
) -> MergeResult:
    """Check required columns, fingerprint the rows, merge them and register the table.

    ``full_refresh`` replaces the table with the source rows instead of merging (every row
    counts as inserted); use it to rebuild a table whose history should not be kept.
    """
    require_columns(df, required_columns)
    hashed = fingerprint(df, required_columns, hash_col)
    if full_refresh:
        write_table(hashed, path, partition_by=partition_by, table=table, staged=True)
        rows = df.sparkSession.read.parquet(path).count()
        if audit is not None:
            audit.record(table or path, "overwrite", rows)
        return MergeResult(inserted=rows, rewritten=True)
    try:
        return upsert_table(
            hashed, path, primary_key, hash_col=hash_col, table=table, audit=audit,
            check_unique=check_unique, partition_by=partition_by, mostly_stored=mostly_stored,
        )
    except DuplicateKeyError:
        raise
    except Exception as exc:
        raise RuntimeError(f"upsert into {table or path} failed") from exc


def append_unseen(
    source: DataFrame,
    path: str,
    unique_cols: Sequence[str],
    *,
    hash_col: str = "hashstring",
    table: str | None = None,
    partition_by: Sequence[str] | None = None,
    audit: WriteAudit | None = None,
) -> int:
    """Append source rows whose key hash is not yet in the table; never update. Returns the
    number of rows appended; without any, nothing is written to a table that exists."""
    spark = source.sparkSession
    types = {c: source.schema[c].dataType for c in partition_by or []}
    target = read_partitioned(spark, path, types) if storage.has_data(spark, path) else None
    new_rows = insert_if_absent(target, source, unique_cols, hash_col)
    # Materialise the new rows before appending: the anti-join reads the table being written.
    staging = storage.sibling(path, "staging")
    new_rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(new_rows.schema).parquet(staging)
    n = staged.count()
    if n or target is None:
        write_table(staged, path, mode="append", partition_by=partition_by, table=table, audit=audit)
    storage.remove_own(spark, staging)
    return n
