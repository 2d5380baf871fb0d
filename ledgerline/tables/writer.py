"""The table writer and the operations built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ledgerline.tables import storage
from ledgerline.tables.audit import WriteAudit

TARGET_FILE_BYTES = 128 * 1024 * 1024
COMPRESSION = "zstd"  # halves hex fingerprints, most of a silver table, which Snappy leaves as long as they are


class MissingColumnsError(ValueError):
    """Raised before any write when required columns are absent; ``missing`` keeps their order."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


class SchemaMismatchError(ValueError):
    """Raised when an append would add undeclared columns or change a column's type."""


def require_columns(df: DataFrame, required: Sequence[str] | None) -> None:
    if not required:
        return
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def _is_name(path_or_name: str) -> bool:
    return "/" not in path_or_name and ":" not in path_or_name


def read_table(
    spark: SparkSession,
    path_or_name: str,
    schema: StructType | None = None,
    merge_schema: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table by catalog name (``layer.table``) or by path."""
    if _is_name(path_or_name):
        return spark.table(path_or_name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path_or_name)


def read_partitioned(spark: SparkSession, path: str, types: dict[str, DataType]) -> DataFrame:
    """The table at ``path`` with the given types for its partition columns, whose folder names
    would otherwise be read as numbers or dates where they look like some (``01`` as 1)."""
    table = spark.read.schema(_typed(spark.read.parquet(path).schema, types)).parquet(path)
    return from_folder_text(table, [name for name, kind in types.items() if kind == StringType()])


MARK = "="  # starts the folder text of a value that could not be told apart without it


def to_folder_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns as folder names keep them. Folders cannot tell empty text from NULL, so it becomes
    ``=``, and a text that starts with ``=`` gets another one in front."""
    marked = {
        c: F.when((F.col(c) == "") | F.col(c).startswith(MARK), F.concat(F.lit(MARK), c)).otherwise(F.col(c))
        for c in columns
        if df.schema[c].dataType == StringType()
    }
    return df.withColumns(marked) if marked else df


def from_folder_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The opposite of ``to_folder_text``, for a partitioned table that is read by name."""
    given = {c: F.when(F.col(c).startswith(MARK), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in columns}
    return df.withColumns(given) if given else df


def _typed(schema: StructType, types: dict[str, DataType]) -> StructType:
    return StructType([StructField(f.name, types.get(f.name, f.dataType), True) for f in schema.fields])


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def register_table(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: StructType | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Expose the files at ``path`` as an external Parquet table, replacing an earlier entry.

    The name defaults to the last path segment. Partitioned tables have their partitions
    recovered, so every partition is visible right after registration.
    """
    name = name or path.rstrip("/").rpartition("/")[2]
    if schema is None:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    ddl = _nullable(schema).toDDL()
    layer = name.rpartition(".")[0]
    if layer:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if _keep_managed(spark, name, path, schema):
        return name
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _keep_managed(spark: SparkSession, name: str, path: str, schema: StructType) -> bool:
    """Whether ``name`` is a managed table over ``path`` already. Dropping a managed table deletes
    its files, so one that lies elsewhere or has other columns is refused, not replaced."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "MANAGED":
        return False
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type
    same_place = location.partition(":")[2].lstrip("/") == path.partition(":")[2].lstrip("/") or location.endswith(
        "/" + path.strip("/")
    )
    if not same_place or {(f.name, f.dataType) for f in spark.table(name).schema} != {(f.name, f.dataType) for f in schema}:
        raise ValueError(f"{name} is a managed table; drop or rename it before registering {path}")
    spark.catalog.refreshTable(name)
    return True


def _existing_schema(spark: SparkSession, path: str) -> StructType | None:
    if not storage.has_data(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def _check_append(df: DataFrame, existing: StructType, merge_schema: bool) -> StructType:
    """Validate an append against the table schema; return the schema after the append."""
    old = {f.name: f.dataType for f in existing.fields}
    retyped = [
        f.name for f in df.schema.fields if f.name in old and old[f.name] != f.dataType
    ]
    if retyped:
        raise SchemaMismatchError(f"Columns change type on append: {', '.join(retyped)}")
    extra = [f for f in df.schema.fields if f.name not in old]
    if extra and not merge_schema:
        raise SchemaMismatchError(
            "Append adds undeclared columns without schema merging: "
            + ", ".join(f.name for f in extra)
        )
    return StructType(list(existing.fields) + [StructField(f.name, f.dataType, True) for f in extra])


def _layout(df: DataFrame, partition_by: Sequence[str] | None, files: int | None) -> DataFrame:
    df = to_folder_text(df, partition_by or [])
    if files:
        # A shuffle into `files` writers keeps the upstream plan parallel (unlike coalesce).
        return df.repartition(files, *(partition_by or []))
    if partition_by:
        # Group rows of a partition value into few files; AQE splits skewed values.
        return df.hint("rebalance", *partition_by)
    return df


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    merge_schema: bool = True,
    partition_by: Sequence[str] | None = None,
    table: str | None = None,
    required_columns: Sequence[str] | None = None,
    dry_run: bool = False,
    files: int | None = None,
    compression: str = COMPRESSION,
    audit: WriteAudit | None = None,
    fmt: str = "parquet",
    staged: bool = False,
) -> str | None:
    """Write ``df`` to ``path`` and optionally register it as ``table``.

    * ``required_columns``: every missing one is named in a ``MissingColumnsError`` before
      anything is written.
    * ``dry_run``: validate only; nothing is written or registered.
    * ``mode="overwrite"`` replaces rows and schema; ``mode="append"`` adds rows and creates
      the table when absent. An append with undeclared columns fails unless ``merge_schema``;
      with it, the table widens and older rows read NULL in the new columns.
    * ``partition_by`` lays files out by column values; ``files`` fixes the number of files.
    * ``staged`` (overwrite only): write the new rows to a hidden sibling folder and swap it in
      when complete, so a failed write leaves the previous table whole instead of partial.

    Returns the registered table name, or ``None``.
    """
    require_columns(df, required_columns)
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = df.sparkSession
    final_schema = _nullable(df.schema)
    if mode == "append" and fmt == "parquet":
        existing = _existing_schema(spark, path)
        if existing is not None:
            existing = _typed(existing, {c: df.schema[c].dataType for c in partition_by or []})
            final_schema = _check_append(df, existing, merge_schema)
    if dry_run:
        return table
    staged_at = None
    if mode == "overwrite" and not staged and _reads_path(df, path):
        staged_at = storage.sibling(path, "staging")
        df = stage(df, staged_at)
    target = storage.sibling(path, "staging") if (staged and mode == "overwrite") else path
    before = 0
    if audit is not None and mode == "append" and storage.has_data(spark, path):
        before = _count(spark, path, final_schema, fmt)
    written = Observation("rows_written")
    out = df.observe(written, F.count(F.lit(1)).alias("rows")) if audit is not None else df
    writer = _layout(out, partition_by, files).write.mode(mode).format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(target)
    except Exception:
        if target != path:
            storage.remove_own(spark, target)
        raise
    if target != path:
        swap_in(spark, target, path)
    if staged_at is not None:
        storage.remove_own(spark, staged_at)
    if table and fmt == "parquet":
        register_table(spark, path, table, final_schema, partition_by)
    if audit is not None:
        # Rows are counted while they are written, so the audit needs no second pass.
        audit.record(table or path, mode, before + int(written.get["rows"]))
    return table


def _count(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> int:
    return spark.read.format(fmt).schema(schema).load(path).count()


def _reads_path(df: DataFrame, path: str) -> bool:
    """Whether the plan of ``df`` reads files under ``path`` (overwriting them would fail)."""
    try:
        files = df.inputFiles()
    except Exception:
        return False
    prefix = path.rstrip("/").replace("file://", "").replace("file:", "")
    return any(prefix + "/" in f.replace("file://", "").replace("file:", "") for f in files)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` once as Parquet and read it back, so later actions do not
    recompute it or query its source again (e.g. a remote database)."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    table: str | None = None,
    files: int | None = None,
    audit: WriteAudit | None = None,
    operation: str = "overwrite",
) -> None:
    """Replace the table at ``path`` with ``df`` even when ``df`` reads that table.

    The new rows are written to a hidden sibling folder first; only when that write is
    complete is the old folder swapped out. A failure before the swap leaves the old table
    untouched and readable.
    """
    spark = df.sparkSession
    staging = storage.sibling(path, "staging")
    writer = _layout(df, partition_by, files).write.mode("overwrite").option(
        "compression", COMPRESSION
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
    except Exception:
        storage.remove_own(spark, staging)
        raise
    swap_in(spark, staging, path)
    if table:
        register_table(spark, path, table, _nullable(df.schema), partition_by)
    if audit is not None:
        audit.record(table or path, operation, _count(spark, path, _nullable(df.schema)))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Add files with the rows of ``df``, which has the table's columns; all others stay as they are."""
    writer = _layout(df, partition_by, None).write.mode("append").option("compression", COMPRESSION)
    writer.partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for, which may be read from the same table;
    others keep their files."""
    writer = _layout(df, partition_by, None).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path)


def swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Move a completed staging folder into place, retiring the previous table folder."""
    retired = storage.sibling(path, "retired")
    had_old = storage.path_exists(spark, path)
    if had_old:
        storage.rename(spark, path, retired)
    try:
        storage.rename(spark, staging, path)
    except Exception:
        if had_old:
            storage.rename(spark, retired, path)
        raise
    if had_old:
        storage.remove_own(spark, retired)


def snapshot_table(spark: SparkSession, path: str, name: str) -> bool:
    """Copy the table at ``path`` into the managed table ``name`` if the name is free.

    Returns True when a copy was made. An existing table keeps its rows.
    """
    layer = name.rpartition(".")[0]
    if layer:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet AS SELECT * FROM parquet.`{path}`")
    return True


def export_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Rewrite a feed as Snappy-compressed Parquet, optionally as exactly ``files`` files."""
    write_table(df, path, mode="overwrite", files=files, compression="snappy")


def export_extract(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    limit: int | None = 100,
    order_by: Sequence[str] | None = None,
) -> None:
    """Export a (capped) extract for hand-off: headered CSV or JSON records, one file.

    The cap is the feature: an extract is a sample for people, not a copy of the table.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    writer = out.repartition(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").option("quoteAll", "false").option(
            "ignoreLeadingWhiteSpace", "false"
        ).option("ignoreTrailingWhiteSpace", "false").option("emptyValue", '""').option("escape", '"').csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")


def compact_table(
    spark: SparkSession,
    path: str,
    target_files: int | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] | None = None,
    audit: WriteAudit | None = None,
) -> int:
    """Rewrite a table of many small files as fewer files with the same rows.

    The file count defaults to the table size over ``target_file_bytes`` (at least one), and each new
    file takes in whole old ones, so nothing is shuffled. With ``target_files`` rows are dealt evenly. A
    partitioned table keeps its layout and gets files of the session's advisory size in each partition
    instead. ``partition_by`` lays it out by other columns.
    The rewrite is staged; the old files stay readable until it is complete. Returns the
    number of data files afterwards.
    """
    fs, p = storage._fs(spark, path)
    size = int(fs.getContentSummary(p).getLength())
    stored = storage.partition_columns(spark, path)
    partition_by = partition_by or stored
    df = read_partitioned(spark, path, {c: StringType() for c in stored})
    if not partition_by and not target_files:
        df = df.coalesce(max(1, -(-size // target_file_bytes)))
    replace_table(df, path, partition_by=partition_by, files=target_files, audit=audit)
    return len(storage.data_files(spark, path))


def save_as_table(
    df: DataFrame,
    name: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    required_columns: Sequence[str] | None = None,
    dry_run: bool = False,
) -> str | None:
    """Write a managed table ``layer.table`` (its files live under the layer's location).

    Same checks as ``write_table``; prefer path tables plus ``register_table`` when other jobs
    read the files by path.
    """
    require_columns(df, required_columns)
    if dry_run:
        return name
    layer = name.rpartition(".")[0]
    if layer:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name
