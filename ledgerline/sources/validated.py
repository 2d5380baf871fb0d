"""Reads that admit only a declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.tables.storage import data_files, partition_columns

SCHEMA_READS = 16  # files whose schema is read at a time


class SchemaDriftError(ValueError):
    """The files at a location do not match the declared schema, or there are none."""


def schema_drift(actual: StructType, declared: StructType) -> list[str]:
    """Human-readable differences between a stored schema and the declared one."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {n}" for n in want if n not in got]
    problems += [
        f"column {n} is {got[n].simpleString()}, declared {t.simpleString()}"
        for n, t in want.items()
        if n in got and got[n] != t
    ]
    problems += [f"undeclared column {n}" for n in got if n not in want]
    return problems


def read_validated(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` only if each of its files carries exactly the declared columns and types.

    Fails when no data files are found, and names every file in which a declared column is missing
    or retyped or which has an undeclared column. Of Parquet files only the footers are read for
    this, by Spark tasks. Returns the rows in the declared column order.
    """
    files = data_files(spark, path)
    if not files:
        raise SchemaDriftError(f"no data files at {path}")
    # Columns that a partitioned table keeps in its folder names belong to each of its files.
    options = {"basePath": path} if partition_columns(spark, path) else {}
    with ThreadPoolExecutor(SCHEMA_READS) as pool:
        schemas = pool.map(lambda file: spark.read.format(fmt).options(**options).load(file).schema, files)
        drifts = {file: schema_drift(found, schema) for file, found in zip(files, schemas, strict=True)}
    problems = [f"{file}: {'; '.join(drift)}" for file, drift in drifts.items() if drift]
    if problems:
        raise SchemaDriftError("\n".join(problems))
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())
