"""File readers. A declared schema skips the inference pass (an extra scan of the input)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    header: bool = True,
    infer_schema: bool = True,
    schema: StructType | None = None,
    line_breaks: bool = True,
    empty_text: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Headered CSV. Quoted fields may hold commas, doubled quotes and line breaks.

    With ``schema`` the types are taken as declared; otherwise they are inferred (ISO dates
    become ``date``, ``M/d/yyyy`` stays text) or, with ``infer_schema=False``, all text.
    Empty fields read as NULL; with ``empty_text`` only bare ones do, and ``""`` is empty text.
    Without ``line_breaks`` inside fields, a large file is split between tasks. ``options`` pass
    through to the reader.
    """
    reader = (
        spark.read.option("header", str(header).lower())
        .option("multiLine", str(line_breaks).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**(options or {}))
    )
    if empty_text:
        reader = reader.option("nullValue", "\x00")  # a text that no field has, so "" isn't taken for it
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    multiline: bool = False,
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """JSON Lines, or with ``multiline=True`` documents holding one top-level array (one row
    per element). ``options`` pass through to the reader (e.g. ``timestampFormat``)."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def file_name() -> Column:
    """Base name of the file each row was read from (URL-decoded)."""
    path = F.col("_metadata.file_path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself


def stamp_source(df: DataFrame, label: str, source_file: bool = True) -> DataFrame:
    """Provenance: each row's ``source_file`` (kept when the feed already carries it, else the
    name of the file it was read from) and the constant ``ingestion_type`` label."""
    out = df
    if source_file and "source_file" not in df.columns:
        out = out.withColumn("source_file", file_name())
    return out.withColumn("ingestion_type", F.lit(label))
