"""Raw deliveries: CSV files with drifting columns and awkward text, database ranges, schema checks."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql.types import StructType
from ledgerline.sources.validated import SchemaDriftError, read_validated

SCHEMA = StructType().add("id", "string").add("amount", "double").add("note", "string")
# Made-up notes that plain CSV readers damage.
NOTES = [None, "", " x ", "\tt", 'say "hi"', "a,b", "two\nlines", "carriage\rreturn", "both\r\n", "\\", "\\N", "null", "#c", "é😀"]


def write_csv(path, header, rows):
    """NULL as a bare field; every other text quoted."""
    quoted = [",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row) for row in rows]
    path.write_bytes("\n".join([",".join(header), *quoted, ""]).encode())


def test_one_file_without_a_declared_column_is_named(spark, tmp_path):
    schema = StructType().add("id", "string").add("n", "integer")
    whole = spark.createDataFrame([("a", 1)], schema).coalesce(1)
    whole.write.parquet(str(tmp_path / "t"))
    assert read_validated(spark, str(tmp_path / "t"), schema).count() == 1
    whole.drop("n").write.mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(SchemaDriftError, match="parquet: missing column n$"):
        read_validated(spark, str(tmp_path / "t"), schema)
    whole.write.partitionBy("n").parquet(str(tmp_path / "by_n"))
    assert read_validated(spark, str(tmp_path / "by_n"), schema).count() == 1
