"""File-system access through Hadoop's FileSystem, so paths can be local, HDFS or object stores."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

LAYERS = ("bronze", "silver", "gold")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _is_data_file(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def _data_files(spark: SparkSession, path: str) -> Iterator[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        rel = str(st.getPath().toString())[len(str(fs.makeQualified(p).toString())):]
        if all(_is_data_file(part) for part in rel.split("/") if part):
            yield str(st.getPath().toString())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Visible data files below ``path`` (hidden ``_``/``.`` entries and folders skipped)."""
    return list(_data_files(spark, path))


def has_data(spark: SparkSession, path: str) -> bool:
    return next(_data_files(spark, path), None) is not None


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that the table at ``path`` is laid out by, from the folders of its files."""
    fs, p = _fs(spark, path)
    base = str(fs.makeQualified(p).toString())
    folders = next(_data_files(spark, path), base)[len(base):].split("/")[:-1]
    return [folder.partition("=")[0] for folder in folders if "=" in folder]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created earlier in the same run (staging copies)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def sibling(path: str, tag: str) -> str:
    """A hidden sibling folder name next to ``path``, unique to this call."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


@dataclass
class Warehouse:
    """Where a pipeline's tables live: ``<root>/<layer>/<table>``, named ``<layer>.<table>``.
    """

    spark: SparkSession
    root: str
    _layers_ready: set = field(default_factory=set)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"{layer}.{table}"

    @property
    def audit_path(self) -> str:
        return f"{self.root.rstrip('/')}/_audit/table_writes"

    def create_layers(self, layers=LAYERS) -> None:
        for layer in layers:
            self.ensure_layer(layer)

    def ensure_layer(self, layer: str) -> None:
        if layer in self._layers_ready:
            return
        location = f"{self.root.rstrip('/')}/{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")
        self._layers_ready.add(layer)
