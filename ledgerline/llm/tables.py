"""Reading the text tables, and keeping an intermediate result that later steps read twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_folder

SLOTS = 1 << 26  # bits of a broadcast set of keys: 8 MB, however many keys there are


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared storage folder, so that reading it twice neither computes it
    twice nor depends on the executors that made it."""
    spark = df.sparkSession
    folder = run_folder(spark, "step")
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def without_rows(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (columns id, key and kept) rejects, and with one row
    of those that share both id and key. ``key`` computes a row's key, such as a hash of its text, so
    that rows are told apart even where ids repeat or are missing."""
    keys = decisions.groupBy(F.col("id").alias("__id"), F.col("key").alias("__key"))
    keys = keep(keys.agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("not kept or rows > 1"))
    keyed = docs.withColumns({"__id": docs["doc_id"], "__key": key})
    found = flag_keys(keyed, keys.select("__id", "__key"), "__listed")  # so that most texts are not shuffled
    listed = found.filter("__listed")

    def same(some: DataFrame) -> Column:
        return listed["__id"].eqNullSafe(some["__id"]) & (listed["__key"] == some["__key"])

    rest = found.filter("not __listed").unionByName(listed.join(keys, same(keys), "left_anti")).select(*docs.columns)
    repeated = keys.filter("kept")
    if repeated.isEmpty():
        return rest
    rows = listed.join(repeated, same(repeated), "left_semi").select(F.struct(*docs.columns).alias("row"), "__key")
    return rest.unionByName(rows.groupBy("row.doc_id", "__key").agg(F.first("row").alias("row")).select("row.*"))


def flag_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: whether their key may be among ``keys``, whose columns
    ``rows`` has too. It is true for all that are, and for the few others whose hash falls on the same bit.
    Nulls equal each other. Rows stay where they are; only bits are sent."""
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(SLOTS)) + 1
    bits = (
        keys.select(F.bitmap_bucket_number(slot).alias("__bucket"), F.bitmap_bit_position(slot).alias("at"))
        .repartition("__bucket")
        .groupBy("__bucket")
        .agg(F.bitmap_construct_agg("at").alias("__bits"))
    )
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "__bucket", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias(name))


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a doc_id in ``ids``, as a left semi-join gives them. Only rows whose bit
    both a wanted and another id have are shuffled with their texts; the bits decide all others."""
    ids = ids.select("doc_id")
    others = docs.select("doc_id").join(ids, "doc_id", "left_anti")
    found = flag_keys(flag_keys(docs, ids, "__wanted").filter("__wanted"), others, "__doubtful")
    checked = found.filter("__doubtful").join(ids, "doc_id", "left_semi")
    return found.filter("not __doubtful").unionByName(checked).select(*docs.columns)


def join_uneven(rows: DataFrame, found: DataFrame, keys: list[str], uses: str, share: int = 1000) -> DataFrame:
    """``rows`` joined with ``found``, which has one row a key and in the column ``uses`` how many of
    ``rows`` have it. Keys of over a thousandth of all rows are joined by broadcast, so that none fills
    a task; there are ``share`` of them at most."""
    found = keep(found)
    common = F.col(uses) * share > rows.count()
    few = F.broadcast(found.filter(common))
    rest = rows.join(F.broadcast(few.select(keys)), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(found.filter(~common), keys))
