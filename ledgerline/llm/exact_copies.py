"""Exact de-duplication: texts that are equal apart from the case of A-Z.

Rows are grouped by a 128-bit hash of the normalised text. Hash and byte comparison both happen
in aggregates that combine within each task first, so a text that a third of all rows share is
never gathered in one place: a group's rows are equal when its least and greatest text are.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, read_documents, without_rows


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the greatest doc_id of the equal texts),
    group_size, kept and text_sha256.

    Empty and null texts are equal to each other. Rows that repeat a doc_id count as separate
    rows and share their fate, so all rows of the greatest id are kept. A null doc_id is less than
    any other and is kept only where no row of the group has an id. ``digest`` is the 128-bit hash.
    """
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("text"))
    groups = keep(
        rows.groupBy(digest(F.col("text")).alias("digest")).agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            (F.min("text") == F.max("text")).alias("equal"),
        )
    )
    hashed = rows.select(
        "doc_id", digest(F.col("text")).alias("digest"), F.sha2(F.col("text"), 256).alias("text_sha256")
    )
    same = hashed.join(groups.filter("equal").drop("equal"), "digest")
    collided = groups.filter(~F.col("equal")).select("digest")
    if not collided.isEmpty():
        same = same.unionByName(_split_by_text(rows, collided, digest))
    return same.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _split_by_text(rows: DataFrame, collided: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The same columns for groups in which different texts share a hash: grouped by the text."""
    members = rows.withColumn("digest", digest(F.col("text"))).join(collided, "digest", "left_semi")
    groups = members.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return members.join(groups, ["digest", "text"]).select(
        "digest", "doc_id", F.sha2(F.col("text"), 256).alias("text_sha256"), "keep_id", "group_size"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged. Of rows that share the
    greatest id one stays, and so does one where no row has an id."""
    groups = copy_groups(docs.select("doc_id", "text"))
    decisions = groups.select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("key"), "kept")
    return without_rows(docs, decisions, F.sha2(normalised(docs["text"]), 256))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which document stays for them."""
    return copy_groups(read_documents(spark, folder))
