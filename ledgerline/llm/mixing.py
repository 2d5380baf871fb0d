"""Mixing sources to target weights: each document gets a whole number of copies such that every
source takes close to its target number of words.

A source's target over its size is the expected number of copies of its documents. The whole part
is certain; the fraction is rounded by the pivotal method: two documents exchange words until one
has a whole number of copies, and the other goes on to meet the next. Groups of bounded size do
this side by side; what each has left over, one document at most, meets in groups again, as a tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, read_documents

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
GROUP_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: pd.Series, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Split ``share`` of all words by weight, none above ``most`` times its size; what is over goes
    to the others by weight, until none is above."""
    limits, rest = most * sizes.to_numpy(float), share * float(sizes.sum())
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        targets[free] = rest * weights[free] / weights[free].sum()
        above = free & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        rest -= limits[above].sum()
        free &= ~above
    return targets


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Columns source, source_size, target and rows, one row a source.

    Sources in order of their code points, null last, weigh 5, 2, 1, 5 and so on. Only one row a
    source comes to the driver.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).toPandas()
    sources["source"] = sources["source"].astype(object).where(sources["source"].notna(), None)
    order = sorted(range(len(sources)), key=lambda i: (sources.source[i] is None, sources.source[i] or ""))
    sources = sources.iloc[order].reset_index(drop=True)
    weights = np.resize(np.array(WEIGHTS, float), len(sources))
    sources["target"] = fill_targets(sources.source_size, weights, share, most)
    rows = [(r.source, int(r.source_size), float(r.target), int(r.rows)) for r in sources.itertuples()]
    return sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double, rows long")


def pivot(group: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of ``copies`` of one group, keeping the sum of copies x size, but for one
    document at most. Chance comes from ``draw``, so that a rerun agrees."""
    # the longest first: what is left over at the end is then a short document
    group = group.sort_values(["size", "order", "doc_id"], ascending=[False, True, True])
    copies, sizes, draws = group["copies"].to_numpy(float).copy(), group["size"].to_numpy(float), group["draw"].to_numpy()
    held = -1
    for i in np.flatnonzero((copies % 1 > 0) & (sizes > 0)):
        if held < 0:
            held = i
            continue
        a, b = copies[held] % 1, copies[i] % 1
        up = min((1 - a) * sizes[held], b * sizes[i])  # words that may go to the held document
        down = min(a * sizes[held], (1 - b) * sizes[i])  # or come from it
        moved = up if draws[i] < down / (up + down) else -down
        copies[held] += moved / sizes[held]
        copies[i] -= moved / sizes[i]
        for k in (held, i):
            if abs(copies[k] - round(copies[k])) < 1e-9:
                copies[k] = round(copies[k])
        held = held if copies[held] % 1 else i if copies[i] % 1 else -1
    return group.assign(copies=copies)


def _text_key(docs: DataFrame) -> Column:
    """What tells rows without an id apart: a hash of their text; 0 for rows with an id."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.lit(0))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per row of ``docs``: doc_id, size (words), source_size, target (both of its source),
    copies (0, 1 or 2 with the given ``most``) and taken (copies x size).

    Null texts and texts without words have size 0 and no copies. A null source is a source. Rows
    that repeat a doc_id are mixed separately.
    """
    return _mix(docs, share, most).drop("text_key")


def _mix(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The same with the column text_key (see ``_text_key``)."""
    sized = keep(docs.select("doc_id", _text_key(docs).alias("text_key"), "source", word_count(F.col("text")).alias("size")))
    sources = source_targets(sized, share, most)
    key = [F.col("source").eqNullSafe(F.col("of"))]
    rows = (
        sized.join(F.broadcast(sources.withColumnRenamed("source", "of")), key)
        .drop("of")
        .withColumn("copies", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("order", F.when(F.col("doc_id").isNull(), F.xxhash64("text_key", "size")).otherwise(F.xxhash64("doc_id", "size")))
        .withColumn("draw", F.pmod(F.xxhash64("order", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30))
    )
    groups = F.ceil(F.col("rows") / GROUP_ROWS)
    largest = sources.agg(F.max("rows")).first()[0] or 0
    done, level = None, 0
    while True:
        last = largest <= GROUP_ROWS
        part = F.pmod(F.xxhash64("order", F.lit(level)), groups)
        rounded = keep(rows.groupBy("source", part).applyInPandas(pivot, rows.schema))
        if last:
            break
        whole = F.col("copies") == F.floor("copies")
        done = rounded.filter(whole) if done is None else done.unionByName(rounded.filter(whole))
        rows = rounded.filter(~whole)  # one row a group
        largest, level = math.ceil(largest / GROUP_ROWS), level + 1
        groups = F.ceil(groups / GROUP_ROWS)
    left = F.floor("copies") + (F.col("draw") < F.col("copies") % 1).cast("long")
    rounded = rounded.withColumn("copies", left.cast("double"))
    result = rounded if done is None else done.unionByName(rounded)
    return result.select(
        "doc_id",
        "text_key",
        "size",
        "source_size",
        "target",
        F.col("copies").cast("long").alias("copies"),
        (F.col("copies").cast("long") * F.col("size")).alias("taken"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged. Rows of one doc_id
    all come as often as the one taken most, and so do rows without an id that have the same text."""
    copies = _mix(docs).groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = copies.select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.explode(F.sequence(F.lit(1), "copies"))
    )
    same = docs["doc_id"].eqNullSafe(taken["id"]) & (_text_key(docs) == taken["key"])
    return docs.join(taken, same).select(*(docs[name] for name in docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix(read_documents(spark, folder))
