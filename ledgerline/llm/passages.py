"""Repeated passages: every byte covered by a long string that also starts somewhere else.

Strings of ``size`` bytes are found without sending them all around. Each contains an anchor, the
shorter string in it with the least hash, and equal strings have equal anchors. Strings that follow
each other and share an anchor form a context. An anchor that occurs once rules out all its
strings, and a context that occurs twice repeats as a whole. Only contexts that share an anchor
but differ are compared byte by byte: the starts of their strings are put in suffix order, where
the longest previous factor of each, and the longest next one, is what it shares with a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import RollingHash, text_blocks
from ledgerline.llm.tables import join_uneven, keep, read_documents

SIZE = 400
ANCHOR = 128
LARGE_GROUP = 1000  # contexts of one anchor that one task compares; larger groups are dealt out
CHUNK = 1000
KEY = ["doc_id", "text_hash"]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)])
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, 1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def contexts(data: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first start and last start of the contexts of one text."""
    if len(data) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = RollingHash(data)
    at = np.arange(len(data) - anchor + 1)
    found = hashes.of(at, at + anchor)
    # of equally small hashes the leftmost counts, so half of each value is the position
    half = np.uint64(32)
    least = sliding_least(found >> half << half | at.astype(np.uint64), size - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    anchors = found[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return anchors.view(np.int64), hashes.of(first, last + size).view(np.int64), first, last


def repeated_starts(texts: list[bytes], size: int) -> list[tuple[int, int, int]]:
    """For each text with strings of ``size`` bytes that also start elsewhere in ``texts``: its
    number, and the first and last such start.

    Starts are put in suffix order, equal strings by position, so that the previous and the next
    smaller position with the longest common prefix are neighbours.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    begin = np.cumsum(lengths) - lengths
    number = np.repeat(np.arange(len(texts)), lengths - size + 1)
    offset = np.arange(len(number)) - np.repeat(np.cumsum(lengths - size + 1) - (lengths - size + 1), lengths - size + 1)
    starts = begin[number] + offset
    # strings with a hash of their own have no equal, wherever they are in suffix order
    shared = pd.Series(RollingHash(data).of(starts, starts + size)).duplicated(keep=False).to_numpy()
    number, offset, starts = number[shared], offset[shared], starts[shared]
    if not len(starts):
        return []
    strings = np.lib.stride_tricks.sliding_window_view(data, size)[starts].view(f"S{size}").ravel()
    order = np.argsort(strings, kind="stable")
    equal = strings[order[1:]] == strings[order[:-1]]
    repeated = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
    found = pd.DataFrame({"number": number[repeated], "offset": offset[repeated]}).groupby("number").offset
    return list(found.agg(["min", "max"]).itertuples(name=None))


def _find_contexts(texts: DataFrame, size: int, anchor: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch):
                found = [contexts(data[a:b], size, anchor) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                rows = np.repeat(np.arange(row, row + len(found)), [len(f[0]) for f in found])
                columns = [pa.array(np.concatenate(values)) for values in zip(*found, strict=True)]
                keys = [batch.column(name).take(pa.array(rows)) for name in KEY]
                yield pa.record_batch([*keys, *columns], names=[*KEY, "anchor", "context", "first", "last"])

    schema = f"doc_id {_id_type(texts)}, text_hash long, anchor long, context long, first long, last long"
    return texts.mapInArrow(task, schema)


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _cut_out(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Columns anchor, context, members and bytes for the contexts in ``wanted``."""
    per_text = wanted.groupBy(KEY).agg(F.collect_list(F.struct("anchor", "context", "members", "first", "last")).alias("cuts"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (cut["anchor"], cut["context"], cut["members"], text[cut["first"] : cut["last"] + size])
                for text, cuts in ((t.as_py().encode(), c.as_py()) for t, c in zip(*batch.columns, strict=True))
                for cut in cuts
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.record_batch(columns, names=["anchor", "context", "members", "bytes"])

    per_text = per_text.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    joined = texts.join(per_text, same).select("text", "cuts")
    return joined.mapInArrow(task, "anchor long, context long, members long, bytes binary")


def _compare_groups(cut: DataFrame, size: int) -> DataFrame:
    """Repeated starts of contexts, comparing those of one anchor in one task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []

        def compared() -> pa.RecordBatch:
            found = repeated_starts([text for _, _, text in rows], size)
            columns = [[rows[k][0] for k, _, _ in found], [rows[k][1] for k, _, _ in found], [f[1] for f in found], [f[2] for f in found]]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["anchor", "context", "low", "high"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if len(rows) >= CHUNK and row[0] != rows[-1][0]:
                    yield compared()
                    rows = []
                rows.append(row)
        if rows:
            yield compared()

    grouped = cut.select("anchor", "context", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(task, "anchor long, context long, low long, high long")


def _compare_strings(cut: DataFrame, size: int) -> DataFrame:
    """The same for large groups: a row for each string, compared by Spark."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data = np.frombuffer(text, np.uint8)
                at = np.arange(len(data) - size + 1)
                hashes = RollingHash(data).of(at, at + size).view(np.int64)
                columns = [np.full(len(at), anchor), np.full(len(at), context), at, hashes]
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "context", "start", "string"])

    strings = cut.select("anchor", "context", "bytes").mapInArrow(
        task, "anchor long, context long, start long, string long"
    )
    shared = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return (
        strings.join(shared, ["anchor", "string"])
        .groupBy("anchor", "context")
        .agg(F.min("start").alias("low"), F.max("start").alias("high"))
    )


def repeated_spans(texts: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """Columns doc_id, text_hash and spans (array of start and end in bytes, may overlap) of the
    texts with repeated strings. ``texts`` has the columns doc_id, text_hash and text."""
    found = keep(_find_contexts(texts, size, anchor))
    anchors = (
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("differ"))
        .filter("n > 1")
    )
    found = keep(join_uneven(found, anchors, ["anchor"], "n").drop("n"))
    whole = F.struct(F.lit(0).cast("long").alias("low"), (F.col("last") - F.col("first")).alias("high"))

    distinct = (
        found.filter("differ")
        .groupBy("anchor", "context")
        .agg(F.count("*").alias("n"), *(F.first(name).alias(name) for name in [*KEY, "first", "last"]))
    )
    distinct = keep(distinct)
    members = distinct.groupBy("anchor").agg(F.count("*").alias("members"))
    cut = keep(_cut_out(texts, distinct.join(members, "anchor"), size))
    compared = _compare_groups(cut.filter(F.col("members") <= LARGE_GROUP), size).unionByName(
        _compare_strings(cut.filter(F.col("members") > LARGE_GROUP), size)
    )
    twice = distinct.filter("n > 1").select("anchor", "context", whole.alias("w")).select("anchor", "context", "w.*")
    parts = compared.unionByName(twice).groupBy("anchor", "context").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    spans = found.filter("not differ").select(*KEY, "first", whole.alias("w")).select(*KEY, "first", "w.*")
    spans = spans.unionByName(found.filter("differ").join(parts, ["anchor", "context"]).select(*KEY, "first", "low", "high"))
    return spans.groupBy(KEY).agg(
        F.collect_list(
            F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + size).alias("end"))
        ).alias("spans")
    )


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the spans cover."""
    runs: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs]


def remove_repeats(docs: DataFrame, size: int = SIZE, anchor: int = ANCHOR) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, removed (array of start and end, in bytes) and
    kept (the other bytes).

    Bytes go if a string of ``size`` bytes that covers them also starts elsewhere in ``docs``, in
    the same text or another; all copies go. Null texts count as empty; texts shorter than ``size``
    stay as they are. Rows that repeat both id and text are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = repeated_spans(texts, size, anchor).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spans in zip(*(batch.column(k) for k in range(3)), strict=True):
                data, runs = text.as_py().encode(), merged(spans.as_py() or [])
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed = pa.array([[{"start": a, "end": b} for a, b in runs]], pa.list_(SPAN))
                yield pa.record_batch(
                    [pa.array([doc_id.as_py()], doc_id.type), pa.array([len(data)]), removed, pa.array([kept], pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"],
                )

    joined = texts.join(
        spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left"
    ).select("doc_id", "text", "spans")
    removed = "array<struct<start: bigint, end: bigint>>"
    return joined.mapInArrow(task, f"doc_id {_id_type(docs)}, n_bytes long, removed {removed}, kept binary")


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what remains: a digest of the bytes, and the text,
    in which characters that were cut through are replaced."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
