"""Near copies: a similarity join on sets of word shingles, with parity sketches.

A set's shingles are dealt to parts by their hash, and each part keeps the exclusive or of its
shingles. A shingle that only one of two sets has changes one part, so sets that differ in at most
D shingles agree in all parts but D. Which D a link allows follows from the sizes, so parts are
numbered per size band, and each set brings D + 1 of them to the join: those with most shingles,
by an order that all sets share, so that two linked sets always meet.

Sets that meet are first compared by a finer sketch of single bits, whose distance is never above
their true difference, and then shingle by shingle. Only what joins groups has to be compared in
full: each set and its closest partner first, then pairs that are still apart.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import RollingHash, mix, text_blocks, windows, word_bounds
from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import keep, read_documents, without_rows

WORDS = 5
FIRST = 8  # of a set's meetings that are known wherever it is compared
BLOCK = 2000  # members of a group that one task compares; larger groups are dealt out in pairs of blocks
LOWER = np.arange(256, dtype=np.uint8)
LOWER[[ord(c) for c in string.ascii_uppercase]] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of five words of each text, in lower case. A text with
    fewer words has one shingle, all of them; one without words has none."""
    starts, ends, document = word_bounds(data, offsets)
    words = RollingHash(LOWER[data]).of(starts, ends)
    found, first = windows(words, document, WORDS)
    edges = np.searchsorted(document[first], np.arange(len(offsets)))
    bounds = np.searchsorted(document, np.arange(len(offsets)))
    sets = []
    for k in range(len(offsets) - 1):
        size = bounds[k + 1] - bounds[k]
        if 0 < size < WORDS:
            short = words[bounds[k] : bounds[k + 1]]
            sets.append(windows(np.append(short, np.uint64(size)), np.zeros(size + 1, int), int(size) + 1)[0])
        else:
            sets.append(np.unique(found[edges[k] : edges[k + 1]]))
    return sets


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))])).view(np.int64)[0])


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles that fall on each bit; two to four bits a shingle."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that ``size`` bytes would have given: bits that fall together add up."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), 0)


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys under which a set meets all sets that it may be linked with.

    Band k holds links whose smaller set has 2**k to 2**(k+1) - 1 shingles. A set takes part in its
    own band, and in those below whose sets can be three quarters of its size.
    """
    size, keys = len(shingles), []
    own = size.bit_length() - 1
    for band in range(own, -1, -1):
        most = (2 << band) - 1
        if 3 * size > 4 * most:
            break
        differ = (size + (4 * size // 3 if band == own else size)) // 7
        parts = most * 11 // 20 + 2
        # hashes are sorted, so those of a part stand together
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        count = np.diff(np.append(start, size))
        key = mix(np.bitwise_xor.reduceat(shingles, start) + part[start] * np.uint64(64) + np.uint64(band))
        if parts - len(start) and differ + 1 > len(start):  # then two sets may agree in empty parts only
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[start])
            key = np.append(key, mix(empty * np.uint64(64) + np.uint64(band)))
            count = np.append(count, np.zeros(len(empty), int))
        keys.append(key[np.lexsort((key, -count))[: differ + 1]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 75 * (len(a) + len(b) - common)


def _describe(texts: DataFrame) -> DataFrame:
    """One row a text: its key, the number of its shingles, the id of their set and its bit sketch."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, data, offsets in text_blocks(batch) for s in shingle_sets(data, offsets)]
            columns = [[len(s) for s in sets], [set_id(s) for s in sets]]
            sketches = pa.array([bit_sketch(s).tobytes() for s in sets], pa.binary())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(c, pa.int64()) for c in columns), sketches],
                names=["doc_id", "text_hash", "size", "set", "sketch"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(task, f"doc_id {kind}, text_hash long, size long, set long, sketch binary")


def _meetings(texts: DataFrame) -> DataFrame:
    """Groups of different sets that share a key: columns meeting and members. Keys with the same
    members make one group."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # so that a task sends the keys of equal sets once
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(data, offsets):
                    if len(shingles) and (own := set_id(shingles)) not in seen:
                        seen.add(own)
                        keys.append(part_keys(shingles))
                        ids.append(np.full(len(keys[-1]), own))
                yield pa.record_batch(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], names=["key", "set"]
                )

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros((2, 0), np.int64)  # the last key's rows, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([left, np.array([batch.column(k).to_numpy() for k in range(2)])], 1)
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            left = rows[:, cut:]
            yield groups(rows[:, :cut])
        yield groups(left)

    def groups(rows: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)]) if rows.size else np.zeros(0, bool)
        key, member = rows[:, new]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
        end = np.append(start[1:], len(key))
        names, members = [], []
        for a, b in zip(start[end - start > 1], end[end - start > 1], strict=True):
            blocks = [member[k : min(k + BLOCK, b)] for k in range(a, b, BLOCK)]
            pairs = [np.concatenate([x, y]) for k, x in enumerate(blocks) for y in blocks[:k]] if len(blocks) > 1 else blocks
            members += pairs
            names += [set_id(mix(pair.view(np.uint64))) for pair in pairs]
        return pa.record_batch(
            [pa.array(names, pa.int64()), pa.array(members, pa.list_(pa.int64()))], names=["meeting", "members"]
        )

    keys = texts.select("text").mapInArrow(keyed, "key long, set long")
    sorted_keys = keys.repartition("key").sortWithinPartitions("key", "set")
    return sorted_keys.mapInArrow(met, "meeting long, members array<long>").dropDuplicates(["meeting"])


def met_before(meeting: int, first: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether a set has surely met each of ``others`` in a lesser meeting. ``first`` and the rows of
    ``others`` are the least meetings of each, so the least that two of them share is the least of all."""
    return (others[:, :, None] == first[first < meeting]).any((1, 2))


def close_pairs(
    ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], groups: np.ndarray, every: bool,
    meeting: int, first: np.ndarray,
) -> np.ndarray:
    """Pairs of sets of different groups that may be linked: all of them, or for each set only the
    closest of those before it. Pairs that have met before are left to that meeting."""
    least = min(map(len, sketches))
    bits = np.array([folded(np.frombuffer(s, np.uint8), least) for s in sketches]).view(np.uint64)
    pairs = []
    for k in range(1, len(ids)):
        distance = np.bitwise_count(bits[:k] ^ bits[k]).sum(1, dtype=np.int64)
        total, low, high = sizes[:k] + sizes[k], np.minimum(sizes[:k], sizes[k]), np.maximum(sizes[:k], sizes[k])
        near = np.flatnonzero((7 * distance <= total) & (4 * low >= 3 * high) & (groups[:k] != groups[k]))
        if len(near) and not every:
            near = near[[distance[near].argmin()]]
        if len(near):
            near = near[~met_before(meeting, first[k], first[near])]
        pairs.append(np.stack([np.full(len(near), ids[k]), ids[near]], 1))
    return np.concatenate(pairs)


def _candidates(members: DataFrame, sets: DataFrame, every: bool) -> DataFrame:
    """Columns a and b: different pairs from ``close_pairs`` of each meeting. ``members`` has a row
    for each meeting and set, with the group that the set belongs to so far."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def compared() -> pa.RecordBatch:
            meetings, ids, sizes, sketches, groups, first = zip(*rows, strict=True)
            known = np.full((len(rows), FIRST), meetings[0])  # where a set has fewer meetings
            for k, own in enumerate(first):
                known[k, : len(own)] = own
            pairs = close_pairs(
                np.array(ids), np.array(sizes), list(sketches), np.array(groups), every, meetings[0], known
            )
            return pa.record_batch([pa.array(pairs.max(1)), pa.array(pairs.min(1))], names=["a", "b"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and row[0] != rows[-1][0]:
                    if len(rows) > 1:
                        yield compared()
                    rows = []
                rows.append(row)
        if len(rows) > 1:
            yield compared()

    first = members.groupBy("set").agg(F.slice(F.sort_array(F.collect_list("meeting")), 1, FIRST).alias("first"))
    described = members.join(sets.join(first, "set"), "set").select("meeting", "set", "size", "sketch", "group", "first")
    ordered = described.repartition("meeting")
    return ordered.sortWithinPartitions("meeting", "set").mapInArrow(task, "a long, b long").distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are linked. ``texts`` has the columns set and text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [s for _, data, offsets in text_blocks(batch, side) for s in shingle_sets(data, offsets)]
                for side in ("text_a", "text_b")
            ]
            yield batch.select(["a", "b"]).filter(pa.array([linked(x, y) for x, y in zip(*sides, strict=True)], pa.bool_()))

    a, b = (texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(task, "a long, b long")


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_shingles and group, which linked texts share."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = keep(_describe(texts))
    sets = rows.filter("size > 0").groupBy("set").agg(
        *(F.first(name).alias(name) for name in ("size", "sketch", "doc_id", "text_hash"))
    )
    members = keep(_meetings(texts).select("meeting", F.explode("members").alias("set")))

    wanted = sets.join(members.select("set").distinct(), "set", "left_semi").select("set", "doc_id", "text_hash")
    wanted = wanted.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    compared = keep(texts.join(wanted, same).select("set", "text").dropDuplicates(["set"]))

    links = keep(_verified(_candidates(members.withColumn("group", F.col("set")), sets, every=False), compared))
    groups = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("group"))
    apart = keep(members.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set")))
    split = apart.groupBy("meeting").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    apart = apart.join(split.filter("least <> most").select("meeting"), "meeting")
    more = _verified(_candidates(apart, sets, every=True), compared)
    groups = connected_components(groups.select(F.col("set").alias("a"), F.col("group").alias("b")).unionByName(more))

    return rows.join(groups, rows.set == groups.node, "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("component", "set").alias("group")
    )


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id, the least doc_id that can be
    reached by links, its own included.

    Two texts are linked when the shingles that they share are 75% or more of those that either
    has. Null texts count as empty; texts without words have no shingles and are linked with
    nothing. Rows that repeat a doc_id are separate nodes; null ids are never the least one.
    """
    grouped = _grouped_rows(docs)
    least = grouped.filter("n_shingles > 0").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("least"))
    reached = (F.col("group") == F.col("of")) & (F.col("n_shingles") > 0)
    return grouped.join(least, reached, "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the least doc_id; columns
    unchanged. A row without an id stays only where none of the group has one; of rows that share the
    least id, the one with the least hash stays. Texts without words stay."""
    grouped = keep(_grouped_rows(docs))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = grouped.filter("n_shingles > 0").groupBy(F.col("group").alias("of")).agg(F.min(order).alias("first"))
    later = grouped.filter("n_shingles > 0").join(first.filter("first is not null"), F.col("group") == F.col("of"))
    decisions = later.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("key"), (order == F.col("first")).alias("kept"))
    return without_rows(docs, decisions, F.xxhash64(F.coalesce(docs["text"], F.lit(""))))


def linked_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_copy_groups(read_documents(spark, folder))
