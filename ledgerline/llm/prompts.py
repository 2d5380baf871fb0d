"""The trie of conversation beginnings: which conversations start alike, and what caching saves.

A node is a distinct sequence of first turns. It carries the least id of the conversations that
start with it, so that (conv_id, depth) names a node and its text: the first ``depth`` turns of
conversation ``conv_id``. Every beginning is known by a digest. A count-min sketch of all digests
never counts too few, so an estimate of one proves that no other conversation starts that way; all
that follows is then known from the conversation alone. Only other beginnings are sent around.

A conversation owns the nodes of which it is the least member. These are always the last ones of
its path, which is why sums over a node's subtree are sums over its members: each member adds what
it owns or repeats from that node on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep

WIDTH = 1 << 20
SKETCH_ROWS = 3
PART_ROWS = 50_000  # of a common beginning that are joined in one task
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row a turn: conv_id, depth (from 1), length (turns of the conversation), size (code points
    of the turn's text), a and b (128-bit digest of all turns so far) and above (a of the turns before).

    Each turn is hashed with its place, so the digest of a beginning is the exclusive or of its turns'
    hashes: a running aggregate, however long the conversation is.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    hashed = turns.filter("conv_id is not null").select(
        "conv_id",
        "turn",
        F.char_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.md5(text), role).alias("two"),
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("depth", F.row_number().over(ordered).cast("long"))
    own = F.xxhash64("one", "two", "depth")
    return placed.select(
        "conv_id",
        "depth",
        F.count("*").over(whole).alias("length"),
        "size",
        F.bit_xor(own).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("two", "depth", "one")).over(so_far).alias("b"),
        own.alias("own"),
    ).select("conv_id", "depth", "length", "size", "a", "b", F.col("a").bitwiseXOR(F.col("own")).alias("above"))


def _cell(digest: Column, row: int, width: int) -> Column:
    """A digest's cell in one row of the sketch: another part of its bits for each row."""
    return F.shiftrightunsigned(digest, 20 * row).bitwiseAND(F.lit(width - 1)) + F.lit(row * width)


def count_min(digests: DataFrame, width: int = WIDTH) -> np.ndarray:
    """Sketch of the column a: SKETCH_ROWS rows of ``width`` counts, whatever the number of rows.
    Counts under two are left at one. ``width`` is a power of two, 2**20 at most."""
    cells = digests.select(F.explode(F.array(*[_cell(F.col("a"), row, width) for row in range(SKETCH_ROWS)])).alias("cell"))
    counted = cells.groupBy("cell").count().filter("count > 1").toPandas()
    sketch = np.ones(SKETCH_ROWS * width, np.int64)
    sketch[counted["cell"].to_numpy(np.int64)] = counted["count"].to_numpy(np.int64)
    return sketch.reshape(SKETCH_ROWS, width)


def estimate(sketch: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """How often each digest was counted; never too few."""
    bits, mask = digests.view(np.uint64), np.uint64(sketch.shape[1] - 1)
    return np.min([sketch[row, (bits >> np.uint64(20 * row)) & mask] for row in range(SKETCH_ROWS)], 0)


def screened(found: DataFrame, width: int = WIDTH) -> DataFrame:
    """``found`` with the columns about (estimate of how many conversations start this way) and
    alone (the turns before prove that no other one does)."""
    shared = found.sparkSession.sparkContext.broadcast(count_min(found, width))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            about, above = (estimate(shared.value, batch.column(name).to_numpy()) for name in ("a", "above"))
            alone = (above == 1) & (batch.column("depth").to_numpy() > 1)
            yield pa.record_batch([*batch.columns, pa.array(about), pa.array(alone)], names=[*batch.schema.names, "about", "alone"])

    return found.mapInArrow(task, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) + ", about long, alone boolean")


def _grouped(possibly: DataFrame) -> DataFrame:
    """Exact groups of equal beginnings: each row with the group's members, its least conversation
    (owner) and its longest one. A common beginning is joined in parts, whose number follows from
    the sketch on both sides."""
    parts = F.ceil(F.col("about") / PART_ROWS)
    groups = (
        possibly.groupBy("a", "b")
        .agg(
            F.count("*").alias("members"),
            F.min("conv_id").alias("owner"),
            F.max("length").alias("longest"),
            F.max(parts).alias("parts"),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .drop("parts")
    )
    return possibly.withColumn("part", F.pmod(F.xxhash64("conv_id"), parts)).join(groups, ["a", "b", "part"])


def _with_paths(grouped: DataFrame) -> DataFrame:
    """What each conversation adds to the nodes on its path."""
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("depth")
    mine = F.col("owner") == F.col("conv_id")
    repeated = F.when(mine, 0).otherwise(F.col("size"))
    last = F.when(F.col("depth") == F.col("length"), mine & (F.col("longest") == F.col("length")))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return grouped.select(
        "*",
        F.lag("owner").over(ordered).alias("parent"),
        (F.sum(repeated).over(whole) - F.coalesce(F.sum(repeated).over(before), F.lit(0))).alias("saves"),
        F.count(F.when(~mine, 1)).over(whole).alias("branch"),
        F.coalesce(F.max(last).over(whole), F.lit(True)).cast("long").alias("leaf"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and where conversations end.

    ``turns`` has the columns conv_id, turn, role and text; further ones play no part. Turns are taken
    by ``turn``, nulls first; of equal ones the order is fixed but arbitrary. A null role or text
    counts as empty, and turns without a conv_id belong to no conversation. ``conversations`` (column
    conv_id) may name further ones, which have no turns. Without any conversation there is no node.

    Nodes: conv_id (least member) and depth, parent_conv_id (conv_id of the parent; null for the root,
    which has no turn), n_convs (members), n_children, n_leaves (childless nodes in the subtree) and
    saved_tokens (what a cache of the subtree saves: the text of each node once for every member but
    one, in code points). Ends: conv_id and depth of a node with several members, and ``member``, a
    conversation that ends there. All other conversations end at their own last node.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = keep(ids.filter("conv_id is not null").distinct())
    least, count = ids.agg(F.min("conv_id"), F.count("*")).first()
    found = keep(screened(keep(prefixes(turns)), width))
    paths = keep(_with_paths(_grouped(found.filter("not alone"))))

    one = F.lit(1).cast("long")
    tails = found.filter("alone").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        (one - 1).alias("saved_tokens"),
    )
    goes_on = (F.col("length") > F.col("depth")) & (F.col("branch") <= F.col("depth"))
    nodes = (
        paths.groupBy("a", "b", "depth")
        .agg(
            F.min("owner").alias("conv_id"),
            F.coalesce(F.max("parent"), F.lit(least)).alias("parent_conv_id"),
            F.count("*").alias("n_convs"),
            F.sum(goes_on.cast("long")).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum("saves").alias("saved_tokens"),
        )
        .select(NODE)
    )
    first = paths.filter("depth = 1")
    root = first.agg(
        F.lit(least).alias("conv_id"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast(ids.schema["conv_id"].dataType).alias("parent_conv_id"),
        F.lit(count).cast("long").alias("n_convs"),
        F.count(F.when(F.col("owner") == F.col("conv_id"), 1)).alias("n_children"),
        F.coalesce(F.sum("leaf"), one).alias("n_leaves"),
        F.coalesce(F.sum("saves"), one - 1).alias("saved_tokens"),
    ).filter("n_convs > 0")

    ends = paths.filter("depth = length and members > 1").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    without_turns = ids.join(first.select("conv_id"), "conv_id", "left_anti")
    at_root = without_turns.select(F.lit(least).alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    return root.unionByName(nodes).unionByName(tails), ends.unionByName(at_root)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the members that end at each node (conv_id, depth): their ids in ascending order,
    joined by commas. Sorted ids are hashed as they stream by, so no node's members are gathered."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([value]) for value in (*node, digest.hexdigest())], names=["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (conv_id, depth):
                    digest.update(b",%d" % member)
                    continue
                if node:
                    yield done()
                node, digest = (conv_id, depth), hashlib.sha256(b"%d" % member)
        if node:
            yield done()

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.mapInArrow(task, "conv_id long, depth long, ends_sha256 string")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with the column ends_sha256, that of an empty text where no conversation ends."""
    shared = nodes.filter("n_convs > 1 or depth = 0").join(end_digests(ends), ["conv_id", "depth"], "left")
    alone = nodes.filter("n_convs = 1 and depth > 0").withColumn(
        "ends_sha256", F.when(F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string"), 256))
    )
    nothing = hashlib.sha256().hexdigest()
    return shared.unionByName(alone).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    return with_end_digests(*prefix_trie(turns, conversations))
