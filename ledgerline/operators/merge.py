"""Key-based merges (upserts) expressed as joins.

``plan_merge`` is a pure function from (target, source) to the merged rows, each tagged with
the action taken:

============ ===========================================================================
inserted     key only in the source (and every source row with a NULL key)
kept         key only in the target (nothing is ever deleted)
updated      key on both sides and the fingerprints differ (or a side has none): shared
             columns take the source values, NULLs included; target-only columns stay
unchanged    key on both sides with equal fingerprints (NULL equals NULL): the target row
             is kept byte for byte, its old load time included
============ ===========================================================================

Only the target's columns are written; a source-only column is dropped, except the
fingerprint column, which is added to a target that lacks it.

Rows with a NULL in a key column never match. They are split off before the join, so a large
number of them cannot pile up in the single shuffle partition that NULL keys hash to.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.hashing import key_hash

ACTION = "_merge_action"
ACTIONS = ("inserted", "updated", "unchanged", "kept")


class DuplicateKeyError(ValueError):
    """Several source rows share one non-NULL key, so the merge would be ambiguous."""


@dataclass
class MergeResult:
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    kept: int = 0
    rewritten: bool = False  # whether stored files were replaced

    @property
    def rows_after(self) -> int:
        return self.inserted + self.updated + self.unchanged + self.kept


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> tuple | None:
    """One non-NULL key value held by more than one row, or None. Reads only the key columns."""
    dup = (
        df.select(*keys)
        .filter(~_any_null(keys))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    return tuple(dup[0][:len(keys)]) if dup else None


def plan_merge(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    hash_col: str | None = "hashstring",
) -> DataFrame:
    """Merged rows with an ``_merge_action`` column (see module docs)."""
    keys = list(keys)
    if target is None:
        return source.withColumn(ACTION, F.lit("inserted"))

    t_cols = list(target.columns)
    out_cols = list(t_cols)
    adds_hash = bool(hash_col) and hash_col in source.columns and hash_col not in t_cols
    if adds_hash:
        out_cols.append(hash_col)
    shared = [c for c in out_cols if c in source.columns]
    use_hash = bool(hash_col) and hash_col in t_cols and hash_col in source.columns
    src_types = dict(source.dtypes)
    tgt_types = dict(target.dtypes)

    def t(c: str) -> Column:
        return F.col(f"__t_{c}")

    def s(c: str) -> Column:
        return F.col(f"__s_{c}")

    tt = target.filter(~_any_null(keys)).select(
        *[F.col(c).alias(f"__t_{c}") for c in t_cols], F.lit(True).alias("__t_present")
    )
    ss = source.filter(~_any_null(keys)).select(
        *[F.col(c).alias(f"__s_{c}") for c in shared], F.lit(True).alias("__s_present")
    )
    cond = None
    for k in keys:
        c = t(k) == s(k)
        cond = c if cond is None else cond & c
    joined = tt.join(ss, on=cond, how="full_outer")

    action = F.when(F.col("__s_present").isNull(), F.lit("kept")).when(
        F.col("__t_present").isNull(), F.lit("inserted")
    )
    if use_hash:
        action = action.when(t(hash_col).eqNullSafe(s(hash_col)), F.lit("unchanged"))
    action = action.otherwise(F.lit("updated"))
    with_action = joined.withColumn(ACTION, action)
    take_source = F.col(ACTION).isin("inserted", "updated")

    def out_type(c: str) -> str:
        return tgt_types.get(c) or src_types[c]

    exprs = []
    for c in out_cols:
        if c in shared and c in t_cols:
            e = F.when(take_source, s(c).cast(out_type(c))).otherwise(t(c))
        elif c in shared:  # the fingerprint column added to the target
            e = F.when(take_source, s(c)).otherwise(F.lit(None).cast(out_type(c)))
        else:  # target-only column
            e = t(c)
        exprs.append(e.alias(c))
    matched = with_action.select(*exprs, F.col(ACTION))

    null_src = source.filter(_any_null(keys)).select(
        *[
            (F.col(c).cast(out_type(c)) if c in source.columns else F.lit(None).cast(out_type(c))).alias(c)
            for c in out_cols
        ],
        F.lit("inserted").alias(ACTION),
    )
    null_tgt = target.filter(_any_null(keys)).select(
        *[F.col(c) if c in t_cols else F.lit(None).cast(out_type(c)).alias(c) for c in out_cols],
        F.lit("kept").alias(ACTION),
    )
    return matched.unionByName(null_src).unionByName(null_tgt)


def _typed(source: DataFrame, columns: Sequence[str], types: dict[str, str], other: dict[str, Column]) -> list[Column]:
    """``columns`` of ``source`` in the given types; those in ``other`` are taken from there.

    A column that has its type already is selected as it is. Renaming all columns next to a fingerprint
    of them makes Spark derive that fingerprint for every mix of old and new names when it plans a filter.
    """
    own = dict(source.dtypes)
    return [
        F.col(c) if c not in other and own[c] == types[c] else other.get(c, F.col(c)).cast(types[c]).alias(c)
        for c in columns
    ]


def changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    hash_col: str | None = "hashstring",
) -> DataFrame:
    """Source rows as the merged table will hold them, each with its ``_merge_action``.

    The same rules as ``plan_merge`` without the rows that only the target has. Of the target,
    only the keys, the fingerprint and columns that the source lacks are read.
    """
    columns, given = list(target.columns), set(source.columns)
    compared = [hash_col] if hash_col and hash_col in given and hash_col in columns else []
    if hash_col and hash_col in given and not compared:
        columns.append(hash_col)
    types = dict(source.dtypes) | dict(target.dtypes)
    read = dict.fromkeys([*keys, *compared, *(c for c in columns if c not in given)])
    stored = target.filter(~_any_null(keys)).select(
        *[F.col(c).alias(f"__t_{c}") for c in read], F.lit(True).alias("__t_present")
    )
    on = [F.col(k) == F.col(f"__t_{k}") for k in keys]
    matched = source.filter(~_any_null(keys)).join(stored, on, "left")
    action = F.when(F.col("__t_present").isNull(), F.lit("inserted"))
    for c in compared:
        action = action.when(F.col(c).eqNullSafe(F.col(f"__t_{c}")), F.lit("unchanged"))

    def values(of_target: bool) -> list[Column]:
        other = {c: F.col(f"__t_{c}") if of_target else F.lit(None) for c in columns if c not in given}
        return _typed(source, columns, types, other)

    rows = matched.select(*values(True), action.otherwise(F.lit("updated")).alias(ACTION))
    unkeyed = source.filter(_any_null(keys)).select(*values(False), F.lit("inserted").alias(ACTION))
    return rows.unionByName(unkeyed)


def changed_groups(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    hash_col: str | None = "hashstring",
) -> DataFrame:
    """The same as ``changed_rows`` where several rows may share a key and belong together.

    All source rows of a key are compared with all stored ones as a set: by their number and the sum
    of their fingerprints' hashes, in which order doesn't count but repeats do. If the sets differ, all
    source rows of the key are ``updated`` and take the place of the stored ones. A column that only
    the target has keeps its value where one stored row has the key, and is NULL else.
    """
    columns, given = list(target.columns), set(source.columns)
    compared = bool(hash_col) and hash_col in given and hash_col in columns
    if hash_col and hash_col in given and not compared:
        columns.append(hash_col)
    types = dict(source.dtypes) | dict(target.dtypes)
    lacking = [c for c in columns if c not in given]
    digest = F.xxhash64(hash_col).cast("decimal(38, 0)") if compared else F.lit(None).cast("decimal(38, 0)")
    stored = (
        target.filter(~_any_null(keys))
        .groupBy(*[F.col(k).alias(f"__t_{k}") for k in keys])
        .agg(
            F.count("*").alias("__t_rows"),
            F.sum(digest).alias("__t_digest"),
            *[F.when(F.count("*") == 1, F.first(c)).alias(f"__t_{c}") for c in lacking],
        )
    )
    together = Window.partitionBy(*keys)
    rows = source.filter(~_any_null(keys)).withColumns(
        {"__s_rows": F.count("*").over(together), "__s_digest": F.sum(digest).over(together)}
    )
    same = (F.col("__s_rows") == F.col("__t_rows")) & (F.col("__s_digest") == F.col("__t_digest"))
    action = F.when(F.col("__t_rows").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    matched = rows.join(stored, [F.col(k) == F.col(f"__t_{k}") for k in keys], "left")

    def values(extra: str | None) -> list[Column]:
        other = {c: F.col(extra + c) if extra else F.lit(None) for c in lacking}
        return _typed(source, columns, types, other)

    unkeyed = source.filter(_any_null(keys)).select(*values(None), F.lit("inserted").alias(ACTION))
    return matched.select(*values("__t_"), action.alias(ACTION)).unionByName(unkeyed)


KEY_GROUPS = 4096


def key_group(keys: Sequence[str]) -> Column:
    """The number of the group that a key belongs to; NULL for a key with a NULL."""
    return F.when(~_any_null(keys), F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)))


def differing_groups(
    target: DataFrame, source: DataFrame, keys: Sequence[str], hash_col: str
) -> tuple[list[int | None], int]:
    """The key groups whose source rows are not exactly the stored ones, and the number of source rows
    in all others. ``None`` stands for source rows with a NULL in their key, which never match.

    Groups are compared by their number of rows and the sum of the rows' hashes, which every task adds
    up by itself. Keys and fingerprints must have the same types on both sides.
    """

    def digests(df: DataFrame) -> dict[int | None, tuple]:
        row = F.xxhash64(*keys, hash_col).cast("decimal(38, 0)")
        groups = df.groupBy(key_group(keys).alias("group")).agg(F.count("*"), F.sum(row))
        return {group: tuple(digest) for group, *digest in groups.collect()}  # KEY_GROUPS rows at most

    given, stored = digests(source), digests(target)
    differing = [group for group in given if group is None or given[group] != stored.get(group)]
    return differing, sum(rows for group, (rows, _) in given.items() if group not in set(differing))


def in_groups(df: DataFrame, keys: Sequence[str], groups: Sequence[int | None]) -> DataFrame:
    """The rows of ``df`` in some key groups."""
    known = [group for group in groups if group is not None]
    wanted = key_group(keys).isin(known) if known else F.lit(False)
    return df.filter(wanted | _any_null(keys) if None in groups else wanted)


def observe_actions(merged: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach per-action counters that fill in while the merged rows are written."""
    obs = Observation("merge_actions")
    counted = merged.observe(
        obs, *[F.count_if(F.col(ACTION) == a).alias(a) for a in ACTIONS]
    )
    return counted, obs


def insert_if_absent(
    target: DataFrame | None,
    source: DataFrame,
    unique_cols: Sequence[str],
    hash_col: str = "hashstring",
) -> DataFrame:
    """Rows of ``source`` whose key hash is not yet in ``target``, with the hash added.

    The key hash joins the key columns' text with ``||`` and skips NULLs. Rows are never
    updated; in-batch repeats are all returned. Only the target's hash column is read, and
    only its distinct values take part in the anti-join.
    """
    hashed = source.withColumn(hash_col, key_hash(list(unique_cols)))
    if target is None:
        return hashed
    seen = target.select(hash_col).distinct()
    return hashed.join(seen, on=hash_col, how="left_anti").select(*hashed.columns)
