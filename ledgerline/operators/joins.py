"""Equi-joins of facts with lookup tables and dimensions, and of two large sides.

Whether a side is broadcast is left to Spark, which knows its size in bytes: from file sizes when it
plans, and from the shuffled data when adaptive execution plans again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_key

PAIRS_PER_TASK = 4_000_000
MAX_SPREAD_KEYS = 10_000  # bounds the table of heavy keys, which is broadcast


def lookup(
    df: DataFrame,
    mapping: DataFrame,
    on: str | Sequence[str],
) -> DataFrame:
    """Resolve keys through a lookup table; rows without a match are dropped (inner join).

    Use ``rejects`` for the rows this drops.
    """
    return df.join(mapping, on=on, how="inner")


def rejects(
    df: DataFrame,
    mapping: DataFrame,
    on: str | Sequence[str],
) -> DataFrame:
    """Rows of ``df`` that ``lookup`` would drop (no match, or a NULL key)."""
    keys = [on] if isinstance(on, str) else list(on)
    m = mapping.select(*keys).distinct()
    return df.join(m, on=keys, how="left_anti")


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    normalize: bool = False,
) -> DataFrame:
    """Add dimension columns and keep unmatched facts (left join on ``on``).

    With ``normalize``, both keys are trimmed and upper-cased before matching; the fact keeps
    its own key value.
    """
    if not normalize:
        return fact.join(dim, on=on, how="left")
    k = "__enrich_key"
    d = dim.withColumn(k, normalize_key(on)).drop(on)
    f = fact.withColumn(k, normalize_key(on))
    return f.join(d, on=k, how="left").drop(k)


def enrich_many(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, Sequence[str]]],
) -> DataFrame:
    """Chain left joins of several dimensions onto a fact table.

    Each entry is ``(dim, key, columns)``: the dimension, its join key (same name on both
    sides) and the columns to take from it, which win over same-named fact columns.
    """
    out = fact
    for dim, key, columns in dims:
        cols = [c for c in columns if c != key]
        d = dim.select(key, *cols)
        out = out.drop(*[c for c in cols if c in out.columns])
        out = out.join(d, on=key, how="left")
    return out


def key_spread(big: DataFrame, small: DataFrame, on: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The keys whose join gives more than ``pairs_per_task`` rows, with the number of ``tasks`` that
    their rows of ``big`` should be spread over: the more pairs, the more tasks.

    Both sides are only counted by key, which Spark combines before it shuffles. Of more than
    ``MAX_SPREAD_KEYS`` such keys the heaviest are returned; the others fill a task each anyway.
    """
    rows = big.groupBy(on).agg(F.count(F.lit(1)).alias("__rows"))
    partners = small.groupBy(on).agg(F.count(F.lit(1)).alias("__partners"))
    pairs = F.col("__rows").cast("double") * F.coalesce("__partners", F.lit(1))
    tasks = F.least(F.col("__rows"), F.ceil(pairs / pairs_per_task)).cast("int")
    heavy = rows.join(partners, on, "left").select(on, tasks.alias("tasks")).filter("tasks > 1")
    return heavy.orderBy(F.desc("tasks"), on).limit(MAX_SPREAD_KEYS)


def salted_join(
    big: DataFrame, small: DataFrame, on: str, spread_by: str, how: str = "inner", spread: DataFrame | None = None
) -> DataFrame:
    """Equi-join on ``on`` in which heavy keys are spread over several tasks.

    ``spread`` holds those keys and their tasks (see ``key_spread``, also the default). Their rows of
    ``big`` are told apart by the hash of ``spread_by``, so a repeated task sees the same split, and
    their rows of ``small`` go to each of the tasks. ``how`` is ``"inner"`` or ``"left"`` (``big``
    preserved). The result equals that of the plain join whatever keys are spread, so ``spread`` may
    be found on cheaper inputs.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins preserve the big side only: use inner or left")
    spread = F.broadcast((key_spread(big, small, on) if spread is None else spread).withColumnRenamed("tasks", "__tasks"))
    # Rows without a key have no partner, so any task may take them.
    tasks = F.coalesce("__tasks", F.when(F.col(on).isNull(), 1000), F.lit(1))
    parted = big.join(spread, on, "left").withColumn("__part", F.pmod(F.xxhash64(spread_by), tasks).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__tasks", F.lit(1)) - 1))
    repeated = small.join(spread, on, "left").withColumn("__part", copies).drop("__tasks")
    return parted.drop("__tasks").join(repeated, [on, "__part"], how).drop("__part")
