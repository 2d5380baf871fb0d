"""Vendor alias resolution: which master vendor an unmapped invoice name most likely denotes.

Invoice names that the name map does not resolve are compared with the master names and the
name-map entries through two keys, tried in order:

1. ``squashed``: upper-cased, common accents folded, everything but letters and digits removed
   (catches case, spacing, tabs, punctuation and accent variants);
2. ``words``: the same words in alphabetical order (catches reordered words);
3. ``core``: the sorted words without legal-form words (LTD, LLC, GMBH, ...).

Both are equi-joins. The candidate side is first reduced to one row per key (with the number
of distinct vendors sharing it), so a popular key never multiplies rows; an ambiguous key
resolves to its smallest vendor id and reports how many candidates it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_key
from ledgerline.plans.context import Feeds

# Accented capitals and the base letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝ"
FOLDED = "AAAAAAACEEEEIIIIDNOOOOOOUUUUY"
# Legal-form and filler words dropped for the looser key.
LEGAL_WORDS = [
    "AND", "CO", "COMPANY", "CORP", "CORPORATION", "GMBH", "GROUP", "HOLDINGS", "INC", "LLC",
    "LTD", "LIMITED", "PARTNERS", "PLC", "SA", "SONS", "THE",
]

ALIAS_COLUMNS = [
    "vendor_variant", "invoice_rows", "vendor_id", "master_name", "match_rule", "candidates",
]


def squashed(name: Column) -> Column:
    folded = F.translate(F.upper(name), ACCENTED, FOLDED)
    return F.regexp_replace(folded, r"[^A-Z0-9]", "")


def _word_list(name: Column) -> Column:
    folded = F.translate(F.upper(name), ACCENTED, FOLDED)
    words = F.split(F.trim(F.regexp_replace(folded, r"[^A-Z0-9]+", " ")), " ")
    return F.filter(words, lambda w: w != "")


def words(name: Column) -> Column:
    return F.array_join(F.array_sort(_word_list(name)), " ")


def core(name: Column) -> Column:
    kept = F.filter(_word_list(name), lambda w: ~w.isin(*LEGAL_WORDS))
    return F.array_join(F.array_sort(kept), " ")


def _by_key(candidates: DataFrame, key: str) -> DataFrame:
    """One row per key value: the smallest vendor id, its name and the candidate count."""
    return (
        candidates.filter(F.col(key) != "")
        .groupBy(key)
        .agg(
            F.min(F.struct("vendor_id", "master_name")).alias("__best"),
            F.countDistinct("vendor_id").alias("candidates"),
        )
        .select(key, "__best.vendor_id", "__best.master_name", "candidates")
    )


def resolve_aliases(invoices: DataFrame, vendor_map: DataFrame, master: DataFrame) -> DataFrame:
    """One row per unmapped (normalised, non-NULL) invoice name with its invoice rows and the
    master vendor it most likely denotes (NULL when no key matches)."""
    names = invoices.select(normalize_key("vendor").alias("vendor_variant")).filter(
        F.col("vendor_variant").isNotNull()
    )
    unmapped = (
        names.join(vendor_map.select(F.col("vendor").alias("vendor_variant")), "vendor_variant", "left_anti")
        .groupBy("vendor_variant")
        .agg(F.count(F.lit(1)).alias("invoice_rows"))
        .withColumns({
            "__sq": squashed(F.col("vendor_variant")),
            "__words": words(F.col("vendor_variant")),
            "__core": core(F.col("vendor_variant")),
        })
    )
    names_of = master.select(normalize_key("vendor_id").alias("vendor_id"), F.upper(F.trim("name")).alias("master_name"))
    cands = (
        names_of.unionByName(
            vendor_map.select("vendor_id", F.col("vendor").alias("master_name"))
        )
        .dropna()
        .withColumns({
            "__sq": squashed(F.col("master_name")),
            "__words": words(F.col("master_name")),
            "__core": core(F.col("master_name")),
        })
    )
    sq = _by_key(cands, "__sq").select(
        "__sq", F.col("vendor_id").alias("sq_id"), F.col("master_name").alias("sq_name"),
        F.col("candidates").alias("sq_n"),
    )
    wo = _by_key(cands, "__words").select(
        "__words", F.col("vendor_id").alias("wo_id"), F.col("master_name").alias("wo_name"),
        F.col("candidates").alias("wo_n"),
    )
    co = _by_key(cands, "__core").select(
        "__core", F.col("vendor_id").alias("co_id"), F.col("master_name").alias("co_name"),
        F.col("candidates").alias("co_n"),
    )
    joined = unmapped.join(sq, "__sq", "left").join(wo, "__words", "left").join(co, "__core", "left")
    rule = (
        F.when(F.col("sq_id").isNotNull(), F.lit("squashed_name"))
        .when(F.col("wo_id").isNotNull(), F.lit("same_words"))
        .when(F.col("co_id").isNotNull(), F.lit("core_name"))
    )
    return joined.select(
        "vendor_variant", "invoice_rows",
        F.coalesce("sq_id", "wo_id", "co_id").alias("vendor_id"),
        F.coalesce("sq_name", "wo_name", "co_name").alias("master_name"),
        rule.alias("match_rule"),
        F.coalesce("sq_n", "wo_n", "co_n", F.lit(0)).cast("bigint").alias("candidates"),
    )


def alias_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmapped invoice name variants with the master vendor each most likely denotes."""
    f = Feeds(spark, source_dir)
    return resolve_aliases(f.invoice_feed, f.vendor_name_map, f.vendor_master)
