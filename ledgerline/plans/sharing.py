"""Web forms without personal data, for analysts who only need to know which ones belong together."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.flow import VendorFlow
from ledgerline.tables.writer import write_table

PERSONAL = ("full_name", "email", "phone", "address")
REMOVED = "[removed]"
HOLE = "\ufdd0"  # marks removed text until all values are removed; no text may contain this code point


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` in hex: equal for equal texts, and not to be computed without ``secret``.

    The secret is part of the query plan, so whoever may read the plans of this job may know it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def without_values(text: Column, values: list[Column]) -> Column:
    """``text`` with every occurrence of the row's ``values`` replaced by ``[removed]``, whatever its case.
    Outer spaces of a value do not count, blank values are skipped, and the longest goes first."""
    given = F.filter(F.array_distinct(F.array(*[F.trim(v) for v in values])), lambda v: v != "")
    longest_first = F.array_sort(given, lambda a, b: F.length(b) - F.length(a))

    def remove(rest: Column, value: Column) -> Column:
        literal = F.concat(F.lit("(?iu)\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        return F.regexp_replace(rest, literal, F.lit(HOLE))

    return F.replace(F.aggregate(longest_first, text, remove), F.lit(HOLE), F.lit(REMOVED))


def pseudonymous_forms(forms: DataFrame, secret: str) -> DataFrame:
    """Each submission with ``person_key`` in place of its sender: equal for equal emails, apart from
    case and outer spaces, and NULL without one. The comment loses what names the sender."""
    email = F.lower(F.trim("email"))
    return forms.select(
        "submission_id", "submitted_at",
        F.when(email != "", keyed_hash(email, secret)).alias("person_key"),
        without_values(F.col("comments"), [F.col(name) for name in PERSONAL]).alias("comments"),
    )


def shared_forms_table(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Store the pseudonymous web forms in gold.web_forms_shared. Without a ``secret``, one is drawn that
    nobody keeps: keys then link the forms of this run only."""
    flow = VendorFlow.fresh(spark, source_dir, "shared-forms")
    path = flow.ctx.path("gold", "web_forms_shared")
    write_table(pseudonymous_forms(flow.silver_web_forms(), secret or secrets.token_hex()), path, staged=True,
                table=flow.ctx.name("gold", "web_forms_shared"), audit=flow.ctx.audit)
    return spark.read.parquet(path)
