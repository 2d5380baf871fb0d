"""Row fingerprints and key hashes (lower-case hex SHA-256).

Two encodings exist, matching how tables were built historically:

* ``row_fingerprint``: every column cast to string, NULL as empty text, joined by ``||``.
  A NULL and an empty string hash alike.
* ``key_hash``: the same join but NULL values are skipped entirely, so ``(a, NULL, b)`` and
  ``(a, b, NULL)`` hash alike.

``strict_fingerprint`` hashes a JSON array of the string values and has neither collision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def _cols(columns: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def row_fingerprint(columns: Sequence[str | Column], sep: str = SEPARATOR) -> Column:
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in _cols(columns)]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def key_hash(columns: Sequence[str | Column], sep: str = SEPARATOR) -> Column:
    parts = [c.cast("string") for c in _cols(columns)]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def strict_fingerprint(columns: Sequence[str | Column]) -> Column:
    parts = [c.cast("string") for c in _cols(columns)]
    return F.sha2(F.to_json(F.array(*parts)), 256)
