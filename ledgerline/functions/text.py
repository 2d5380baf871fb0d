"""Text keys and flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical vendor id: 'V' followed by exactly ten ASCII digits.
VENDOR_ID_PATTERN = r"^V[0-9]{10}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: str | Column) -> Column:
    """Remove outer spaces and upper-case. Only the space character is trimmed; tabs survive."""
    return F.upper(F.trim(_col(c)))


def canonical_vendor_id(c: str | Column) -> Column:
    """True when the id is already in canonical form, NULL for a NULL id."""
    return _col(c).rlike(VENDOR_ID_PATTERN)


def flag(c: str | Column, true_value: str = "Yes") -> Column:
    """Integer 1 when the text equals ``true_value`` exactly, else 0 (NULL included)."""
    return F.when(_col(c) == F.lit(true_value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def yes_flag(c: str | Column) -> Column:
    """1 for exactly 'Yes'; 'yes', 'Y', ' Yes' and NULL give 0."""
    return flag(c, "Yes")


def map_values(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map codes through a small literal mapping, with a default for anything else (NULL too).

    For mappings that are data rather than a handful of literals, join a lookup table instead
    (see ``operators.joins.lookup``).
    """
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), _col(c))
    return F.coalesce(mapped, F.lit(default))
