"""Date and timestamp parsing that never throws under ANSI mode: bad text gives NULL."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DIGITS = r"^[0-9]+\z"
_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text naming a real date, else NULL (``2024-02-30``, ``M/d/yyyy``, '')."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_us_date(c: str | Column) -> Column:
    """``M/d/yyyy`` text naming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


# The last second of the year 9999, up to which Spark has timestamps.
LAST_SECOND = 253_402_300_799


def parse_date(c: str | Column, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """First format that parses the text, else NULL. Shapes are checked before parsing."""
    parsers = {"yyyy-MM-dd": parse_iso_date, "M/d/yyyy": parse_us_date}
    exprs = [parsers[f](c) if f in parsers else F.try_to_date(_col(c), f) for f in formats]
    return exprs[0] if len(exprs) == 1 else F.coalesce(*exprs)


def parse_epoch_or_iso(c: str | Column, epoch_unit: str = "millis") -> Column:
    """Digits-only text is an epoch number in ``epoch_unit``; other text is ISO-8601 (UTC when
    it carries no offset); anything else is NULL."""
    c = _col(c)
    digits = c.rlike(DIGITS)
    number = c.try_cast("bigint")
    last = LAST_SECOND * {"millis": 1000, "micros": 1_000_000}.get(epoch_unit, 1)
    number = F.when(number <= last, number)
    if epoch_unit == "millis":
        epoch = F.timestamp_millis(number)
    elif epoch_unit == "seconds":
        epoch = F.timestamp_seconds(number)
    elif epoch_unit == "micros":
        epoch = F.timestamp_micros(number)
    else:
        raise ValueError(f"unknown epoch unit {epoch_unit!r}")
    time = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]"
    iso = F.coalesce(
        *(F.try_to_timestamp(c, F.lit(time + offset)) for offset in ("XXX", "XX", "X")),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(time + "XXX")),
    )
    return F.when(digits, epoch).when(c.contains("T"), iso)


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    local = _col(c).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))


def extract_year(c: str | Column) -> Column:
    """Integer calendar year of a date; NULL stays NULL."""
    return F.year(_col(c)).cast("int")


def timestamp_literal(ts: _dt.datetime) -> Column:
    """An exact timestamp literal for a naive-UTC (or aware) datetime, independent of the
    Python and session time zones."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    delta = ts - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
