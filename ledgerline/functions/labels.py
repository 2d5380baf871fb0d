"""Run labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.session import as_utc


def run_label(run_id: str, now: _dt.datetime | None = None) -> Column:
    """``<UTC run time as yyyy-MM-dd HH:mm:ss>-<run id>``, one literal for the whole run."""
    ts = as_utc(now)
    return F.lit(f"{ts:%Y-%m-%d %H:%M:%S}-{run_id}")
