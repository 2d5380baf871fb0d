"""Session-level helpers: where job output lives and what time a run has."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job output and lineage cuts.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already set on the
    SparkContext). When neither is set, falls back to ``<spark.sql.warehouse.dir>/_ledgerline``
    and registers that as the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_ledgerline"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    """The current time as a naive UTC datetime with microseconds, for injected run clocks."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def as_utc(ts: _dt.datetime | None) -> _dt.datetime:
    """Normalise an injected run time to naive UTC (aware datetimes are converted)."""
    if ts is None:
        return utc_now()
    if ts.tzinfo is not None:
        return ts.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return ts
