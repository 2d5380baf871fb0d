"""Counting hashed features over whole corpora: numpy within a task, Spark between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CountBatch = Callable[[pa.RecordBatch, dict[str, np.ndarray]], None]


def count_features(df: DataFrame, count: CountBatch) -> dict[str, np.ndarray]:
    """Add up what ``count`` finds in every batch of ``df``.

    ``count`` adds to arrays of a fixed width, one for each label. A task sends only its buckets
    over zero, which Spark sums; the result is as large as labels x width, whatever the input.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            count(batch, totals)
        for label, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([label] * len(buckets), pa.string()), pa.array(buckets), pa.array(total[buckets])],
                names=["label", "bucket", "n"],
            )

    summed = (
        df.mapInArrow(task, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return {label: rows for label, rows in summed.groupby("label")[["bucket", "n"]]}


def dense(rows, width: int) -> np.ndarray:
    """The counts of one label as an array."""
    total = np.zeros(width)
    if rows is not None:
        total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total
