"""Text quality: simple rules, and the log-likelihood ratio of a trusted corpus against all text.

Both corpora are multinomials over hashed n-grams of characters. A document's score is the mean
log-ratio of its n-grams, so its length doesn't count. It is kept if it passes the rules and
scores no less than nearly all trusted documents do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.blocks import RollingHash, mix, per_document, text_blocks, windows, word_bounds
from ledgerline.llm.counts import count_features, dense
from ledgerline.llm.tables import read_documents, read_labels, rows_with_ids

BUCKETS = 1 << 16
ORDER = 3
MIN_WORDS = 50
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def byte_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every run of three bytes within a document."""
    count = len(data) - ORDER + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(ORDER):
        total = (total << np.uint64(8)) + data[k : count + k]
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = document[:count] == document[ORDER - 1 :]
    return (mix(total[whole]) & np.uint64(BUCKETS - 1)).astype(np.int64), document[:count][whole]


def log_ratios(trusted: DataFrame, corpus: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log of each n-gram's probability in the trusted texts over that in the corpus. All rows of
    both count; null texts are empty."""

    def count(batch: pa.RecordBatch, totals: dict[str, np.ndarray]) -> None:
        for _, data, offsets in text_blocks(batch):
            found = np.bincount(byte_ngrams(data, offsets)[0], minlength=BUCKETS)
            totals["all"] = totals.get("all", 0) + found

    target, raw = (
        dense(count_features(df.select("text"), count).get("all"), BUCKETS) + smoothing for df in (trusted, corpus)
    )
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The figures that the rules use, for each text of a block."""
    starts, ends, document = word_bounds(data, offsets)
    docs = len(offsets) - 1
    hashes = RollingHash(data)
    inside = ~SPACE_OR_REST[data]

    triples, first = windows(hashes.of(starts, ends), document, 3)
    repeated = first[pd.Series(mix(triples + document[first].astype(np.uint64))).duplicated(keep=False).to_numpy()]
    in_repeated = np.zeros(len(starts), bool)
    for k in range(3):
        in_repeated[repeated + k] = True

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)  # where lines start, and the end
    line_start, line_end = breaks[:-1], breaks[1:]
    line_end = line_end - (data[line_end - 1] == 10)
    line_doc = np.searchsorted(offsets, line_start, "right") - 1
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    lines = pd.DataFrame({"doc": line_doc, "hash": hashes.of(line_start, line_end), "size": line_end - line_start})
    again = lines[worded].duplicated().to_numpy()

    return {
        "n_words": np.bincount(document, minlength=docs),
        "word_chars": per_document(inside, offsets),
        "n_symbols": per_document(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_doc[worded][again], minlength=docs),
        "n_repeat_words": np.bincount(document[in_repeated], minlength=docs),
    }


# Bytes that don't start a character of a word: white space and the rest of longer characters.
SPACE_OR_REST = np.zeros(256, bool)
SPACE_OR_REST[[9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)]] = True

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per row of ``docs``: doc_id, the figures of the rules (n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words) and ratio, the mean log-likelihood ratio.

    Null texts count as empty; texts under three bytes have the ratio 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: [np.zeros(0, np.int64)] for name in FIGURES} | {"ratio": [np.zeros(0)]}
            for _, data, offsets in text_blocks(batch):
                for name, values in text_counts(data, offsets).items():
                    found[name].append(values)
                buckets, document = byte_ngrams(data, offsets)
                docs = len(offsets) - 1
                total = np.bincount(document, shared.value[buckets], docs)
                found["ratio"].append(total / np.maximum(np.bincount(document, minlength=docs), 1))
            columns = [pa.array(np.concatenate(values)) for values in found.values()]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", *found])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in FIGURES)
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, {figures}, ratio double")


def judge(docs: DataFrame, trusted_ids: DataFrame, tail: float = 0.002, margin: float = 3.0) -> DataFrame:
    """``measure`` plus base_failed (too short or too repetitive) and kept.

    The corpus is ``docs``, the trusted corpus its rows with an id in ``trusted_ids``. The
    threshold lies below all but the share ``tail`` of the trusted documents that pass the rules,
    by ``margin`` times the distance of these from the median. Without trusted documents only the rules
    decide.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    measured = measure(docs, log_ratios(rows_with_ids(docs, trusted_ids), docs))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    low, middle = (
        measured.filter("not base_failed")
        .join(trusted_ids, "doc_id", "left_semi")
        .agg(F.percentile_approx("ratio", [tail, 0.5], 10_000))
        .first()[0]
        or (-np.inf, 0.0)
    )
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= low - margin * (middle - low)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether to keep it; documents labelled as good are
    the trusted corpus."""
    return judge(read_documents(spark, folder), read_labels(spark, folder).filter("quality = 1"))
