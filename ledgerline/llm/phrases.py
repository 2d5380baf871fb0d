"""Phrase mining: word pairs, triples and quadruples that occur together more than by chance.

Every run of words has a fingerprint, taken from prefix polynomials of its text in constant time. What
Spark shuffles are fingerprints with their counts and a pointer to one occurrence, never text. Longer
runs are looked at in a second scan, where all their pairs are frequent. Only the text of frequent
phrases is then fetched through the pointers, and all that follows works on this small table.

A checksum of a second fingerprint travels along. Where it doesn't fit the text that a frequent
fingerprint points to, different phrases have collided, and these are counted again by their text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import BASE, PRIMES, PrefixPolynomial, RollingHash, mix, text_blocks, word_bounds
from ledgerline.llm.tables import join_uneven, keep, read_documents

LONGEST = 4  # words of a phrase
BLOCK_BYTES = 1 << 20  # of text that are looked at together
PROOF = (1 << 20) - 1  # bits of the second fingerprint, few enough to add up 2**43 of them
MOST_BITS = 1 << 27  # of the filter of frequent pairs; if it fills up, more runs are counted, none is lost

LOWER = np.arange(256, dtype=np.uint8)
LOWER[[ord(c) for c in string.ascii_uppercase]] += 32
BREAK = np.zeros(256, bool)  # bytes that no phrase crosses
BREAK[list(b".,;:!?\n\v\f\r")] = True
GAP = BREAK.copy()
GAP[list(b" \t")] = True
WORD = re.compile(rb"[^ \t.,;:!?\x0A-\x0D]+")

Runs = tuple[np.ndarray, ...]  # fingerprints, second fingerprints, documents and starts of some runs of words


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A very long text in several blocks, cut where no phrase crosses."""
    if len(offsets) > 2 or len(data) <= 2 * BLOCK_BYTES:
        yield 0, data, offsets
        return
    breaks = np.flatnonzero(BREAK[data])
    wanted = np.searchsorted(breaks, np.arange(BLOCK_BYTES, len(data), BLOCK_BYTES))
    cuts = np.unique(np.concatenate([[0], breaks[wanted[wanted < len(breaks)]], [len(data)]]))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(start), data[start:end], np.array([0, end - start])


def runs_of_words(
    data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, sizes: tuple[int, ...], pairs: np.ndarray | None, mask: int
) -> Iterator[tuple[int, Runs]]:
    """For each size, the runs of that many words; for size 0, one run for each word.

    Words are joined by one space, whatever stands between them. ``seeds`` (one a document) tells
    languages apart. With ``pairs``, a filter of frequent pairs, only runs made of such."""
    lower = LOWER[data]
    gap = GAP[lower]
    starts, ends, document = word_bounds(lower, offsets, GAP)
    if not len(starts):
        return
    piece = np.cumsum(BREAK[lower])[starts] + document
    kept = ~gap
    kept[np.minimum(ends, len(data) - 1)] = True  # one separator a word
    text = np.where(gap, np.uint8(32), lower)[kept]
    place = np.cumsum(kept) - 1
    first, last = place[starts], place[starts] + (ends - starts)
    hashes, proofs = RollingHash(text), PrefixPolynomial(text, PRIMES[2])

    def fingerprints(at: np.ndarray, size: int) -> np.ndarray:
        return mix(hashes.of(first[at], last[at + size - 1]) ^ seeds[document[at]]) & np.uint64(mask)

    if pairs is not None:
        at = np.arange(len(starts) - 1)
        frequent = np.append((piece[1:] == piece[:-1]) & passes(pairs, fingerprints(at, 2)), False)
    for size in sizes:
        at = np.arange(max(len(starts) - size + 1, 0)) if size else np.arange(len(starts))
        if size == 0:
            yield 0, (mix(~seeds[document]), np.zeros(len(at), np.uint64), document, starts)
            continue
        whole = piece[at] == piece[at + size - 1] if pairs is None else np.all([frequent[at + k] for k in range(size - 1)], 0)
        at = at[whole]
        second = proofs.of(first[at], last[at + size - 1]) & np.uint64(PROOF)
        yield size, (fingerprints(at, size), second, document[at], starts[at])


def passes(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Which fingerprints are in a filter; some others are, too."""
    at = (fingerprints & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def filter_of(fingerprints: DataFrame) -> np.ndarray:
    """A filter of the column fingerprint, with 16 bits for each row but MOST_BITS at most."""
    bits = min(MOST_BITS, 1 << max(15, (16 * fingerprints.count()).bit_length()))
    at = F.col("fingerprint").bitwiseAND(F.lit(bits - 1))
    parts = fingerprints.groupBy(F.shiftright(at, 15).alias("part")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(F.lit(32767))).alias("bits")
    )
    found = np.zeros(bits // 8, np.uint8)
    for part, piece in parts.toLocalIterator():
        found[part * 4096 : part * 4096 + 4096] = np.frombuffer(piece, np.uint8)
    return found


def language_seeds(langs: pa.Array) -> np.ndarray:
    """A number for each row's language."""
    names = langs.dictionary_encode()
    data = [np.frombuffer(name.encode() + b" ", np.uint8) for name in names.dictionary.to_pylist()]
    seeds = [RollingHash(name).of(np.array([0]), np.array([len(name)]))[0] for name in data]
    return np.array(seeds, np.uint64)[names.indices.to_numpy()]


def phrase_at(data: bytes, start: int, end: int, size: int) -> str:
    """The run of ``size`` words from ``start`` on, joined by one space; the text ends at ``end``."""
    words = WORD.finditer(data, start, end)
    return b" ".join(next(words)[0] for _ in range(size)).translate(LOWER.tobytes()).decode()


def _scan(texts: DataFrame, sizes: tuple[int, ...], mask: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Counts of the runs of words in ``texts`` (row, lang, text), block by block: fingerprint, times,
    proof (sum of the second fingerprints), and where one occurrence is: its row and 8 x its first byte + size."""
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seeds = batch.column("row").to_numpy(), language_seeds(batch.column("lang"))
            for row, whole, bounds in text_blocks(batch, size=BLOCK_BYTES):
                for start, data, offsets in _parts(whole, bounds):
                    for size, runs in runs_of_words(data, offsets, seeds[row:], sizes, shared.value, mask):
                        found, proof, document, begin = runs
                        _, at, times = np.unique(found ^ mix(proof), return_index=True, return_counts=True)
                        place = (begin[at] - offsets[document[at]] + start) * 8 + size
                        columns = [found[at].view(np.int64), times, proof[at].view(np.int64) * times, rows[row:][document[at]], place]
                        yield pa.record_batch(
                            [pa.array(column) for column in columns], names=["fingerprint", "times", "proof", "row", "place"]
                        )

    return texts.mapInArrow(task, "fingerprint long, times long, proof long, row long, place long")


def _frequent(scanned: DataFrame, least: int) -> DataFrame:
    """Fingerprints that occur ``least`` times, and the number of words of each language (size 0)."""
    counts = scanned.groupBy("fingerprint").agg(
        F.sum("times").alias("n"), F.sum("proof").alias("proof"), F.first("row").alias("row"), F.first("place").alias("place")
    )
    return keep(counts.filter((F.col("n") >= least) | (F.col("place") % 8 == 0)))


def second_fingerprint(phrase: str) -> int:
    """That of one phrase, as ``runs_of_words`` has it."""
    total, base = 0, BASE % PRIMES[2]
    for byte in reversed(phrase.encode()):
        total = (total * base + byte + 1) % PRIMES[2]
    return total & PROOF


def _written_out(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The text of each fingerprint, from the occurrence that its pointer names; size -1 where others
    that share the fingerprint have another text."""
    pointers = frequent.groupBy("row").agg(F.collect_list(F.struct("fingerprint", "n", "proof", "place")).alias("wanted"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text, wanted in zip(*batch.columns, strict=True):
                data, name = text.as_py().encode(), lang.as_py()
                for found in wanted.as_py():
                    start, size = divmod(found["place"], 8)
                    phrase = phrase_at(data, start, len(data), size)
                    alike = found["proof"] == found["n"] * second_fingerprint(phrase)
                    rows.append((found["fingerprint"], name, phrase, size if alike else -1, found["n"]))
            yield _phrase_batch(rows)

    written = texts.join(pointers, "row").select("lang", "text", "wanted").mapInArrow(task, PHRASES)
    return written.dropDuplicates(["fingerprint", "size"])  # rows that repeat have one number


PHRASES = "fingerprint long, lang string, phrase string, size int, n long"


def _phrase_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
    return pa.record_batch(columns, names=["fingerprint", "lang", "phrase", "size", "n"])


def _counted_by_text(texts: DataFrame, collided: DataFrame, mask: int, least: int) -> DataFrame:
    """Exact counts of the phrases that share one of the ``collided`` fingerprints."""
    shared = texts.sparkSession.sparkContext.broadcast(filter_of(collided))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, seeds = batch.column("lang"), language_seeds(batch.column("lang"))
            for row, whole, bounds in text_blocks(batch, size=BLOCK_BYTES):
                for _, data, offsets in _parts(whole, bounds):
                    text = data.tobytes()
                    for size, runs in runs_of_words(data, offsets, seeds[row:], tuple(range(1, LONGEST + 1)), None, mask):
                        found, _, document, begin = (column[passes(shared.value, runs[0])] for column in runs)
                        columns = (found.view(np.int64), document, begin, offsets[document + 1])
                        yield _phrase_batch(
                            [
                                (fingerprint, langs[row + of].as_py(), phrase_at(text, start, end, size), size, 1)
                                for fingerprint, of, start, end in zip(*(column.tolist() for column in columns), strict=True)
                            ]
                        )

    again = texts.mapInArrow(task, PHRASES).join(collided.select("fingerprint"), "fingerprint", "left_semi")
    return again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int = 30, mask: int = (1 << 64) - 1) -> DataFrame:
    """Columns lang, phrase, size and n: all runs of one to four words that occur ``least`` times in a
    language, and with size 0 the number of all its words.

    A-Z are in lower case. Phrases don't cross any of .,;:!? or a line end; words in them are separated
    by spaces or tabs and written with one space. Null texts count as empty, a null lang as und.
    ``mask`` says which bits of a fingerprint count: with fewer, more phrases collide, with the same result.
    """
    lang, text = F.coalesce(F.col("lang"), F.lit("und")), F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", lang, text).alias("row"), lang.alias("lang"), text.alias("text"))
    short = _frequent(_scan(texts, (0, 1, 2), mask), least)
    pairs = filter_of(short.select("fingerprint"))
    found = short.unionByName(_frequent(_scan(texts, tuple(range(3, LONGEST + 1)), mask, pairs), least))
    written = keep(_written_out(texts, found))
    collided = written.filter("size < 0").select("fingerprint").distinct()
    if collided.isEmpty():
        return written.select("lang", "phrase", "size", "n")
    alike = written.join(collided, "fingerprint", "left_anti").select("lang", "phrase", "size", "n")
    return keep(alike.unionByName(_counted_by_text(texts, collided, mask, least)))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, mask: int = (1 << 64) - 1) -> DataFrame:
    """The ``top`` phrases of each language, columns lang, rank, phrase, a, l, r, n and score.

    A phrase of two to four words that occurs a times, at least ``least``, is cut in two at every place.
    Its score at a cut is 2,000,000 a / (l + r), rounded down, where l and r count the occurrences of the
    first and of the second part; the lowest counts, of equal ones the first. Phrases that mostly occur
    (``covered`` percent) inside one longer phrase are left out. Ranks go by score, then a, both falling,
    then by the phrase's bytes. n is the number of words of the language. See ``frequent_phrases`` for words.
    """
    phrases = frequent_phrases(docs, least, mask)
    words = F.split("phrase", " ")

    def run(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    candidates = phrases.filter("size > 1").withColumnRenamed("n", "a")
    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = keep(
        cut.select("lang", "phrase", "a", "k", F.lit(True).alias("begins"), run(F.lit(1), F.col("k")).alias("part")).unionByName(
            cut.select("lang", "phrase", "a", "k", F.lit(False).alias("begins"), run(F.col("k") + 1, F.col("size") - F.col("k")).alias("part"))
        )
    )
    uses = parts.groupBy("lang", "part").agg(F.count("*").alias("uses"))
    counts = uses.join(phrases.filter("size > 0").select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"])
    scored = (
        join_uneven(parts, counts, ["lang", "part"], "uses")
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("begins"), F.col("n"))).alias("l"), F.max(F.when(~F.col("begins"), F.col("n"))).alias("r"))
        .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = candidates.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("of"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)).alias("first"))
    longer = inner.select("lang", run(F.col("first"), F.col("of")).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    own = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = phrases.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that mark each language of the documents."""
    return collocations(read_documents(spark, folder))
