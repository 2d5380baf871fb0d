"""Secret scan: fixed patterns, and a linear-chain conditional random field that finds more.

The field tags tokens as the begin of a secret, inside one, or outside. Only tokens that could be
(part of) a secret may be tagged other than outside, so the tokens between them cut the chain:
each run of such tokens is decoded by itself, and the result is that of decoding the whole text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

# Kinds of secrets in the order in which spans that start together are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "field")
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")

TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+=*")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{12,}=*")
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]+", re.I)
INNER_CAPITAL = re.compile(r"(?<=[A-Za-z])[A-Z]")
ALPHABETS = (string.ascii_letters, string.ascii_lowercase, string.digits, string.ascii_letters + string.digits)
CONTEXT = 48  # characters before a token in which its neighbours are looked for
BEGIN, INSIDE, OUTSIDE = range(3)
WIDTH = 1 << 12

Span = tuple[int, int, int]  # start, number of the kind, end


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_runs(text: str) -> list[list[re.Match]]:
    """Runs of adjacent tokens that could belong to a secret: all of twelve characters or more.
    Tokens are adjacent if at most a space or a sign stands between them."""
    runs: list[list[re.Match]] = []
    for m in CANDIDATE.finditer(text):
        if runs and m.start() - runs[-1][-1].end() <= 1:
            runs[-1].append(m)
        else:
            runs.append([m])
    return runs


def features(text: str, m: re.Match, in_file: tuple[str, ...]) -> np.ndarray:
    """Hashed features of a token: its shape, the words and signs around it, and the file's own."""
    token, before = m[0], text[max(0, m.start() - CONTEXT) : m.start()]
    after = text[m.end() : m.end() + 1]
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", token))))
    words = [w.lower().rstrip("=") for w in TOKEN.findall(before)[-2:]]
    varied = len(set(token)) / len(token)
    names = [
        "bias",
        f"length {min(len(token), 48) // 8}",
        f"changes {min(len(shape), 12) // 3}",
        f"shape {shape[:3]}",
        f"varied {int(varied * 5)}",
        f"digits {int(5 * sum(c.isdigit() for c in token) / len(token))}",
        f"consonants {min(max(map(len, CONSONANTS.findall(token)), default=0), 7)}",
        f"inner capitals {min(len(INNER_CAPITAL.findall(token)), 4)}",
        f"signs {sum(token.count(c) for c in '+/_.-') > 0}",
        f"dots {min(token.count('.'), 2)}",
        f"sign before {before.rstrip(' ')[-1:]}",
        f"quoted {before[-1:] in ('"', "'")}",
        f"next {after if not after.isalnum() else 'a'}",
        *(f"word {w}" for w in words),
        *in_file,
    ]
    return np.array([_bucket(name) for name in names])


def _bucket(name: str) -> int:
    total = 7
    for byte in name.encode():
        total = (total * 1_000_003 ^ byte) & 0xFFFFFFFF
    return (total ^ total >> 15) % WIDTH


def file_features(text: str) -> tuple[str, ...]:
    size = max(len(text), 1)
    return (
        f"file assigns {min(text.count('=') * 1000 // size, 5)}",
        f"file braces {min((text.count('{') + text.count(';')) * 1000 // size, 5)}",
        f"file size {size.bit_length() // 3}",
    )


class ConditionalField:
    """Weights of a linear-chain conditional random field over the three tags."""

    def __init__(self) -> None:
        self.emission = np.zeros((3, WIDTH))
        self.transition = np.zeros((3, 3))
        self.transition[OUTSIDE, INSIDE] = -1e3  # a secret has a begin

    def _scores(self, run: list[np.ndarray]) -> np.ndarray:
        return np.array([self.emission[:, found].sum(1) for found in run])

    def decode(self, run: list[np.ndarray]) -> list[int]:
        """The likeliest tags of a run between outside tokens (Viterbi)."""
        scores = self._scores(run)
        best, back = self.transition[OUTSIDE] + scores[0], []
        for score in scores[1:]:
            step = best[:, None] + self.transition
            back.append(step.argmax(0))
            best = step.max(0) + score
        tags = [int((best + self.transition[:, OUTSIDE]).argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def fit(self, runs: list[tuple[list[np.ndarray], list[int]]], passes: int = 8, rate: float = 0.3) -> None:
        """Raise the likelihood of the given tags by gradient steps, with forward and backward sums."""
        for turn in range(passes):
            step = rate / (1 + turn)
            for run, tags in runs:
                scores = self._scores(run)
                forward, backward = [self.transition[OUTSIDE] + scores[0]], [self.transition[:, OUTSIDE]]
                for score in scores[1:]:
                    forward.append(np.logaddexp.reduce(forward[-1][:, None] + self.transition, 0) + score)
                for score in scores[:0:-1]:
                    backward.append(np.logaddexp.reduce(self.transition + score + backward[-1], 1))
                backward.reverse()
                total = np.logaddexp.reduce(forward[-1] + backward[-1])
                for k, (found, tag) in enumerate(zip(run, tags, strict=True)):
                    error = -np.exp(forward[k] + backward[k] - total)
                    error[tag] += 1
                    np.add.at(self.emission, (slice(None), found), step * error[:, None])
                    if k:
                        pair = forward[k - 1][:, None] + self.transition + scores[k] + backward[k] - total
                        self.transition -= step * np.exp(pair)
                        self.transition[tags[k - 1], tag] += step
        self.transition[OUTSIDE, INSIDE] = -1e3


def tagged_runs(text: str) -> list[tuple[list[np.ndarray], list[int]]]:
    """Features and tags of the candidate runs of a text, as the fixed patterns tag them."""
    spans, in_file, found = fixed_spans(text), file_features(text), []
    for run in candidate_runs(text):
        tags: list[int] = []
        for m in run:
            secret = any(start < m.end() and m.start() < end for start, _, end in spans)
            tags.append((INSIDE if tags and tags[-1] != OUTSIDE else BEGIN) if secret else OUTSIDE)
        found.append(([features(text, m, in_file) for m in run], tags))
    return found


def varied_runs(text: str) -> list[tuple[list[np.ndarray], list[int]]]:
    """The named secrets of a text under names that nobody lists, with random values of letters,
    digits or both, and ordinary words of the text in their place, also capitalised and joined to
    identifiers, which are no secrets; nor are words and numbers within sentences.

    They teach the field what a secret looks like where the text's own ones are all of one form.
    """
    named = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if not named:
        return []
    chance, in_file, found = random.Random(text), file_features(text), []
    words = [m[0] for m in CANDIDATE.finditer(text) if m[0].strip(".-/_").isalpha()] or ["documentation"]
    words += [word.capitalize() for word in words] + [word + chance.choice(words).capitalize() for word in words]
    for m in named:
        for alphabet in ALPHABETS:
            secret = "".join(chance.choices(alphabet, k=chance.randint(12, 32)))
            for value, tag in ((secret, BEGIN), (chance.choice(words), OUTSIDE)):
                name = "".join(chance.choices(string.ascii_lowercase, k=chance.randint(2, 8)))
                before = text[max(0, m.start() - CONTEXT) : m.start()] + name + text[m.end(1) : m.start(2)]
                found.append((before, value, text[m.end(2) : m.end(2) + 1], tag))
            number = "".join(chance.choices(string.digits, k=chance.randint(12, 15)))
            for value in (number, *chance.choices(words, k=3)):
                found.append((" ".join(chance.choices(words, k=2)) + " ", value, " ", OUTSIDE))
    return [
        ([features(before + value + after, CANDIDATE.match(before + value + after, len(before)), in_file)], [tag])
        for before, value, after, tag in found
    ]


def fit(docs: DataFrame, max_rows: int = 4000) -> ConditionalField:
    """Learn from at most ``max_rows`` texts with a named secret or a long token that has a digit,
    those with the least hashes; the fixed patterns say which tokens are secrets."""
    texts = (
        docs.filter(
            F.rlike("text", F.lit(r"[0-9][A-Za-z+/_.-]*[0-9A-Za-z+/_.-]{11}"))
            | F.rlike("text", F.lit(r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]"""))
        )
        .select(F.xxhash64("text").alias("order"), "text")
        .distinct()
        .orderBy("order", "text")
        .limit(max_rows)
        .select("text")
    )
    field = ConditionalField()
    field.fit([run for row in texts.toLocalIterator() for run in tagged_runs(row.text) + varied_runs(row.text)])
    return field


def all_spans(text: str, field: ConditionalField) -> list[Span]:
    """Spans of the fixed patterns, and those of the field that don't overlap them."""
    spans = fixed_spans(text)
    runs = candidate_runs(text)
    if not runs:
        return spans
    in_file, added = file_features(text), []
    for run in runs:
        if all(any(start < m.end() and m.start() < end for start, _, end in spans) for m in run):
            continue
        for m, tag in zip(run, field.decode([features(text, m, in_file) for m in run]), strict=True):
            if tag == INSIDE and added:
                added[-1] = (added[-1][0], 3, m.end())
            elif tag == BEGIN:
                added.append((m.start(), 3, m.end()))
    return sorted(spans + [a for a in added if not any(s < a[2] and a[0] < e for s, _, e in spans)])


def scan(docs: DataFrame, field: ConditionalField) -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start, end) by start, then
    kind, in characters with the end exclusive.

    Null texts count as empty and have no spans. Repeated rows are scanned alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in all_spans(text, shared.value)]
                for text in (value.as_py() or "" for value in batch.column("text"))
            ]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "spans"]
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, spans {spans}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each fixed pattern, and all spans written out."""
    docs = read_documents(spark, folder)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s.kind != "field")
    return scan(docs, fit(docs)).select(
        "doc_id",
        *(number(kind) for kind in KINDS),
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
