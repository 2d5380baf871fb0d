"""Licence scan: entire texts, entire lines of texts and the headers of source files, looked up
among known licences.

Both sides are brought to one canonical form (case, punctuation, spacing, copyright lines and
equivalent spellings do not count), hashed, and joined by the hash. Full texts of licences are also
compared without what differs from one published copy to the next, such as titles and names.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_documents

# Known licences: standard notices and short full texts, as published; the folder licence_texts adds
# further full texts, one file for each licence.
KNOWN_LICENCES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}
for _file in sorted((files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name):
    if _file.name.endswith(".txt"):
        KNOWN_LICENCES.setdefault(_file.name.removesuffix(".txt"), []).append(_file.read_text("utf-8"))

# What the standard headers of source files say, in canonical form, however their lines are broken.
HEADERS = {
    "licensed under the apache license version 2 0 the license": "Apache-2.0",
    "subject to the terms of the mozilla public license v 2 0": "MPL-2.0",
    "subject to the mozilla public license version 1 1": "MPL-1.1",
    "distributed under the boost software license version 1 0": "BSL-1.0",
}
for _kind, _version, _name in (
    ("general", "1", "GPL-1.0"),
    ("general", "2", "GPL-2.0"),
    ("general", "3", "GPL-3.0"),
    ("library general", "2", "LGPL-2.0"),
    ("lesser general", "2 1", "LGPL-2.1"),
    ("lesser general", "3", "LGPL-3.0"),
    ("affero general", "3", "AGPL-3.0"),
):
    for _either in ("", "either "):
        _header = f"gnu {_kind} public license as published by the free software foundation {_either}version {_version}"
        HEADERS[f"{_header} of the license"] = _name

# Equivalent spellings: the left one is written as the right one, also within longer words.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "copyright owner": "copyright holder",
}

# What differs between published copies of one full text, in canonical form.
VARIATIONS = {
    r"\ball rights reserved\b|\bhttps?\b|\bfsf org\b": " ",
    r"\blibrary general public license instead\b": "lesser general public license instead",
    r"\bcopy modify and distribute\b": "copy modify and or distribute",
    r"\b(?:51 franklin st(?:reet)? (?:fifth|5th) floor|59 temple place(?: suite 330)?|675 mass ave)"
    r" (?:boston|cambridge) ma \d+(?: \d+)?(?: usa)?\b": " ",
    r"\b(?:[1-4]|[a-d]) (?=redistributions |neither the name |the names? of |all advertising )": " ",
    r"\b(?:neither the names? of .{1,200}? nor the names of .{1,60}?contributors may|the names? of .{1,200}? may not)"
    r" be used to endorse\b": "no names may be used to endorse",
    r"\bprovided by .{1,200}? as is\b": "provided as is",
    r"\bin no event shall .{1,200}? be liable\b": "in no event shall be liable",
    # the appendix on how to use the licence
    r"\bend of terms and conditions(?: (?:appendix )?how to apply .{1,4000}"
    r"(?:limitations under the license|instead of this license|why not lgpl html|all there is to it))?$": " ",
    " +": " ",
    # the title
    r"^ ?(?:the )?(?:(?:(?:new|modified|revised|simplified|[0-4] clause) )*(?:mit|expat|x11|isc|zlib|bsd|0bsd|unlicense)"
    r"(?: (?:new|modified|revised|simplified|or|[0-4] clause))* license(?: (?:mit|expat|x11|isc))?"
    r"|apache license(?: version 2 0)?(?: january 2004)?(?: www apache org licenses)?"
    r"|gnu (?:lesser |library |affero )?general public license(?: version [\d ]+(?:february|june|november) \d{4})?"
    r"|mozilla public license(?: version \d \d)?|boost software license version 1 0(?: august 17th 2003)?) ": "",
}

HOLDER_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright[ \t]*(?:\(c\)|©|[\[{<]|by\b|\d{4})|\(c\)|©)[^\n]*$"
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines that name a year; null
    counts as empty."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    words = F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def _lookup_digest(text: Column) -> Column:
    """Digest by which an entire text is looked up. Texts with a disclaimer of warranty, which full
    licence texts have, are taken without ``VARIATIONS`` and all copyright lines."""
    words = canonical(text)
    common = canonical(F.regexp_replace(text, HOLDER_LINE, ""))
    for pattern, usual in VARIATIONS.items():
        common = F.regexp_replace(common, pattern, usual)
    return F.sha2(F.when(words.contains("warrant"), F.trim(common)).otherwise(words), 256)


def _headers(text: Column) -> Column:
    """All ``HEADERS`` in the text, repeats included, each after the word header: that tells them from
    lines that say the same, which would count twice."""
    found = F.regexp_extract_all(canonical(text), F.lit(rf"\b(?:{'|'.join(HEADERS)})\b"), F.lit(0))
    marked = F.transform(found, lambda header: F.concat(F.lit("header "), header))
    lower = F.lower(text)
    return F.when(lower.contains("license") | lower.contains("licence"), marked).otherwise(F.array().cast("array<string>"))


def known_digests(spark: SparkSession, licences: dict[str, list[str]] = KNOWN_LICENCES) -> DataFrame:
    """Columns licence and digest, one row per known text or header."""
    rows = [(name, text) for name, texts in licences.items() for text in texts]
    rows += [(name, f"header {header}") for header, name in HEADERS.items() if name in licences]
    rows += [(name, f"SPDX-License-Identifier: {name}{end}") for name in licences for end in ("", "-only", "-or-later")]
    return (
        spark.createDataFrame(rows, "licence string, text string")
        .select(_lookup_digest(F.col("text")).alias("digest"), "licence")
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_digest (of the canonical entire text), licence (of
    the entire text, null if unknown), notices (sorted licences that whole lines or headers name) and
    n_notices (lines that are a known notice, and headers; repeats counted).

    ``known`` has one row per digest (see ``known_digests``) and is as small as the list of
    licences. Null and empty texts have the digest of the empty text and match nothing. Rows that
    repeat a doc_id are looked up separately by their entire text, and share their notices.
    """
    known = F.broadcast(known)
    parts = F.concat(F.split("text", "\n"), _headers(F.col("text")))
    notices = (
        docs.select("doc_id", F.explode(parts).alias("text"))
        .select("doc_id", _lookup_digest(F.col("text")).alias("digest"))
        .join(known, "digest")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"), F.count("*").alias("n_notices"))
    )
    texts = docs.select(
        "doc_id",
        F.sha2(canonical(F.col("text")), 256).alias("text_digest"),
        _lookup_digest(F.col("text")).alias("digest"),
    ).join(known, "digest", "left")
    return texts.join(notices, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "text_digest",
        "licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, by its entire text and by its lines."""
    return scan(read_documents(spark, folder), known_digests(spark))
