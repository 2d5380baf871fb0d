"""Exact copies, near copies and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import exact_copies, near_copies, passages
from tests.llm.conftest import made_up_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_copies(texts):
    same = {}
    for doc_id, text in enumerate(texts):
        same.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in same.items()
        for i in ids
    }


def test_exact_copies_keep_the_greatest_id(documents, odd_texts):
    found = exact_copies.copy_groups(documents(odd_texts)).collect()
    assert {tuple(row) for row in found} == expected_copies(odd_texts)
    assert len(found) == len(odd_texts)


def test_texts_that_share_a_hash_are_told_apart(documents, odd_texts):
    found = exact_copies.copy_groups(documents(odd_texts), digest=lambda text: F.length(text) % 2)
    assert {tuple(row) for row in found.collect()} == expected_copies(odd_texts)


def test_without_copies_keeps_columns_and_rows_without_id(documents):
    docs = documents(["x", "X", "y", "z"], ids=[1, 2, 3, None])
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert {row.text for row in left.collect()} == {"X", "y", "z"}
    assert exact_copies.without_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_though_ids_repeat(documents):
    own = [" ".join(made_up_words(k, 30)) for k in range(5)]
    texts = [own[0], own[0].upper(), own[1], own[1], own[2], own[2], own[3], own[3], own[4], None, ""]
    ids = [1, 2, 1, 1, None, None, 2, None, 2, None, None]
    for stage in (exact_copies.without_copies, near_copies.without_near_copies):
        left = stage(documents(texts, ids=ids))
        assert left.columns == documents(texts).columns
        found = [(row.doc_id, row.text) for row in left.collect() if row.text]
        assert sorted(text.lower() for _, text in found) == sorted(own)
        assert {doc_id for doc_id, text in found if text == own[3]} == {2}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), group[i]) for i, s in enumerate(sets)}


def test_near_copies_are_grouped_as_all_pairs_would(documents, odd_texts):
    texts = list(odd_texts)
    for size in (3, 5, 6, 9, 20, 60, 200):
        words = made_up_words(size, size)
        texts.append(" ".join(words))
        for changes in range(1, 9):  # chains of copies of copies, and a passage that all share
            words = list(words)
            words[(changes * 37) % size] = f"new{size}x{changes}"
            texts.append("shared line of seven words in all\n" + " ".join(words) if changes % 4 == 0 else " ".join(words))
        texts.append(" ".join(words * 2))
    found = near_copies.near_copy_groups(documents(texts)).collect()
    assert {tuple(row) for row in found} == expected_groups(texts)


def test_near_copies_in_one_large_group(documents, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    base = made_up_words(3, 80)
    texts = [" ".join([*base[:k], f"own{k}", *base[k + 1 :]]) for k in range(40)]
    found = near_copies.near_copy_groups(documents(texts)).collect()
    assert {tuple(row) for row in found} == expected_groups(texts)


def test_a_pair_is_compared_where_its_sets_first_meet():
    shingles = [np.arange(k, k + 40, dtype=np.uint64) for k in range(3)]
    sketches = [near_copies.bit_sketch(s).tobytes() for s in shingles]
    ids, sizes = np.arange(3), np.full(3, 40)
    first = np.array([[10, 20, 30], [10, 20, 30], [20, 30, 40]])  # meetings of each set
    found = {}
    for meeting, members in ((10, [0, 1]), (20, [0, 1, 2]), (30, [0, 1, 2])):
        of = [x[members] for x in (ids, sizes, np.array(sketches, object), ids, first)]
        pairs = near_copies.close_pairs(of[0], of[1], list(of[2]), of[3], True, meeting, of[4])
        found[meeting] = {tuple(sorted(pair)) for pair in pairs.tolist()}
    assert found == {10: {(0, 1)}, 20: {(0, 2), (1, 2)}, 30: set()}


def test_texts_that_stay_are_not_shuffled(documents, spark):
    texts = [" ".join(made_up_words(k % 50, 30)) for k in range(60)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more copies than fit a broadcast
    try:
        for stage, kept in ((exact_copies.without_copies, range(59, 9, -1)), (near_copies.without_near_copies, range(49, -1, -1))):
            assert [row.doc_id for row in stage(documents(texts, ids=range(59, -1, -1)).coalesce(1)).collect()] == list(kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_near_copies_of_nothing(documents):
    assert near_copies.near_copy_groups(documents(["x"]).limit(0)).count() == 0
    assert near_copies.without_near_copies(documents([None, "", ""])).count() == 3


def expected_passages(texts, size):
    data = [(text or "").encode() for text in texts]
    count = Counter(d[k : k + size] for d in data for k in range(len(d) - size + 1))
    rows = set()
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if count[d[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        runs = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        rows.add((i, len(d), tuple(runs), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return rows


def passages_found(docs, size, anchor):
    rows = passages.remove_repeats(docs, size, anchor).collect()
    return {(r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.removed), bytes(r.kept)) for r in rows}


def test_passages_shared_with_a_row_without_an_id(documents):
    one, own = " ".join(made_up_words(5, 60)), [" ".join(made_up_words(k, 30)) for k in range(20, 24)]
    texts = [f"{own[0]} {one} {own[1]}", f"{own[2]} {one} {own[3]}"]
    found = passages_found(documents(texts, ids=[0, None]), 40, 8)
    assert found == {(None if row[0] else 0, *row[1:]) for row in expected_passages(texts, 40)}
    assert all(runs for _, _, runs, _ in found)


def test_repeated_passages_match_brute_force(documents, odd_texts, monkeypatch):
    one, two = " ".join(made_up_words(5, 60)), " ".join(made_up_words(6, 60))
    texts = [t if t is None or len(t) < 5000 else t[:2000] for t in odd_texts]
    texts += [one, one[50:], two + one[:90], two[:45] + "é" + two[45:], "ab" * 100, one[100:180] + one[100:180]]
    texts += [f"{k} {one[20:130]} {k * 7}" for k in range(12)]
    assert passages_found(documents(texts), 40, 12) == expected_passages(texts, 40)
    monkeypatch.setattr(passages, "LARGE_GROUP", 2)  # most groups are then dealt out string by string
    assert passages_found(documents(texts), 40, 12) == expected_passages(texts, 40)
    assert passages.remove_repeats(documents(["x"]).limit(0)).count() == 0
