"""Token counts, phrases and the trie of conversations against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from tokenizers import Tokenizer

from ledgerline.llm import phrases, prompts, token_counts
from tests.llm.conftest import made_up_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TURNS = "conv_id long, turn long, role string, text string, depth string, a int"


def expected_collocations(texts, langs, least, top):
    times, words = Counter(), Counter()
    for lang, text in zip(langs, texts, strict=True):
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            times.update((lang or "und", tuple(found[i:j])) for i in range(len(found)) for j in range(i + 1, min(i + 4, len(found)) + 1))
    candidates = {key: a for key, a in times.items() if a >= least and len(key[1]) > 1}
    covered = {
        (lang, w[i:j])
        for (lang, w), a in candidates.items()
        for i in range(len(w))
        for j in range(i + 2, len(w) + 1)
        if j - i < len(w) and 100 * a >= 80 * times[lang, w[i:j]]
    }
    ranked = defaultdict(list)
    for (lang, w), a in candidates.items():
        if (lang, w) not in covered:
            cuts = [(2_000_000 * a // (times[lang, w[:k]] + times[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(w).encode(), times[lang, w[:k]], times[lang, w[k:]]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def phrase_texts():
    chance, few = random.Random(3), made_up_words(2, 12)
    signs = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", " É ", " "]
    return ["".join(chance.choice(few).title() + chance.choice(signs) for _ in range(chance.randint(0, 80))) for _ in range(60)]


def test_collocations_match_brute_force(documents, odd_texts, monkeypatch):
    texts = [*odd_texts, *phrase_texts(), *(["same text of five words"] * 9)]
    langs = [("en", None, "und", "fr")[k % 4] for k in range(len(texts))]
    expected = expected_collocations(texts, langs, 4, 40)
    docs = documents(texts, langs=langs)
    assert len(expected) > 60
    assert {tuple(row) for row in phrases.collocations(docs, least=4, top=40).collect()} == expected
    # with ten bits most fingerprints stand for several phrases, which their text tells apart
    assert {tuple(row) for row in phrases.collocations(docs, least=4, top=40, mask=1023).collect()} == expected


def test_long_texts_are_cut_where_no_phrase_crosses(monkeypatch):
    import numpy as np

    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    data = np.frombuffer(" ".join(phrase_texts()).encode(), np.uint8)
    parts = list(phrases._parts(data, np.array([0, len(data)])))
    assert len(parts) > 20 and all(data[start] in b".,\n" for start, _, _ in parts[1:])
    assert b"".join(part.tobytes() for _, part, _ in parts) == data.tobytes()


def test_phrases_of_nothing_and_of_repeated_rows(documents):
    assert phrases.collocations(documents(["x"]).limit(0)).count() == 0
    repeated = documents(["one two"] * 7, ids=[None] * 4 + [1] * 3)
    assert [tuple(row) for row in phrases.collocations(repeated, least=7).collect()] == [("und", 1, "one two", 7, 7, 7, 14, 1_000_000)]


def test_token_counts_are_those_of_the_library(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE", 60)
    with open(token_counts.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    library, chance = Tokenizer.from_str(definition), random.Random(8)
    disputed = token_counts.disputed_characters(definition)
    signs = [*" \n\t's.,!<|>é漢9\u0085　", "'ll", " it", " the", "<|endoftext|>", *sorted(disputed)[:9]]
    texts = [*odd_texts, *("".join(chance.choices(signs, k=chance.randint(1, 90))) for _ in range(500))]
    counter = token_counts.TokenCounter(definition, token_counts.whole_tokens(definition), disputed, max_words=50)
    counts = [len(library.encode(text or "", add_special_tokens=False)) for text in texts]
    assert [counter.count(text or "") for text in texts] == counts
    found = token_counts.count_tokens(documents(texts), token_counts.default_tokenizer(), 40).collect()
    assert {tuple(row) for row in found} == {
        (k, len((text or "").encode()), n, n > 40) for k, (text, n) in enumerate(zip(texts, counts, strict=True))
    }
    assert token_counts.count_tokens(documents(["x"]).limit(0), token_counts.default_tokenizer(), 1).count() == 0


def expected_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            min(found),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(found),
            children[node],
            leaves[node],
            saved[node],
            sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


def test_trie_matches_brute_force(spark, monkeypatch):
    # Made-up turns for the test.
    monkeypatch.setattr(prompts, "PART_ROWS", 7)
    chance = random.Random(6)
    talks = {c: [(chance.choice(["user", ""]), chance.choice(["hi", "", "é go"])) for _ in range(chance.randint(0, 6))] for c in range(-5, 150)}
    talks[500] = [("user", f"line {k}") for k in range(300)]
    talks |= {c: talks[500] for c in range(501, 520)}
    rows = [
        (c, k or None, role or None, text or None, "x", 1) for c, talk in talks.items() for k, (role, text) in enumerate(talk)
    ]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for width in (1 << 20, 8):  # a sketch this small proves nothing; all beginnings are then grouped
        nodes, ends = prompts.prefix_trie(turns, ids, width)
        report = prompts.with_end_digests(nodes, ends)
        assert {tuple(row) for row in report.collect()} == expected_trie(talks)


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prompts.trie_report(turns).count() == 0
    ids = spark.createDataFrame([(3,), (12,)], "conv_id long")
    assert {tuple(row) for row in prompts.trie_report(turns, ids).collect()} == expected_trie({3: [], 12: []})
