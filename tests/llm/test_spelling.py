"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from rxledger.llm import spelling

WORDS = "word string, n long, near string, root int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, ratio=10):
    forms, result = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * n else None
        result[w] = [forms[w], n, len(near)]
    for w, r in result.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        r.insert(1, root)
        r.append(counts[r[0]] if r[0] else None)
    return {w: tuple(r) for w, r in result.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(9)
    parts = ["tion", "ing", "er", "é", "aa", "men", "ß", "con", "pre", "a"]
    words = {}
    for _ in range(250):
        w = "".join(rng.choice(parts) for _ in range(rng.randint(3, 5)))
        words[w] = rng.choice([2, 3, 30, 300, 5000])
        for _ in range(3):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "x", w[i] + "e", "ü"]) + w[i + 1:]
            words[w] = rng.choice([2, 2, 20, 200])
    return words | {"a": 1, "ab": 20, "b": 400, "aaaaaaaa": 2, "aaaaaaaaa": 20, "aaaaaaaaaa": 200, "aaaaaaaaaaa": 2000, "aaaaaaaaaaaa": 20000}


@pytest.mark.parametrize("frequent", [1, 5, 40, 100_000])
def test_near_words_are_those_one_edit_apart(spark, counts, frequent):
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], WORDS)
    near = {(r.word, r.near): r.near_n for r in spelling.near_words(words, frequent).collect()}
    assert near == {(a, b): counts[b] for a in counts for b in counts if one_edit(a, b)}


def test_forms_and_roots_match_a_comparison_of_all_words(spark, counts):
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()] + [(None, 7, "x", 1)], WORDS)
    got = spelling.spelling_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == brute_force(counts)
    with pytest.raises(ValueError):
        spelling.spelling_variants(words, ratio=1)


def test_the_dictionary_stays_below_its_bound(spark, counts):
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], WORDS)
    assert len(spelling.frequent_grams(words, frequent=1, most=50)) <= 50 < len(spelling.frequent_grams(words, frequent=1))


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 3)
    texts = [None, "", "Rewrite rewrite REWRITE; small", "Écrivant écrivant Écrivant×a", "日本rewrite" * 2, "word " * 9, "unusual", "longwords " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    seen = collections.Counter()
    for t in texts:
        runs = re.findall(r"[A-Za-z\xc0-\xff]+", t or "")
        seen.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    assert dict(spelling.count_words(docs).collect()) == {w: n for w, n in seen.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).count() == 0
    assert spelling.count_words(spark.createDataFrame([], "text string")).count() == 0
