"""Passages of benchmark items in documents, against a search of every window. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from rxledger.llm import benchmarks, jobs

DOCS = "doc_id long, text string, item_id string, spans int"
ITEMS = "item_id long, text string, doc_id long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    doc = words(text)
    hit, ids = set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(window, len(item))
        for k in range(len(item) - n + 1) if n else ():
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == item[k:k + n]:
                    hit |= set(range(at, at + n))
                    ids.add(item_id)
    return len(doc), hit, sorted({str(i) for i in ids if i is not None})


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdéß€09") for _ in range(rng.randint(1, 4))) for _ in range(60)]

    def prose(n, gap=" "):
        return gap.join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, prose(rng.randint(10, 40))) for i in range(12)]
    items += [(20, "Short ITEM"), (21, "-- !"), (22, None), (23, ""), (3, prose(15)), (None, items[0][1]), (24, items[1][1])]
    texts = [None, "", "--", "short", "A short, item!", prose(30), prose(30)]
    for i in range(12):
        w = items[i][1].split()
        a = rng.randrange(len(w) - 9)
        texts.append(prose(20) + " " + ",\n".join(w[a:a + rng.randint(8, 25)]).encode().upper().decode() + "." + prose(5))
    texts.append(" ".join(t for _, t in items[:6]))
    texts.append(texts[-1])
    return texts, items


@pytest.mark.parametrize("part_bytes", [benchmarks.PART_BYTES, 400])
def test_every_window_is_found_in_its_place(spark, sample, part_bytes):
    texts, items = sample
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in items], ITEMS)
    got = {r.doc_id: r for r in benchmarks.benchmark_passages(docs, benchmark, part_bytes=part_bytes).collect()}
    assert len(got) == len(texts)
    assert sum(len(r.spans) for r in got.values()) > 8
    for i, text in enumerate(texts):
        n_words, hit, ids = brute_force(text, items)
        r = got[i]
        assert (r.n_words, r.item_ids) == (n_words, ids)
        assert {w for s in r.spans for w in range(s.word, s.word + s.n_words)} == hit
        for s in r.spans:
            written = (text or "").encode()[s.start:s.start + s.size].decode()
            assert words(written) == words(text)[s.word:s.word + s.n_words]


def test_long_texts_are_searched_in_blocks(monkeypatch):
    monkeypatch.setattr(benchmarks, "BLOCK_BYTES", 7)
    item = "one two three four five six seven eight nine ten eleven"
    text = benchmarks.normalised(f"so, {item} and {item}".encode())
    whole = text.tobytes()
    found = list(benchmarks.matches(benchmarks.automaton((("a", item),), 10), text))
    assert [whole[:at + 1].split()[-1] for at, _ in found] == [b"ten", b"eleven"] * 2


def test_empty_tables(spark, sample):
    texts, items = sample
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs = spark.createDataFrame([(0, texts[-1], "x", 1)], DOCS)
    assert benchmarks.benchmark_passages(no_docs, spark.createDataFrame([(1, "a b", 5)], ITEMS)).count() == 0
    row = benchmarks.benchmark_passages(docs, no_items).first()
    assert (row.n_words, row.spans, row.item_ids) == (len(words(texts[-1])), [], [])


def test_job_reports_counts_and_items(spark, sample, tmp_path):
    texts, items = sample
    spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t, 5) for i, t in items], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    from hashlib import sha256

    for r in jobs.benchmark_passages_of_documents(spark, str(tmp_path)).collect():
        n_words, hit, ids = brute_force(texts[r.doc_id], items)
        assert tuple(r)[1:] == (n_words, len(hit), len(ids), sha256(",".join(ids).encode()).hexdigest(), bool(hit))
