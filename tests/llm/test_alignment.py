"""Aligned tokens against whole texts encoded and compared byte by byte. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxledger.llm import alignment, jobs

DOCS = "doc_id long, text string, pair string, times int, row int"


def plain_alignment(text, a, b):
    """[(A ids, B ids)] of every group, from whole texts and a set of shared ends."""
    if not text:
        return []
    letters = alignment.byte_letters()
    whole = (" " + text).encode()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return []
    ends = []
    for tokens in (a_bytes, b_bytes):
        at, found = 0, []
        for t in tokens:
            at += len(t)
            found.append(at)
        ends.append(found)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a_ids[i:x], b_ids[j:y]))
        i, j = x, y
    return groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    marks = ["the", "ing", "Été", "naïve", "日本語", "été!", "x=1;", "<|endoftext|>", "<s>", "\t", "\n\n", "\r\n", " ", "　", "  ", "", "'s", "🙂",
             "ﬁ", "don't", "2024-05-01", "aaaaaaa", "\x00", "​", "é"]
    texts = ["".join(rng.choice(marks) + rng.choice([" ", " ", "", "\n"]) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    odd = [None, "", " ", "  ", "a ", " a", "\n", "a \n b", "a\n  b", "▁", "a ▁ b", "<0x41>", "ab" * 3000, "é" * 500, "the cat " * 3000]
    return texts + odd + texts[:3]


def test_documents_match_a_plain_alignment(spark, texts, tmp_path):
    a_file, b_file = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    expected = [plain_alignment(t, a, b) for t in texts]
    links = [collections.Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b) for groups in expected]
    docs = collections.Counter(pair for of in links for pair in of)
    best = collections.Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)

    spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.aligned_tokens_of_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, (groups, of) in enumerate(zip(expected, links)):
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert tuple(got[i]) == (
            i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(of.values()),
            sum(n for p, n in of.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in of.items()),
            hashlib.sha256(shown.encode()).hexdigest() if groups else ""), repr(texts[i])


def test_rare_pairs_joined_by_a_shuffle_count_alike(spark, texts):
    docs = spark.createDataFrame([(i // 2, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)
    aligned = alignment.align(docs, *alignment.default_tokenizers()).drop("groups").cache()
    rows = [sorted(map(tuple, alignment.link_strength(aligned, most_sent=n).collect())) for n in (alignment.MOST_SENT, 40)]
    assert rows[0] == rows[1] and len(rows[0]) == len(texts)


def test_no_documents(spark):
    aligned = alignment.align(spark.createDataFrame([], DOCS), *alignment.default_tokenizers())
    assert alignment.link_strength(aligned.drop("groups")).count() == 0
