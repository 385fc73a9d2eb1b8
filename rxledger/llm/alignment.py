"""Aligning the tokens of two tokenizers, to carry embeddings or labels from one to the other.

Both tokenizers see a text with one space before it. Their tokens are laid over its bytes as
intervals and coalesced: sorted by start, a group ends where the next start reaches the
furthest end so far. All tokens of one tokenizer in a group are linked to all of the other.
How many documents hold a pair of ids linked then tells which partner of an id is its usual one.

Neither tokenizer has a token that goes on from a visible character to a space, so a text
falls into parts at those places, and each distinct part is encoded and aligned once per
worker. A stretch of text without any space is one part, however long.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.sources.storage import materialize

# White space other than the space itself.
_BLANK = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c != " ")
_BLANK_THEN_SPACE = re.compile(f"[ {_BLANK}] ")
# A part without its first space: it runs on over spaces that follow a blank.
_PART = re.compile(f" ((?:(?:[^ ]*[{_BLANK}])? )*[^ ]*)")

# Aligned parts kept per worker process; about 500 bytes each.
KNOWN_PARTS = 200_000
LONGEST_KNOWN = 32
# Texts aligned together, in characters, and new parts that a tokenizer gets as one text.
LOT_CHARS = 2_000_000
ENCODED_TOGETHER = 100
# Counts of id pairs sent to every executor, at most; about 50 bytes each.
MOST_SENT = 1_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = f"row long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups string, pairs array<long>, times array<long>"


class Part(NamedTuple):
    """One aligned part: counts, groups as text, and each linked pair of ids with how often it is."""

    counts: bytes
    groups: str
    pairs: bytes
    times: bytes


def default_tokenizers() -> tuple[str, str]:
    """A byte-level BPE and a piece vocabulary in the folder named by TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write a byte as the character of its number, or from U+0100 on if that is not visible."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def parts_of(text: str) -> list[str]:
    """The parts of a space and the text, each without its first space."""
    return _PART.findall(" " + text) if text[:1] == " " or _BLANK_THEN_SPACE.search(text) else text.split(" ")


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of every interval; groups are numbered by start and share no byte."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.cumsum(np.append(False, starts[order][1:] >= furthest[:-1]))
    return groups


class Aligner:
    """Aligns texts under a byte-level BPE (A) and a piece vocabulary (B)."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda entry: entry[1])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.spelled = ({i: bytes(letters[c] for c in t) if letters.keys() >= set(t) else t.encode() for t, i in vocabulary},
                        {i: bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(pieces)})
        self.known: dict[str, Part | None] = {}

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of A and all of B for texts that each begin with a space."""
        a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        # A word before the text keeps its space from being taken for the one B adds itself.
        b = self.b.encode(["a" + t for t in texts], num_threads=1)
        return np.array([i for e in a for i in e.ids], np.int64), np.array([i for ids in b for i in ids[1:]], np.int64)

    def align(self, parts: list[str]) -> dict[str, Part | None]:
        """Each distinct part aligned; None where the tokens do not spell the text."""
        if not parts:
            return {}
        # Parts that end in a blank would merge it with the space of the next, so they are encoded on their own.
        alone = [p for p in parts if not p or p[-1] == " " or p[-1] in _BLANK]
        parts = [p for p in parts if p and p[-1] != " " and p[-1] not in _BLANK]
        texts = [" " + " ".join(parts[at:at + ENCODED_TOGETHER]) for at in range(0, len(parts), ENCODED_TOGETHER)]
        texts, parts = texts + [" " + p for p in alone], parts + alone
        ids = self._tokens(texts)
        spelled = [list(map(of.__getitem__, i.tolist())) for of, i in zip(self.spelled, ids)]
        text = "".join(texts).encode()
        if any(b"".join(s) != text for s in spelled):
            half = len(parts) // 2
            return self.align(parts[:half]) | self.align(parts[half:]) if half else {parts[0]: None}

        sizes = [np.fromiter(map(len, s), np.int64, len(s)) for s in spelled]
        ends = np.concatenate([np.cumsum(s) for s in sizes])
        starts = ends - np.concatenate(sizes)
        kinds, ids = np.repeat([0, 1], [len(i) for i in ids]), np.concatenate(ids)
        owners = np.searchsorted(np.cumsum([len(p.encode()) + 1 for p in parts]), starts, "right")
        groups = coalesced(starts, ends)

        order = np.lexsort((starts, kinds, groups))
        mark = np.diff(groups[order] * 2 + kinds[order], prepend=-1)
        mark = np.where(np.diff(owners[order], prepend=-1) > 0, 3, np.where(mark == 0, 0, np.where(kinds[order] == 1, 1, 2)))
        shown = "".join(chain.from_iterable(zip(np.array([",", "|", ";", "\n"], object)[mark], map(str, ids[order].tolist()))))

        pairs, times, of_group = self._links(groups, kinds, ids)
        owner_of = np.empty(groups.max() + 1, np.int64)
        owner_of[groups] = owners
        every = np.arange(len(parts) + 1)
        at = np.searchsorted(owner_of[of_group], every)
        counts = np.stack([*[np.bincount(owners[kinds == k], minlength=len(parts)) for k in (0, 1)],
                           np.bincount(owner_of, minlength=len(parts)), np.diff(np.append(0, np.cumsum(times))[at])], 1).astype(np.int64)
        width, at, counts, pairs, times = 8 * len(COUNTS), (8 * at).tolist(), counts.tobytes(), pairs.tobytes(), times.tobytes()
        return {p: Part(counts[n * width:(n + 1) * width], groups, pairs[a:b], times[a:b])
                for n, (p, groups, a, b) in enumerate(zip(parts, shown[1:].split("\n"), at, at[1:]))}

    @staticmethod
    def _links(groups: np.ndarray, kinds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked ids of each group as ``a << 32 | b``, how often each is linked, and the group."""
        (a, n_a), (b, n_b) = (np.unique(groups[kinds == k] << 32 | ids[kinds == k], return_counts=True) for k in (0, 1))
        first, after = (np.searchsorted(b >> 32, a >> 32, side) for side in ("left", "right"))
        partners = after - first
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first, partners)
        low = (1 << 32) - 1
        return (a[left] & low) << 32 | b[right] & low, n_a[left] * n_b[right], a[left] >> 32

    def parts(self, texts: list[str]) -> list[list[Part | None]]:
        """The aligned parts of each text in order."""
        parts = [parts_of(t) for t in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = list(set().union(*parts) - self.known.keys())
        self.known.update(self.align(new))
        found = [list(map(self.known.__getitem__, p)) for p in parts]
        for p in new:
            if len(p) > LONGEST_KNOWN:
                del self.known[p]
        return found


aligner = lru_cache(maxsize=1)(Aligner)


def _joined(parts: list[Part], field: int) -> np.ndarray:
    return np.frombuffer(b"".join([p[field] for p in parts]), np.int64)


def _lots(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
    """The ids and texts of a batch, some at a time; a long text comes on its own."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        text = text.as_py()
        if ids and size + len(text) > LOT_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def _aligned(batches: Iterator[pa.RecordBatch], a_file: str, b_file: str) -> Iterator[pa.RecordBatch]:
    """One row per text, and behind each lot of texts a row of how many of them hold each pair."""
    from pyspark import TaskContext

    long, longs = pa.int64(), pa.list_(pa.int64())
    types = [long, long, *[long] * len(COUNTS), pa.string(), longs, longs]
    names = ["row", "doc_id", *COUNTS, "groups", "pairs", "times"]
    row, both = TaskContext.get().partitionId() << 40, aligner(a_file, b_file)
    for batch in batches:
        for ids, texts in _lots(batch):
            rows = []
            for doc_id, text, parts in zip(ids, texts, both.parts(texts)):
                parts = [] if not text or None in parts else parts
                pairs, place = np.unique(_joined(parts, 2), return_inverse=True)
                times = np.bincount(place, _joined(parts, 3), len(pairs)).astype(np.int64)
                counts = _joined(parts, 0).reshape(-1, len(COUNTS)).sum(0).tolist()
                rows.append((row, doc_id, *counts, ";".join([p.groups for p in parts]), pairs, times))
                row += 1
            pairs, n = np.unique(np.concatenate([r[-2] for r in rows]), return_counts=True)
            rows.append((None, None, *[None] * len(COUNTS), None, pairs, n))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The aligned tokens of every text under two tokenizers.

    Columns: row (unique), doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    share a group), groups (``a1,a2|b1;a3|b2,b3``: the ids of A and B in each), and the distinct
    linked pairs of ids as ``a << 32 | b`` with how often each is linked (times). Rows without
    a ``row`` hold in ``times`` how many of some texts have each pair; summed, they count the pairs' documents.

    Special tokens are not added, and their strings in a text are plain text. Null and empty
    texts, and texts that the tokens of A or B do not spell exactly, have no tokens.
    """
    return docs.select(F.col("doc_id").cast("long"), whole_text()).mapInArrow(
        lambda batches: _aligned(batches, a_file, b_file), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best) of every linked pair; ``best`` if no partner of its A id is in more documents."""
    counts = materialize(aligned.filter("row is null").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
                         .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n_docs")), "pairs")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _frequent_from(counts: DataFrame, most_sent: int) -> int:
    """The smallest power of two that at most ``most_sent`` pairs reach with their number of documents."""
    sizes = counts.groupBy(F.floor(F.log2("n_docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, power = 0, 0
    for s in sizes:
        total += s["count"]
        if total > most_sent:
            power = s["power"] + 1
            break
    return 1 << power


def link_strength(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """How usual the links of each text are, over all texts.

    Returns the rows of ``align`` without groups and pairs, with ``n_best`` (links that join an
    A id to its most frequent partner, ties included) and ``count_sum`` (over all links, the
    number of documents that hold the same pair linked).

    The counts of frequent pairs are sent to every executor, at most ``most_sent`` of them.
    Others are joined by a shuffle, in which no pair has many rows.
    """
    counts = materialize(pair_counts(aligned), "pairs")
    texts = aligned.filter("row is not null").withColumnRenamed("pairs", "pair")
    keys = [c for c in texts.columns if c not in ("pair", "times")]
    links = texts.select(*keys, F.explode(F.arrays_zip("pair", "times")).alias("p")).select(*keys, "p.pair", "p.times")
    least = _frequent_from(counts, most_sent)
    frequent = F.broadcast(counts.filter(F.col("n_docs") >= least))
    found = [links.join(frequent, "pair")]
    if least > 1:
        found.append(links.join(frequent, "pair", "left_anti").join(counts.filter(F.col("n_docs") < least), "pair"))
    zero = F.lit(0).cast("long")
    sums = texts.select(*keys, zero.alias("n_best"), zero.alias("count_sum"))
    for f in found:
        sums = sums.unionByName(f.select(*keys, F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                                         (F.col("times") * F.col("n_docs")).alias("count_sum")))
    return sums.groupBy(*keys).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")).drop("row")
