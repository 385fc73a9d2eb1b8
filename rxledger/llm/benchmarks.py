"""Finding passages of benchmark tests in a corpus, so that a model isn't trained on its exam.

Documents and benchmark items are normalised alike: ASCII letters lower-cased, words made
of letters, digits and all characters beyond ASCII, one space between words. Every run of
``WINDOW`` words of an item becomes a pattern of one Aho-Corasick automaton (Aho and
Corasick, "Efficient string matching", CACM 1975), which finds all of them in one pass over
a text. The words found are then mapped back to their places in the text as written.

An automaton takes about 3 kB a benchmark word. A benchmark of more than ``PART_BYTES`` is
split, and its parts are searched for one after the other, so a worker never holds more than
one part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.sources.storage import materialize

# Words of a pattern; an item with fewer is one pattern.
WINDOW = 10
PART_BYTES = 300_000
BLOCK_BYTES = 1 << 22

SPACE = 32
# Bytes of words as they are compared; all others become spaces.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else SPACE for b in bytes(range(256)).lower())

SPANS = "array<struct<word: long, n_words: long, start: long, size: long>>"
FOUND = f"doc_id long, text binary, n_words long, spans {SPANS}, item_ids array<string>"
_SPAN = pa.list_(pa.struct([(c, pa.int64()) for c in ("word", "n_words", "start", "size")]))


def normalised(text: bytes) -> np.ndarray:
    """The words of a UTF-8 text, as bytes, with one space before and behind each."""
    spaced = np.frombuffer(b" " + text.translate(NORMAL) + b" ", np.uint8)
    return spaced[np.append(True, (spaced[1:] != SPACE) | (spaced[:-1] != SPACE))]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in a text as written."""
    inside = np.frombuffer(b" " + text.translate(NORMAL) + b" ", np.uint8) != SPACE
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str | None, str], ...], window: int):
    """Finds every window of the items; its values are the number of words and the ids that have it."""
    import ahocorasick

    holders = defaultdict(set)
    for item_id, text in items:
        item = normalised(text.encode()).tobytes().decode("latin-1")
        spaces = [i for i, c in enumerate(item) if c == " "]
        n = min(window, len(spaces) - 1)
        for a, b in zip(spaces, spaces[n:]) if n else ():
            holders[item[a:b + 1], n].add(item_id)
    found = ahocorasick.Automaton()
    for (pattern, n), ids in holders.items():
        found.add_word(pattern, (n, ids))
    found.make_automaton()
    return found


def matches(patterns, words: np.ndarray) -> Iterator[tuple[int, tuple[int, set[str | None]]]]:
    """(place of its last byte, value) of every pattern in a normalised text."""
    search = None
    for at in range(0, len(words), BLOCK_BYTES):
        block = words[at:at + BLOCK_BYTES].tobytes().decode("latin-1")
        if search is None:
            search = patterns.iter(block)
        else:
            search.set(block)
        yield from search


def _search(batches: Iterator[pa.RecordBatch], items: tuple, window: int, keep_text: bool) -> Iterator[pa.RecordBatch]:
    patterns = automaton(items, window)
    for batch in batches:
        rows = []
        for text, spans, ids in zip(batch["text"], batch["spans"], batch["item_ids"]):
            text = text.as_py()
            words = normalised(text)
            n_words = int(np.count_nonzero(words == SPACE)) - 1
            found = list(matches(patterns, words)) if len(patterns) and n_words > 0 else []
            spans, ids = spans.as_py(), ids.as_py()
            if found:
                hit = np.zeros(n_words + 2, bool)
                last = np.searchsorted(np.flatnonzero(words == SPACE), [at for at, _ in found])
                for end, (_, (n, _)) in zip(last.tolist(), found):
                    hit[end - n + 1:end + 1] = True
                for s in spans:
                    hit[s["word"] + 1:s["word"] + s["n_words"] + 1] = True
                edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2).tolist()
                starts, ends = word_places(text)
                spans = [{"word": a, "n_words": b - a, "start": int(starts[a]), "size": int(ends[b - 1] - starts[a])} for a, b in edges]
                ids = sorted(set(ids).union(*(i for _, (_, i) in found)) - {None})
            rows.append((n_words, spans, ids))
        columns = zip(*rows) if rows else ((), (), ())
        text = batch["text"] if keep_text else pa.nulls(len(rows), pa.binary())
        yield pa.record_batch([batch["doc_id"], text, *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), _SPAN, pa.list_(pa.string())))]],
                              ["doc_id", "text", "n_words", "spans", "item_ids"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """(doc_id, n_words, spans, item_ids): what every document holds of the benchmark.

    A span is a longest run of words that all lie in some occurrence of a window: its first
    word, its number of words, and its start and size in bytes of the UTF-8 text.
    ``item_ids`` are those of the items with a window in the document, as sorted text.

    There is one row per row of ``docs``. Null and empty texts have no words, and items
    without words are in no document. Rows of the benchmark with equal ids count as one item;
    words of rows without an id are found, but no item is named for them.
    """
    items = benchmark.select(F.col("item_id").cast("string"), whole_text().alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-max(1, size) // part_bytes)
    found = docs.select(
        F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("item_ids"))
    for part in range(parts):
        some = tuple(tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect())
        last = part == parts - 1
        found = found.mapInArrow(lambda batches, some=some, last=last: _search(batches, some, window, not last), FOUND)
        found = found if last else materialize(found, "benchmark")
    return found.drop("text")
