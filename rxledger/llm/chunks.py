"""Finding passages that documents share, by content-defined chunks.

Texts are cut where a rolling hash of the last 32 bytes takes certain values (the gear
hash of Xia et al., "FastCDC", USENIX ATC 2016). A cut depends only on the bytes before
it, so a passage is cut alike wherever it stands, and an insertion shifts no cuts but the
nearest. Chunks are then compared by digest, and neighbouring shared chunks are joined to
passages. Chance repeats of a few words stay below ``min_passage``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.sources.storage import materialize

# Chunk sizes in bytes: shortest, longest, and one cut in 2 ** CUT_BITS places.
SHORTEST = 12
LONGEST = 256
CUT_BITS = 4
WINDOW = 32
# A passage loses up to some 80 bytes at its ends, where chunks hold other text too. So this
# finds passages of 50 words (about 300 bytes), and leaves out most that have half as many.
MIN_PASSAGE = 120
BLOCK_BYTES = 1 << 20


def _gears() -> np.ndarray:
    """A fixed random number for every byte value, by the SplitMix64 generator."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)).astype(np.uint32)


GEARS = _gears()


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash behind every byte: each byte's number, shifted by how far back it lies."""
    h, span = GEARS[data], 1
    while span < WINDOW:
        wider = h.copy()
        wider[span:] += h[:-span] << np.uint32(span)
        h, span = wider, 2 * span
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a text end."""
    cuts = []
    for at in range(0, len(data), BLOCK_BYTES):
        lead = min(at, WINDOW)
        h = rolling_hash(np.frombuffer(data, np.uint8, min(len(data) - at, BLOCK_BYTES) + lead, at - lead))[lead:]
        cuts += (np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + at + 1).tolist()
    ends, last = [], 0
    for cut in [*cuts, len(data)]:
        while cut - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if cut - last >= SHORTEST or cut == len(data) > last:
            last = cut
            ends.append(last)
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size, digest, again) of every chunk, in bytes of the UTF-8 text.

    ``again`` marks chunks that the same text holds further up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = text.as_py()
                ends = np.array(chunk_ends(data), np.int64)
                starts = np.append(0, ends[:-1])[:len(ends)]
                digest = np.fromiter((xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64)
                again = np.ones(len(ends), bool)
                again[np.unique(digest, return_index=True)[1]] = False
                yield pa.record_batch([pa.array([doc_id.as_py()] * len(ends), pa.int64()), pa.array(starts), pa.array(ends - starts),
                                       pa.array(digest.view(np.int64)), pa.array(again)],
                                      ["doc_id", "start", "size", "digest", "again"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary")).mapInArrow(
        run, "doc_id long, start long, size long, digest long, again boolean")


def joined(pieces: list[dict]) -> list[dict]:
    """Sorted chunks as passages: one ends where the next does not begin."""
    passages: list[dict] = []
    for c in pieces:
        if passages and passages[-1]["start"] + passages[-1]["size"] == c["start"]:
            passages[-1]["size"] += c["size"]
        else:
            passages.append(dict(c))
    return passages


def shared_runs(pieces: list[dict]) -> list[dict]:
    """Sorted chunks as passages, each with its parts: one for every change of ``first_id``."""
    passages = [p | {"parts": []} for p in joined([{"start": c["start"], "size": c["size"]} for c in pieces])]
    at = -1
    for c in pieces:
        if at < 0 or c["start"] >= passages[at]["start"] + passages[at]["size"]:
            at += 1
        parts = passages[at]["parts"]
        if parts and parts[-1]["first_id"] == c["first_id"]:
            parts[-1]["size"] += c["size"]
        else:
            parts.append(dict(c))
    return passages


def without(text: str, passages: list[dict]) -> str:
    """The text less some passages; characters that a chunk's end cuts through go too."""
    data, parts, at = text.encode(), [], 0
    for p in passages:
        parts.append(data[at:p["start"]])
        at = p["start"] + p["size"]
    return b"".join([*parts, data[at:]]).decode(errors="ignore")


def shared_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """(doc_id, passages) of the documents that share text with others.

    A passage is a struct of start, size (in bytes of the UTF-8 text) and parts. Each part
    has a start, a size and first_id, the smallest doc_id that holds it; neighbouring parts
    differ in that. Passages shorter than ``min_passage``
    bytes are left out, and so are repeats within one document. Null and empty texts,
    and rows without a doc_id, share nothing.
    """
    cut = materialize(chunks(docs.filter("doc_id is not null")), "chunks")
    shared = materialize(cut.filter("not again").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id").drop("last_id"), "chunks")
    found = materialize(cut.join(shared, "digest").select("doc_id", "start", "size", "first_id"), "chunks")
    rows = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "size", "first_id"))).alias("chunks"))
    part = pa.struct([("start", pa.int64()), ("size", pa.int64()), ("first_id", pa.int64())])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64()), ("parts", pa.list_(part))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[p for p in shared_runs(c.as_py()) if p["size"] >= min_passage] for c in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "passages"])

    return rows.mapInArrow(run, "doc_id long, passages array<struct<start: long, size: long, "
                                "parts: array<struct<start: long, size: long, first_id: long>>>>").filter(F.size("passages") > 0)


def drop_repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id holds too.

    All rows and columns stay; a text that is repeated whole becomes empty. Text that
    only later documents repeat stays, also where it adjoins a removed passage.
    """
    later = materialize(shared_passages(docs, min_passage).select("doc_id", F.filter(
        F.flatten("passages.parts"), lambda p: p["first_id"] < F.col("doc_id")).alias("repeated_passages"))
        .filter(F.size("repeated_passages") > 0), "chunks")
    rows = docs.join(later, "doc_id", "left").select(*docs.columns, "repeated_passages")
    names = docs.columns
    at = names.index("text")

    def cleaned(text: str, parts: list[dict]) -> str:
        return without(text, [p for p in joined(parts) if p["size"] >= min_passage])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            columns[at] = pa.array([t.as_py() if not p.is_valid else cleaned(t.as_py(), p.as_py())
                                    for t, p in zip(batch.column(at), batch.column(batch.num_columns - 1))], pa.string())
            yield pa.record_batch(columns, names)

    return rows.mapInArrow(run, docs.schema)
