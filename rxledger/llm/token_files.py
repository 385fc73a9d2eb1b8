"""Token ids of a corpus as binary files that can be read from any document on.

A file is a run of shards. Each shard holds the ids of consecutive documents as one
array, and the documents' boundaries in it and their doc_ids as Elias-Fano lists, so
that a document's ids are found without a table of 64-bit offsets. Documents are in
ascending doc_id order within a shard, from shard to shard and from file to file, by
file name. Documents without a doc_id come first.

A shard: the bytes ``TOKS``; as unsigned 32-bit little-endian integers the width of an id in
bytes, the number of documents without doc_id and the number of ids; the smallest doc_id as a
signed 64-bit integer; the coded boundaries (where each document ends); the coded doc_ids, less
the smallest; the ids; a line feed.

Files are written by Spark's own writer. A task that is run again leaves no partial
files, and any storage that Spark can reach will do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rxledger.llm import elias_fano
from rxledger.llm.text import whole_text
from rxledger.llm.tokens import Encoder
from rxledger.sources.storage import materialize

MAGIC = b"TOKS"
SHARD_TOKENS = 4_000_000


def pack_shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One shard; documents without doc_id first, then ascending."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    least = known[:1] if len(known) else np.zeros(1, np.int64)
    ends, flat = np.cumsum([len(x) for x in ids]), np.concatenate(ids)
    head = np.array([flat.itemsize, len(doc_ids) - len(known), len(flat)], "<u4").tobytes() + least.astype("<i8").tobytes()
    return b"".join((MAGIC, head, elias_fano.encode(ends), elias_fano.encode((known - least).view(np.uint64)), flat.tobytes()))


def open_shards(data: bytes) -> Iterator[tuple[int, int, elias_fano.Reader, elias_fano.Reader, np.ndarray]]:
    """What each shard of a file holds, still coded: the number of documents without doc_id, the
    smallest doc_id, the doc_ids less the smallest, the ends, and the ids."""
    at = 0
    while at < len(data):
        if data[at:at + 4] != MAGIC:
            raise ValueError(f"no shard at byte {at}")
        width, unnamed, n = (int(x) for x in np.frombuffer(data, "<u4", 3, at + 4))
        least = int(np.frombuffer(data, "<i8", 1, at + 16)[0])
        ends = elias_fano.Reader(data, at + 24)
        names = elias_fano.Reader(data, ends.end)
        yield unnamed, least, names, ends, np.frombuffer(data, f"<u{width}", n, names.end)
        at = names.end + n * width + 1


def read_shards(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """The doc_ids, ends and ids of each shard in a file."""
    for unnamed, least, names, ends, ids in open_shards(data):
        yield [None] * unnamed + (names.all().view(np.int64) + least).tolist(), ends.all().astype(np.int64), ids


def find_documents(data: bytes, doc_id: int) -> Iterator[np.ndarray]:
    """The ids of every document in a file with this doc_id.

    Of the coded lists only the few entries that the search touches are read.
    """
    for unnamed, least, names, ends, ids in open_shards(data):
        i = bisect_left(names, doc_id - least)
        while i < len(names) and names[i] == doc_id - least:
            at = unnamed + i
            yield ids[ends[at - 1] if at else 0:ends[at]]
            i += 1


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the ids of every document, each with ``end_id`` behind it, to a new folder.

    Null texts count as empty. Repeated rows are written as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, ids, n = Encoder.of(tokenizer_file), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                names.append(doc_id.as_py())
                ids.append(np.append(encoder.encode(text.as_py()), end_id).astype(encoder.dtype))
                n += len(ids[-1])
                if n >= shard_tokens:
                    yield pa.record_batch([pa.array([pack_shard(names, ids)], pa.binary())], ["shard"])
                    names, ids, n = [], [], 0
        if names:
            yield pa.record_batch([pa.array([pack_shard(names, ids)], pa.binary())], ["shard"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer copies the bytes of a string as they are and adds a line feed.
    ordered.mapInArrow(run, "shard binary").select(F.col("shard").cast("string").alias("value")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of token files.

    ``start`` counts the ids of all documents before it, and the checksum is that of its
    ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                before = 0
                for doc_ids, ends, ids in read_shards(content.as_py()):
                    starts = np.append(0, ends[:-1])
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                    yield pa.record_batch([pa.array([name.as_py()] * len(sums)), pa.array(doc_ids, pa.int64()), pa.array(starts + before),
                                           pa.array(ends - starts), pa.array(sums, pa.int64())],
                                          ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                    before += len(ids)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    read = materialize(files.mapInArrow(run, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-files")
    # One row per file is ordered here, not the documents.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(read.groupBy("file").agg(F.sum("n_tokens").alias("n"))
                        .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "token-files")
    return read.join(bases, "file").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_ids_of(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of some documents in a folder of token files, such as those behind a sample to inspect.

    Documents that the files lack have no row; repeated ones have one each.
    """
    wanted = sorted(set(doc_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                found = [(d, ids) for d in wanted for ids in find_documents(data, d)]
                yield pa.record_batch([pa.array([d for d, _ in found], pa.int64()),
                                       pa.array([ids.astype(np.int64) for _, ids in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, "doc_id long, ids array<long>")
