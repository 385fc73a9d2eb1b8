"""Near-duplicate texts by SimHash, found without false negatives.

Each text gets a 64-bit fingerprint whose bits are majority votes of its hashed
word shingles, so that similar texts differ in few bits. Texts whose
fingerprints differ in at most ``radius`` bits are linked.

Links are found by covering locality-sensitive hashing (Pagh, "Locality-sensitive
Hashing without False Negatives", SODA 2016). Bit positions are dealt to the
non-zero vectors of r + 1 bits, and there is one mask for each such vector v,
which keeps the positions whose vector has an odd inner product with v. For any
r positions some v is orthogonal to all of their vectors, so its mask hides them:
every pair within the radius agrees completely under at least one mask.

Fingerprints that agree under a mask still have to be told apart by their hidden
bits, and a large family of copies can fill one bucket. Pairs inside a bucket are
therefore never listed. Each fingerprint is filed under the values that differ
from it in at most half the radius of hidden bits; two within the radius share
such a midpoint, and two that share one are within it. A bucket then costs as many
rows as it has members, and each midpoint's members are linked to the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.operators.graph import connected_components
from rxledger.sources.storage import materialize

BITS = 64
BLOCK_BYTES = 1_000_000
SEED = 42
# A list of doc_ids up to this size is sent to all executors, at about 50 bytes an id in their memory.
ID_LIST_BYTES = 100_000_000
BYTES_PER_ID = 50


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, a bounded number at a time.

    ``bytes.split`` and ``bytes.lower`` know only ASCII white space and letters.
    """
    at = 0
    while at < len(text):
        end = at + size
        while end < len(text) and text[end] not in b" \t\n\x0b\f\r":
            end += 1
        yield text[at:end].split()
        at = end


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text over the XXH64 hashes of its word shingles, as a signed 64-bit number.

    Repeated shingles count each time. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks(text.lower()):
        words = tail + block
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle + 1):]
    if not total and tail:
        return int(np.uint64(xxh64_intdigest(b" ".join(tail), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every text; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit numbers within ``radius`` bits agree under one of them."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, v in enumerate(of_bit) if (v & mask).bit_count() % 2) for mask in vectors]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that join exactly the fingerprints connected by steps of at most ``radius`` bits.

    ``prints`` has distinct values in the column ``fingerprint``. The radius must
    be even, for midpoints to exist.
    """
    if radius < 2 or radius % 2:
        raise ValueError("radius must be an even number of at least 2 bits")
    masks = covering_masks(radius)
    table = F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("table", "mask")
    filed = materialize(prints.select("fingerprint", table)
                        .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))), "simhash")
    shared = materialize(filed.groupBy("table", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
                         .select("table", "bucket"), "simhash")
    # The bit patterns by which a midpoint may differ, among the bits its mask hides.
    hidden = [[i for i in range(BITS) if not m >> i & 1] for m in masks]
    flips = F.array(*[F.array(*[F.lit(_signed(sum(1 << i for i in bits)))
                                for n in range(radius // 2 + 1) for bits in combinations(h, n)]) for h in hidden])
    near = (filed.join(shared, ["table", "bucket"])
            .select("table", "fingerprint", F.explode(F.get(flips, F.col("table"))).alias("flip"))
            .select("table", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")))
    near = materialize(near, "simhash")
    centre = materialize(near.groupBy("table", "midpoint").agg(
        F.min("fingerprint").alias("u"), F.max("fingerprint").alias("last"))
        .filter("u < last").drop("last"), "simhash")
    return near.join(centre, ["table", "midpoint"]).filter(F.col("fingerprint") > F.col("u")) \
        .select("u", F.col("fingerprint").alias("v")).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    The component is the smallest doc_id that can be reached by links, the
    document's own included. Empty and null texts share fingerprint 0 and are linked
    like any others; repeated rows give repeated results; a null doc_id is never the
    smallest, and gets a null component if its group has no other.
    """
    marked = materialize(fingerprints(docs, shingle), "simhash")
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    linked = connected_components(near_fingerprints(firsts.select("fingerprint"), radius))
    classes = materialize(firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                          .withColumn("component", F.coalesce("component", "fingerprint")), "simhash")
    smallest = materialize(classes.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash")
    of_print = materialize(classes.join(smallest, "component").select("fingerprint", "component_id"), "simhash")
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _sendable(ids: DataFrame) -> DataFrame:
    """A written table of ids, marked for broadcast if its size allows; the row count comes from the file footers."""
    return F.broadcast(ids) if ids.count() * BYTES_PER_ID <= ID_LIST_BYTES else ids


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Rows without a doc_id stay, as nothing names them. Of repeated rows one stays.
    Texts stay where they are while the list of dropped ids is small enough to be sent
    to them; beyond that they are shuffled once.
    """
    groups = materialize(simhash_groups(docs, shingle, radius).groupBy("doc_id").agg(
        F.min("component_id").alias("first"), F.count("*").alias("copies")), "simhash")
    repeated = materialize(groups.filter("first = doc_id and copies > 1").select("doc_id"), "simhash")
    dropped = materialize(groups.filter("first < doc_id or copies > 1").select("doc_id"), "simhash")
    single = docs.join(_sendable(dropped), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return single
    return single.union(docs.join(_sendable(repeated), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
