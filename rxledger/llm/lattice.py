"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions, several times over, and each
projection is decoded to the nearest point of the E8 lattice (Conway and Sloane, "Fast
Quantizing and Decoding Algorithms for Lattice Quantizers and Codes", 1982). E8 packs
its points densely, so close vectors share a cell more often than with plain rounding.
The cells of two projections together name a bucket, and there are several tables of
buckets. A vector is also filed under the neighbouring cells it lies closest to, which
finds pairs that a cell wall parts.

Every pair that meets in a bucket is checked by its cosine. Equal vectors are taken
together first, and buckets are compared in blocks of bounded size, each of which
returns one row per vector: how many others it is linked to, and one link that keeps
what is connected together. So neither copies nor dense buckets turn into lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.graph import connected_components
from rxledger.sources.storage import materialize

MIN_COSINE = 0.93
TABLES = 10
PROJECTIONS = 2
PROBES = 2
# Lengths after projection are multiplied by this; a larger number makes smaller cells.
SCALE = 1.6
SEED = 8
BLOCK = 2000


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    whole = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(whole + half, float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(off[odd, worst[odd]] < 0, -1, 1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row of eight numbers."""
    a, b = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def _mix(h: np.ndarray, value: np.ndarray) -> np.ndarray:
    return (h ^ value.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) ^ (h >> np.uint64(29))


def buckets(unit: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Bucket numbers, as (vector, table, filing): the home cell first, then the probed ones."""
    random = np.random.default_rng(SEED)
    steps = shortest_vectors()
    out = np.zeros((len(unit), TABLES, 1 + PROBES), np.uint64)
    for t in range(TABLES):
        x = unit @ random.standard_normal((unit.shape[1], 8 * PROJECTIONS)) / SCALE
        parts = [x[:, 8 * k:8 * k + 8] for k in range(PROJECTIONS)]
        home = [nearest_e8(p) for p in parts]
        # A step v moves a cell nearer to the vector the larger its product with the rest.
        gain = np.concatenate([(p - h) @ steps.T for p, h in zip(parts, home)], axis=1)
        best = np.argsort(-gain, axis=1)[:, :PROBES]
        for f in range(1 + PROBES):
            cell = np.concatenate(home, axis=1)
            if f:
                part, step = np.divmod(best[:, f - 1], len(steps))
                for k in range(PROJECTIONS):
                    cell[part == k, 8 * k:8 * k + 8] += steps[step[part == k]]
            h = _mix(np.full(len(unit), t + 1, np.uint64), label)
            for c in np.rint(2 * cell).T:
                h = _mix(h, c)
            out[:, t, f] = h
    return out


def _linked(a: np.ndarray, b: np.ndarray, filed_a: np.ndarray, filed_b: np.ndarray, table: int, bucket: int,
            min_cosine: float) -> np.ndarray:
    """Which pairs are close, leaving out those that met in an earlier bucket and were counted there."""
    close = a @ b.T >= min_cosine
    i, j = np.nonzero(close)
    for at in range(0, len(i), 1 << 18):
        p, q = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
        earlier = np.zeros(len(p), bool)
        for t in range(table + 1):
            for f, g in product(range(filed_a.shape[2]), repeat=2):
                same = filed_a[p, t, f] == filed_b[q, t, g]
                earlier |= same if t < table else same & (filed_a[p, t, f] < np.uint64(bucket))
        close[p[earlier], q[earlier]] = False
    return close


def _compare(block: pa.Table, min_cosine: float) -> pa.Table:
    """Links inside one bucket, or between two parts of a large one."""
    table, bucket = block["table"][0].as_py(), block["bucket"][0].as_py() % (1 << 64)
    first, second, part = (block[c][0].as_py() if c != "part" else block[c].to_numpy() for c in ("first", "second", "part"))
    ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
    unit = np.frombuffer(b"".join(block["unit"].to_pylist()), "<f8").reshape(len(ids), -1)
    filed = np.frombuffer(b"".join(block["filed"].to_pylist()), "<u8").reshape(len(ids), TABLES, -1)
    a, b = np.flatnonzero(part == first), np.flatnonzero(part == second)
    close = _linked(unit[a], unit[b], filed[a], filed[b], table, bucket, min_cosine)
    if first == second:
        np.fill_diagonal(close, False)
    links = np.zeros(len(ids), np.int64)
    links[a] += close @ copies[b]
    if first != second:
        links[b] += close.T @ copies[a]
    # Give each vector the smallest id it can reach inside the block.
    reach = ids.copy()
    i, j = np.nonzero(close)
    i, j = a[i], b[j]
    while True:
        before = reach.copy()
        np.minimum.at(reach, i, reach[j])
        np.minimum.at(reach, j, reach[i])
        if (reach == before).all():
            break
    some = links > 0
    return pa.table({"vec_id": ids[some], "links": links[some], "linked_to": reach[some]})


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) of the vectors that can be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(*(batch.column(k).to_pylist() for k in range(2))
                                             , (v.as_py() for v in batch.column(2))):
                x = np.array(vector, float)
                length = np.sqrt((x / (np.abs(x).max(initial=0) or 1)) ** 2 @ np.ones(len(x))) * np.abs(x).max(initial=0)
                if np.isfinite(length) and length > 0:
                    rows.append((vec_id, label, (x / length).astype("<f8").tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[], [], []], (
                pa.int64(), pa.int64(), pa.binary()))], ["vec_id", "label", "unit"])

    usable = vectors.filter("label is not null and embedding is not null")
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")) \
        .mapInArrow(run, "vec_id long, label long, unit binary")


def _filed(classes: DataFrame) -> DataFrame:
    """Adds ``filed``, all bucket numbers of a vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u.as_py()) for u in batch.column(2)])
            out: list[bytes] = [b""] * len(sizes)
            for size in set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                unit = np.frombuffer(b"".join(batch.column(2).take(pa.array(rows)).to_pylist()), "<f8").reshape(len(rows), -1)
                label = batch.column(1).to_numpy()[rows] * 65_537 + size
                for row, found in zip(rows, buckets(unit, label)):
                    out[row] = found.tobytes()
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "filed"])

    return classes.mapInArrow(run, "vec_id long, label long, unit binary, copies long, filed binary")


def _buckets_of(filed: DataFrame) -> DataFrame:
    """(vec_id, table, bucket), one row per bucket a vector is filed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_id, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = np.frombuffer(found.as_py(), "<i8").reshape(TABLES, -1)
                table = np.repeat(np.arange(TABLES, dtype=np.int32), cells.shape[1])
                yield pa.record_batch([pa.array(np.full(cells.size, vec_id)), pa.array(table), pa.array(cells.ravel())],
                                      ["vec_id", "table", "bucket"])

    return filed.select("vec_id", "filed").mapInArrow(run, "vec_id long, table int, bucket long")


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Only vectors of equal label and size are compared. A vector without a label, without
    a direction, or with a component that is null or not finite has no links and is its
    own component.
    """
    unit = materialize(_unit_vectors(vectors), "embeddings")
    classes = unit.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    filed = materialize(_filed(classes.select("vec_id", "label", "unit", "copies")), "embeddings")
    cells = materialize(_buckets_of(filed), "embeddings")
    # Large buckets are split into parts, and every two parts compared.
    shared = materialize(cells.groupBy("table", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
                         .select("table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "embeddings")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    blocks = (cells.join(shared, ["table", "bucket"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("vec_id", "table", "bucket", "part", F.least("part", "other").alias("first"),
                      F.greatest("part", "other").alias("second"))
              .join(filed.drop("label"), "vec_id"))
    found = materialize(blocks.groupBy("table", "bucket", "first", "second").applyInArrow(
        lambda block: _compare(block, min_cosine), "vec_id long, links long, linked_to long"), "embeddings")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("u"), F.col("linked_to").alias("v")))
    of_class = materialize(
        filed.select("vec_id", "label", "unit", "copies").join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")), "embeddings")
    known = materialize(unit.join(of_class, ["label", "unit"]).select("vec_id", "n_links", "component_id"), "embeddings")
    alone = vectors.select(F.col("vec_id").cast("long")).join(unit.select("vec_id"), "vec_id", "left_anti")
    return known.union(alone.select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
