"""Stratified audit samples: an exact share of lines from every supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.text import party_id
from rxledger.sources.storage import materialize

_SIGN_BIT = -(1 << 63)


def stratified_audit_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 7,
                            bucket_bits: int = 20) -> DataFrame:
    """Exactly ceil(fraction x n) distinct lines drawn at random from each supplier stratum.

    Every line gets a pseudo-random 64-bit key from a seeded hash of its
    line_id, so the same seed and input give the same sample; a stratum's sample
    is its k lines with the smallest keys (a uniformly random k-subset).

    No stratum is ever sorted in one task. The keys are bucketed by their top
    ``bucket_bits`` bits and a per-stratum histogram of buckets (at most
    2^bucket_bits rows per stratum, combined map-side) locates the bucket where
    the k-th smallest key falls. Lines in lower buckets are taken whole; only
    the lines of that one boundary bucket, about n / 2^bucket_bits of them, are
    ranked exactly.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    keyed = raw.select("line_id", party_id("supplier_gst_no").alias("gstin"),
                       F.xxhash64(F.lit(seed), F.col("line_id")).alias("_r"))
    # Flipping the sign bit maps signed order to unsigned order, so the top bits order keys.
    keyed = keyed.withColumn("_b", F.shiftrightunsigned(F.col("_r").bitwiseXOR(F.lit(_SIGN_BIT)),
                                                        64 - bucket_bits))
    hist = keyed.groupBy("gstin", "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("gstin").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("_c").over(Window.partitionBy("gstin"))
    cum = (hist.withColumn("_cum", F.sum("_c").over(upto))
           .withColumn("_k", F.ceil(n * F.lit(fraction)).cast("bigint")))
    boundary = (cum.filter((F.col("_k") > 0) & (F.col("_cum") >= F.col("_k")))
                .groupBy("gstin")
                .agg(F.min_by(F.struct(F.col("_b").alias("edge"),
                                       (F.col("_k") - F.col("_cum") + F.col("_c")).alias("need")), "_b")
                     .alias("e"))
                .select("gstin", "e.edge", "e.need"))
    # One row per supplier; written first, so that the join is planned from its true size.
    chosen = keyed.join(materialize(boundary, "audit-sample"), "gstin")
    below = chosen.filter(F.col("_b") < F.col("edge")).select("line_id", "gstin")
    edge = chosen.filter(F.col("_b") == F.col("edge"))
    rank = F.row_number().over(Window.partitionBy("gstin").orderBy("_r", "line_id"))
    at_edge = edge.withColumn("_rank", rank).filter(F.col("_rank") <= F.col("need")).select("line_id", "gstin")
    return below.unionByName(at_edge)
