"""Approximate aggregates for monitoring at scale: sketches with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.text import party_id


def approx_distinct_buyers_per_supplier(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact line counts and distinct-buyer estimates per supplier tax id.

    Each supplier's buyers go into one HyperLogLog sketch of 2^``lg_k`` registers,
    whatever their number. With the default its standard error is below 1%, and
    counts small against the registers are nearly exact.
    """
    ids = (raw.select(party_id("supplier_gst_no").alias("gstin"), party_id("buyer_gst_no").alias("buyer"))
           .filter((F.col("gstin") != "") & (F.col("buyer") != "")))
    return ids.groupBy("gstin").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer", lg_k)).cast("bigint").alias("approx_buyers"))


def approx_mrp_quantiles_by_schedule(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile MRP per schedule from a quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank
    error is at most n / accuracy, i.e. 0.01% of the group's lines by default.
    """
    q = F.percentile_approx(F.col("mrp_per_pack").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (raw.filter(F.col("mrp_per_pack").isNotNull())
            .groupBy(party_id("drug_schedule").alias("schedule"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("schedule", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _misra_gries(counters: int):
    """Per partition: a weighted Misra-Gries summary of packs per product.

    At most ``counters`` products are kept between batches. When the summary
    grows beyond that, the (counters+1)-th largest count is subtracted from all
    and non-positive counters are dropped, so each estimate undercounts by at
    most partition_total / (counters + 1). The partition's exact total is
    emitted as one extra row with ``is_total`` set.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        total = 0
        for pdf in batches:
            pdf = pdf[pdf["qty_packs"].notna()]
            if pdf.empty:
                continue
            total += int(pdf["qty_packs"].sum())
            for name, w in pdf.groupby("product_name", dropna=False, sort=False)["qty_packs"].sum().items():
                key = None if (name is None or (isinstance(name, float) and name != name)) else name
                summary[key] = summary.get(key, 0) + int(w)
            if len(summary) > counters:
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: c - cut for k, c in summary.items() if c > cut}
        names = list(summary.keys()) + [None]
        yield pd.DataFrame({"product_name": pd.Series(names, dtype="object"),
                            "est_packs": pd.Series(list(summary.values()) + [total], dtype="int64"),
                            "is_total": [False] * len(summary) + [True]})

    return summarise


def approx_heavy_hitter_products(raw: DataFrame, support: float = 0.01,
                                 counters: int | None = None) -> DataFrame:
    """Products with at least ``support`` of all packs, found in one pass with bounded memory.

    Each partition keeps at most ``counters`` running counts (Misra-Gries; by default
    ten for each product that could reach the support), the
    partition summaries are summed by product, and a product is reported when
    its estimate reaches 0.75 x support of the total. Estimates undercount by
    at most total / (counters + 1), a tenth of the support by default. So every product
    with the support is reported, and none below three quarters of it.
    """
    counters = counters or math.ceil(10 / support)
    summaries = (raw.select("product_name", "qty_packs")
                 .mapInPandas(_misra_gries(counters), "product_name string, est_packs long, is_total boolean"))
    merged = summaries.groupBy("is_total", "product_name").agg(F.sum("est_packs").alias("est_packs"))
    total = merged.filter(F.col("is_total")).agg(F.sum("est_packs").alias("_total"))
    cands = merged.filter(~F.col("is_total")).select("product_name", "est_packs")
    threshold = F.col("est_packs") >= F.col("_total") * F.lit(0.75 * support)
    return cands.join(F.broadcast(total), threshold, "inner").select(
        "product_name", F.col("est_packs").cast("bigint").alias("est_packs"))
