"""Sketches, sampling, entity resolution and learning, checked against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rxledger.operators import approx, graph, learning, sampling
from rxledger.schema import RAW_LINE_SCHEMA
from rxledger.sources.tables import clean_lines, read_invoice_lines


def _raw(spark, rows):
    fields = [f.name for f in RAW_LINE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], RAW_LINE_SCHEMA)


def test_heavy_hitters_with_few_counters(spark):
    rng = random.Random(5)
    # Invented skewed demand: product P0 takes a third of all packs.
    rows = []
    for i in range(4000):
        p = "P0" if rng.random() < 0.33 else f"P{rng.randint(1, 400)}"
        rows.append({"line_id": i, "src_file": "f", "product_name": p, "qty_packs": rng.randint(1, 30)})
    rows.append({"line_id": 99999, "src_file": "f", "product_name": None, "qty_packs": None})
    raw = _raw(spark, rows).repartition(4)
    exact = {}
    for r in rows:
        if r["qty_packs"] is not None:
            exact[r["product_name"]] = exact.get(r["product_name"], 0) + r["qty_packs"]
    total = sum(exact.values())
    got = {r.product_name: r.est_packs for r in
           approx.approx_heavy_hitter_products(raw, support=0.01, counters=200).collect()}
    must = {p for p, c in exact.items() if c >= 0.01 * total}
    assert must <= set(got)
    assert not {p for p in got if exact[p] < 0.005 * total}
    assert all(abs(got[p] - exact[p]) <= total / 201 for p in got)


def test_distinct_buyers_and_quantiles(spark, odd_dir):
    raw = read_invoice_lines(spark, odd_dir)
    ids = (raw.select(F.upper(F.trim("supplier_gst_no")).alias("g"), F.upper(F.trim("buyer_gst_no")).alias("b"))
           .filter((F.col("g") != "") & (F.col("b") != "")))
    exact = {r.g: r.n for r in ids.groupBy("g").agg(F.count_distinct("b").alias("n")).collect()}
    got = {r.gstin: r.approx_buyers for r in approx.approx_distinct_buyers_per_supplier(raw).collect()}
    assert all(abs(got[g] - n) <= 0.05 * n for g, n in exact.items())
    q = approx.approx_mrp_quantiles_by_schedule(raw).collect()
    vals = {}
    for r in raw.select(F.upper(F.trim("drug_schedule")).alias("s"), "mrp_per_pack").collect():
        if r.mrp_per_pack is not None:
            vals.setdefault(r.s or "", []).append(float(r.mrp_per_pack))
    for row in q:
        xs = sorted(vals[row.schedule])
        n = len(xs)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_stratified_sample_is_exact_and_repeatable(spark):
    rng = random.Random(9)
    # Invented strata: one supplier with most lines, many small ones, one blank id.
    rows = [{"line_id": i, "src_file": "f",
             "supplier_gst_no": "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", " b ", "", None, "C"])}
            for i in range(5000)]
    raw = _raw(spark, rows)
    a = sampling.stratified_audit_sample(raw, 0.03, seed=1, bucket_bits=6).collect()
    b = sampling.stratified_audit_sample(raw, 0.03, seed=1, bucket_bits=6).collect()
    c = sampling.stratified_audit_sample(raw, 0.03, seed=2, bucket_bits=6).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    sizes = {}
    for r in rows:
        g = (r["supplier_gst_no"] or "").strip().upper()
        sizes[g] = sizes.get(g, 0) + 1
    got = {}
    for r in a:
        got[r.gstin] = got.get(r.gstin, 0) + 1
    assert got == {g: math.ceil(0.03 * n) for g, n in sizes.items()}
    assert len({r.line_id for r in a}) == len(a)


def test_connected_components_on_a_long_chain(spark):
    # A path whose labels alternate around the middle, so the minimum must travel far.
    nodes = [f"n{i:04d}" for i in range(300)]
    order = nodes[150:] + nodes[:150]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [("x2", "x1"), ("y", "y2")], "u string, v string")
    comp = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert all(comp.get(n, n) == "n0000" for n in nodes)
    assert comp["x2"] == "x1" and comp["y2"] == "y"


def test_entity_resolution_matches_union_find(spark, odd_dir):
    raw = read_invoice_lines(spark, odd_dir)
    got = {f"{r.kind}:{r.value}": r.cluster for r in graph.party_entity_resolution(raw).collect()}
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    import re

    def pid(x):
        return re.sub(r"^[\s ]+|[\s ]+$", "", x or "").upper()

    for side in ("supplier", "buyer"):
        for r in raw.select(f"{side}_gst_no", f"{side}_dl_no", f"{side}_name").collect():
            name = re.sub(r"[\s ]+", " ", (r[2] or "").lower()).strip(" ")
            group = [n for n in (("gstin:" + pid(r[0])) if pid(r[0]) else None,
                                 ("dl:" + pid(r[1])) if pid(r[1]) else None,
                                 ("name:" + name) if name else None) if n]
            for n in group:
                find(n)
            for a, b in zip(group, group[1:]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    assert set(got) == set(parent)
    assert all(got[n] == find(n) for n in parent)


def test_schedule_model_holdout_accuracy(spark, sf001):
    lines = clean_lines(read_invoice_lines(spark, sf001))
    r = learning.schedule_classifier_holdout(lines).first()
    assert r.holdout_lines > 0 and r.accuracy >= 0.95
    pred = learning.schedule_classifier(lines)
    missing = lines.filter(F.upper(F.trim("drug_schedule")) == "").count()
    assert pred.count() == missing
    assert {r.predicted for r in pred.collect()} <= set(learning.SCHEDULES)


def test_forecast_recovers_a_linear_trend(spark):
    rows = []
    for m in range(12):
        # Invented history: packs grow by 10 a month from 100.
        rows.append({"line_id": m, "src_file": "f", "invoice_date": f"2024-{m + 1:02d}-15",
                     "product_name": "Trend", "manufacturer_name": "Maker", "qty_packs": 100 + 10 * m})
    lines = clean_lines(_raw(spark, rows))
    f = learning.monthly_demand_forecast(lines).orderBy("month").collect()
    assert [r.forecast_packs for r in f] == [220.0, 230.0, 240.0]
    assert str(f[0].month) == "2025-01-01"


def test_forecast_matches_a_least_squares_fit_per_product(spark, sf0001):
    import numpy as np

    lines = clean_lines(read_invoice_lines(spark, sf0001))
    got = {(r.product_name, r.manufacturer_name, str(r.month)): r.forecast_packs
           for r in learning.monthly_demand_forecast(lines).collect()}
    pdf = lines.filter(F.col("invoice_date").isNotNull() & F.col("qty_packs").isNotNull()) \
        .select("product_name", "manufacturer_name", "invoice_date", "qty_packs").toPandas()
    last = max(pdf.invoice_date).replace(day=1)
    month_index = lambda d: (d.year - last.year) * 12 + d.month - last.month + 11
    pdf["t"] = pdf.invoice_date.map(month_index)
    window = pdf[pdf.t >= 0]
    want = {}
    for (p, m), g in window.groupby(["product_name", "manufacturer_name"]):
        y = np.zeros(12)
        for t, q in zip(g.t, g.qty_packs):
            y[t] += q
        slope, intercept = np.polyfit(np.arange(12), y, 1)
        for h in (1, 2, 3):
            mm = last.month - 1 + h
            month = f"{last.year + mm // 12}-{mm % 12 + 1:02d}-01"
            want[(p, m, month)] = round(max(0.0, intercept + slope * (11 + h)), 2)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.011 for k in want)
