"""Analytics jobs: sketches, audit sampling, entity resolution and learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import approx, graph, learning, sampling
from rxledger.sources.tables import purchase_lines, read_invoice_lines


def approx_distinct_buyers_per_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per supplier tax id."""
    return approx.approx_distinct_buyers_per_supplier(read_invoice_lines(spark, base_dir))


def approx_mrp_quantiles_by_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated MRP quantiles per schedule."""
    return approx.approx_mrp_quantiles_by_schedule(read_invoice_lines(spark, base_dir))


def approx_heavy_hitter_products(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Products holding a large share of all packs."""
    return approx.approx_heavy_hitter_products(read_invoice_lines(spark, base_dir), support)


def stratified_audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    """A fixed share of lines from every supplier, drawn at random."""
    return sampling.stratified_audit_sample(read_invoice_lines(spark, base_dir), fraction, seed)


def party_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of tax ids, licences and names seen together."""
    return graph.party_entity_resolution(read_invoice_lines(spark, base_dir))


def schedule_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted schedules for lines without one."""
    return learning.schedule_classifier(read_invoice_lines(spark, base_dir))


def schedule_classifier_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the schedule model on a held-out tenth of labelled lines."""
    return learning.schedule_classifier_holdout(read_invoice_lines(spark, base_dir))


def monthly_demand_forecast(spark: SparkSession, base_dir: str, history_months: int = 12,
                            horizon: int = 3) -> DataFrame:
    """Packs per product for the next months from a trend over the recent history."""
    return learning.monthly_demand_forecast(purchase_lines(spark, base_dir), history_months, horizon)
