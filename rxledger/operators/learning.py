"""Learning from the purchase history: schedule prediction and demand forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.dates import month_start
from rxledger.functions.text import is_yes_or_y, name_key, party_id

# The canonical drug schedules, as predicted.
SCHEDULES = ["Schedule G", "Schedule H", "Schedule H1", "Schedule X", "OTC"]


def schedule_label() -> Column:
    """The canonical schedule of a line, or null when it is missing or not one of the five."""
    norm = party_id("drug_schedule")
    out = F.lit(None).cast("string")
    for s in reversed(SCHEDULES):
        out = F.when(norm == s.upper(), F.lit(s)).otherwise(out)
    return out


def _features(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id",
        schedule_label().alias("label"),
        party_id("drug_schedule").alias("_raw_schedule"),
        F.concat_ws("|", name_key("product_name"), name_key("manufacturer_name")).alias("f_product"),
        name_key("product_name").alias("f_name"),
        F.concat_ws("|", F.coalesce(F.col("hsn_code"), F.lit("")),
                    is_yes_or_y("narcotic_schedule").cast("string")).alias("f_hsn_flag"),
    )


_LEVELS = ["f_product", "f_name", "f_hsn_flag"]


def _votes(train: DataFrame, level: str) -> DataFrame:
    """Majority label per feature value (ties go to the larger label text)."""
    counts = train.groupBy(level, "label").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(level)
            .agg(F.max_by("label", F.struct(F.col("_n"), F.col("label")))
                 .alias(f"p_{level}")))


def train_schedule_model(labelled: DataFrame) -> dict[str, DataFrame]:
    """A backoff majority-vote model: product+maker, then product name, then HSN code
    with the narcotic flag, then the overall majority.

    Each level is a table of one row per feature value built by aggregates, so
    training is two shuffles per level whatever the number of lines.
    """
    return _train(_features(labelled).filter(F.col("label").isNotNull()))


def _train(feats: DataFrame) -> dict[str, DataFrame]:
    model = {lvl: _votes(feats, lvl) for lvl in _LEVELS}
    model["prior"] = (feats.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
                      .agg(F.max_by("label", F.struct("_n", "label")).alias("p_prior")))
    return model


def _predict(model: dict[str, DataFrame], feats: DataFrame) -> DataFrame:
    """Adds ``predicted``, from the most specific level that knows a line."""
    out = feats
    for lvl in _LEVELS:
        out = out.join(model[lvl], lvl, "left")
    # The prior is one row.
    out = out.join(F.broadcast(model["prior"]), F.lit(True), "left")
    return out.withColumn("predicted", F.coalesce(*[F.col(f"p_{lvl}") for lvl in _LEVELS], "p_prior"))


def predict_schedule(model: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """(line_id, predicted) for the given lines, by the most specific level that knows them."""
    return _predict(model, _features(lines)).select("line_id", "predicted")


def _holdout_flag(seed: int, share: float) -> Column:
    u = (F.xxhash64(F.lit(seed), F.col("line_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return u < F.lit(share)


def schedule_classifier(raw: DataFrame) -> DataFrame:
    """Predicted schedule for every line whose schedule is empty or null, trained on all labelled lines.

    Takes the lines as delivered: once cleaned, a schedule such as ``NA`` can't be told
    from an empty one.
    """
    feats = _features(raw)
    model = _train(feats.filter(F.col("label").isNotNull()))
    return _predict(model, feats.filter(F.col("_raw_schedule") == "")).select("line_id", "predicted")


def schedule_classifier_holdout(raw: DataFrame, share: float = 0.1, seed: int = 11) -> DataFrame:
    """Accuracy on a random tenth of labelled lines, with the model trained on the rest."""
    labelled = _features(raw).filter(F.col("label").isNotNull())
    held = _holdout_flag(seed, share)
    return _predict(_train(labelled.filter(~held)), labelled.filter(held)).agg(
        F.count(F.lit(1)).alias("holdout_lines"), F.count_if(F.col("predicted") == F.col("label")).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("holdout_lines"))


def monthly_demand_forecast(lines: DataFrame, history_months: int = 12, horizon: int = 3) -> DataFrame:
    """Packs per product and manufacturer for the next ``horizon`` months.

    A least-squares trend is fitted to each product's monthly packs over the
    last ``history_months`` months of the data, months without purchases
    counting as zero, and extended ahead (never below zero). The fit only needs
    per-product sums of y and t*y over the months with purchases, because the
    sums over t are the same for every product; so there is no product x month
    grid, just one aggregate.
    """
    dated = lines.filter(F.col("invoice_date").isNotNull() & F.col("qty_packs").isNotNull())
    monthly = (dated.groupBy("product_name", "manufacturer_name", month_start("invoice_date").alias("month"))
               .agg(F.sum("qty_packs").cast("double").alias("y")))
    last = dated.agg(month_start(F.max("invoice_date")).alias("_last"))
    n = float(history_months)
    s_t = n * (n - 1) / 2
    s_tt = (n - 1) * n * (2 * n - 1) / 6
    t = (F.lit(history_months - 1) - F.months_between(F.col("_last"), F.col("month")).cast("int"))
    window = monthly.join(F.broadcast(last), (F.col("month") <= F.col("_last"))
                          & (F.col("month") > F.add_months(F.col("_last"), -history_months)))
    fits = (window.groupBy("product_name", "manufacturer_name")
            .agg(F.sum("y").alias("s_y"), F.sum(t * F.col("y")).alias("s_ty"),
                 F.count(F.lit(1)).alias("months_with_purchases"), F.max("_last").alias("_last")))
    slope = (F.lit(n) * F.col("s_ty") - F.lit(s_t) * F.col("s_y")) / F.lit(n * s_tt - s_t * s_t)
    fits = fits.withColumn("slope", slope).withColumn("intercept", (F.col("s_y") - F.col("slope") * s_t) / n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    ahead = fits.select("*", steps)
    packs = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.lit(history_months - 1) + F.col("h")))
    return ahead.select("product_name", "manufacturer_name",
                        F.add_months(F.col("_last"), F.col("h")).alias("month"),
                        F.round(packs, 2).alias("forecast_packs"),
                        F.round(F.col("slope"), 4).alias("trend_per_month"),
                        "months_with_purchases")
