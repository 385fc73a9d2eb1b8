"""Mixing sources to target weights without repeating any source too often.

Weights say how a budget of words is shared among sources. A small source with a
large weight would have to be repeated many times, so each source is clamped at
``max_epochs`` times its size and what it cannot take is shared among the others
by weight, until no source is above its clamp (water-filling).

A source's target is met by whole repetitions of every document and, for the
fraction that is left, by one more copy of documents in a seeded random order, as long
as they fit. One more document, the one whose size comes nearest to what is still missing,
closes the gap. Documents are only ever taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rxledger.llm.text import whole_text, words
from rxledger.sources.storage import materialize

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2
SEED = 7

# A source's random order is first summed up in this many ranges.
RANGES = 4096


def _order(seed: int) -> Column:
    """A document's place in the random order: the same for equal rows, and on every run."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def fill_targets(sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    Clamping the worst source and sharing its excess by weight, again and again,
    clamps sources in the order of how little room they have for their weight. So
    one pass in that order gives the end result: a source takes its share of what
    the ones before it left over, or its clamp if that is less.
    """
    room = F.lit(float(max_epochs)) * F.col("source_size")
    order = Window.orderBy(F.col("room") / F.col("weight"), "source")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    shared = (sources.withColumn("room", room)
              .withColumn("total", budget * F.sum("source_size").over(everything))
              .withColumn("weight_left", F.sum("weight").over(rest))
              .withColumn("room_before", F.coalesce(F.sum("room").over(before), F.lit(0.0)))
              .withColumn("fits", F.col("room") > (F.col("total") - F.col("room_before")) * F.col("weight") / F.col("weight_left")))
    # Past the last clamped source, everyone shares what that one left.
    clamped = F.max(F.when(~F.col("fits"), F.col("room_before") + F.col("room"))).over(everything)
    open_weight = F.sum(F.when(F.col("fits"), F.col("weight"))).over(everything)
    share = (F.col("total") - F.coalesce(clamped, F.lit(0.0))) * F.col("weight") / open_weight
    return shared.withColumn("target", F.when(F.col("fits"), share).otherwise(F.col("room"))) \
        .drop("room", "total", "weight_left", "room_before", "fits")


def _sized(docs: DataFrame, seed: int, carry: list[str]) -> DataFrame:
    return docs.select(*carry, F.size(words(whole_text())).cast("long").alias("mix_size"), _order(seed).alias("mix_order"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: size, target, whole repetitions, and which documents get one more copy.

    Sources take the weights in turn, by code point with a null source last.
    Documents before ``last_order`` get one more copy, and so does the one at ``closing_order``;
    a null means all or none. Only per-source rows, the sums of ranges
    of each source's random order, and the documents of one range are ever ordered.
    """
    part = F.shiftrightunsigned(F.col("mix_order"), 52)
    ranges = materialize(sized.groupBy("source", part.alias("part")).agg(F.sum("mix_size").alias("size")), "mix")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int"))
    targets = fill_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
                           .withColumn("weight", weight), budget, max_epochs)
    targets = materialize(targets.withColumn("whole", F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
        .withColumn("fraction", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")), "mix")

    def reached(sums: DataFrame, place: str) -> DataFrame:
        """The first place of each source at which the running size reaches the fraction."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(place))
        t = targets.select(F.col("source").alias("of"), "fraction")
        return (sums.withColumn("upto", running).join(t, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .filter((F.col("fraction") > 0) & (F.col("upto") >= F.col("fraction"))
                        & (F.col("upto") - F.col("size") < F.col("fraction"))))

    last_range = materialize(reached(ranges, "part").select(
        F.col("source").alias("of"), F.col("part").alias("last_part"), (F.col("upto") - F.col("size")).alias("before")), "mix")
    inside = (sized.withColumn("part", part)
              .join(last_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("last_part")))
              .groupBy("source", "before", "mix_order").agg(F.sum("mix_size").alias("size")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("mix_order"))
    t = targets.select(F.col("source").alias("of"), "fraction")
    last = (inside.withColumn("upto", running).join(t, F.col("source").eqNullSafe(F.col("of"))).drop("source")
            .filter((F.col("upto") >= F.col("fraction")) & (F.col("upto") - F.col("size") < F.col("fraction")))
            .select("of", F.col("mix_order").alias("last_order"), (F.col("fraction") - F.col("upto") + F.col("size")).alias("gap")))
    last = materialize(last, "mix")
    # The document, of all not taken yet, that leaves the least of the gap; it must leave less than none does.
    error = F.abs(F.col("mix_size") - F.col("gap"))
    closing = (sized.join(last, F.col("source").eqNullSafe(F.col("of")) & ~_earlier(F.col("mix_order"), F.col("last_order")))
               .filter(error < F.col("gap")).groupBy("of").agg(F.min(F.struct(error, "mix_order")).alias("best"))
               .select("of", F.col("best.mix_order").alias("closing_order")))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "gap", "fraction", "weight") \
        .join(closing, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return materialize(plan, "mix")


def _earlier(order: Column, last: Column) -> Column:
    """Whether a place in the random order comes before another; their upper 12 bits are unsigned."""
    a, b = F.shiftrightunsigned(order, 52), F.shiftrightunsigned(last, 52)
    return (a < b) | ((a == b) & (order < last))


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with its source's plan, and ``copies``: how often the mix takes it."""
    p = plan.withColumnRenamed("source", "plan_source")
    extra = _earlier(F.col("mix_order"), F.col("last_order")) | F.col("mix_order").eqNullSafe(F.col("closing_order"))
    return sized.join(p, F.col("source").eqNullSafe(F.col("plan_source"))) \
        .withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long"))


def mix_sizes(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
              max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document, in words.

    Null and empty texts have size 0 and are never taken; repeated rows share their
    place in the random order and are repeated in equal parts.
    """
    sized = materialize(_sized(docs, seed, ["doc_id", "source"]), "mix")
    plan = plan_mix(sized, weights, budget, max_epochs)
    return _taken(sized, plan).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("mix_size")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
        max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: ``docs`` with each row repeated as often as the mix takes it.

    Documents without words carry nothing into the mix and are left out.
    """
    plan = plan_mix(materialize(_sized(docs, seed, ["source"]), "mix"), weights, budget, max_epochs)
    rows = _taken(docs.select(F.struct(*docs.columns).alias("doc"), "source", F.size(words(whole_text())).cast("long").alias("mix_size"),
                              _order(seed).alias("mix_order")), plan)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rows.filter("mix_size > 0").select("doc", copies.alias("copy")).select(*[F.col("doc")[c].alias(c) for c in docs.columns])
