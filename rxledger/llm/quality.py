"""Quality rules whose cutoffs are certified on labelled documents.

Some faults are plain: too few words, or most of the text repeated. Beyond
those, a document is rejected when a signal (symbols, duplicate lines, repeated
words, capitals, exclamation marks) exceeds a cutoff. No cutoff is set by hand:
documents labelled as good serve as a holdout. In each stratum (by default a
language) one exact binomial bound says how many of them all cutoffs together may
cut off, so that the share of good documents they reject stays within the allowed
risk. These are dealt to the rules, and each rule takes the strictest cutoff its
part allows. One bound is enough for all rules and cutoffs: what lies beyond m of n
sampled documents has the same distribution whichever signals they are the largest
in (Tukey's statistically equivalent blocks, Annals of Mathematical Statistics 1947).
The error probability is split over the strata only, so with the stated confidence
all of them keep the promise at once. A stratum needs about a hundred labels for a
cutoff of the first rule and about three hundred for all five, somewhat more with
several strata; with fewer it rejects nothing beyond the plain faults.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rxledger.llm.text import whole_text, words
from rxledger.sources.storage import materialize

WINDOW = 8

# Texts of more bytes are counted in blocks of about as many characters, since an
# array of all their words would take many times their size in memory.
BLOCK = 1 << 20

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Allowed share of good documents that the cutoffs of one stratum may reject
# together, and the probability that any stratum's cutoffs reject more.
MAX_FALSE_REJECTION = 0.03
ERROR_PROBABILITY = 0.05

# Candidate cutoffs, the same for every rule: 0.8, 0.64, 0.512, ... down to about 0.01.
CUTOFFS = [0.8 ** k for k in range(1, 21)]

# Each rule compares a signal with the size of what it is counted in. Where labels
# are too few for all rules, the first ones get cutoffs.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
}

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_capitals", "n_exclamations"]


def _pairs(a: str, step: int) -> Column:
    """Hashes of the elements of ``a`` paired with those ``step`` places later."""
    n = F.size(a) - step
    return F.when(n > 0, F.zip_with(F.slice(a, 1, F.greatest(n, F.lit(0))),
                                    F.slice(a, step + 1, F.greatest(n, F.lit(0))),
                                    lambda x, y: F.xxhash64(x, y)))


def _window_hashes(docs: DataFrame) -> DataFrame:
    """Turns ``_w1``, the hashes of words, into ``_w8``, one hash per window of eight, by doubling: 2, 4, then 8 words."""
    d = docs.withColumn("_w2", _pairs("_w1", 1)).drop("_w1")
    d = d.withColumn("_w4", _pairs("_w2", 2)).drop("_w2")
    return d.withColumn("_w8", _pairs("_w4", 4)).drop("_w4")


def _lines(text: str) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")


def _character_counts() -> dict[str, Column]:
    """Signals counted in ``_joined``, the words without the gaps between them."""
    def count(kind: str) -> Column:
        return (F.length("_joined") - F.length(F.regexp_replace("_joined", kind, ""))).cast("long")

    return {"word_chars": F.length("_joined").cast("long"), "n_symbols": count(r"[#*$%&|<>]"),
            "n_capitals": count(r"\p{Lu}"), "n_exclamations": count("!")}


def _with_signals(docs: DataFrame) -> DataFrame:
    """Adds the signal columns to rows with a ``_text`` column."""
    d = docs.withColumns({"_words": words(F.col("_text")), "_lines": _lines("_text")})
    d = d.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_joined": F.array_join("_words", ""),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_w1": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    d = _window_hashes(d)
    # Only texts with a repeated window need their places: sort windows by hash,
    # keep those equal to a neighbour, and add up the words their places cover.
    d = d.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_w8")) < F.size("_w8"),
        F.array_sort(F.transform("_w8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_w8")
    d = d.withColumn("_at", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, k: (x["h"] == F.get("_sorted", k - 1)["h"]) | (x["h"] == F.get("_sorted", k + 1)["h"])),
        lambda x: x["i"]))).drop("_sorted")
    covered = F.aggregate(
        F.zip_with("_at", F.slice("_at", 2, F.greatest(F.size("_at") - 1, F.lit(0))),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return d.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
        **_character_counts(),
    }).drop("_at", "_joined", "_text")


def _blocks(text: str, ends: str) -> Column:
    """A text in blocks of ``BLOCK`` characters, each prolonged to the next character of the class ``ends``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}+[^{ends}]*+[{ends}]?+"), F.lit(0))


def _signals_by_block(texts: DataFrame) -> DataFrame:
    """The signals of very long texts (``_row``, ``_text``), one row per text that has a word.

    Counts equal those of ``_with_signals``; words and lines are rows here, so a text's size does not matter.
    """
    # Before a plain explode Spark filters out empty arrays, which computes these arrays once more or far
    # more often; before explode_outer it doesn't.
    lines = (texts.select("_row", F.explode_outer(_blocks("_text", r"\n")).alias("_text"))
             .select("_row", F.explode_outer(_lines("_text")).alias("_line")).dropna().groupBy("_row", "_line").count()
             .groupBy("_row").agg(F.sum("count").alias("n_lines"), F.sum(F.col("count") - 1).alias("n_dup_lines")))
    blocks = (texts.select("_row", F.posexplode_outer(_blocks("_text", r"\x20\x09-\x0D")).alias("_block", "_text"))
              .select("_row", "_block", words(F.col("_text")).alias("_words"))
              .select("_row", "_block", F.size("_words").cast("long").alias("n_words"), F.array_join("_words", "").alias("_joined"),
                      F.transform("_words", lambda w: F.xxhash64(w)).alias("_w1"))
              .withColumns(_character_counts()).drop("_joined"))
    blocks = materialize(blocks, "quality-blocks").filter("n_words > 0")
    counts = blocks.groupBy("_row").agg(*[F.sum(c).alias(c) for c in ["n_words", *_character_counts()]])

    # Windows that begin in a block end within its next seven words, at most seven blocks on.
    in_text = Window.partitionBy("_row").orderBy("_block")
    following = F.flatten(F.collect_list(F.slice("_w1", 1, WINDOW - 1)).over(in_text.rowsBetween(1, WINDOW - 1)))
    before = F.coalesce(F.sum("n_words").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    windows = (_window_hashes(blocks.select("_row", before.alias("_before"), F.concat("_w1", F.slice(following, 1, WINDOW - 1)).alias("_w1")))
               .select("_row", "_before", F.posexplode_outer("_w8").alias("_i", "_hash")).dropna()
               .select("_row", "_hash", (F.col("_before") + F.col("_i")).alias("_at"))
               .repartition("_row", "_hash"))
    alike = Window.partitionBy("_row", "_hash").orderBy("_at")
    repeated = windows.select("_row", "_at", F.coalesce(F.lag("_at").over(alike), F.lead("_at").over(alike)).alias("_other")).dropna()
    step = F.lead("_at", 1).over(Window.partitionBy("_row").orderBy("_at")) - F.col("_at")
    covered = (repeated.select("_row", F.least(F.coalesce(step, F.lit(WINDOW)), F.lit(WINDOW)).alias("_step"))
               .groupBy("_row").agg(F.sum("_step").alias("n_repeat_words")))
    return counts.join(lines, "_row").join(covered, "_row", "left")


def _exceeds(rule: str, cutoff: Column) -> Column:
    """Whether a document's share for a rule is above a cutoff; false where either is null."""
    return F.coalesce(F.try_divide(*RULES[rule]) > cutoff, F.lit(False))


def _cutoffs_exceeded(rule: str) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c) for c in CUTOFFS]), lambda c: _exceeds(rule, c)))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _allowed_rejections(n: Column, risk: float, error: Column) -> Column:
    """Largest k for which seeing k rejections among n good documents proves a
    rejection rate of at most ``risk``: the binomial probability of k or fewer
    at that rate is within ``error``. -1 if even k = 0 proves nothing."""
    odds = math.log(risk) - math.log1p(-risk)
    none = n * F.lit(math.log1p(-risk))

    def step(s, k):
        term = s["term"] + F.log((n - k + 1) / k) + F.lit(odds)
        total = F.greatest(s["total"], term) + F.log1p(F.exp(-F.abs(s["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"),
                        F.when(total <= F.log(error), k).otherwise(s["best"]).alias("best"))

    start = F.struct(none.alias("term"), none.alias("total"),
                     F.when(none <= F.log(error), F.lit(0)).otherwise(F.lit(-1)).cast("long").alias("best"))
    # Beyond the mean n * risk the lower tail exceeds one half, so the search ends there.
    ks = F.filter(F.sequence(F.lit(0).cast("long"), F.ceil(n * F.lit(risk))), lambda k: k > 0)
    return F.aggregate(ks, start, step)["best"]


def certified_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """One row per stratum with the strictest certified cutoff of each rule (null: none).

    ``good`` holds the stratum and the signals of documents labelled as good.
    """
    judged = good.filter(~base_failed()).select("stratum", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), _cutoffs_exceeded(rule).alias("exceeded"))
        for rule in RULES])).alias("r")).select("stratum", "r.*")
    counts = judged.groupBy("stratum", "rule", "exceeded").agg(F.count("*").alias("n"))
    per_rule = counts.groupBy("stratum", "rule").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("exceeded", "n")).alias("levels"))
    # Strata too small for any promise are not tested, so they take no part of the error.
    testable = F.col("n") * F.lit(math.log1p(-max_false_rejection)) <= math.log(error_probability)
    strata = F.count_if(testable).over(Window.partitionBy(F.lit(1))) / len(RULES)
    # With k rejections allowed, the cutoffs may lie at k + 1 good documents in all. A rule
    # whose cutoff lies at its m-th largest document rejects the m - 1 above it.
    place = F.array_position(F.array(*[F.lit(rule) for rule in RULES]), F.col("rule"))
    allowed = (per_rule.withColumn("error", F.lit(error_probability) / F.greatest(strata, F.lit(1.0)))
               .withColumn("at", _allowed_rejections(F.col("n"), max_false_rejection, F.col("error")) + 1)
               .withColumn("allowed", F.floor((F.col("at") + len(RULES) - place) / len(RULES)) - 1))

    # Cutoffs fall, so a document above the k-th one is above all later ones too.
    def rejected(k: Column) -> Column:
        return F.aggregate("levels", F.lit(0).cast("long"), lambda total, x: total + F.when(
            x["exceeded"] > len(CUTOFFS) - k, x["n"]).otherwise(0))

    strictest = F.array_max(F.filter(F.array(*[F.lit(k) for k in range(1, len(CUTOFFS) + 1)]),
                                     lambda k: rejected(k) <= F.col("allowed")))
    chosen = allowed.withColumn("cutoff", F.get(F.array(*[F.lit(c) for c in CUTOFFS]), strictest - 1))
    return chosen.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in RULES])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        carry: list[str] | None = None,
                        max_false_rejection: float = MAX_FALSE_REJECTION) -> DataFrame:
    """Every document with its signals, ``base_failed`` and ``kept`` in a struct column ``quality``.

    ``labels`` has doc_id and quality (1: good). ``carry`` lists the columns of
    ``docs`` to keep (default: all). Null texts count as empty and fail; a null
    stratum counts as the empty one; repeated rows are judged alike; with no
    labels only the plain faults reject; no documents give no rows. Texts may be
    of any length.
    """
    carry = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*carry).alias("doc"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                       F.col("doc_id").alias("_id"), whole_text().alias("_text"))
    judged = _with_signals(rows.filter(F.octet_length("_text") <= BLOCK))
    long = materialize(rows.filter(F.octet_length("_text") > BLOCK).withColumn("_row", F.monotonically_increasing_id()), "quality-long")
    if not long.isEmpty():
        counted = long.drop("_text").join(_signals_by_block(long.select("_row", "_text")), "_row", "left").drop("_row")
        judged = judged.unionByName(counted.fillna(0, SIGNALS))
    judged = materialize(judged, "quality")
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("_id")).distinct()
    cutoffs = materialize(certified_cutoffs(
        judged.drop("doc").join(good, "_id", "left_semi"), max_false_rejection), "quality-cutoffs")
    too_much = F.lit(False)
    for rule in RULES:
        too_much = too_much | _exceeds(rule, F.col(f"max_{rule}"))
    verdict = (judged.join(cutoffs, "stratum", "left")
               .withColumn("base_failed", base_failed())
               .withColumn("kept", ~F.col("base_failed") & ~too_much))
    return verdict.select("doc.*", F.struct(*SIGNALS, "base_failed", "kept").alias("quality"))
