"""Grouping spelling variants of words: each word's form is its far more frequent neighbour.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Near words are found by an index of grams of variable length (after Li, Wang and Yang,
"VGRAM", VLDB 2007). A dictionary holds the frequent grams of the words. From each of its
characters on, a word gives the shortest gram that is not frequent, so that few words share
it. An edit affects only the grams that reach over it; all others stand in both words, at the
same distance from the start or, behind the edit, from the end. So for every place of an edit the index
lists a word under an unaffected gram before it and one behind it, and the words in both lists are
compared. If an edit leaves no such gram, the word is listed under what is left of it whole.

A list is therefore never longer than a frequent gram's least count, and near words always meet in one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.text import whole_text
from rxledger.sources.storage import materialize

# Words count from this length and number of occurrences on.
SHORTEST = 7
LEAST_SEEN = 2
# How many times more frequent than a word its form is.
RATIO = 10

# Lengths of the grams in the dictionary.
GRAMS = (2, 3, 4, 5, 6)
# A gram is frequent from this count on, or a higher one that keeps the dictionary below MOST_GRAMS.
FREQUENT = 100
MOST_GRAMS = 200_000
# Distinct words or grams a worker counts before it passes them on; about 100 bytes each.
COUNTED_AT_ONCE = 300_000


def count_words(docs: DataFrame, shortest: int = SHORTEST, least_seen: int = LEAST_SEEN) -> DataFrame:
    """(word, n) of the words in all texts that are long and frequent enough.

    A word is a longest run of ASCII letters and characters from U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    run = re.compile(r"[a-z\xc0-\xff]{%d,}" % shortest)

    def words(text: str) -> list[str]:
        # As one byte a character, only A to Z have a lower case; other characters than those of words become '?'.
        return run.findall(text.encode("latin-1", "replace").lower().decode("latin-1"))

    return _counted(docs.select(whole_text()), words).select(F.col("item").alias("word"), "n").filter(F.col("n") >= least_seen)


def _counted(texts: DataFrame, items_of: Callable[[str], Iterable[str]]) -> DataFrame:
    """(item, n): how often each item occurs in a column of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["item", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(items_of(text.as_py()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    return texts.mapInArrow(run, "item string, n long").groupBy("item").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, frequent: int = FREQUENT, most: int = MOST_GRAMS) -> frozenset[str]:
    """The grams that stand in words at least ``frequent`` times, and never more than ``most`` of them."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(frequent, letters * len(GRAMS) // most + 1)
    counts = _counted(words.select("word"), lambda word: [word[at:at + n] for n in GRAMS for at in range(len(word) - n + 1)])
    return frozenset(r.item for r in counts.filter(F.col("n") >= least).select("item").collect())


def merge_keys(word: str, frequent: frozenset[str]) -> set[str]:
    """What the word is listed under: for every edit, the outermost unaffected gram on either side of it."""
    n, grams = len(word), []
    for at in range(n - 1):
        for end in range(at + GRAMS[0], min(at + GRAMS[-1], n) + 1):
            if word[at:end] not in frequent:
                grams.append((at, end))
                break
    before = [next((f"{a}{word[a:e]}" for a, e in grams if e <= i), "") for i in range(n + 1)]
    behind = [next((f"{n - a}{word[a:e]}" for a, e in reversed(grams) if a >= i), "") for i in range(n + 1)]
    keys = set()
    # An edit takes the word's character at i away, or puts one there.
    for taken in (0, 1):
        for i in range(n + 1 - taken):
            known = before[i], behind[i + taken]
            keys.add(f"{n - taken} {known[0]} {known[1]}" if any(known) else f"{word[:i]}_{word[i + taken:]}")
    return keys


def near_words(words: DataFrame, frequent: int = FREQUENT, most_grams: int = MOST_GRAMS) -> DataFrame:
    """(word, near, near_n): every pair of near words, in both directions, with the second one's count."""
    grams = frequent_grams(words, frequent, most_grams)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            lists = [(xxh3_64_intdigest(k) - (1 << 63), w, n) for w, n in zip(*[c.to_pylist() for c in batch.columns])
                     for k in merge_keys(w, grams)]
            columns = zip(*lists) if lists else ((), (), ())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()))], ["key", "word", "n"])

    lists = materialize(words.select("word", "n").mapInArrow(index, "key long, word string, n long"), "spelling")
    one, other = lists.alias("one"), lists.alias("other")
    met = one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.word") < F.col("other.word"))
                   & (F.levenshtein(F.col("one.word"), F.col("other.word"), 1) == 1))
    pair = F.array(*[F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{b}.word").alias("near"), F.col(f"{b}.n").alias("near_n"))
                     for a, b in (("one", "other"), ("other", "one"))])
    return met.select(F.explode(pair).alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Adds ``root``: where following forms from a word ends. Every step doubles the distance followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, F.col("root") == F.col("via"), "left")
                            .select("word", F.coalesce("further", "root").alias("root")), "spelling")
    return forms.join(roots, "word")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct ``words`` with their counts ``n``.

    ``form`` is the near word with the largest count, the first by code point among equals, if
    that count is at least ``ratio`` (2 or more) times the word's own; else null. ``root`` is the
    last word reached by following forms, or the word itself. ``n_near`` counts all near words.
    Null words are left out; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be 2 or more, got {ratio}")
    words = materialize(words.select("word", "n").filter("word is not null"), "spelling")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best, best_n = F.col("best.near"), -F.col("best.order")
    found = materialize(words.join(near, "word", "left").withColumn("is_form", F.coalesce(best_n >= ratio * F.col("n"), F.lit(False)))
                        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), best).alias("form"),
                                F.when(F.col("is_form"), best_n).alias("form_n")), "spelling")
    # Counts grow by the ratio from form to form, so chains are short.
    most = found.agg(F.max("form_n")).first()[0] or 1
    rooted = _roots(found.filter("form is not null").select("word", "form"), math.ceil(math.log2(max(1, math.log(most, ratio)))))
    return found.join(rooted.select("word", "root"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
