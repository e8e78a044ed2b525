"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects texts whose value of a statistic exceeds a cutoff.  For every
stratum (language) and rule the strictest cutoff is chosen of which labelled
holdouts prove that it rejects at most a given share of good documents: the
exact binomial probability of seeing so few rejected good documents, were the
true share larger, must stay below an error level that is divided by the
number of all cutoffs tried.  A cutoff that can't be proven is not used, so
small strata keep their documents.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.llm.corpus import WORD_GAP, stored

#: Most good documents that all rules together may reject, and the probability
#: that any certified cutoff breaks its promise.
FALSE_REJECTION = 0.015
ERROR = 0.05
#: Cutoffs tried per rule, strictest first.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 0.75),
    "duplicate_lines": (0.1, 0.2, 0.3, 0.4, 0.5, 0.7),
    "letters_per_word": (12.0, 15.0, 20.0, 30.0, 50.0, 100.0),
}


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``; a plain alias may be inlined many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more; windows are compared by 64-bit hash."""
    def of_starts(starts: Column) -> Column:
        # A window covers five words, or fewer if the next repeated one starts earlier.
        steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def of_sorted(at: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return ((F.get(at, i - 1)["h"] == x["h"]).eqNullSafe(True)
                    | (F.get(at, i + 1)["h"] == x["h"]).eqNullSafe(True))
        return bind(F.sort_array(F.transform(F.filter(at, repeated), lambda x: x["i"])), of_starts)

    def of_hashes(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(placed, of_sorted)).otherwise(0)

    def of_words(w: Column) -> Column:
        windows = F.transform(F.slice(w, 5, F.greatest(F.size(w), F.lit(1))), lambda last, i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2), F.get(w, i + 3), last))
        return bind(windows, of_hashes)

    return bind(words, of_words)


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """Word and line statistics of every whole text, beside doc_id and the columns ``kept``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WORD_GAP), lambda x: x != "")
    measured = docs.select(
        "doc_id", *kept,
        bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       _repeat_words(w).cast("long").alias("n_repeat_words"))).alias("_words"),
        F.length(F.regexp_replace(text, WORD_GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("all"),
                                       F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"))
    return measured.select(
        "doc_id", *kept, "_words.n_words", "word_chars", "n_symbols",
        (F.col("_lines.all") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
        "_words.n_repeat_words",
        (F.col("n_symbols") / F.greatest("n_words", F.lit(1))).alias("symbols_per_word"),
        (1 - F.col("_lines.distinct") / F.greatest("_lines.all", F.lit(1))).alias("duplicate_lines"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("letters_per_word"),
        F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words").alias("base_failed"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, taken eight numbers further on, where it is exact to the last digits."""
    y = n + 9
    passed = F.log((n + 1) * (n + 2) * (n + 3) * (n + 4)) + F.log((n + 5) * (n + 6) * (n + 7) * (n + 8))
    return ((y - 0.5) * F.log(y) - y + math.log(2 * math.pi) / 2
            + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - passed)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials.

    Adds up the terms from ``k`` downwards.  Beyond twelve standard deviations
    they are too small to change the sum, so their number grows with the square root of ``n``.
    """
    reach = F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60
    top = F.least(k, F.ceil(n * p) + reach).cast("double")
    steps = F.when(top > 0, F.sequence(F.lit(0), F.least(top - 1, 2.0 * reach).cast("int")))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(s: Column, step: Column) -> Column:
        term = s["term"] * (top - step) / (n - top + step + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    total = F.coalesce(F.aggregate(steps, first, add, lambda s: s["sum"]), F.lit(1.0))
    largest = (_log_factorial(n) - _log_factorial(top) - _log_factorial(n - top)
               + top * math.log(p) + (n - top) * math.log1p(-p))
    return F.when(k >= n, 1.0).otherwise(F.least(F.lit(1.0), F.exp(largest + F.log(total))))


def certify_cutoffs(labelled: DataFrame, share: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Strictest proven cutoff per stratum and rule: stratum, rule, cutoff.

    ``labelled`` holds the statistics of labelled documents, ``stratum`` and
    ``good`` (boolean).  Each rule gets an equal part of ``share``.  A cutoff
    must also reject more bad documents than good ones.
    """
    tried = [(rule, cut) for rule, cuts in CUTOFFS.items() for cut in cuts]
    counts = labelled.groupBy("stratum").agg(
        F.count_if("good").alias("n"),
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"),
                           F.count_if(F.col("good") & (F.col(rule) > cut)).alias("lost"),
                           F.count_if(~F.col("good") & (F.col(rule) > cut)).alias("caught"))
                  for rule, cut in tried]).alias("tried"))
    rows = counts.select("stratum", "n", F.inline("tried"))
    # Every stratum, rule and cutoff is a test of its own.
    tests = counts.agg((F.count("*") * len(tried)).alias("tests"))
    chance = binomial_tail(F.col("n").cast("double"), F.col("lost"), share / len(CUTOFFS))
    return (rows.join(F.broadcast(tests))
            .where((F.col("caught") > F.col("lost")) & (chance <= F.lit(error) / F.col("tests")))
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every whole text: its statistics, ``base_failed`` and ``kept``.

    A text fails the base rules with under 10 words or over a fifth of them in
    repeated 5-word windows.  Others are kept unless a certified cutoff of
    their language rejects them; texts without a language are a stratum of
    their own.  ``labels`` (doc_id, quality) may be empty: then only the base
    rules hold.  A null text has no words.  Repeated rows and rows without a
    doc_id are judged each on their own; other columns are ignored.
    """
    judged = stored(text_statistics(docs, "lang"), "statistics").withColumn(
        "stratum", F.coalesce("lang", F.lit("")))
    good = labels.where("quality is not null").groupBy("doc_id").agg(F.min(F.expr("quality > 0")).alias("good"))
    held = judged.where("not base_failed").select("doc_id", "stratum", *CUTOFFS)
    chosen = certify_cutoffs(held.join(good, "doc_id")).groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in CUTOFFS])
    rejected = reduce(or_, [F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule in CUTOFFS])
    # One row per language.
    return (judged.join(F.broadcast(chosen), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("stratum", "lang", *[f"{rule}_cutoff" for rule in CUTOFFS]))
