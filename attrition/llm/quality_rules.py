"""Quality rules whose cutoffs keep the risk of rejecting good text under a bound.

A rule rejects a document when one of its signals (share of symbols, of shouted
words, of repeated lines, ...) is above a cutoff.  All rules stand in one fixed
order, from those that hardly any good text breaks to strict ones, and each
stratum, such as a language, uses them up to a place of its own.  That place comes
from labelled documents: an exact binomial test must show that the rules up to it
together reject less than ``risk`` of the good documents.  Places are tested in
order up to the first that fails, so only the number of strata divides the error
``doubt``: with probability 1 - ``doubt`` all strata keep the bound at once.  With
four strata, the default bound needs 217 good documents in a stratum; one with fewer
gets no rule and keeps its documents.

Everything is made of DataFrame functions; no document leaves its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage

#: Each signal is a share between 0 and 1; more is worse.
SIGNALS = {
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "line_share": "try_divide(n_dup_lines, n_lines)",
    "symbol_share": "try_divide(n_symbols, n_words)",
    "mark_share": "try_divide(n_marks, word_chars)",
    "upper_share": "try_divide(n_upper, word_chars)",
}
#: The cutoffs of each signal.  The rules' order takes the first of every signal,
#: then the second ones, and so on.
CUTOFFS = {
    "repeat_share": (0.9, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.12, 0.08, 0.05),
    "line_share": (0.9, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.12, 0.08, 0.05),
    "symbol_share": (0.9, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03, 0.02, 0.01, 0.005, 0.002),
    "mark_share": (0.9, 0.7, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.16, 0.13, 0.1, 0.08, 0.06, 0.05),
    "upper_share": (0.9, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.16, 0.12, 0.1, 0.08, 0.05),
}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the signals need, each a long and 0 for a null text:

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_marks`` (neither letter, digit nor space), ``n_upper``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (words in a run of three words that the text has twice
    or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns(
        {
            "_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != ""),
            "_lines": lines,
            "n_symbols": count("[#*$%&|<>]"),
            "n_marks": count(r"[^\p{L}\p{N}\x20\x09-\x0D]"),
            "n_upper": count(r"\p{Lu}"),
        }
    )
    # Runs of three words as (hash, place), sorted: equal runs stand side by side.
    words = F.col("_words")
    run = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    runs = F.when(F.size(words) >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), run)))
    same = lambda x, j: (x["h"] == F.get(F.col("_runs"), j + 1)["h"]) | (x["h"] == F.get(F.col("_runs"), j - 1)["h"])
    places = F.sort_array(F.transform(F.filter("_runs", lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x["i"]))
    covered = F.transform("_places", lambda x, j: F.coalesce(F.least(F.get(F.col("_places"), j + 1) - x, F.lit(3)), F.lit(3)))
    total = lambda values: F.coalesce(F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long")
    return (
        split.withColumn("_runs", runs)
        .withColumn("_places", places)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": total(F.transform("_words", F.char_length)),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": total(covered),
            }
        )
        .drop("_words", "_lines", "_runs", "_places")
    )


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 8, brought back to n."""
    x = n + 8.0
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    product = F.lit(0.0)
    for k in range(1, 9):
        product = product + F.log(n + float(k))
    return series - product


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of chance ``p``, for k <= n * p.

    The terms are added from k down; those more than 40 standard deviations
    away are below the precision of the sum."""
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(40 * F.sqrt(k + 1.0))).cast("int"))
    start = F.struct(top.alias("term"), F.lit(0.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        here = k - i
        ratio = here * (1 - p) / ((n - here + 1) * p)
        down = F.when(here > 0, a["term"] + F.log(ratio)).otherwise(a["term"])
        return F.struct(down.alias("term"), (a["sum"] + F.exp(a["term"])).alias("sum"))

    return F.aggregate(steps, start, add, lambda a: a["sum"])


def first_broken(signal: str) -> Column:
    """The place in the order of the first rule on ``signal`` that a document with
    the counts of ``text_counts`` breaks; null if it breaks none."""
    at, value = list(SIGNALS).index(signal), F.expr(SIGNALS[signal])
    places = [F.when(value > cutoff, F.lit(level * len(SIGNALS) + at)) for level, cutoff in enumerate(CUTOFFS[signal])]
    return F.coalesce(*places)


def choose_rules(labelled: DataFrame, stratum: str, good: Column, risk: float, doubt: float) -> DataFrame:
    """(stratum, last): the place of the last safe rule in each stratum of
    ``labelled``, which has the counts of ``text_counts``.  More rules reject no
    less, so all places before a safe one are safe."""
    places = labelled.where(good).select(F.col(stratum).alias("stratum"), F.least(*map(first_broken, SIGNALS)).alias("place"))
    counted = places.groupBy("stratum", "place").agg(F.count("*").alias("n"))
    by_stratum = counted.groupBy("stratum").agg(F.sum("n").cast("double").alias("n"), F.collect_list(F.struct("place", "n")).alias("found"))
    rejected = lambda last: F.aggregate("found", F.lit(0.0), lambda k, x: k + F.when(x["place"] <= last, x["n"]).otherwise(0))
    n_rules = sum(map(len, CUTOFFS.values()))
    tested = by_stratum.select("stratum", "n", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(n_rules - 1)), rejected)).alias("last", "k"))
    strata = by_stratum.agg(F.count("*").alias("strata"))
    within = F.when(F.col("k") <= F.col("n") * risk, binomial_tail(F.col("k"), F.col("n"), risk) <= doubt / F.col("strata"))
    return tested.join(F.broadcast(strata), F.lit(True)).where(within).groupBy("stratum").agg(F.max("last").alias("last"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: float = 0.02,
    doubt: float = 0.05,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per row of ``docs``: the id, the counts, ``base_failed``, the
    ``broken`` rules, ``kept``, and the columns of ``docs`` named in ``keep``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    runs of three; a null text fails so.  ``kept``: not failed and no rule of
    its stratum broken.  ``labels`` holds ids and a label that is 1 for good
    documents; null labels and ids are ignored.  A null stratum is a stratum.
    """
    wanted = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"), *keep)
    counted = cut_lineage(text_counts(wanted).drop("text"), "counts")
    marks = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = choose_rules(counted.where(~base).join(marks, "id"), "stratum", F.col("label") == 1, risk, doubt)
    joined = counted.alias("d").join(F.broadcast(rules).alias("c"), F.col("d.stratum").eqNullSafe(F.col("c.stratum")), "left")
    broken = F.filter(F.array(*[F.when(first_broken(name) <= F.col("last"), F.lit(name)) for name in SIGNALS]), lambda x: x.isNotNull())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select(F.col("d.id").alias(id_col), *names, base.alias("base_failed"), broken.alias("broken"), *keep).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken") == 0)
    ).select(id_col, *names, "base_failed", "kept", "broken", *keep)
