"""Mix sources to target sizes by fitting documents to a word budget.

Each source gets a target size.  Whole passes over the source come first; the
rest of the target is a budget that a subset of its documents must fill:

* documents are counted by exact length, so the search works on counts;
* the subset takes an even share of every length, then long documents until
  little of the budget is left, and bounded-knapsack dynamic programming fills
  that rest as exactly as the lengths allow;
* which documents of a length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.ranks import ranks_within
from attrition.llm.text import WORD
from attrition.session import cut_lineage

#: The budget that dynamic programming fills, in words.
EXACT = 1 << 14


def bounded_knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many to take of each length so that their sum is the largest
    possible up to ``budget``."""
    reach, steps = 1, []
    mask = (1 << budget + 1) - 1
    for length, n in sorted(counts.items(), reverse=True):
        n, power = min(n, budget // length), 1
        while n and not reach >> budget & 1:
            k = min(power, n)
            steps.append((length, k, reach))
            reach = (reach | reach << length * k) & mask
            n, power = n - k, power * 2
    total, taken = reach.bit_length() - 1, {}
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            total -= length * k
            taken[length] = taken.get(length, 0) + k
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents to take of each length (over 0) to fill ``budget``."""
    counts = {k: n for k, n in counts.items() if k > 0}
    whole = sum(k * n for k, n in counts.items())
    if budget >= whole:
        return counts
    taken = {k: n * budget // whole for k, n in counts.items()}
    rest = budget - sum(k * n for k, n in taken.items())
    for length in sorted(counts, reverse=True):
        over = rest - EXACT
        if over <= 0:
            break
        n = min(counts[length] - taken[length], -(-over // length), rest // length)
        taken[length] += n
        rest -= n * length
    left = {k: counts[k] - taken[k] for k in counts if counts[k] > taken[k] and k <= rest}
    for length, n in bounded_knapsack(left, min(rest, 2 * EXACT)).items():
        taken[length] += n
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    taken = fit_budget(dict(zip(lengths["size"].tolist(), lengths["n"].tolist(), strict=True)), int(lengths["budget"].iloc[0]))
    return pd.DataFrame({"source": lengths["source"], "size": lengths["size"], "extra": [taken.get(k, 0) for k in lengths["size"].tolist()]})


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): targets in proportion to the weights, none
    above ``most`` times its source.  What a capped source leaves goes to the
    others by weight.  One row per source, so one task orders them."""
    one = Window.partitionBy(F.lit(1))
    numbered = sizes.withColumn("no", F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("no") % len(weights) + 1).cast("int"))
    capped = numbered.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of cap / weight.  The level is what
    # the sources not yet capped get for each unit of weight.
    order = one.orderBy(F.col("cap") / F.col("weight"), "no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(one) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < F.col("cap"))
    final = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), F.col("no"), F.col("level")))).over(one)["level"]
    target = F.least(F.col("cap"), F.coalesce(final * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(id, size, source_size, target, taken, kept columns) for every row.

    ``size`` is the number of words, 0 for a null or empty text.  Sources in
    the order of their code points, null last, get ``weights`` in turn and
    together ``share`` of all words, none more than ``most`` times its own.
    ``taken`` are the words the mix takes of the document: each whole pass
    counts, so it is a multiple of ``size``.  Equal input gives equal output.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep
    )
    sized = cut_lineage(sized, "sizes")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = cut_lineage(targets.withColumn("passes", passes), "targets")
    budget = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    same = F.col("c.source").eqNullSafe(F.col("t.source"))
    budgets = counts.alias("c").join(targets.alias("t"), same).select("c.source", "c.size", "c.n", budget.alias("budget"))
    extra = budgets.groupBy("source").applyInPandas(_fit_source, "source string, size long, extra long")
    ranked = ranks_within(sized, ["source", "size"], [F.xxhash64("id", F.lit(seed)), F.col("id")], "rank")
    joined = (
        ranked.alias("d")
        .join(extra.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.size") == F.col("e.size")))
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    )
    taken = F.col("d.size") * (F.col("t.passes") + (F.col("d.rank") < F.col("e.extra")).cast("long"))
    return joined.select(F.col("d.id").alias(id_col), "d.size", "t.source_size", "t.target", taken.alias("taken"), *[f"d.{c}" for c in keep])
