"""Document quality combined with the quality of its site (hierarchical empirical Bayes).

A classifier on the text gives each document a chance to be good.  Sites, and the
sections inside them, have qualities of their own: the mean chance of their
documents, drawn towards the level above (section to site, site to the whole
corpus) by as much as few documents deserve.  How strongly follows from how much
sites and sections really differ.  A document's final chance weighs its own
evidence with its section's quality, its own part left out of that.

Sites and sections only enter as sums, so their size does not matter.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.session import cut_lineage

EVIDENCE = ["log_words", "distinct_share", "symbol_share", "mark_share", "upper_share", "digit_share", "word_length", "line_share"]


def text_evidence(docs: DataFrame, text_col: str) -> DataFrame:
    """Add the classifier's inputs; all are 0 for a text without words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = lambda pattern: F.coalesce(F.try_divide(F.regexp_count(text, F.lit(pattern)), F.col("_chars")), F.lit(0.0))
    with_words = docs.withColumns({"_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), "_chars": F.char_length(text)})
    words = F.size("_words")
    lines = F.split(text, "\n", -1)
    return with_words.withColumns(
        {
            "log_words": F.log1p(words.cast("double")),
            "distinct_share": F.coalesce(F.try_divide(F.size(F.array_distinct("_words")), words), F.lit(0.0)),
            "symbol_share": share("[#*$%&|<>]"),
            "mark_share": share(r"[^\p{L}\p{N}\x20\x09-\x0D]"),
            "upper_share": share(r"\p{Lu}"),
            "digit_share": share(r"\p{N}"),
            "word_length": F.coalesce(F.try_divide(F.col("_chars"), words), F.lit(0.0)),
            "line_share": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        }
    ).drop("_words", "_chars")


def _logit(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def document_chances(evidence: DataFrame, labelled: DataFrame, seed: int, most_labels: int) -> Column:
    """The chance to be good as a column of ``evidence``, from a logistic
    regression on ``labelled`` (with a 0/1 ``label``).  With one class only, or
    no labels, it is their mean, or one half."""
    n, mean = labelled.agg(F.count("*"), F.avg("label")).first()
    if not n or mean in (0.0, 1.0):
        return F.lit(0.5 if not n else float(mean))
    if n > most_labels:
        labelled = labelled.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(most_labels)
    rows = VectorAssembler(inputCols=EVIDENCE, outputCol="features").transform(labelled)
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50).fit(rows)
    linear = F.lit(float(model.intercept))
    for name, weight in zip(EVIDENCE, model.coefficients, strict=True):
        linear = linear + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-linear))


def _strength(mean: Column, parent: Column) -> Column:
    """How many documents the level above counts for: by moments, from how far
    the groups' means vary around it beyond what their sizes explain."""
    n, gap = F.col("n"), mean - parent
    noise = F.sum(parent * (1 - parent))
    between = (F.sum(n * gap * gap) - noise) / F.sum(n)
    within = F.sum(n * parent * (1 - parent)) / F.sum(n)
    return F.least(F.lit(1e4), F.greatest(F.lit(1.0), F.coalesce(F.try_divide(within, F.greatest(between, F.lit(1e-9))), F.lit(1e4))))


def score_with_sites(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
    label_col: str = "quality",
    cutoff: float = 0.5,
    seed: int = 3,
    most_labels: int = 200_000,
) -> DataFrame:
    """(id, doc_chance, site_chance, section_chance, chance, kept) for every row.

    ``site_col`` may be a host and ``section_col`` a path or another part of the
    site; nulls form a site or section of their own.  ``labels`` holds ids and 1
    for good documents, 0 for others.  The classifier is fitted on at most
    ``most_labels`` of them, chosen by a seeded hash; all sums cover all
    documents.  ``kept``: the chance is ``cutoff`` or more.  A null or empty text
    has the chance that the classifier gives to no words."""
    wanted = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"), F.col(text_col).alias("text"))
    evidence = cut_lineage(text_evidence(wanted, "text").drop("text"), "evidence")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label in (0, 1)").distinct()
    chance = document_chances(evidence, evidence.join(known, "id"), seed, most_labels)
    scored = evidence.select("id", "site", "section", chance.cast("double").alias("p"))

    sections = cut_lineage(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("sum")), "sections")
    all_docs = sections.agg(F.sum("n").alias("all_n"), F.sum("sum").alias("all_sum"))
    whole = F.broadcast(all_docs.select((F.col("all_sum") / F.col("all_n")).alias("whole")))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).join(whole, F.lit(True))
    site_k = F.broadcast(sites.agg(_strength(F.col("sum") / F.col("n"), F.col("whole")).alias("site_k")))
    sites = sites.join(site_k, F.lit(True)).select(
        F.col("site").alias("s_site"), "whole", ((F.col("sum") + F.col("site_k") * F.col("whole")) / (F.col("n") + F.col("site_k"))).alias("site_chance")
    )
    below = sections.join(sites, F.col("site").eqNullSafe(F.col("s_site"))).drop("s_site")
    section_k = F.broadcast(below.agg(_strength(F.col("sum") / F.col("n"), F.col("site_chance")).alias("k")))
    below = below.join(section_k, F.lit(True)).select(F.col("site").alias("b_site"), F.col("section").alias("b_section"), "n", "sum", "k", "site_chance", "whole")

    same = F.col("site").eqNullSafe(F.col("b_site")) & F.col("section").eqNullSafe(F.col("b_section"))
    others = (F.col("sum") - F.col("p") + F.col("k") * F.col("site_chance")) / (F.col("n") - 1 + F.col("k"))
    final = scored.join(below, same).withColumn("section_chance", others)
    log_odds = _logit(F.col("p")) + _logit(F.col("section_chance")) - _logit(F.col("whole"))
    final = final.withColumn("chance", 1 / (1 + F.exp(-log_odds)))
    return final.select(F.col("id").alias(id_col), F.col("p").alias("doc_chance"), "site_chance", "section_chance", "chance", (F.col("chance") >= cutoff).alias("kept"))
