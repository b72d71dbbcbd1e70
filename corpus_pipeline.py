"""Prepares the corpus of a data folder for training a language model.

``STAGES`` names the steps in order: rejects poor text, keeps one document of each
group of near copies, masks credentials, mixes the sources to their target sizes,
and packs the result into sequences.  Each step takes the session, the documents
left by the one before, and the data folder.  All but the last return the columns
of ``documents``.  Ids may be null or repeated: each step's choice belongs to a row,
not to an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.credentials import redact_secrets
from attrition.llm.mixing import mix_sources
from attrition.llm.ngram_join import ngram_groups
from attrition.llm.packing import pack_documents
from attrition.llm.quality_rules import apply_quality_rules
from attrition.session import cut_lineage
from attrition.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, ``_row``.  They are written,
    so that every later read finds the same numbers."""
    return cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def reject_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = docs.withColumn("_document", F.struct(*docs.columns))
    verdicts = apply_quality_rules(rows, read_table(spark, data_dir, "labels"), keep=("_document",))
    return verdicts.where("kept").select("_document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts."""
    rows = _numbered(docs)
    groups = ngram_groups(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, as many times as it takes them."""
    rows = _numbered(docs).withColumn("_id", F.coalesce("doc_id", "_row"))
    taken = mix_sources(rows, id_col="_id", keep=("_row",)).where("taken > 0").select("_row", F.expr("taken div size").cast("int").alias("_times"))
    chosen = rows.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return chosen.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor_text),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next step."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
