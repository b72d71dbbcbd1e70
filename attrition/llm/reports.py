"""The operators applied to the tables of a data folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``, and returns one
row for each row of its table (packing: for each piece of a document; source
divergence: for each ranked source or term).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.credentials import scan_secrets
from attrition.llm.language_model import score_documents
from attrition.llm.main_text import extract_main_text
from attrition.llm.mixing import mix_sources
from attrition.llm.ngram_join import ngram_groups
from attrition.llm.packing import pack_documents
from attrition.llm.quality_rules import apply_quality_rules
from attrition.llm.site_quality import score_with_sites
from attrition.llm.source_divergence import source_divergence
from attrition.llm.token_files import read_token_files, write_token_files
from attrition.llm.url_filter import filter_urls
from attrition.llm.vector_index import link_vectors
from attrition.session import fresh_dir
from attrition.sources.tables import read_table


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every whole document, with a baseline from word counts."""
    return score_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and symbol counts of every document, and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the pattern kinds, a digest of their places, and all spans as text."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(told(patterns), 256).alias("base_sha256"), told("spans").alias("spans"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes to bring its source to its target."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by its address, and by which rule."""
    return filter_urls(read_table(spark, data_dir, "pages"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal vectors of one label, and the one kept of each."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a document is good, given its text, its site and its section."""
    return score_with_sites(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs."""
    return ngram_groups(read_table(spark, data_dir, "documents"))


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's distance from the other sources of its language, and the words
    it uses more than they do."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from
    newly written token files in the shared work folder."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    n_tokens = F.expr("octet_length(tokens) div 4")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
