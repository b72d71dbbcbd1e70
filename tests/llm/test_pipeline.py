"""The corpus pipeline's choices on rows whose ids are null or repeated."""

import collections
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    text = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9999)}" for _ in range(60))
    different = [(i if i < 20 else None, text(), "en", "s1", 300) for i in range(40)]
    return different + [different[3]] * 4 + [different[30]] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_null_ids_keep_their_documents_and_repeated_rows_leave_one(spark, docs, rows, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    passed = corpus_pipeline.reject_poor_text(spark, docs, str(tmp_path))
    assert passed.columns == docs.columns
    assert collections.Counter(map(tuple, passed.collect())) == collections.Counter(rows)
    left = corpus_pipeline.keep_one_of_near_copies(spark, passed, str(tmp_path))
    assert left.columns == docs.columns
    assert collections.Counter(map(tuple, left.collect())) == collections.Counter(set(rows))


def test_mix_counts_each_row_once(spark, docs, rows):
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    # One source gets one and a half times its words, and all rows have equally many.
    assert mixed.columns == docs.columns and mixed.count() == 1.5 * len(rows)


def test_all_stages_in_order(spark, small_dir, tmp_path):
    placed = corpus_pipeline.run(spark, small_dir)
    sequences = placed.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert sequences and max(r["sum(length)"] for r in sequences) <= 1024
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    ids = {r["doc_id"] for r in documents.select("doc_id").collect()}
    kept = {r["doc_id"] for r in placed.select("doc_id").distinct().collect()}
    assert kept < ids and len(kept) > len(ids) / 3
