import duckdb

from attrition.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence, term_frequencies
from oracle import compare, rows_of_spark


def expected(table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{table}')")
    return con.execute(SOURCE_DIVERGENCE_SQL).fetchall()


def test_divergence_matches_sql(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        table = f"{data_root}/{folder}/documents.parquet"
        got = rows_of_spark(source_divergence(spark.read.parquet(table).repartition(5)))
        assert not compare(got, expected(table))


def test_divergence_of_odd_rows(spark, tmp_path):
    rows = [(i, f"{w} Émile 1{w.upper()}_x" if w else w, lang, src) for i in range(35) for w, lang, src in (("one", "en", "a"), ("two", "en", None), (None, None, "b"), ("", "en", "only-empty"))]
    rows += [(0, "rare words", "en", "a"), (None, "one " * 5000, "en", "z"), (1, "İ straße", "de", "x"), (1, "İ straße", "de", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents"))
    clashing = docs.withColumn("term", docs.source).withColumn("count", docs.doc_id)
    assert not compare(rows_of_spark(source_divergence(clashing)), expected(tmp_path / "documents" / "*.parquet"))
    assert source_divergence(docs.limit(0)).count() == 0


def test_frequencies_do_not_depend_on_spills_and_shards(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    whole = sorted(map(tuple, term_frequencies(docs).collect()))
    spilled = sorted(map(tuple, term_frequencies(docs.repartition(4), memory_terms=500, shard_bytes=50_000).collect()))
    assert whole == spilled
