"""Physical plans: filters reach the Parquet scan, scans read only the
columns a job uses, and per-query top-k runs a group limit before the
shuffle."""

from quire.plans import ingest_jobs, retrieval_jobs, text_jobs

from quire.operators import sparse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_document_lookup_pushes_the_key_filter(spark, sf_dir):
    plan = _plan(ingest_jobs.get_document(spark, sf_dir, uuid="no-such-uuid"))
    assert "PushedFilters: [IsNotNull(article_uuid), EqualTo(article_uuid,no-such-uuid)]" in plan


def test_distinct_values_reads_one_column(spark, sf_dir):
    plan = _plan(ingest_jobs.distinct_values(spark, sf_dir))
    assert "ReadSchema: struct<feed_url:string>" in plan


def test_keys_of_distinct_articles_are_read_alone(spark, sf_dir):
    plan = _plan(text_jobs.articles(spark, sf_dir).select("article_uuid"))
    assert "ReadSchema: struct<article_uuid:string>" in plan


def test_bm25_top_k_limits_groups_before_the_shuffle(spark, sf_dir):
    plan = _plan(retrieval_jobs.bm25_passage_search(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_postings_are_counted_where_their_text_is(spark):
    passages = spark.createDataFrame([("a", "red kite"), ("b", "grey fox")], "key string, text string")
    plan = sparse.passage_index(passages)["postings"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
