"""Passage retrieval jobs: index build, BM25, re-ranking, TF-IDF searches,
training pairs and ranking metrics over articles and search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators import chunking, retrieval, similar, smart_index, sparse
from quire.operators.ordering import global_row_number
from quire.plans.text_jobs import articles
from quire.session import new_output_dir, write_and_read
from quire.sources.news import clean_articles
from quire.sources.tables import read_table


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-window passages of the distinct articles."""
    return chunking.token_windows(articles(spark, data_dir), "article_uuid", "text")


def build_index(spark: SparkSession, data_dir: str) -> str:
    """Cut the articles into passages and write them with their index tables
    to a new folder; returns its path, which the searches take."""
    path = new_output_dir(spark, "passage_index")
    stored = write_and_read(passages(spark, data_dir).select("key", "text"), f"{path}/passages")
    index = sparse.passage_index(stored)
    postings = write_and_read(index["postings"].sortWithinPartitions("term"), f"{path}/postings")
    write_and_read(sparse.document_frequencies(postings).sortWithinPartitions("term"), f"{path}/terms")
    lengths = write_and_read(index["doc_lengths"], f"{path}/doc_lengths")
    write_and_read(sparse.corpus_size(lengths), f"{path}/params")
    return path


def open_index(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of a stored index and its ``passages``."""
    return {t: spark.read.parquet(f"{path}/{t}") for t in ("passages", "postings", "terms", "doc_lengths", "params")}


def passage_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and reload the passage index; one row per (term, key)."""
    return sparse.index_view(open_index(spark, build_index(spark, data_dir)))


def bm25_passage_search(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Best 15 passages per search query by BM25, the top 3 flagged.  Searches
    the index stored at ``index_path``, or a new one."""
    index = open_index(spark, index_path or build_index(spark, data_dir))
    return sparse.bm25_search(read_table(spark, data_dir, "search_queries"), index, k=15)


def two_stage_rerank(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """The BM25 hits of each query re-ordered by ROUGE-1 F1 between query and passage."""
    index_path = index_path or build_index(spark, data_dir)
    hits = bm25_passage_search(spark, data_dir, index_path)
    return retrieval.rouge1_rerank(hits, read_table(spark, data_dir, "search_queries"), open_index(spark, index_path)["passages"])


def long_context_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's hits reordered so the best sit at both ends of the list."""
    hits = bm25_passage_search(spark, data_dir)
    return retrieval.long_context_positions(hits).select("query_id", "pos", "key", "rank")


def bm25_article_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 passage hits mapped to articles at their best rank, re-ranked."""
    hits = bm25_passage_search(spark, data_dir).withColumn(
        "article_uuid", F.regexp_extract("key", "^(.*)_[0-9]+$", 1)
    )
    best = hits.groupBy("query_id", "article_uuid").agg(F.min("rank").alias("_best"))
    w = Window.partitionBy("query_id").orderBy("_best")
    return best.select("query_id", "article_uuid", F.row_number().over(w).cast("int").alias("rank"))


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, AP, MRR and NDCG at 10 of the BM25 article ranking against judgements."""
    ranked = bm25_article_ranking(spark, data_dir)
    return retrieval.ranking_metrics(ranked, read_table(spark, data_dir, "relevance"))


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site passage index sizes plus a whole-index row (site null)."""
    docs = articles(spark, data_dir)
    p = chunking.token_windows(docs, "article_uuid", "text").join(
        docs.select(F.col("article_uuid").alias("doc"), "site"), "doc"
    )
    sizes = p.rollup("site").agg(
        F.countDistinct("doc").alias("docs"),
        F.count("*").alias("passages"),
        F.sum(F.length("text")).cast("long").alias("chars"),
    )
    terms = (
        p.select("site", F.explode(tx.bm25_tokens("text")).alias("term")).distinct()
        .rollup("site").agg(F.countDistinct("term").alias("terms"))
    )
    return sizes.join(terms, sizes["site"].eqNullSafe(terms["site"]), "left").select(
        sizes["site"], "docs", "passages", "chars", F.coalesce(F.col("terms"), F.lit(0)).alias("terms")
    )


def query_passage_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three term queries per passage from its top tf*ln(N/df) terms."""
    idx = open_index(spark, build_index(spark, data_dir))
    w = (
        idx["postings"].join(idx["terms"], "term").crossJoin(F.broadcast(idx["params"]))
        .select("key", "term", (F.col("tf") * F.log(F.col("n_docs") / F.col("df"))).alias("weight"))
    )
    top = sparse.top_k(w, ["key"], [F.col("weight").desc(), F.col("term")], 9, "_r")
    queries = top.withColumn("j", ((F.col("_r") - 1) / 3).cast("int")).groupBy("key", "j").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "term"))), lambda s: s["term"]), " ")
        .alias("query")
    )
    return queries.join(idx["passages"], "key").select(
        "key", "j", "query", F.concat(F.col("key"), F.lit(":"), F.col("text")).alias("passage")
    )


def distinct_passage_batches(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Batches of ``size`` training pairs with no passage twice in a batch.

    A pair's round is the occurrence number of its passage; rounds are cut
    into consecutive blocks.  Numbering uses a distributed global sort, and
    the per-round offsets come from a table with one row per round.
    """
    pairs = query_passage_training_pairs(spark, data_dir).select("key", "j")
    rounds = pairs.withColumn(
        "round", F.row_number().over(Window.partitionBy("key").orderBy("j"))
    )
    numbered = global_row_number(rounds, [F.col("round"), F.col("key"), F.col("j")], "_g")
    per_round = numbered.groupBy("round").agg(F.count("*").alias("_c"), F.min("_g").alias("_start"))
    offsets = per_round.select(
        "round", "_start",
        F.coalesce(
            F.sum(F.ceil(F.col("_c") / size)).over(Window.orderBy("round").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_boff"),
    )
    out = numbered.join(F.broadcast(offsets), "round")
    batch = F.col("_boff") + F.floor((F.col("_g") - F.col("_start")) / size) + 1
    return out.select("key", "j", batch.cast("int").alias("batch"))


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` distinct passage texts chosen by a seeded hash order."""
    psg = passages(spark, data_dir).groupBy("text").agg(F.min("key").alias("key"))
    return psg.orderBy(F.xxhash64(F.col("key"), F.lit(seed)), F.col("key")).limit(n).select("key", "text")


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested news article table."""
    return clean_articles(read_table(spark, data_dir, "articles"))


def sorted_page(spark: SparkSession, data_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    """Articles at positions offset+1..offset+size, newest first."""
    a = news_articles(spark, data_dir)
    top = a.orderBy(F.col("published_at").desc_nulls_last(), F.col("key")).limit(offset + size)
    numbered = top.withColumn(
        "pos", F.row_number().over(
            Window.orderBy(F.col("published_at").desc_nulls_last(), F.col("key"))
        ).cast("int")
    )
    return numbered.where(F.col("pos") > offset).select("pos", "key", "published_at", "title")


def match_sorted_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles sharing a term with each query, newest first, one page."""
    return sparse.match_sorted(news_articles(spark, data_dir), read_table(spark, data_dir, "search_queries"))


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article, the 10 most similar others by the TF-IDF weight of its top terms."""
    return similar.more_like_this(articles(spark, data_dir), "article_uuid", tx.word_tokens("text"))


def republished_articles(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """All pairs of articles with nearly the same body: the one published
    first, its copy and their similarity.  The table is written and returned
    read back; articles without a publication time count as the latest."""
    news = news_articles(spark, data_dir)
    pairs = similar.similar_pairs(news, "key", tx.preprocess_tokens("text"), least)
    times = news.select("key", F.struct(F.col("published_at").isNull().alias("undated"), "published_at", "key").alias("order"))
    for side in ("key1", "key2"):
        pairs = pairs.join(times.select(F.col("key").alias(side), F.col("order").alias(f"order_{side}")), side)
    original, copy = F.least("order_key1", "order_key2")["key"], F.greatest("order_key1", "order_key2")["key"]
    found = pairs.select(original.alias("original"), copy.alias("copy"), F.col("cosine").alias("similarity"))
    return write_and_read(found, new_output_dir(spark, "republished_articles"))


def smart_tfidf_search(spark: SparkSession, data_dir: str, code: str = "Lpb") -> DataFrame:
    """Top 10 articles per query by cosine of SMART Lpb TF-IDF vectors."""
    docs = articles(spark, data_dir).select(F.col("article_uuid").alias("key"), "text")
    res = sparse.smart_search(docs, read_table(spark, data_dir, "search_queries"), [code])
    return res.drop("param")


SMART_CODES = [x + y + "c" for x in sparse.SMART_TF_CODES for y in sparse.SMART_DF_CODES]


def smart_tfidf_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SMART TF-IDF search for every weighting code of a grid, stacked with the code."""
    docs = articles(spark, data_dir).select(F.col("article_uuid").alias("key"), "text")
    return sparse.smart_search(docs, read_table(spark, data_dir, "search_queries"), SMART_CODES)


def article_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search query answered from a stored article index, under the SMART
    weighting that ranks the judged articles best.  The index is written with
    the score of every weighting beside it (``code_scores``)."""
    path, queries = new_output_dir(spark, "article_index"), read_table(spark, data_dir, "search_queries")
    smart_index.create(path, articles(spark, data_dir), "article_uuid")
    scores = smart_index.code_scores(spark, path, queries, read_table(spark, data_dir, "relevance"), SMART_CODES)
    best = write_and_read(scores, f"{path}/code_scores").orderBy(F.col("score").desc(), "param").first()
    code = best["param"] if best else min(SMART_CODES)
    smart_index.weigh(spark, path, code)
    return smart_index.search(spark, path, queries, code).select("query_id", "rank", "key", "similarity", "param")
