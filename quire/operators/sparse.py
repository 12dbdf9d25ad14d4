"""Sparse retrieval: inverted passage index, BM25, SMART TF-IDF, TF-IDF
cosine and full-text match.

Searches score documents in blocks (:mod:`quire.operators.scoring`).  Tables of
the vocabulary or of all documents are joined by sorting: they compress well and
would unpack to many times that size if they were broadcast.  Other joins are
left to the planner; adaptive execution splits skewed term partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text as tx
from quire.operators.ordering import global_row_number
from quire.operators.scoring import best_matches, parts_of_vectors, vectors
from quire.session import cut_lineage, new_output_dir, write_and_read

BM25_K1 = 1.5
BM25_B = 0.75
BM25_NEG_IDF_FACTOR = 0.25


def stable_sum(c: Column) -> Column:
    """Sum that does not depend on the order rows reach the aggregate: the
    terms are sorted before adding, so mathematically equal scores come out
    bit-equal and the key tie-break decides.  For groups of bounded size
    (the terms one query or one seed shares with a document)."""
    return F.aggregate(F.array_sort(F.collect_list(c.cast("double"))), F.lit(0.0), lambda acc, x: acc + x)


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows per ``keys`` and number them 1..k.

    Written as ``row_number() <= k`` so Spark plans a partial group limit
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )


# ---------------------------------------------------------------------------
# Passage index and BM25
# ---------------------------------------------------------------------------


def passage_index(passages: DataFrame, key: str = "key", text_col: str = "text") -> dict[str, DataFrame]:
    """Index tables of a passage set.

    Returns ``postings`` (term, key, tf, positions, doc_len), ``doc_lengths``
    (key, doc_len), ``terms`` (term, df) and ``params`` (one row: n_docs, avgdl).
    Positions count tokens after stop-word removal.  A posting has the length of
    its passage, so a search does not have to bring them together.
    """
    texts = passages.select(F.col(key).alias("key"), text_col)
    length = F.size("_tok").cast("int").alias("doc_len")
    doc_lengths = texts.select("key", tx.bm25_tokens(text_col).alias("_tok")).select("key", length)
    # Texts are moved once, by key: their words are then counted where they are.
    toks = texts.repartition("key").select("key", tx.bm25_tokens(text_col).alias("_tok"))
    occ = toks.select("key", length, F.posexplode("_tok").alias("pos", "term"))
    postings = occ.groupBy("term", "key").agg(
        F.count("*").cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.max("doc_len").alias("doc_len"),
    )
    return {"postings": postings, "doc_lengths": doc_lengths, "terms": document_frequencies(postings), "params": corpus_size(doc_lengths)}


def document_frequencies(postings: DataFrame) -> DataFrame:
    """(term, df) of an index's postings."""
    return postings.groupBy("term").agg(F.count("*").alias("df"))


def corpus_size(doc_lengths: DataFrame) -> DataFrame:
    """One row: number of documents and their mean length."""
    return doc_lengths.agg(F.count("*").alias("n_docs"), F.avg("doc_len").cast("double").alias("avgdl"))


def index_view(index: dict[str, DataFrame]) -> DataFrame:
    """One row per (term, key) with df, doc_len and corpus statistics."""
    return (
        index["postings"]
        .join(index["terms"], "term")
        .crossJoin(F.broadcast(index["params"]))
        .select("term", "key", "tf", "positions", "df", "doc_len", "n_docs", "avgdl")
    )


def bm25_idf(index: dict[str, DataFrame]) -> DataFrame:
    """(term, idf): Okapi idf; negative idf replaced by 0.25 x mean idf."""
    raw = index["terms"].crossJoin(F.broadcast(index["params"])).select(
        "term",
        (F.log(F.col("n_docs") - F.col("df") + 0.5) - F.log(F.col("df") + 0.5)).alias("idf"),
    )
    mean_idf = raw.agg(F.avg("idf").alias("mean_idf"))
    return raw.crossJoin(F.broadcast(mean_idf)).select(
        "term",
        F.when(F.col("idf") < 0, F.lit(BM25_NEG_IDF_FACTOR) * F.col("mean_idf"))
        .otherwise(F.col("idf"))
        .alias("idf"),
    )


def bm25_search(queries: DataFrame, index: dict[str, DataFrame], k: int = 15,
                query_key: str = "query_id", query_text: str = "query_text",
                k1: float = BM25_K1, b: float = BM25_B, digits: int | None = None) -> DataFrame:
    """Best ``k`` passages per query by BM25 (query repeats counted), scores
    rounded to ``digits`` decimals before ranking if given.

    Only passages sharing a term with the query are scored.
    """
    qterms = cut_lineage(
        queries.select(F.col(query_key).alias("qid"), F.explode(tx.bm25_tokens(query_text)).alias("term"))
        .groupBy("qid", "term")
        .agg(F.count("*").alias("qtf"))
        .join(bm25_idf(index), "term")
        .select("qid", "term", (F.col("qtf") * F.col("idf")).alias("weight"))
    )
    postings = index["postings"].join(F.broadcast(qterms.select("term").distinct()), "term", "left_semi")
    docs = postings.crossJoin(F.broadcast(index["params"]))
    denom = F.col("tf") + k1 * (1 - b + b * F.col("doc_len") / F.col("avgdl"))
    docs = docs.select(F.lit("").alias("space"), "key", "term", (F.col("tf") * (k1 + 1) / denom).alias("weight"))
    scores = best_matches(vectors(qterms.withColumn("space", F.lit("")), ["space", "qid"]), parts_of_vectors(docs), k, postings.count(), digits)
    ranked = top_k(scores, ["qid"], [F.col("score").desc(), F.col("key")], k)
    return ranked.select(
        F.col("qid").alias(query_key), "rank", "key", "score", (F.col("rank") <= 3).alias("top")
    )


# ---------------------------------------------------------------------------
# TF-IDF weights
# ---------------------------------------------------------------------------


def term_counts(docs: DataFrame, key: str, tokens: Column) -> DataFrame:
    """(key, term, tf) from an array-of-tokens expression."""
    return (
        docs.select(F.col(key).alias("key"), F.explode(tokens).alias("term"))
        .groupBy("key", "term")
        .agg(F.count("*").alias("tf"))
    )


def smooth_idf_weights(tf: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw tf x smooth idf, idf = ln((1+N)/(1+df)) + 1 with N the number of
    rows of ``docs`` (texts without tokens count too).  Returns (weights
    (key, term, weight), idf (term, idf))."""
    n = docs.agg(F.count("*").alias("n"))
    idf = (
        tf.groupBy("term").agg(F.count("*").alias("df"))
        .crossJoin(F.broadcast(n))
        .select("term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf"))
    )
    w = tf.join(idf, "term").select("key", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    return w, idf


def unit_normalise(weights: DataFrame, keys: list[str], value: str = "weight") -> DataFrame:
    """Scale each vector (rows grouped by ``keys``) to unit Euclidean length;
    all-zero vectors are dropped."""
    norms = weights.groupBy(*keys).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return (
        weights.join(norms, keys)
        .where(F.col("_norm") > 0)
        .withColumn(value, F.col(value) / F.col("_norm"))
        .drop("_norm")
    )


def smart_tf(code: str, tf: Column, max_tf: Column, mean_tf: Column) -> Column:
    """SMART term-frequency component."""
    return {
        "b": F.when(tf > 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        "n": tf.cast("double"),
        "a": 0.5 + 0.5 * tf / max_tf,
        "l": 1 + F.log2(tf),
        "d": 1 + F.log2(1 + F.log2(tf)),
        "L": (1 + F.log2(tf)) / (1 + F.log2(mean_tf)),
    }[code]


def smart_df(code: str, df: Column, n: Column) -> Column:
    """SMART document-frequency component."""
    return {
        "n": F.lit(1.0),
        "f": F.log2(n / df),
        "p": F.greatest(F.lit(0.0), F.coalesce(F.log2((n - df) / df), F.lit(0.0))),
    }[code]


#: Similarities are equal to so many decimals whatever the order of their sums.
SIMILARITY_DIGITS = 12
SMART_TF_CODES = ["b", "n", "a", "l", "d", "L"]
SMART_DF_CODES = ["n", "f", "p"]


def smart_weights(tf: DataFrame, df: DataFrame, n_docs: DataFrame, codes: list[str]) -> DataFrame:
    """(param, key, term, weight) for each SMART code, unit-normalised.

    ``tf``: (key, term, tf); ``df``: (term, df) from the corpus; ``n_docs``:
    one row ``n``.  The tf statistics (max, mean) are taken per key.
    """
    per_term = smart_vectors(tf, df, n_docs, codes).select("param", "key", F.explode(F.arrays_zip("terms", "weights")).alias("_e"))
    return per_term.select("param", "key", F.col("_e.terms").alias("term"), F.col("_e.weights").alias("weight"))


def query_terms(queries: DataFrame, query_text: str = "query_text") -> DataFrame:
    """The distinct terms (term) that ``queries`` ask for."""
    return queries.select(F.explode(tx.preprocess_tokens(query_text)).alias("term")).distinct()


def smart_vectors(tf: DataFrame, df: DataFrame, n_docs: DataFrame, codes: list[str], asked: DataFrame | None = None) -> DataFrame:
    """The weights of :func:`smart_weights`, one row (param, key, terms,
    weights) per vector.  A document's terms are gathered once for all codes.
    With ``asked`` (term), the unit vectors keep only their weights of those terms."""
    df = df.withColumn("asked", F.lit(True)) if asked is None else df.join(asked.withColumn("asked", F.lit(True)), "term", "left")
    # A term that nobody asks for only adds to the length of its vector.
    entry = F.struct(F.when(F.col("asked"), F.col("term")).alias("term"), F.col("tf").cast("double").alias("tf"), F.col("df").cast("double").alias("df"), F.coalesce("asked", F.lit(False)).alias("asked"))
    docs = tf.where(F.col("key").isNotNull()).join(df.hint("merge"), "term", "left").groupBy("key").agg(
        F.array_sort(F.collect_list(entry)).alias("_e"), F.max("tf").alias("_max"), F.avg("tf").alias("_mean")
    ).crossJoin(F.broadcast(n_docs))

    def weights(code: str) -> Column:
        def weight(e: Column) -> Column:
            return F.coalesce(smart_tf(code[0], e["tf"], F.col("_max"), F.col("_mean")) * smart_df(code[1], e["df"], F.col("n")), F.lit(0.0))

        return F.transform("_e", weight)

    # Terms outside the corpus only count for the statistics of their text.
    docs = docs.withColumn("_e", F.filter("_e", lambda e: e["df"].isNotNull()))
    per_code = F.explode(F.array(*[F.struct(F.lit(c).alias("param"), weights(c).alias("raw")) for c in codes]))
    raw = docs.select("key", "_e", per_code.alias("_c")).select("_c.param", "key", "_e", "_c.raw")
    # Added from the smallest on, so that equal weights of other terms give an equal length.
    norm = F.sqrt(F.aggregate(F.array_sort("raw"), F.lit(0.0), lambda acc, w: acc + w * w))
    kept = F.filter(F.arrays_zip(F.col("_e.term").alias("term"), F.col("_e.asked").alias("asked"), F.col("raw").alias("weight")), lambda e: e["asked"])
    unit = raw.withColumn("_norm", norm).where("_norm > 0").select("param", "key", "_norm", kept.alias("_v"))
    return unit.select("param", "key", F.col("_v.term").alias("terms"), F.transform("_v.weight", lambda w: w / F.col("_norm")).alias("weights"))


def smart_search(docs: DataFrame, queries: DataFrame, codes: list[str], k: int = 10,
                 doc_key: str = "key", doc_text: str = "text",
                 query_key: str = "query_id", query_text: str = "query_text") -> DataFrame:
    """Top ``k`` documents per query and SMART code by cosine (> 0).

    Both sides use the topic-model token chain; query terms absent from the
    corpus are dropped, the query's tf statistics are its own.
    """
    # Every term of a document is moved with its key: numbers in the order of the keys are short.
    keys = docs.select(F.col(doc_key).alias("key")).distinct()
    n_docs = cut_lineage(keys.agg(F.count("*").cast("double").alias("n")))
    numbers = cut_lineage(global_row_number(keys.where("key is not null"), [F.col("key")], "doc"))
    texts = docs.select(F.col(doc_key).alias("key"), F.col(doc_text).alias("text")).join(numbers, "key")
    # Stemming the corpus is the dear part: done once, read by each step below.
    words = texts.select(F.col("doc").alias("key"), tx.preprocess_tokens("text").alias("_words")).repartition("key")
    # The outer form asks for no filter on the words, which would find them a second time.
    counts = words.select("key", F.explode_outer("_words").alias("term")).where("term is not null").groupBy("key", "term").agg(F.count("*").alias("tf"))
    dtf = write_and_read(counts, new_output_dir(docs.sparkSession, "term_counts"))
    df = cut_lineage(dtf.groupBy("term").agg(F.count("*").alias("df")))
    asked = query_terms(queries, query_text)
    n_weights = dtf.join(asked, "term", "left_semi").count()
    hits = smart_hits(queries, df, n_docs, smart_vectors(dtf, df, n_docs, codes, asked), n_weights, codes, k, query_key, query_text, SIMILARITY_DIGITS)
    return hits.withColumnRenamed("key", "doc").join(numbers, "doc").select("param", query_key, "rank", "key", "similarity")


def smart_hits(queries: DataFrame, df: DataFrame, n_docs: DataFrame, docs: DataFrame, n_weights: int, codes: list[str], k: int = 10,
               query_key: str = "query_id", query_text: str = "query_text", digits: int | None = None) -> DataFrame:
    """The search of :func:`smart_search` over document vectors (param, key,
    terms, weights) with about ``n_weights`` weights under one code, and the
    document frequencies and number of documents; similarities are rounded to
    ``digits`` decimals before ranking if given."""
    qtf = term_counts(queries, query_key, tx.preprocess_tokens(query_text))
    qtf = qtf.join(df.select("term").hint("merge"), "term", "left_semi")
    wanted = cut_lineage(smart_vectors(qtf, df, n_docs, codes).withColumnsRenamed({"param": "space", "key": "qid"}))
    sims = best_matches(wanted, docs.withColumnRenamed("param", "space"), k, n_weights, digits)
    sims = sims.withColumnsRenamed({"space": "param", "score": "similarity"}).where(F.col("similarity") > 0)
    ranked = top_k(sims, ["param", "qid"], [F.col("similarity").desc(), F.col("key")], k)
    return ranked.select("param", F.col("qid").alias(query_key), "rank", "key", "similarity")


def tfidf_fit_transform(corpus: DataFrame, corpus_key: str, corpus_text: str,
                        queries: DataFrame, query_key: str, query_text: str) -> DataFrame:
    """Fit smooth-idf TF-IDF on ``corpus`` (word tokens) and transform the
    query texts: (query key, term, weight), unit length, vocabulary only."""
    present = corpus.where(F.col(corpus_text).isNotNull())
    ctf = term_counts(present, corpus_key, tx.word_tokens(corpus_text))
    _, idf = smooth_idf_weights(ctf, present)
    qtf = term_counts(queries, query_key, tx.word_tokens(query_text))
    w = qtf.join(idf, "term").select("key", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    w = unit_normalise(w.where(F.col("weight") != 0), ["key"])
    return w.select(F.col("key").alias(query_key), "term", "weight")


def tfidf_cosine_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Cosine of smooth-idf TF-IDF vectors for each (index1, index2).

    ``texts``: (id, clean) -- the corpus.  Pairs whose side has no tokens
    get 0.
    """
    tf = term_counts(texts, "id", tx.word_tokens("clean"))
    w, _ = smooth_idf_weights(tf, texts)
    unit = unit_normalise(w, ["key"])
    a = unit.select(F.col("key").alias("index1"), "term", F.col("weight").alias("w1"))
    b = unit.select(F.col("key").alias("index2"), "term", F.col("weight").alias("w2"))
    p = pairs.select("index1", "index2").distinct()
    # Pair-first: each pair's terms come from its own first side, so a hot term
    # only meets the pairs that hold it.
    dots = (
        p.join(a, "index1")
        .join(b, ["index2", "term"])
        .groupBy("index1", "index2")
        .agg(F.sum(F.col("w1") * F.col("w2")).alias("cosine"))
    )
    return p.join(dots, ["index1", "index2"], "left").select(
        "index1", "index2", F.coalesce(F.col("cosine"), F.lit(0.0)).alias("cosine")
    )


def match_sorted(docs: DataFrame, queries: DataFrame, size: int = 10, offset: int = 0,
                 doc_key: str = "key", doc_text: str = "text", sort_col: str = "published_at",
                 query_key: str = "query_id", query_text: str = "query_text") -> DataFrame:
    """Documents sharing any standard-analyzer term with the query, sorted by
    ``sort_col`` desc (nulls last) then key, positions offset+1..offset+size.

    Exact pruning: a document in a query's first offset+size results is in
    the first offset+size of at least one of the query's terms, so each term
    keeps only its own best offset+size documents before the query join.
    """
    depth = offset + size
    order = [F.col(sort_col).desc_nulls_last(), F.col("key")]
    dterms = docs.select(
        F.col(doc_key).alias("key"), F.col(sort_col), F.explode(F.array_distinct(tx.analyze_standard(doc_text))).alias("term")
    )
    per_term = top_k(dterms, ["term"], order, depth, "_tr").drop("_tr")
    qterms = queries.select(
        F.col(query_key).alias("qid"), F.explode(F.array_distinct(tx.analyze_standard(query_text))).alias("term")
    )
    hits = qterms.join(per_term, "term").select("qid", "key", sort_col).distinct()
    ranked = top_k(hits, ["qid"], order, depth, "pos").where(F.col("pos") > offset)
    return ranked.select(
        F.col("qid").alias(query_key), "pos", "key", sort_col
    )
