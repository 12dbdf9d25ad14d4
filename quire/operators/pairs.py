"""Pair jobs for duplicate matching: labeled pair inputs, candidate blocking
and the pair feature table.

Texts are cleaned and profiled once per text; pairs only join two profiles,
so the expensive per-text work never repeats per pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import similarity as sim
from quire.functions import text as tx
from quire.operators.graph import connected_components
from quire.session import cut_lineage

FEATURES = ["jaccard", "sorensen", "overlap", "levenshtein", "length", "rouge_1", "rouge_2"]
#: Texts of one key that a task compares with as many others; larger keys are split.
KEY_BLOCK = 1000


def majority_target(pair_labels: DataFrame) -> DataFrame:
    """(index1, index2, target): 1 when the non-null judgements of the
    ordered pair hold more 1s than 0s, else 0."""
    return pair_labels.groupBy("index1", "index2").agg(
        F.when(
            F.sum(F.when(F.col("target") == 1, 1).otherwise(0))
            > F.sum(F.when(F.col("target") == 0, 1).otherwise(0)),
            1,
        ).otherwise(0).alias("target")
    )


def cleaned_profiles(snippets: DataFrame) -> DataFrame:
    """(id, clean, n, cmap, words, g1..g5) for snippets with text."""
    cleaned = snippets.where(F.col("text").isNotNull()).select(
        F.col("snippet_id").alias("id"), tx.clean_text("text").alias("clean")
    )
    return cleaned.select("id", "clean", *sim.text_profile("clean"))


def labeled_pairs(pair_labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct judged (index1, index2) whose both texts exist, with the
    majority target and both sides' profiles as ``a``/``b`` structs."""
    # Profiles grow with the texts and unpack to many times their stored size: too large to send to every task.
    side = profiles.select("id", F.struct(*[c for c in profiles.columns if c != "id"]).alias("p")).hint("merge")
    a = side.withColumnRenamed("id", "index1").withColumnRenamed("p", "a")
    b = side.withColumnRenamed("id", "index2").withColumnRenamed("p", "b")
    return majority_target(pair_labels).join(a, "index1").join(b, "index2")


def qgram_features(pairs: DataFrame) -> DataFrame:
    i = sim.multiset_intersection("a.cmap", "b.cmap")
    p = pairs.withColumn("_i", i)
    m = sim.qgram_measures(F.col("_i"), F.col("a.n"), F.col("b.n"))
    return p.select("index1", "index2", *[v.alias(k) for k, v in m.items()])


def ncd_features(pairs: DataFrame) -> DataFrame:
    m = sim.ncd_measures("a.cmap", "b.cmap")
    return pairs.select("index1", "index2", *[v.alias(k) for k, v in m.items()])


def edit_features(pairs: DataFrame) -> DataFrame:
    m = sim.edit_measures("a.clean", "b.clean")
    return pairs.select("index1", "index2", *[v.alias(k) for k, v in m.items()])


def jaro_features(pairs: DataFrame) -> DataFrame:
    return pairs.select("index1", "index2", sim.jaro_udf("a.clean", "b.clean").alias("j")).select(
        "index1", "index2", "j.jaro", "j.jaro_winkler"
    )


def lcs_features(pairs: DataFrame) -> DataFrame:
    return pairs.select("index1", "index2", sim.lcs_udf("a.clean", "b.clean").alias("l")).select(
        "index1", "index2", "l.lcs_seq", "l.lcs_str"
    )


def monge_elkan_features(pairs: DataFrame) -> DataFrame:
    return pairs.select("index1", "index2", sim.monge_elkan("a.words", "b.words").alias("monge_elkan"))


def rouge_n_features(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "index1", "index2", *[sim.rouge_f1(f"a.g{n}", f"b.g{n}").alias(f"rouge_{n}") for n in range(1, 6)]
    )


def rouge_l_features(pairs: DataFrame) -> DataFrame:
    return pairs.select("index1", "index2", sim.rouge_l_udf("a.words", "b.words").alias("rouge_l"))


def polarity_per_text(profiles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, polarity): mean lexicon polarity of the text's words, each
    occurrence counted; 0 when no word is in the lexicon.

    The lexicon is a fixed-size input, normalised (lower-case, trimmed,
    duplicate terms averaged) and broadcast.
    """
    lex = lexicon.select(
        F.regexp_replace(F.lower("term"), "(?U)^\\s+|\\s+$", "").alias("word"), "polarity"
    ).groupBy("word").agg(F.avg("polarity").alias("polarity"))
    occ = profiles.select("id", F.explode(F.transform("words", lambda w: F.lower(w))).alias("word"))
    found = occ.join(F.broadcast(lex), "word").groupBy("id").agg(F.avg("polarity").alias("polarity"))
    return profiles.select("id").join(found, "id", "left").select(
        "id", F.coalesce(F.col("polarity"), F.lit(0.0)).alias("polarity")
    )


def sentiment_features(pairs: DataFrame, polarity: DataFrame) -> DataFrame:
    p1 = polarity.select(F.col("id").alias("index1"), F.col("polarity").alias("polarity1"))
    p2 = polarity.select(F.col("id").alias("index2"), F.col("polarity").alias("polarity2"))
    return (
        pairs.select("index1", "index2")
        .join(p1, "index1")
        .join(p2, "index2")
        .select("index1", "index2", "polarity1", "polarity2",
                (F.col("polarity1") - F.col("polarity2")).alias("sentiment_diff"))
    )


def pair_feature_table(pairs: DataFrame, digits: int = 6) -> DataFrame:
    """Cleaned texts, target and the matcher's training features, rounded."""
    i = sim.multiset_intersection("a.cmap", "b.cmap")
    p = pairs.withColumn("_i", i)
    q = sim.qgram_measures(F.col("_i"), F.col("a.n"), F.col("b.n"))
    e = sim.edit_measures("a.clean", "b.clean")
    feats = {
        "jaccard": q["jaccard"], "sorensen": q["sorensen"], "overlap": q["overlap"],
        "levenshtein": e["levenshtein"], "length": e["length"],
        "rouge_1": sim.rouge_f1("a.g1", "b.g1"), "rouge_2": sim.rouge_f1("a.g2", "b.g2"),
    }
    return p.select(
        "index1", "index2", F.col("a.clean").alias("clean1"), F.col("b.clean").alias("clean2"), "target",
        *[F.round(v, digits).alias(k) for k, v in feats.items()],
    )


def duplicate_groups(snippets: DataFrame, duplicates: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(snippet_id, survivor, group_size) of every snippet with text.

    Texts that are equal once cleaned are one from the start.  Of the others,
    those that share a rare word or a rare pair of neighbouring words, or half
    of the longer one's distinct words however frequent, are handed to
    ``duplicates`` as profile pairs (index1, index2, a, b); the pairs it
    returns join their groups.  Pairs that earlier links have joined already
    are left out, as they change no group.  The smallest id of a group survives.
    """
    texts = snippets.where(F.col("text").isNotNull()).select("snippet_id", "text", tx.clean_text("text").alias("_clean"))
    # Texts of which cleaning leaves nothing are only equal if they were before.
    same = F.when(F.col("_clean") != "", F.concat(F.lit("c"), "_clean")).otherwise(F.concat(F.lit("t"), "text"))
    texts = cut_lineage(texts.select("snippet_id", "text", F.sha2(same, 256).alias("same")))
    first = cut_lineage(texts.groupBy("same").agg(F.min(F.struct("snippet_id", "text")).alias("f")).select("same", "f.*"))
    words = F.col("words")
    pairs_of_words = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    worded = first.select(F.col("snippet_id").alias("id"), tx.unicode_word_runs("text").alias("words")).where(F.size("words") > 0)
    keys = worded.select("id", F.explode(F.array_distinct(F.concat(words, pairs_of_words))).alias("token"))
    profiles = cut_lineage(cleaned_profiles(first))
    side = profiles.select("id", F.struct(*[c for c in profiles.columns if c != "id"]).alias("p")).hint("merge")

    def linked(candidates: DataFrame) -> DataFrame:
        both = candidates.join(side.select(F.col("id").alias("index1"), F.col("p").alias("a")), "index1").join(
            side.select(F.col("id").alias("index2"), F.col("p").alias("b")), "index2")
        return cut_lineage(duplicates(both).select(F.col("index1").alias("src"), F.col("index2").alias("dst")))

    shared = cut_lineage(overlap_keys(worded))
    links = linked(pairs_sharing(keys).select("index1", "index2").union(pairs_with_first(shared)).distinct())
    links = links.union(linked(pairs_between_groups(shared, connected_components(links))))
    joined = connected_components(links).select(F.col("vertex").alias("snippet_id"), "component")
    survivor = first.join(joined, "snippet_id", "left").select("same", F.coalesce("component", "snippet_id").alias("survivor"))
    members = texts.select("snippet_id", "same").join(survivor, "same").select("snippet_id", "survivor")
    return members.join(members.groupBy("survivor").agg(F.count("*").alias("group_size")), "survivor").select("snippet_id", "survivor", "group_size")


def overlap_keys(texts: DataFrame) -> DataFrame:
    """(key, id, words, n_ids, first) for short texts (id, words): any two texts
    that share half of the longer one's distinct words have a key in common.

    With words in one order, rarest first, two sets of which at least half is
    shared have two words in common among the first half and two more of each.
    Every two of those words make a key; where one shared word is half, it is
    a key of its own.  ``first`` is the key's text with the smallest id.
    """
    tokens = texts.select("id", F.explode(F.array_distinct("words")).alias("word"))
    df = tokens.groupBy("word").agg(F.count("*").alias("df"))
    ranked = tokens.join(df, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "word"))).alias("w"))
    ranked = ranked.select("id", F.transform("w.word", lambda w: F.xxhash64(w)).alias("words"))
    ranked = ranked.withColumn("head", F.slice("words", 1, F.floor(F.size("words") / 2).cast("int") + 2))
    two = F.flatten(F.transform("head", lambda a, i: F.transform(F.slice("head", i + 2, F.size("head")), lambda b: F.xxhash64(a, b))))
    one = F.when(F.size("words") <= 2, F.col("words")).otherwise(F.array().cast("array<bigint>"))
    keyed = cut_lineage(ranked.select("id", "words", F.explode(F.concat(two, one)).alias("key")))
    held = keyed.groupBy("key").agg(F.count("*").alias("n_ids"), F.min(F.struct("id", "words")).alias("first")).where("n_ids > 1")
    return keyed.join(held, "key")


def _half_shared(a: str, b: str) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) >= F.greatest(F.size(a), F.size(b))


def pairs_with_first(shared: DataFrame) -> DataFrame:
    """(index1, index2): texts that share half of their words with the first text of one of their keys."""
    near = shared.where((F.col("id") != F.col("first.id")) & _half_shared("words", "first.words"))
    return near.select(F.col("first.id").alias("index1"), F.col("id").alias("index2")).distinct()


def pairs_between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(index1, index2): all texts that share half of their words and are in
    different ``groups`` (vertex, component).  Frequent keys are split into
    blocks, and every two blocks are compared on their own."""
    rows = shared.join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n_ids") / KEY_BLOCK)
    rows = rows.join(mixed.select("key"), "key").withColumn("last", blocks - 1).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    a = rows.select("key", F.col("block").alias("i"), F.explode(F.sequence("block", "last")).alias("j"), F.struct("id", "words", "component").alias("a"))
    b = rows.select("key", F.col("block").alias("j"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"), F.struct("id", "words", "component").alias("b"))
    other = (F.col("a.component") != F.col("b.component")) & ((F.col("i") < F.col("j")) | (F.col("a.id") < F.col("b.id")))
    near = a.join(b, ["key", "i", "j"]).where(other & _half_shared("a.words", "b.words"))
    return near.select(F.least("a.id", "b.id").alias("index1"), F.greatest("a.id", "b.id").alias("index2")).distinct()


def rare_token_pairs(snippets: DataFrame, max_df: int = 50) -> DataFrame:
    """Unordered pairs (index1 < index2) sharing at least one token held by
    at most ``max_df`` texts, with the number of such shared tokens.

    Blocking on rare tokens bounds every block at ``max_df`` members, so the
    pair expansion per token is bounded and hot tokens never explode.
    """
    toks = snippets.where(F.col("text").isNotNull()).select(
        F.col("snippet_id").alias("id"), F.explode(F.array_distinct(tx.unicode_word_runs("text"))).alias("token")
    )
    return pairs_sharing(toks, max_df)


def pairs_sharing(toks: DataFrame, max_df: int = 50) -> DataFrame:
    """(index1, index2, shared): ids that have tokens in common which at most
    ``max_df`` ids hold, for distinct rows (id, token)."""
    df = toks.groupBy("token").agg(F.count("*").alias("df")).where(F.col("df") <= max_df)
    rare = toks.join(df.select("token"), "token")
    a = rare.select("token", F.col("id").alias("index1"))
    b = rare.select("token", F.col("id").alias("index2"))
    return (
        a.join(b, "token")
        .where(F.col("index1") < F.col("index2"))
        .groupBy("index1", "index2")
        .agg(F.count("*").alias("shared"))
    )
