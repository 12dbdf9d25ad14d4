"""Sentence splitting that learns abbreviations from the texts themselves.

An abbreviation is a word that nearly always ends in a full stop, while other
words do so only at the end of a sentence.  Counts over the whole corpus tell
the two apart by the ratio of their likelihoods; no word list and no language
is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How often an abbreviation is written with its full stop.
ABBREVIATION_SHARE = 0.99
#: A token that is a word, with full stops in or after it.
_WORD = "^\\p{L}[\\p{L}.]*$"
_END = "[.!?]$"


def word_habits(docs: DataFrame, text_col: str) -> DataFrame:
    """What is learnt of each word (lower-cased, without its last full stop).

    Columns: ``word``, ``n``, ``stopped`` (how often a full stop follows),
    ``inside`` and ``capital`` (how often it follows a word that ends no
    sentence, and how often it then has a capital), ``evidence`` (twice the log
    ratio of its likelihoods as an abbreviation and as any word) and
    ``abbreviation``: whether that is more than chance gives any of the words.
    """
    tokens = docs.select(F.split(F.regexp_replace(F.col(text_col), "(?U)^\\s+|\\s+$", ""), "(?U)\\s+").alias("t"))
    before = F.concat(F.array(F.lit(".")), F.slice("t", 1, F.size("t") - 1))
    pairs = tokens.where(F.size("t") > 0).select(F.explode(F.arrays_zip(F.col("t").alias("token"), before.alias("before"))).alias("p")).select("p.*")
    inside = ~F.col("before").rlike(_END)
    counts = (
        pairs.where(F.col("token").rlike(_WORD))
        .groupBy(F.lower(F.regexp_replace("token", "\\.$", "")).alias("word"))
        .agg(
            F.count("*").alias("n"), F.count_if(F.col("token").endswith(".")).alias("stopped"),
            F.count_if(inside).alias("inside"), F.count_if(inside & F.col("token").rlike("^\\p{Lu}")).alias("capital"),
        )
    )
    total = counts.agg(F.sum("stopped").alias("s"), F.sum("n").alias("all"), F.count("*").alias("words"))
    share = (F.col("s") + 1) / (F.col("all") + 2)
    open_ = F.col("n") - F.col("stopped")
    evidence = 2 * (F.col("stopped") * F.log(ABBREVIATION_SHARE / share) + open_ * F.log((1 - ABBREVIATION_SHARE) / (1 - share)))
    return (
        counts.crossJoin(F.broadcast(total)).withColumn("evidence", evidence)
        .withColumn("abbreviation", F.col("evidence") > 2 * F.log(F.col("words"))).drop("s", "all", "words")
    )


def split_sentences(docs: DataFrame, habits: DataFrame, key: str, text_col: str) -> DataFrame:
    """(key, sent, text): ordered sentences, numbered from 0.

    A sentence ends at '.', '!' or '?' before white space.  After the full
    stop of an abbreviation it only does if the next word has a capital that
    it mostly lacks within sentences.  White space between the joined parts
    becomes one space; blank texts give no rows.
    """
    parts = F.filter(F.split(F.regexp_replace(F.col(text_col), "(?U)^\\s+|\\s+$", ""), "(?U)(?<=[.!?])\\s+"), lambda p: p != "")
    pieces = docs.select(F.col(key).alias("key"), F.posexplode(parts).alias("pos", "part"))
    in_order = Window.partitionBy("key").orderBy("pos")
    last = F.lower(F.regexp_extract("part", "(?U)(?:^|\\s)\\P{L}*(\\p{L}[\\p{L}.]*)\\.$", 1))
    first = F.regexp_extract(F.lead("part").over(in_order), "^\\P{L}*(\\p{L}+)", 1)
    pieces = pieces.select("key", "pos", "part", last.alias("last"), first.alias("next")).withColumn("next_word", F.lower("next"))
    short = habits.where("abbreviation").select(F.col("word").alias("last"), F.lit(True).alias("short"))
    plain = habits.where(F.col("capital") * 2 < F.col("inside")).select(F.col("word").alias("next_word"), F.lit(True).alias("plain"))
    marked = pieces.join(short, "last", "left").join(plain, "next_word", "left")
    begins = F.coalesce("plain", F.lit(False)) & F.col("next").rlike("^\\p{Lu}")
    goes_on = F.coalesce("short", F.lit(False)) & ~begins
    ends = F.when(goes_on, 0).otherwise(1)
    sent = F.coalesce(F.sum(ends).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "part"))), lambda p: p["part"]), " ")
    return marked.withColumn("sent", sent).groupBy("key", "sent").agg(joined.alias("text")).select(F.col("key").alias(key), "sent", "text")
