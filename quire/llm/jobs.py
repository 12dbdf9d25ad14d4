"""Jobs over the training-data tables: each applies one operator, with its
production parameters, to a whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.benchmark import copied_passages
from quire.llm.domain_score import domain_scores
from quire.llm.language import fit_language_model, identify_language
from quire.llm.lines import drop_repeated_lines
from quire.llm.near_duplicates import near_duplicate_components
from quire.llm.packing import pack, token_pieces
from quire.llm.passages import remove_repeated_passages
from quire.llm.quality import fit_quality, score_quality
from quire.llm.toxicity import fit_severity, score_severity
from quire.llm.tables import stored
from quire.llm.vector_links import vector_links
from quire.llm.web_archive import captures, metadata_field, read_records, write_archives
from quire.session import new_output_dir
from quire.sources.tables import read_table


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of lines, lines dropped as repeats of another
    document's, and the SHA-256 of what is left."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside passages copied from benchmark
    items, and the items concerned (their number and a digest of their ids)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = copied_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("copied.hit").cast("long")
    return found.select(
        "doc_id",
        "copied.n_words",
        n_hit.alias("n_hit"),
        F.size("copied.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("copied.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training
    sequence and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: distinct shingles, and the smallest id of its group of near duplicates."""
    found = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed with passages of an earlier
    document, and the SHA-256 of the words left, joined by single spaces."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.withColumn("words", words).select("doc_id", "n_words", "n_removed", _digest("words").alias("kept_sha256"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled
    ones; the others, marked ``held_out``, measure the accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs.join(read_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id"))
    found = score_severity(docs, model)
    return found.select("doc_id", "toxicity.severity", "toxicity.grade", "toxicity.probability", (F.col("toxicity.probability") >= 0.3).alias("toxic"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, by both views and each alone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    found = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    both = F.col("quality.both")
    return found.select("doc_id", both.alias("quality"), F.col("quality.text").alias("text_score"), F.col("quality.page").alias("page_score"), (both >= 0.5).alias("keep"))


def target_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a language model of well-rated documents predicts each
    document than one of all documents, in nats a word (low: well-rated)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return domain_scores(docs, good, "doc_id").withColumnRenamed("difference", "loss_difference")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: others with a cosine of 0.9 or more, its group, and whether it stands for the group."""
    found = vector_links(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def web_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives and lists the captures read back from
    them: size and digest of each payload, and for repeated payloads the page
    that holds it."""
    path = new_output_dir(spark, "web_archives")
    write_archives(read_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    size, digest = F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    small = F.when(F.col("record_type") == "metadata", F.col("payload")).alias("payload")
    records = read_records(spark, path).select("record_id", "record_type", "headers", "concurrent_to", small, size, digest)
    holder = F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("holder")
    found = captures(stored(records, "records"))
    page = stored(found.select("record_id", "record_type", metadata_field("page-id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", holder), "captures")
    # A response holds its own payload, so all rows find theirs in the same way.
    first = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("held")
    held = page.where("record_type = 'response'").groupBy(F.col("record_id").alias("holder")).agg(first)
    refers_to = F.when(F.col("record_type") == "revisit", F.col("held.page_id"))
    return page.join(held, "holder", "left").select("page_id", "held.payload_bytes", "held.payload_digest", "record_type", refers_to.alias("refers_to"))
