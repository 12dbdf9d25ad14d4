"""Streaming de-duplication of fetched feed items.

Feed items arrive as files; the stream keeps, per guid, the latest fetch
(largest fetched_ts, then item_id), the number of fetches and the first
fetch time.  No watermark is set: late rows of any age still count, so the
state holds one entry per guid (use the RocksDB state store at scale).

The keyed item table is maintained by ``foreachBatch``: every micro-batch
writes its updated guids under ``updates/epoch=<id>`` with overwrite, so a
replayed epoch rewrites the same files and the table never gets a row twice.
Readers take, per guid, the row of the highest epoch.  Restarting from the
checkpoint resumes at the first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.tables import first_by

FEED_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("published_ts", T.TimestampType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])


def latest_per_guid(items: DataFrame) -> DataFrame:
    """Streaming aggregate: latest fetch, fetch count and first fetch per guid."""
    latest = F.max(F.struct("fetched_ts", "item_id", "feed_url", "content")).alias("latest")
    return items.groupBy("guid").agg(
        latest, F.count("*").alias("fetch_count"), F.min("fetched_ts").alias("first_fetched_ts")
    ).select(
        "guid", F.col("latest.item_id").alias("item_id"), F.col("latest.feed_url").alias("feed_url"),
        F.col("latest.content").alias("content"), F.col("latest.fetched_ts").alias("fetched_ts"),
        "first_fetched_ts", "fetch_count",
    )


def run_dedupe(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
               files_per_batch: int = 1) -> None:
    """Process every file now in ``source_dir`` that the checkpoint has not
    seen, upserting into the item table, then stop."""
    stream = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/updates/epoch={epoch_id}")

    query = (
        latest_per_guid(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_item_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed item table: per guid the row of the latest epoch."""
    updates = spark.read.parquet(f"{table_dir}/updates")
    cols = ["guid", "item_id", "feed_url", "content", "fetched_ts", "first_fetched_ts", "fetch_count"]
    return first_by(updates, ["guid"], [-F.col("epoch")]).select(*cols)
