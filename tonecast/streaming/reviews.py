"""Streaming jobs over review deliveries.

Sources are folders of Parquet files that receive new files over time
(rows may arrive up to 120 days after posting; nothing is dropped as late).
Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off, and every sink is idempotent per micro-batch:
a replayed batch (same id, same rows) rewrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonecast.operators.versions import current_versions, normalized_sentiment, quarantine_reason
from tonecast.plans.ingest import compact_batches, current_table, upsert_batches
from tonecast.sources import tables
from tonecast.storage import materialize, write_table


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Review rows from a growing folder of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(tables.REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def start_review_upserts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Upsert each micro-batch of reviews into the batch-partitioned ``target``.

    Runs until the files present at start are processed (``availableNow``);
    start it again to pick up files landed since.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the micro-batch twice (its batch number, then the merge).
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            upsert_batches(rows, target, "batch_id")
        finally:
            rows.unpersist()

    return (
        review_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every review in an upsert target."""
    return current_table(spark, target, tables.REVIEW_COLUMNS)


def compact_reviews(spark: SparkSession, target: str) -> DataFrame:
    """Merge the micro-batches of ``target`` into one table of current reviews, and return these.

    Micro-batches stay cheap (each writes only its own rows); compaction pays the per-key
    merge once, whenever it runs, and later readers no longer open the batches it merged."""
    compact_batches(spark, target, tables.REVIEW_COLUMNS)
    return current_reviews(spark, target)


def _count_changes(moved: DataFrame) -> DataFrame:
    """``(day, sentiment, delta)`` of reviews that moved from an old day and label to a new one."""
    steps = F.array(
        F.struct("day", "sentiment", F.lit(1).alias("delta")),
        F.struct(F.col("old_day").alias("day"), F.col("old_sentiment").alias("sentiment"), F.lit(-1).alias("delta")),
    )
    return (
        moved.select(F.inline(steps)).where(F.col("sentiment").isNotNull())
        .groupBy("day", "sentiment").agg(F.sum("delta").alias("delta"))
    )


_VERSIONS_SCHEMA = (
    "review_id long, ingested_at timestamp_ntz, day date, sentiment string, old_day date, old_sentiment string, "
    "batch_id long"
)


def start_daily_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Maintain per-day, per-sentiment counts of current valid reviews.

    Each micro-batch is reduced to the latest version of every review, without its
    text, and compared with the versions that earlier batches stored. A newer version
    takes back the old one's count and adds its own, so revisions move a review between
    labels, and copies or stale versions change nothing. Versions and count changes
    are written to folders of the batch's own, which a repeated batch replaces;
    :func:`daily_counts` adds the changes up.
    """
    versions, changes = f"{target}/versions", f"{target}/changes"
    # An empty first folder, so that the stored versions can always be read.
    first = spark.createDataFrame([], _VERSIONS_SCHEMA).drop("batch_id")
    first.write.mode("ignore").parquet(f"{versions}/batch_id=-1")
    valid_label = F.when(quarantine_reason().isNull(), normalized_sentiment("sentiment"))

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = current_versions(batch.select(
            "review_id", "ingested_at", F.to_date("posted_at").alias("day"), valid_label.alias("sentiment")))
        stored = session.read.schema(_VERSIONS_SCHEMA).parquet(versions).where(F.col("batch_id") < batch_id)
        known = current_versions(
            stored.select("review_id", "ingested_at", "day", "sentiment")
            .join(arrived.select("review_id"), "review_id", "left_semi")
        ).toDF("review_id", "old_ingested_at", "old_day", "old_sentiment")
        moved = arrived.join(known, "review_id", "left").where(
            F.col("old_ingested_at").isNull() | (F.col("ingested_at") > F.col("old_ingested_at")))
        written = materialize(moved.drop("old_ingested_at"), f"{versions}/batch_id={batch_id}")
        # At most two rows per posting day: one small file per micro-batch.
        write_table(_count_changes(written).coalesce(1), f"{changes}/batch_id={batch_id}")

    return (
        review_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """``(day, sentiment, reviews)`` from the accumulated count changes."""
    deltas = spark.read.schema("day date, sentiment string, delta long").parquet(f"{target}/changes")
    return (
        deltas.groupBy("day", "sentiment")
        .agg(F.sum("delta").alias("reviews"))
        .where(F.col("reviews") > 0)
    )

