"""Ingestion jobs: raw uploads into review rows, and batch upserts of reviews.

Repeat uploads are found from a digest of each body, on a narrow projection,
so whole files are never shuffled to compare them.

Upserts use a keyed, batch-partitioned target (merge on read): every batch
lands in its own partition and is merged there with what the partition holds,
so a batch may arrive in several deliveries and a repeated one changes nothing;
the current table is the latest row per key over all batches. Compaction writes
that table once and names the batch files it replaces, which readers then pass
over. Spark has no transactional table format on its default classpath, so this
is the idempotent merge available with plain Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonecast.operators.joins import join_lookup
from tonecast.operators.versions import CLASS_LABELS, current_versions
from tonecast.sources import tables
from tonecast.sources.delimited import is_missing_path
from tonecast.sources.feeds import parse_records
from tonecast.storage import materialize, run_folder, write_table


def mark_repeat_uploads(feeds: DataFrame, folder: str) -> DataFrame:
    """``(file_id, is_repeat)``: same name and body as an earlier upload.

    Among equal (name, body) uploads the earliest ``received_at`` is the
    original, and for equal times the smaller ``file_id``. Each body is
    hashed once into a narrow written table; the original of each
    (name, digest) group is found by a partial aggregation, so even a file
    uploaded very many times is combined map-side, and joined back as a
    lookup table. The flags are written under ``folder``.
    """
    narrow = materialize(
        feeds.select("file_id", "file_name", "received_at", F.sha2(F.col("body"), 256).alias("digest")),
        f"{folder}/digests",
    )
    originals = narrow.groupBy("file_name", "digest").agg(
        F.min(F.struct("received_at", "file_id")).getField("file_id").alias("original_id")
    )
    marked = join_lookup(narrow, originals, ["file_name", "digest"], spread_by=["file_id"])
    flags = marked.select("file_id", (F.col("file_id") != F.col("original_id")).alias("is_repeat"))
    return materialize(flags, f"{folder}/repeat_flags")


def parsed_uploads(feeds: DataFrame, folder: str) -> DataFrame:
    """One row per upload with its parsed records and ``is_repeat``."""
    repeats = mark_repeat_uploads(feeds, folder)
    parsed = feeds.select("file_id", "file_name", "fmt", parse_records(F.col("body"), F.col("fmt")).alias("records"))
    return join_lookup(parsed, repeats, ["file_id"])


def ingest_uploads(feeds: DataFrame, folder: str) -> DataFrame:
    """Good records of non-repeat uploads as labelled review rows.

    Writes three tables under ``folder``: the good records (``reviews``), the bad
    ones with their raw text (``quarantine``), and the ``skipped_repeats``.
    """
    uploads = materialize(parsed_uploads(feeds, folder), f"{folder}/parsed")
    write_table(uploads.where("is_repeat").select("file_id", "file_name"), f"{folder}/skipped_repeats")
    records = uploads.where(~F.col("is_repeat")).select("file_id", F.explode("records").alias("r")).select(
        "file_id", "r.*"
    )
    write_table(
        records.where(~F.col("good")).select("file_id", "record_no", "raw"), f"{folder}/quarantine"
    )
    label = F.when(F.col("sentiment") == "positive", CLASS_LABELS["positive"]).otherwise(CLASS_LABELS["negative"])
    good = records.where("good").select("file_id", "record_no", "review", "sentiment", label.alias("label"))
    return materialize(good, f"{folder}/reviews")


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled reviews from the raw uploads; see :func:`ingest_uploads`."""
    return ingest_uploads(tables.feed_files(spark, data_dir), run_folder(spark, "ingest_feed_files"))


def feed_file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: repeat flag and counts of parsed, good and bad records."""
    uploads = parsed_uploads(tables.feed_files(spark, data_dir), run_folder(spark, "feed_file_validation_report"))
    return uploads.select(
        "file_id",
        "file_name",
        "fmt",
        "is_repeat",
        F.size("records").alias("records"),
        F.size(F.filter("records", lambda r: r["good"])).alias("good_records"),
        F.size(F.filter("records", lambda r: ~r["good"])).alias("bad_records"),
    )


def upsert_batches(batches: DataFrame, target: str, batch_col: str, key: str = "review_id",
                   order: str = "ingested_at") -> None:
    """Merge batches into the batch-partitioned target at ``target``.

    Each batch keeps its latest row per key, counting the rows that earlier
    deliveries of the same batch have stored; other batches' partitions are left
    alone. Spark sizes the files by bytes and splits a batch that is larger than
    the others.
    """
    spark = batches.sparkSession
    # An empty first write, so that the target can always be read.
    spark.createDataFrame([], batches.schema).write.mode("ignore").partitionBy(batch_col).parquet(target)
    stored = spark.read.schema(batches.schema).parquet(target)
    merged = batches
    if not stored.isEmpty():
        arrived = [row[0] for row in batches.select(batch_col).distinct().collect()]
        merged = batches.unionByName(stored.where(F.col(batch_col).isin(arrived)))
    (current_versions(merged, key=[batch_col, key], order=order).hint("rebalance", batch_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(target))


_COMPACTIONS_SCHEMA = "number long, folder string, replaced array<string>"


def _compactions(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMPACTIONS_SCHEMA).parquet(f"{target}/_compactions")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _last_compaction(spark: SparkSession, target: str) -> Row | None:
    compactions = _compactions(spark, target)
    return compactions.orderBy(F.desc("number")).first() if compactions else None


def _stored_versions(spark: SparkSession, target: str, columns: list[str], last: Row | None) -> DataFrame:
    """Rows of the ``last`` compaction and of the batch files written since."""
    if last is None:
        return spark.read.parquet(target).select(*columns)
    compacted = spark.read.parquet(last["folder"]).select(*columns)
    batches = spark.read.schema(compacted.schema).parquet(target)
    since = batches.where(~F.col("_metadata.file_path").isin(last["replaced"]))
    return compacted.unionByName(since.select(*columns))


def current_table(spark: SparkSession, target: str, columns: list[str], key: str = "review_id",
                  order: str = "ingested_at") -> DataFrame:
    """The latest row per key over every batch of the target."""
    stored = _stored_versions(spark, target, columns, _last_compaction(spark, target))
    return current_versions(stored, key=key, order=order)


def compact_batches(spark: SparkSession, target: str, columns: list[str], key: str = "review_id",
                    order: str = "ingested_at") -> None:
    """Write the current ``columns`` of the target as one table, read from then on instead of the batch files so far.

    The new table counts once its record is written, so a failed compaction changes nothing.
    Batches that arrive or are repeated later are new files and read beside it. An upsert that
    replaces a file while it is read makes the compaction fail; run it again then. Replaced
    files stay, as running queries may read them: see :func:`replaced_files`.
    """
    last = _last_compaction(spark, target)
    stored = _stored_versions(spark, target, columns, last)
    folder = f"{target}/_compacted/{uuid.uuid4().hex}"
    write_table(current_versions(stored, key=key, order=order), folder)
    record = (last["number"] + 1 if last else 0, folder, stored.inputFiles())
    spark.createDataFrame([record], _COMPACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{target}/_compactions")


def replaced_files(spark: SparkSession, target: str) -> DataFrame:
    """``path`` of every file that compactions have replaced; no new reader of the current table needs them."""
    compactions = _compactions(spark, target)
    if compactions is None:
        return spark.createDataFrame([], "path string")
    return compactions.select(F.explode("replaced").alias("path")).distinct()


def upsert_reviews_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily batches of review deliveries merged into a current-versions table."""
    folder = run_folder(spark, "upsert_reviews_latest")
    reviews = tables.reviews(spark, data_dir)
    batches = reviews.withColumn("batch_day", F.to_date("ingested_at"))
    target = f"{folder}/target"
    upsert_batches(batches, target, "batch_day")
    return materialize(current_table(spark, target, tables.REVIEW_COLUMNS), f"{folder}/current")


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "ingest_feed_files",
    "feed_file_validation_report",
    "upsert_reviews_latest",
)
