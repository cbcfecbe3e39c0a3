"""Exactly-once streaming scoring of classification requests.

The saved cleaning-to-classifier model is loaded once when the query starts. Spark's
state store remembers the id of every request seen, without a time limit, so a request is
scored once however late it or its copies arrive, across restarts too. Each micro-batch
writes to a folder of its own, which a repeated batch replaces; earlier results are never
read again, so a batch costs as much after a year as on the first day.

The ids are spread over as many state partitions as ``spark.sql.shuffle.partitions`` says
at the first start. Long-running deployments keep them on disk with the RocksDB store.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonecast.sources import tables

SCORED_SCHEMA = "request_id long, received_at timestamp_ntz, prediction double"


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(tables.SCORE_REQUESTS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def start_scoring(
    spark: SparkSession,
    model_path: str,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Score the requests landed in ``source`` into ``output``, one folder per micro-batch."""
    model = PipelineModel.load(model_path)
    # An empty first folder, so that the output can always be read.
    spark.createDataFrame([], SCORED_SCHEMA).write.mode("ignore").parquet(f"{output}/batch=-1")

    def score(requests: DataFrame, batch: int) -> None:
        texts = requests.select("request_id", "received_at", F.coalesce("text", F.lit("")).alias("review"))
        model.transform(texts).select("request_id", "received_at", "prediction").write.mode("overwrite").parquet(
            f"{output}/batch={batch}")

    return (
        request_stream(spark, source, max_files_per_trigger)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def scored_requests(spark: SparkSession, output: str) -> DataFrame:
    """``(request_id, received_at, prediction)`` of every request scored so far."""
    return spark.read.schema(SCORED_SCHEMA).parquet(output).select("request_id", "received_at", "prediction")
