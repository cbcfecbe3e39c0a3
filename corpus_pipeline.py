"""From raw documents to token files for training: five stages over the whole corpus.

Each stage takes the documents that the one before it kept. Its result is written to
shared storage and read again, so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonecast.llm import decontamination, mixing, near_copies, quality, token_files
from tonecast.storage import materialize, run_folder

STAGES = [
    ("keep good documents", quality.keep_good_documents),
    ("keep one of near copies", near_copies.keep_one_of_near_copies),
    ("drop benchmark leaks", decontamination.drop_contaminated),
    ("mix languages to target shares", mixing.mix_to_targets),
    ("write token files", token_files.write_as_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies the stages to the ``documents`` table; returns what the token files hold."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
