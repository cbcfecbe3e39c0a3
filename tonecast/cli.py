"""Command-line runner: ``python -m tonecast run JOB --tables DIR --output DIR``.

Runs one job against a folder of review tables and writes its result as
Parquet. ``python -m tonecast list`` prints the job names, and ``python -m
tonecast train FILE --output DIR`` trains on a delimited file of labelled texts.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.plans import (
    aspects,
    cleaning,
    ingest,
    profiles,
    requests,
    retraining,
    sentiment,
    terms,
    tuning,
    vectors,
)
from tonecast.sources import delimited
from tonecast.storage import run_folder

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that reads a tables folder, by name."""
    modules = (cleaning, profiles, terms, vectors, ingest, sentiment, tuning, requests, retraining, aspects)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def train_on_file(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Held-out predictions of a model trained on a headered delimited file; saves the model too."""
    columns = {args.id: "review_id", args.text: "review", args.label: "sentiment"}
    rows = delimited.read_inferred(spark, args.file, args.sep)
    texts = rows.select(*[F.col(f"`{theirs}`").alias(ours) for theirs, ours in columns.items()])
    cleaner = sentiment.cleaner_for(spark, args.tables) if args.tables else None
    run = sentiment.train_on_texts(texts, run_folder(spark, "train"), ("review_id",), args.features, cleaner)
    sentiment.save_model(run.model, f"{args.output}/model")
    return run.predictions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tonecast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--output", required=True, help="folder to write the result to, as Parquet")
    run.add_argument("--ledger", help="for grid searches: folder of finished fits, from which a stopped search goes on")
    train = sub.add_parser("train", help="train on a delimited file of labelled texts")
    train.add_argument("file", help="headered CSV or TSV file, or a folder of them")
    train.add_argument("--sep", default=",", help="field separator")
    train.add_argument("--id", default="review_id", help="column that identifies a text")
    train.add_argument("--text", default="review", help="column of texts")
    train.add_argument("--label", default="sentiment", help="column of labels, 'positive' or 'negative'")
    train.add_argument("--features", default="word2vec", choices=sentiment.MODES)
    train.add_argument("--tables", help="folder holding stop_terms.parquet; without it, texts are not cleaned")
    train.add_argument("--output", required=True, help="folder for the model and the test predictions")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.command == "train":
        spark = SparkSession.builder.appName("tonecast-train").getOrCreate()
        train_on_file(spark, args).write.mode("overwrite").parquet(f"{args.output}/predictions")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tonecast-{args.job}").getOrCreate()
    options = {"ledger": args.ledger} if args.ledger else {}
    registry[args.job](spark, args.tables, **options).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
