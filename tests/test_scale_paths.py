"""Code paths that only large data takes, forced on small inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tonecast.operators.joins import bytes_in_memory, frequent_keys, join_lookup
from tonecast.plans import sentiment, vectors
from tonecast.plans.ingest import current_table, upsert_batches
from tonecast.sources import tables


def test_salted_join_equals_broadcast_join(spark):
    # One hot key carries most rows, as a common term does.
    big = spark.createDataFrame(
        [(i, "film" if i % 4 else f"t{i % 13}") for i in range(4000)], "review_id long, term string"
    )
    small = spark.createDataFrame([("film", 0.1)] + [(f"t{i}", float(i)) for i in range(13)], "term string, idf double")
    broadcast = join_lookup(big, small, ["term"], spread_by=["review_id"])
    salted = join_lookup(big, small, ["term"], spread_by=["review_id"], max_broadcast_bytes=0, salts=8)
    assert sorted(broadcast.collect()) == sorted(salted.collect())
    left = join_lookup(big, small.where("term <> 'film'"), ["term"], how="left", spread_by=["review_id"],
                       max_broadcast_bytes=0)
    assert left.count() == 4000 and left.where(F.col("idf").isNull()).count() == 3000


def test_only_frequent_keys_are_copied(spark):
    # One term in half of the rows, 5,000 rare ones, and rows without a term.
    big = spark.range(20_000).selectExpr(
        "id AS review_id", "CASE WHEN id % 2 = 0 THEN 'film' WHEN id % 401 <> 0 THEN 'rare' || id % 9999 END AS term")
    expected = big.where("term = 'film' OR term IS NULL").select(F.xxhash64("term")).distinct()
    assert sorted(frequent_keys(big, F.xxhash64("term"))) == sorted(r[0] for r in expected.collect())
    small = big.select("term").distinct().withColumn("idf", F.length("term"))
    joined = join_lookup(big, small, ["term"], how="left", spread_by=["review_id"], max_broadcast_bytes=0)
    direct = big.join(small, ["term"], "left")
    assert joined.exceptAll(direct).isEmpty() and direct.exceptAll(joined).isEmpty()
    assert frequent_keys(big.limit(0), F.xxhash64("term")) == []


def test_wide_rows_count_by_their_bytes(spark):
    rows = spark.range(100).selectExpr("id", "repeat('é', 500) AS text", "array_repeat(1.5F, 1000) AS vector", "array('ab', NULL) AS names")
    assert 900_000 < bytes_in_memory(rows) < 1_000_000
    assert bytes_in_memory(rows.limit(0)) == 0


def test_rerunning_an_upsert_batch_changes_nothing(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 1)
    rows = [(1, 1, "a", "positive", "en", t0, t0), (1, 1, "a!", "negative", "en", t0, t0 + dt.timedelta(days=1)),
            (2, 1, "b", "negative", "en", t0, t0)]
    batches = spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).withColumn("batch_day", F.to_date("ingested_at"))
    target = str(tmp_path / "target")
    upsert_batches(batches, target, "batch_day")
    first = sorted(current_table(spark, target, tables.REVIEW_COLUMNS).collect())
    upsert_batches(batches.where("batch_day = DATE'2024-05-02'"), target, "batch_day")
    assert sorted(current_table(spark, target, tables.REVIEW_COLUMNS).collect()) == first
    assert {r.review_id: r.sentiment for r in first} == {1: "negative", 2: "negative"}


def test_a_second_delivery_of_a_day_adds_to_the_first(spark, tmp_path):
    t0 = dt.datetime(2024, 5, 1)
    at = lambda hour: t0 + dt.timedelta(hours=hour)
    first = [(1, 1, "a", "positive", "en", t0, at(1)), (2, 1, "b", "negative", "en", t0, at(1))]
    second = [(2, 1, "b!", "positive", "en", t0, at(5)), (3, 1, "c", "negative", "en", t0, at(5)),
              (1, 1, "older", "negative", "en", t0, at(0))]
    target = str(tmp_path / "target")
    for delivery in (first, second, first):
        rows = spark.createDataFrame(delivery, tables.REVIEWS_SCHEMA)
        upsert_batches(rows.withColumn("batch_day", F.to_date("ingested_at")), target, "batch_day")
    assert {r.review_id: r.review for r in current_table(spark, target, tables.REVIEW_COLUMNS).collect()} == {
        1: "a", 2: "b!", 3: "c"}
    assert spark.read.parquet(target).count() == 3


def test_revision_pairs_for_a_review_with_many_versions(spark, tmp_path):
    from tonecast.plans import profiles

    # Made-up deliveries: review 7 is revised 300 times, its label flipping
    # every third revision; review 8 arrives once, plus an exact copy.
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(301):
        label = "positive" if (i // 3) % 2 == 0 else " NEGATIVE "
        rows.append((7, 1, f"v{i}", label, "en", t0, t0 + dt.timedelta(hours=6 * i)))
    rows += [(8, 2, "once", "positive", "en", t0, t0)] * 2
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).repartition(5).write.parquet(
        tables.table_path(folder, "reviews"))
    report = profiles.review_revision_report(spark, folder).collect()
    assert sum(r.versions for r in report) == 302
    assert sum(r.first_versions for r in report) == 2
    assert sum(r.revisions for r in report) == 300
    flips = sum(1 for i in range(1, 301) if (i // 3) % 2 != ((i - 1) // 3) % 2)
    assert sum(r.label_flips for r in report) == flips


def test_word_vectors_are_learned_in_more_parts_from_a_larger_corpus(spark, monkeypatch):
    texts = spark.range(60).select(F.col("id").alias("review_id"), F.split(F.lit("good film bad plot fine end"), " ").alias("tokens"))
    assert vectors.word2vec_partitions(texts) == vectors.word2vec_partitions(texts.limit(0)) == vectors.WORD2VEC_PARTITIONS
    monkeypatch.setattr(vectors, "WORDS_PER_PARTITION", 50)
    assert vectors.word2vec_partitions(texts) == 8
    fitted = []
    monkeypatch.setattr(sentiment, "feature_pipeline", lambda mode, partitions: fitted.append(partitions) or Pipeline(stages=[]))
    sentiment.fit_feature_model(texts, "word2vec")
    assert fitted == [8]
