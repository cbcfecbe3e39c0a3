"""Key-based split, folds and samples: repeatable, balanced and independent."""

from __future__ import annotations

from pyspark.sql import functions as F

from tonecast.operators.sampling import fold_column, keep_column, split_column


def ids(spark, n=20000):
    return spark.range(1_000_000_000, 1_000_000_000 + n).withColumnRenamed("id", "review_id")


def test_split_is_a_function_of_the_key_only(spark):
    df = ids(spark, 5000)
    a = df.select("review_id", split_column().alias("s"))
    b = df.repartition(7).orderBy(F.rand(3)).select("review_id", split_column().alias("s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_share_and_fold_sizes(spark):
    df = ids(spark).select(split_column().alias("s"), fold_column().alias("f"), keep_column().alias("k"))
    n = df.count()
    train = df.where("s = 'train'").count() / n
    assert abs(train - 0.7) <= 0.01
    for row in df.groupBy("f").count().collect():
        assert abs(row["count"] / n - 0.2) <= 0.01
    kept = df.where("k").count()
    assert abs(kept - 0.1 * n) <= 3 * (n * 0.09) ** 0.5


def test_folds_are_independent_of_the_split(spark):
    df = ids(spark).select(split_column().alias("s"), fold_column().alias("f"))
    shares = {(r.s, r.f): r["count"] for r in df.groupBy("s", "f").count().collect()}
    for fold in range(5):
        in_train = shares[("train", fold)] / (shares[("train", fold)] + shares[("test", fold)])
        assert abs(in_train - 0.7) < 0.03


def test_every_version_of_a_review_falls_on_one_side(spark, sf001):
    from tonecast.plans.profiles import split_reviews_train_test

    out = split_reviews_train_test(spark, sf001)
    assert out.count() == out.select("review_id").distinct().count()


def test_input_reports_from_one_scan(spark, sf001):
    from tonecast.plans import profiles
    from tonecast.sources import tables

    raw = tables.reviews(spark, sf001)
    nulls, classes = profiles.reports_from_label_profile(profiles.label_profile(raw, "sentiment"), "sentiment",
                                                         raw.columns)
    assert sorted(nulls.collect()) == sorted(profiles.null_counts(raw).collect())
    assert sorted(classes.collect(), key=repr) == sorted(profiles.class_counts(raw, "sentiment").collect(), key=repr)
