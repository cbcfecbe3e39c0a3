"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

from tonecast.operators import terms
from tonecast.plans import common


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_udfs_run_once_per_row(spark, sf001):
    lists = common.stop_lists(spark, sf001)
    tokens = terms.corpus_tokens_table(common.reviews(spark, sf001), lists.english, lists.markup)
    assert plan_of(tokens).count("ArrowEvalPython") == 1
    assert plan_of(terms.doc_bucket_counts(tokens)).count("ArrowEvalPython") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    from tonecast.plans import profiles

    plan = plan_of(profiles.movie_sentiment_summary(spark, sf001))
    assert "ReadSchema: struct<review_id:bigint,movie_id:bigint,review:string,sentiment:string,ingested_at" in plan
    assert "lang" not in plan.split("ReadSchema")[1].split(">")[0]


def test_partial_aggregation_before_the_shuffle(spark, sf001):
    from tonecast.plans import profiles

    plan = plan_of(profiles.movie_sentiment_summary(spark, sf001))
    assert "partial_count" in plan and "partial_max" in plan


def test_no_review_text_is_shuffled(spark, sf0001):
    from tonecast.plans import profiles

    for job in (profiles.movie_sentiment_summary, profiles.movie_sentiment_trend, profiles.language_class_counts,
                profiles.majority_class_baseline, profiles.sample_reviews_by_class, profiles.review_length_profile,
                profiles.approx_review_length_quantiles):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan()
        text = plan.toString()
        shuffled = text[:text.rindex("Exchange hashpartitioning(review_id")]
        assert "review#" not in shuffled, job.__name__


def test_terms_are_counted_without_a_shuffle(spark):
    tokens = spark.createDataFrame(
        [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["c"] * 3)], "review_id long, tokens array<string>")
    counts = terms.doc_term_counts(tokens)
    assert "Exchange" not in plan_of(counts)
    assert "Exchange" not in plan_of(terms.doc_bucket_counts(tokens))
    assert {tuple(row) for row in counts.collect()} == {(1, "a", 1), (1, "b", 2), (4, "c", 3)}
