"""Queries agree with their DuckDB reference statements at sf0.01 and on the
odd tables (nulls, copies and repeated keys)."""

from __future__ import annotations

import os

import pytest

from sqlcheck import mismatch
from tonecast.plans import cleaning, profiles, vectors

CASES = {
    "lowercase_reviews": (cleaning.lowercase_reviews, cleaning.LOWERCASED_REVIEWS_SQL),
    "repair_review_unicode": (cleaning.repair_review_unicode, cleaning.VALID_UNICODE_REVIEWS_SQL),
    "strip_review_tags": (cleaning.strip_review_tags, cleaning.REVIEWS_WITHOUT_TAGS_SQL),
    "strip_review_punctuation": (cleaning.strip_review_punctuation, cleaning.REVIEWS_WITHOUT_PUNCTUATION_SQL),
    "collapse_review_whitespace": (cleaning.collapse_review_whitespace, cleaning.REVIEWS_WITH_SINGLE_SPACES_SQL),
    "strip_review_digits": (cleaning.strip_review_digits, cleaning.REVIEWS_WITHOUT_DIGITS_SQL),
    "remove_review_stopwords": (cleaning.remove_review_stopwords, cleaning.REVIEWS_WITHOUT_STOPWORDS_SQL),
    "drop_short_review_words": (cleaning.drop_short_review_words, cleaning.REVIEWS_WITHOUT_SHORT_WORDS_SQL),
    "clean_reviews_unstemmed": (cleaning.clean_reviews_unstemmed, cleaning.UNSTEMMED_CLEAN_REVIEWS_SQL),
    "tokenize_reviews_whitespace": (
        cleaning.tokenize_reviews_whitespace, cleaning.REVIEW_TOKENS_BY_WHITESPACE_CHAR_SQL),
    "tokenize_reviews_regex": (cleaning.tokenize_reviews_regex, cleaning.REVIEW_TOKENS_BY_WHITESPACE_RUN_SQL),
    "filter_markup_tokens": (cleaning.filter_markup_tokens, cleaning.REVIEW_TOKENS_WITHOUT_MARKUP_SQL),
    "profile_null_counts": (profiles.profile_null_counts, profiles.NULL_COUNTS_PER_COLUMN_SQL),
    "sentiment_class_counts": (profiles.sentiment_class_counts, profiles.ROWS_PER_STORED_SENTIMENT_SQL),
    "language_class_counts": (profiles.language_class_counts, profiles.VALID_REVIEWS_PER_LANGUAGE_SQL),
    "review_length_profile": (profiles.review_length_profile, profiles.REVIEW_LENGTHS_PER_SENTIMENT_SQL),
    "ingestion_lag_report": (profiles.ingestion_lag_report, profiles.INGESTION_LAG_BUCKETS_SQL),
    "movie_sentiment_summary": (profiles.movie_sentiment_summary, profiles.MOVIE_LABEL_TOTALS_SQL),
    "majority_class_baseline": (profiles.majority_class_baseline, profiles.MAJORITY_CLASS_ACCURACY_SQL),
    "preview_reviews": (profiles.preview_reviews, profiles.FIRST_TWENTY_REVIEWS_SQL),
    "index_sentiment_labels": (profiles.index_sentiment_labels, profiles.SENTIMENT_INDEX_BY_FREQUENCY_SQL),
    "validate_reviews": (profiles.validate_reviews, profiles.QUARANTINED_VERSIONS_SQL),
    "review_revision_report": (profiles.review_revision_report, profiles.REVISIONS_PER_DAY_SQL),
    "movie_sentiment_trend": (profiles.movie_sentiment_trend, profiles.MONTHLY_MOVIE_POSITIVE_SHARE_SQL),
    "similar_terms": (vectors.similar_terms, vectors.NEAREST_TERMS_TO_QUERIES_SQL),
    "term_analogies": (vectors.term_analogies, vectors.ANALOGY_TERMS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    query, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    problem = mismatch(query(spark, data_dir), sql, data_dir)
    assert problem is None, problem
