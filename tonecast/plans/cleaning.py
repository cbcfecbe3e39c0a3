"""Cleaning and tokenizing jobs over every stored review version.

Each job keeps one row per ``(review_id, ingested_at)`` and rewrites the
text with built-in expressions (plus one pandas UDF for stemming), so a
chain of steps is a single projection over the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonecast.functions import text
from tonecast.operators.versions import distinct_versions
from tonecast.plans.common import SQL_REVIEW_VERSIONS, SQL_WS, reviews, stop_lists
from tonecast.storage import materialize, run_folder


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_versions(reviews(spark, data_dir).select("review_id", "ingested_at", "review"))


def _rewrite(spark: SparkSession, data_dir: str, fn: Callable[[Column], Column], out: str = "text") -> DataFrame:
    return _versions(spark, data_dir).select("review_id", "ingested_at", fn(F.col("review")).alias(out))


def lowercase_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text folded to lower case."""
    return _rewrite(spark, data_dir, text.lowercase)


def repair_review_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with invalid UTF-8 sequences replaced by U+FFFD."""
    return _rewrite(spark, data_dir, text.ensure_unicode)


def strip_review_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without HTML tags."""
    return _rewrite(spark, data_dir, text.strip_tags)


def strip_review_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with each ASCII punctuation run turned into a space."""
    return _rewrite(spark, data_dir, text.strip_punctuation)


def collapse_review_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text with each white-space run reduced to one space."""
    return _rewrite(spark, data_dir, text.collapse_whitespace)


def strip_review_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text without ASCII digits."""
    return _rewrite(spark, data_dir, text.strip_digits)


def remove_review_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review words that are not English stop words."""
    english = stop_lists(spark, data_dir).english
    return _rewrite(spark, data_dir, lambda c: text.remove_stopwords(text.lowercase(c), english))


def drop_short_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review words of at least three characters."""
    return _rewrite(spark, data_dir, lambda c: text.drop_short_words(c, 3))


def stem_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stems of the lower-cased review words."""
    return _rewrite(spark, data_dir, lambda c: text.stem_words(text.lowercase(c)))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaning chain, written as a cleaned-text table."""
    english = stop_lists(spark, data_dir).english
    cleaned = _rewrite(spark, data_dir, lambda c: text.clean_text(c, english), out="clean_text")
    return materialize(cleaned, run_folder(spark, "clean_reviews"))


def clean_reviews_unstemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning chain without its stemming step."""
    english = stop_lists(spark, data_dir).english
    return _rewrite(spark, data_dir, lambda c: text.clean_text(c, english, stem=False), out="clean_text")


def tokenize_reviews_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review split at every single white-space character."""
    return _rewrite(spark, data_dir, text.tokenize_whitespace, out="tokens")


def tokenize_reviews_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review split at white-space runs, no empty tokens."""
    return _rewrite(spark, data_dir, text.tokenize_regex, out="tokens")


def filter_markup_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens without markup terms, compared ignoring case."""
    markup = stop_lists(spark, data_dir).markup
    return _rewrite(
        spark, data_dir, lambda c: text.drop_listed_tokens(text.tokenize_whitespace(c), markup), out="tokens"
    )


def apply_text_functions(
    df: DataFrame,
    column: str,
    functions: Sequence[Callable[[str], str]],
    output: str,
) -> DataFrame:
    """Apply Python string functions, in order, to ``column`` on the executors.

    The functions run in Arrow batches inside one pandas UDF; null stays
    null. They must be picklable (module-level functions or builtins).
    """
    chain = list(functions)

    def apply_all(value: str) -> str:
        for fn in chain:
            value = fn(value)
        return value

    @F.pandas_udf(T.StringType())
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(apply_all, na_action="ignore")

    return df.withColumn(output, _apply(F.col(column)))


def apply_custom_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape HTML entities, fold case and trim each review with Python's
    own string functions, as a user-supplied cleaning chain would."""
    import html

    versions = _versions(spark, data_dir)
    applied = apply_text_functions(versions, "review", [html.unescape, str.casefold, str.strip], "text")
    return applied.select("review_id", "ingested_at", "text")


# DuckDB reference statements of the deterministic jobs above.


def _per_version_sql(expression: str, out: str = "text") -> str:
    return (
        f"WITH english AS (SELECT list(term) AS words FROM stop_terms WHERE list_name = 'english'), "
        f"markup AS (SELECT list(lower(term)) AS words FROM stop_terms WHERE list_name = 'markup') "
        f"SELECT review_id, ingested_at, {expression} AS {out} "
        f"FROM ({SQL_REVIEW_VERSIONS}) v, english, markup"
    )


def _words_sql(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{SQL_WS}+'), lambda w: w <> '')"


_PUNCTUATION_SQL = "[!-/:-@\\[-`{-~]+"

LOWERCASED_REVIEWS_SQL = _per_version_sql("lower(review)")
VALID_UNICODE_REVIEWS_SQL = _per_version_sql("review")
REVIEWS_WITHOUT_TAGS_SQL = _per_version_sql("regexp_replace(review, '<[^>]+>', '', 'g')")
REVIEWS_WITHOUT_PUNCTUATION_SQL = _per_version_sql(f"regexp_replace(review, '{_PUNCTUATION_SQL}', ' ', 'g')")
REVIEWS_WITH_SINGLE_SPACES_SQL = _per_version_sql(f"regexp_replace(review, '{SQL_WS}+', ' ', 'g')")
REVIEWS_WITHOUT_DIGITS_SQL = _per_version_sql("regexp_replace(review, '[0-9]+', '', 'g')")
REVIEWS_WITHOUT_STOPWORDS_SQL = _per_version_sql(
    f"array_to_string(list_filter({_words_sql('lower(review)')}, lambda w: NOT list_contains(english.words, w)), ' ')"
)
REVIEWS_WITHOUT_SHORT_WORDS_SQL = _per_version_sql(
    f"array_to_string(list_filter({_words_sql('review')}, lambda w: length(w) >= 3), ' ')"
)
_UNSTEMMED_CHAIN = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(review), "
    f"'<[^>]+>', '', 'g'), '{_PUNCTUATION_SQL}', ' ', 'g'), '{SQL_WS}+', ' ', 'g'), '[0-9]+', '', 'g')"
)
UNSTEMMED_CLEAN_REVIEWS_SQL = _per_version_sql(
    "array_to_string(list_filter(list_filter("
    f"{_words_sql(_UNSTEMMED_CHAIN)}, lambda w: NOT list_contains(english.words, w)), lambda w: length(w) >= 3), ' ')",
    out="clean_text",
)
REVIEW_TOKENS_BY_WHITESPACE_RUN_SQL = _per_version_sql(_words_sql("lower(review)"), out="tokens")
_RTRIMMED = f"regexp_replace(lower(review), '{SQL_WS}+$', '')"
_SINGLE_WS_TOKENS = (
    f"CASE WHEN lower(review) = '' THEN [''] WHEN {_RTRIMMED} = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array({_RTRIMMED}, '{SQL_WS}') END"
)
REVIEW_TOKENS_BY_WHITESPACE_CHAR_SQL = _per_version_sql(_SINGLE_WS_TOKENS, out="tokens")
REVIEW_TOKENS_WITHOUT_MARKUP_SQL = _per_version_sql(
    f"list_filter({_SINGLE_WS_TOKENS}, lambda t: NOT list_contains(markup.words, lower(t)))", out="tokens"
)


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "lowercase_reviews",
    "repair_review_unicode",
    "strip_review_tags",
    "strip_review_punctuation",
    "collapse_review_whitespace",
    "strip_review_digits",
    "remove_review_stopwords",
    "drop_short_review_words",
    "stem_review_words",
    "clean_reviews",
    "clean_reviews_unstemmed",
    "apply_custom_text_functions",
    "tokenize_reviews_whitespace",
    "tokenize_reviews_regex",
    "filter_markup_tokens",
)
