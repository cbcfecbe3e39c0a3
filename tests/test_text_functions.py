"""Cleaning and tokenizing expressions on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tonecast.functions import text

ENGLISH = ["the", "a", "an", "and", "of", "to", "is", "was", "in", "were", "not"]


def one(spark, value, expr_fn, schema="s string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr_fn(F.col("s")).alias("out")).first().out


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("The <b>2 Cats</b> were running!", "cat run"),
        ("!!! 42 a", ""),
        ("A Ghost in the", "ghost"),
        ("A well-made plot is", "well made plot"),
        ("A bored", "bore"),
        ("THE <B>2 CATS</B> WERE RUNNING!", "cat run"),
        (None, None),
    ],
)
def test_clean_text_examples(spark, raw, cleaned):
    assert one(spark, raw, lambda c: text.clean_text(c, ENGLISH)) == cleaned


def test_clean_text_without_stemming(spark):
    assert one(spark, "The <b>2 Cats</b> were running!", lambda c: text.clean_text(c, ENGLISH, stem=False)) == (
        "cats running"
    )


def test_strip_tags_keeps_text_and_unclosed_brackets(spark):
    assert one(spark, "end.<br /><br />Next", text.strip_tags) == "end.Next"
    assert one(spark, "a <i\nclass='x'>b</i> c < d", text.strip_tags) == "a b c < d"
    assert one(spark, "&amp; stays", text.strip_tags) == "&amp; stays"


def test_punctuation_runs_become_one_space(spark):
    assert one(spark, "well-made...film!?", text.strip_punctuation) == "well made film "
    # Curly quotes and the ellipsis character are not ASCII punctuation.
    assert one(spark, "“great”…", text.strip_punctuation) == "“great”…"


def test_whitespace_collapses_only_the_six_characters(spark):
    assert one(spark, " a\t\t b\r\n\x0bc\x0c", text.collapse_whitespace) == " a b c "
    assert one(spark, "a b​c", text.collapse_whitespace) == "a b​c"


def test_digits_are_deleted(spark):
    assert one(spark, "10/10 in 2nd", text.strip_digits) == "/ in nd"
    assert one(spark, "٣ arabic digit", text.strip_digits) == "٣ arabic digit"


def test_short_words_by_code_points(spark):
    assert one(spark, "là les é a été", lambda c: text.drop_short_words(c, 3)) == "les été"
    assert one(spark, "  ", lambda c: text.drop_short_words(c, 3)) == ""


def test_stopwords_keep_order_and_repeats(spark):
    assert one(spark, "the film the film is good", lambda c: text.remove_stopwords(c, ENGLISH)) == (
        "film film good"
    )


def test_lowercase_is_idempotent(spark):
    once = one(spark, "ÀÉÎ Straße ΣΑΣ", text.lowercase)
    assert one(spark, once, text.lowercase) == once


def test_invalid_utf8_is_replaced(spark):
    # Deliberately corrupted bytes made up for the test: 'a', 0xFF, 'b'.
    df = spark.createDataFrame([("61FF62",)], "h string")
    out = df.select(text.ensure_unicode(F.unhex("h").cast("string")).alias("o")).first().o
    assert out == "a�b"
    assert one(spark, "valid é 😀", text.ensure_unicode) == "valid é 😀"


def test_whitespace_tokenizer_matches_mllib_rules(spark):
    assert one(spark, "A  b\tC ", text.tokenize_whitespace) == ["a", "", "b", "c"]
    assert one(spark, "", text.tokenize_whitespace) == [""]
    assert one(spark, "   ", text.tokenize_whitespace) == []
    assert one(spark, " lead", text.tokenize_whitespace) == ["", "lead"]
    assert one(spark, None, text.tokenize_whitespace) is None


def test_whitespace_tokenizer_agrees_with_mllib(spark):
    from pyspark.ml.feature import Tokenizer

    rows = [("A  b\tC ",), ("",), ("x\ny\r\nz",), (" lead and trail  ",), ("ÉCOLE Été",)]
    df = spark.createDataFrame(rows, "s string")
    ours = [r.o for r in df.select(text.tokenize_whitespace("s").alias("o")).collect()]
    theirs = [r.t for r in Tokenizer(inputCol="s", outputCol="t").transform(df).select("t").collect()]
    assert ours == theirs


def test_regex_tokenizer(spark):
    assert one(spark, "A  b\tC ", text.tokenize_regex) == ["a", "b", "c"]
    assert one(spark, "", text.tokenize_regex) == []
    assert one(spark, " \t ", text.tokenize_regex) == []


def test_markup_tokens_are_dropped_ignoring_case(spark):
    def tokens(c):
        return text.drop_listed_tokens(text.tokenize_whitespace(c), ["<br />", "amp"])

    assert one(spark, "one<br />Two AMP the", tokens) == ["one<br", "/>two", "the"]


def test_stemming_examples(spark):
    out = one(spark, "bored television college running cats", text.stem_words)
    assert out == "bore televis colleg run cat"
    assert one(spark, None, text.stem_words) is None


@pytest.mark.parametrize("end", ["\x85", "\u2028", "\u2029"])
def test_whitespace_before_a_final_line_separator_still_splits(spark, end):
    assert one(spark, f"Abc {end}", text.tokenize_whitespace) == ["abc", end]
