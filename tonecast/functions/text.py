"""Text cleaning and tokenizing as Spark ``Column`` expressions.

Every step but stemming is a built-in expression, so a whole cleaning chain
compiles into one whole-stage-codegen projection and never leaves the JVM.
Stemming has no built-in, so it runs as one Arrow-batched pandas UDF at the
end of the chain.

White space, everywhere in this module, means exactly space, tab, LF, CR,
vertical tab and form feed. No-break and zero-width spaces are not white
space. Null text stays null through every step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonecast.functions.porter import stem as porter_stem

# Character classes shared by all steps (Java regex syntax).
WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"
WHITESPACE_RUN = WHITESPACE + "+"
# The 32 ASCII punctuation characters: ! to /, : to @, [ to `, { to ~.
ASCII_PUNCTUATION_RUN = "[!-/:-@\\[-`{-~]+"
HTML_TAG = "<[^>]+>"
ASCII_DIGITS = "[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Unicode default lower case, independent of locale."""
    return F.lower(_col(c))


def ensure_unicode(c: Column | str) -> Column:
    """Replace each invalid UTF-8 byte sequence by U+FFFD; valid text is kept."""
    return F.make_valid_utf8(_col(c).cast("string"))


def strip_tags(c: Column | str, replacement: str = "") -> Column:
    """Delete every ``<...>`` tag (which may span lines); text between stays."""
    return F.regexp_replace(_col(c), HTML_TAG, replacement)


def strip_punctuation(c: Column | str) -> Column:
    """Turn each run of ASCII punctuation into one space."""
    return F.regexp_replace(_col(c), ASCII_PUNCTUATION_RUN, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Reduce each run of white space to one space, without trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def strip_digits(c: Column | str) -> Column:
    """Delete the ASCII digits 0 to 9."""
    return F.regexp_replace(_col(c), ASCII_DIGITS, "")


def words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN), lambda w: w != F.lit(""))


def _not_in(words_list: Iterable[str]):
    listed = sorted(set(words_list))
    if not listed:
        return lambda w: F.lit(True)
    return lambda w: ~w.isin(listed)


def remove_stopwords(c: Column | str, stopwords: Sequence[str]) -> Column:
    """Drop words equal to a stop word; order and repeats kept, '' if none."""
    return F.array_join(F.filter(words(c), _not_in(stopwords)), " ")


def drop_short_words(c: Column | str, min_len: int = 3) -> Column:
    """Keep words of at least ``min_len`` code points, joined by one space."""
    return F.array_join(F.filter(words(c), lambda w: F.char_length(w) >= min_len), " ")


def _stem_text(text):
    if text is None:
        return None
    return " ".join(filter(None, map(porter_stem, _split_ws(text))))


_WS_CHARS = " \t\n\r\x0b\x0c"
_WS_TABLE = str.maketrans({ch: " " for ch in _WS_CHARS})


def _split_ws(text: str) -> list[str]:
    # str.split() with no argument also splits at Unicode spaces, so map the
    # six white-space characters to a space and split at spaces only.
    return [w for w in text.translate(_WS_TABLE).split(" ") if w]


@F.pandas_udf(T.StringType())
def _stem_series(texts: pd.Series) -> pd.Series:
    return texts.map(_stem_text, na_action="ignore")


def stem_words(c: Column | str) -> Column:
    """Replace each word by its Porter stem, joined by single spaces."""
    return _stem_series(_col(c))


def clean_text(
    c: Column | str,
    stopwords: Sequence[str],
    min_len: int = 3,
    stem: bool = True,
) -> Column:
    """The full cleaning chain, in order: lower case, valid Unicode, tags,
    punctuation, white space, digits, stop words, short words, stemming.

    The result has no leading, trailing or doubled spaces, and is '' when
    nothing remains.
    """
    out = lowercase(c)
    out = ensure_unicode(out)
    out = strip_tags(out)
    out = strip_punctuation(out)
    out = collapse_whitespace(out)
    out = strip_digits(out)
    out = remove_stopwords(out, stopwords)
    out = drop_short_words(out, min_len)
    if stem:
        out = stem_words(out)
    return out


def tokenize_whitespace(c: Column | str) -> Column:
    """Lower-case, then split at every single white-space character.

    Leading and inner empty tokens stay, trailing ones are dropped, and ''
    gives ['']: the behaviour of MLlib's default ``Tokenizer``, but null-safe.
    """
    lowered = lowercase(c)
    trimmed = F.regexp_replace(lowered, WHITESPACE_RUN + r"\z", "")
    return (
        F.when(lowered.isNull(), F.lit(None).cast("array<string>"))
        .when(lowered == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def tokenize_regex(c: Column | str) -> Column:
    """Lower-case, then split at white-space runs with no empty tokens."""
    return words(lowercase(c))


def drop_listed_tokens(tokens: Column | str, listed: Sequence[str]) -> Column:
    """Drop tokens equal, ignoring case, to a listed word; the rest is kept."""
    lowered = sorted({w.lower() for w in listed})
    if not lowered:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def corpus_tokens(clean: Column | str, markup: Sequence[str]) -> Column:
    """Tokens of cleaned text: its space-separated words minus markup terms.

    '' gives no tokens; null text gives null.
    """
    split = F.filter(F.split(_col(clean), " "), lambda w: w != F.lit(""))
    return F.filter(split, _not_in(markup))
