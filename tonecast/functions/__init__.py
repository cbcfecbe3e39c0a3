"""Column-level building blocks: text cleaning, tokenizing, stemming."""

from tonecast.functions.porter import stem
from tonecast.functions.text import (
    clean_text,
    collapse_whitespace,
    corpus_tokens,
    drop_listed_tokens,
    drop_short_words,
    ensure_unicode,
    lowercase,
    remove_stopwords,
    stem_words,
    strip_digits,
    strip_punctuation,
    strip_tags,
    tokenize_regex,
    tokenize_whitespace,
    words,
)

__all__ = [
    "clean_text",
    "collapse_whitespace",
    "corpus_tokens",
    "drop_listed_tokens",
    "drop_short_words",
    "ensure_unicode",
    "lowercase",
    "remove_stopwords",
    "stem",
    "stem_words",
    "strip_digits",
    "strip_punctuation",
    "strip_tags",
    "tokenize_regex",
    "tokenize_whitespace",
    "words",
]
