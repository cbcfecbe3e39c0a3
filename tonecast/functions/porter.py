"""Porter's suffix-stripping stemmer, as published in 1980.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 130-137.

This follows the paper as printed: every word goes through the five steps,
whatever its length, and within a step only the longest matching suffix is
considered. Vowels are a, e, i, o, u, and y when it follows a consonant; any
other character, including non-ASCII letters and digits, is a consonant.

The function is pure Python and is meant to run inside an Arrow-batched
pandas UDF on the executors (see :mod:`tonecast.functions.text`), where a
per-process cache makes repeated words cheap.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """Whether each letter is a consonant; a "y" is one unless it follows a consonant."""
    forms = []
    before = False
    for ch in word:
        before = ch not in _VOWELS and (ch != "y" or not before)
        forms.append(before)
    return forms


def _is_consonant(word: str, i: int) -> bool:
    return _consonants(word[:i + 1] if i >= 0 else word)[i]


def _measure(stem: str) -> int:
    """Number of VC sequences in ``stem``: [C](VC)^m[V]."""
    forms = _consonants(stem)
    return sum(after and not before for before, after in zip(forms, forms[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _ends_double_consonant(stem: str) -> bool:
    return (
        len(stem) >= 2
        and stem[-1] == stem[-2]
        and _is_consonant(stem, len(stem) - 1)
    )


def _ends_cvc(stem: str) -> bool:
    """*o: the stem ends consonant-vowel-consonant, the last not w, x or y."""
    n = len(stem)
    return (
        n >= 3
        and _is_consonant(stem, n - 3)
        and not _is_consonant(stem, n - 2)
        and _is_consonant(stem, n - 1)
        and stem[-1] not in "wxy"
    )


def _apply_rules(word: str, rules, min_measure: int) -> str:
    """Replace the longest matching suffix when the stem's measure exceeds
    ``min_measure``; a matching suffix whose condition fails stops the step."""
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            if _measure(stem) > min_measure:
                return stem + replacement
            return word
    return word


# Step 2 and step 3 rules of the paper, longest suffixes first where one
# suffix ends another.
_STEP2 = (
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("abli", "able"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
)
# Step 4 suffixes of the paper; "ion" is handled separately (needs s or t).
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest(word: str, rules):
    best = None
    for rule in rules:
        suffix = rule[0] if isinstance(rule, tuple) else rule
        if word.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = rule if isinstance(rule, tuple) else (rule, "")
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        stem = w[:-3]
        return stem + "ee" if _measure(stem) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _step2(w: str) -> str:
    rule = _longest(w, _STEP2)
    return _apply_rules(w, (rule,), 0) if rule else w


def _step3(w: str) -> str:
    rule = _longest(w, _STEP3)
    return _apply_rules(w, (rule,), 0) if rule else w


def _step4(w: str) -> str:
    rule = _longest(w, _STEP4)
    if rule is None:
        return w
    suffix = rule[0]
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 200_000


def stem(word: str) -> str:
    """Porter stem of one lower-case word (cached per process)."""
    hit = _CACHE.get(word)
    if hit is not None:
        return hit
    result = _stem_uncached(word)
    if len(_CACHE) >= _CACHE_LIMIT:
        _CACHE.clear()
    _CACHE[word] = result
    return result


def _stem_uncached(word: str) -> str:
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _step2(w)
    w = _step3(w)
    w = _step4(w)
    return _step5(w)
