"""Porter (1980): the paper's own examples, step by step."""

from __future__ import annotations

import pytest

from tonecast.functions.porter import stem

PAPER_EXAMPLES = {
    # Step 1a
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    # Step 1b
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file",
    # Step 1c
    "happy": "happi", "sky": "sky",
    # Step 2
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "hesitanci": "hesit", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic",
    "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
    "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
    "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl",
    # Step 3
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good",
    # Step 4
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    # Step 5
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    # Whole words
    "generalizations": "gener", "oscillators": "oscil",
    "bored": "bore", "television": "televis", "college": "colleg", "running": "run",
}


@pytest.mark.parametrize("word, expected", sorted(PAPER_EXAMPLES.items()))
def test_paper_examples(word, expected):
    assert stem(word) == expected


def test_short_words_go_through_every_step():
    # The published algorithm has no length guard.
    assert stem("is") == "i"
    assert stem("a") == "a"


def test_non_ascii_letters_are_consonants():
    assert stem("caféing") == "café"
    assert stem("été") == "été"


def test_stemming_is_stable_on_repeat_calls():
    assert [stem("running") for _ in range(3)] == ["run"] * 3


def test_long_runs_of_y_are_no_trouble():
    assert stem("y" * 5000 + "ed").startswith("y" * 4990)


def test_words_with_an_empty_stem_leave_no_gap(spark):
    from tonecast.functions.text import stem_words

    row = spark.createDataFrame([("it s good",)], "t string").select(stem_words("t").alias("t")).first()
    assert row.t == "it good"
