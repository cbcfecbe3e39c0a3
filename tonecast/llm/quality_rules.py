"""Quality rules: a table of thresholds on a text's make-up, compiled into one projection.

A text is measured once (words, their length, symbols, stop words, repeated lines and
repeated runs of five words). Each row of the threshold table bounds one measure as a share
of another. All rows become one boolean expression, so that judging a document needs neither a
shuffle nor a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5  # words that count as repeated when the same run stands elsewhere in the text

# Function words of English, German, French and Spanish that ordinary prose can't do without.
STOP_WORDS = """
    the of and to a in is it that for on with as was are be this by at from or an have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er
    le la les de des et en un une du que est pour dans qui sur au par plus pas ne se il
    el los las y que del se por con para una su al lo como más o pero sus le ha""".split()


@dataclass(frozen=True)
class Threshold:
    """``part`` must lie between ``least`` and ``most`` percent of ``whole``; None sets no bound."""

    part: str
    whole: str
    least: int | None = None
    most: int | None = None

    def broken(self, measures: Column) -> Column:
        part, whole = 100 * measures[self.part], measures[self.whole]
        too_low = F.lit(False) if self.least is None else part < self.least * whole
        too_high = F.lit(False) if self.most is None else part > self.most * whole
        return too_low | too_high


# Every text has one ``text``, so that absolute counts fit the same table.
BASE_THRESHOLDS = (
    Threshold("n_words", "n_texts", least=1_000),
    Threshold("n_repeat_words", "n_words", most=20),
)
THRESHOLDS = (
    Threshold("word_chars", "n_words", least=200, most=1_200),
    Threshold("n_symbols", "n_words", most=10),
    Threshold("n_stop_words", "n_words", least=5),
    Threshold("n_dup_lines", "n_lines", most=30),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that stand in a run of ``WINDOW`` words found at least twice in ``words``.

    Runs are told apart by 64-bit hashes; that two of one text share theirs by chance is out of the question.
    """
    last = F.size(words) - (WINDOW - 1)
    runs = F.arrays_zip(*[F.slice(words, 1 + place, last) for place in range(WINDOW)])
    hashes = F.transform(runs, lambda run: F.xxhash64(run))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.arrays_zip(hashes.alias("hash"), F.sequence(F.lit(1), last).alias("start")))
        return _with(ordered, lambda runs: F.aggregate(
            F.sort_array(F.transform(F.filter(runs, lambda run, place: (
                run["hash"].eqNullSafe(F.get(runs, place - 1)["hash"]) | run["hash"].eqNullSafe(F.get(runs, place + 1)["hash"])
            )), lambda run: run["start"])),
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("before")),
            lambda seen, start: F.struct(
                (seen["words"] + F.least(F.lit(WINDOW), start - seen["before"])).alias("words"), start.alias("before")),
            lambda seen: seen["words"]))

    # Most texts repeat no run, which is cheap to see.
    return F.when(last < 2, 0).otherwise(_with(hashes, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == last, 0).otherwise(covered(hashes))))


def text_measures(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """The counts that thresholds refer to, as a struct of longs.

    Words are runs without ASCII white space. A line counts when it has a word, and as repeated when it
    equals an earlier one. Stop words count in lower case or capitalised. A null text is an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    known = sorted({form for word in stop_words for form in (word, word.capitalize())})
    parts = F.struct(
        F.filter(F.split(text, WORD_BREAK), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"))

    def count(part: Column) -> Column:
        words, lines = part["words"], part["lines"]
        counts = {
            "n_texts": F.lit(1),
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(known))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])

    return _with(parts, count)


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS,
          base: tuple[Threshold, ...] = BASE_THRESHOLDS) -> DataFrame:
    """``doc_id``, ``measures``, ``base_failed``, ``broken`` and ``kept``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. ``broken`` lists the measures that break a threshold,
    those of ``base`` first; a document without any is kept. Null and empty texts have no words,
    so they fail; ids may be null or repeated, as every row is judged by itself.
    """
    names = lambda rules: F.filter(
        F.array(*[F.when(rule.broken(F.col("measures")), rule.part) for rule in rules]), lambda name: name.isNotNull())
    judged = docs.select("doc_id", text_measures(F.col("text")).alias("measures"))
    return judged.select("doc_id", "measures", names(base).alias("base"), names(thresholds).alias("other")).select(
        "doc_id", "measures", (F.size("base") > 0).alias("base_failed"), F.concat("base", "other").alias("broken"),
        (F.size("base") + F.size("other") == 0).alias("kept"))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it."""
    judged = judge(spark.read.parquet(f"{tables}/documents.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"measures.{name}" for name in counts], "base_failed", "kept", "broken")
