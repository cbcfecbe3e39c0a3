"""Secrets in every version of every document, each distinct text scanned once.

A text is addressed by its SHA-256 digest (its blob). The ledger records which
rules, in which version, have seen which blob and what they found. A run scans
only the (blob, rule version) pairs that the ledger lacks, so copies, unchanged
documents and old history cost nothing; findings are then joined back to every
document that holds the blob. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tonecast.storage import run_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int

    @property
    def version(self) -> str:
        """Changes whenever the rule does, so that old blobs are scanned again."""
        text = f"{self.kind}\n{self.pattern}\n{self.group}\n{self.min_length}"
        return f"{self.kind}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


# In the order in which findings at the same place are listed. A run of at least
# 24 hexadecimal digits and an access key of at least 20 characters are stated in
# the patterns, since no shorter match could hide a longer one.
RULES = (
    Rule("assign",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def blob_of(text: Column) -> Column:
    """The content address of a text; a null text counts as an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule, place: int) -> Column:
    """Array of (gap before the match, match length, length of the checked group)."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    found = F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), checked.alias("checked")),
        lambda m: F.struct(
            F.length(m["gap"]).cast("long").alias("gap"), F.length(m["whole"]).cast("long").alias("length"),
            (F.length(m["checked"]) >= rule.min_length).alias("counts"), F.lit(rule.kind).alias("kind"),
            F.lit(place).alias("place"), F.lit(rule.version).alias("rule")))
    due = ~F.array_contains("done", rule.version) & text.rlike(rule.pattern)
    return F.when(due, found)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the (blob, rule version) pairs that ``ledger`` lacks.

    ``versions`` needs ``text``; any number of rows may hold the same text. Without
    a ledger, every blob is new. The result has one row per scanned blob: ``blob``,
    ``rules`` (the versions now applied) and ``spans`` (start, place in the rule
    list, kind, end, rule version), in code points, end exclusive. Texts without findings have a
    row too, with no spans.
    """
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    blobs = versions.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    never = F.array().cast("array<string>")
    if ledger is None:
        blobs = blobs.withColumn("done", never)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("done"))
        blobs = blobs.join(seen, "blob", "left").withColumn("done", F.coalesce("done", never))
    due = (
        blobs.withColumn("rules", F.array_except(wanted, "done"))
        .where(F.size("rules") > 0)
        .groupBy("blob").agg(F.first("text").alias("text"), F.first("done").alias("done"), F.first("rules").alias("rules"))
    )
    none = F.array().cast("array<struct<gap:bigint,length:bigint,counts:boolean,kind:string,place:int,rule:string>>")
    found = F.concat(*[F.coalesce(_matches(rule, place), none) for place, rule in enumerate(rules)])
    rows = due.select("blob", "rules", F.posexplode_outer(found).alias("position", "match")).select(
        "blob", "rules", "position", "match.*")
    so_far = Window.partitionBy("blob", "place").orderBy("position")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = rows.withColumn("end", end).withColumn("span", F.when(
        F.col("counts"), F.struct((F.col("end") - F.col("length")).alias("start"), "place", "kind", "end", "rule")))
    return spans.groupBy("blob").agg(
        F.first("rules").alias("rules"), F.sort_array(F.collect_list("span")).alias("spans"))


def secrets_by_document(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Joins the current rules' findings back to every document: ``doc_id``, ``blob``, ``spans``.

    One row per input row; documents without findings have an empty list. What an earlier version of a
    rule found is left out.
    """
    place = F.element_at(F.create_map(*[F.lit(v) for k, rule in enumerate(rules) for v in (rule.version, k)]), F.col("span.rule"))
    current = (
        ledger.select("blob", "rules", F.explode("spans").alias("span"))
        .where(F.col("span.rule").isin([rule.version for rule in rules]))
        .select("blob", F.struct("span.start", place.alias("place"), "span.kind", "span.end").alias("span"))
        .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    documents = versions.select("doc_id", blob_of(F.col("text")).alias("blob"))
    return documents.join(current, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(current.schema["spans"].dataType)).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def update_ledger(documents: DataFrame, path: str) -> DataFrame:
    """The ledger kept at ``path``, after what it lacks about ``documents`` was scanned and added to it."""
    spark = documents.sparkSession
    try:
        known = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    scan_unseen(documents, known).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def find_secrets(spark: SparkSession, tables: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets per document: count per kind, all spans, and a digest of the spans.

    With the ``ledger_path`` of earlier runs, only texts and rules that are new since then are scanned.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    ledger = update_ledger(documents, ledger_path or f"{run_folder(spark, 'secrets')}/ledger")
    found = secrets_by_document(documents, ledger)
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [_count_of(rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
