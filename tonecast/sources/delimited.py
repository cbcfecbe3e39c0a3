"""Headered CSV and TSV files that round-trip every string value.

Free review text holds separators, double quotes, CR and LF, tabs, outer
spaces and backslashes, and null must stay distinct from the empty string.
Reader and writer therefore share one dialect:

- a field holding the separator, a quote or a line break is quoted, with
  inner quotes doubled (the writer decides; the reader accepts any quoting);
- null is an empty unquoted field and the empty string is ``""``;
- outer white space is neither trimmed on write nor on read;
- records may span lines.

A large file is still read by many tasks. Whether a part of it begins within a quoted
field follows from the number of quotes before it, so the quotes of every part are
counted first. Each task then reads the records that begin in its part.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REVIEW_CSV_SCHEMA = "review_id BIGINT, review STRING, sentiment STRING"

# Null marker for type inference: Spark turns a field equal to it into null. An empty
# unquoted field is reported as this marker, a quoted "" as the empty string.
_NULL_MARKER = "\u0000"


def _write_options(sep: str) -> dict:
    return {
        "header": True,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
        "encoding": "UTF-8",
    }


def _inference_options(sep: str) -> dict:
    return {
        "header": True,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": True,
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "encoding": "UTF-8",
        "mode": "FAILFAST",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headered delimited text, one file per partition."""
    df.write.mode("overwrite").options(**_write_options(sep)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    write_delimited(df, path, ",")


def write_tsv(df: DataFrame, path: str) -> None:
    write_delimited(df, path, "\t")


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",") -> DataFrame:
    """Read headered delimited text under a declared schema, large files by many tasks.

    Every record must have one field per column, and every quote must close. What reaches the Spark driver is the
    count of quotes per part of a file, and the end of the record that crosses into it, if one does.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "value",
        (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"))
    crossings = _crossing_records(lines)
    names = schema.fieldNames()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        records = _records(batches, crossings)
        while rows := [row for _, row in zip(range(5_000), _fields(records, sep, len(names)))]:
            yield pd.DataFrame(rows, columns=names, dtype=object)

    text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return lines.mapInPandas(parse, text).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class Crossings(NamedTuple):
    """Records that cross from one part of a file into the next ones; parts are named by file and offset."""

    entered: frozenset[tuple[str, int]]  # parts that begin within a record
    rest: dict[tuple[str, int], str]  # for parts that end within a record, what completes it


def _crossing_records(lines: DataFrame) -> Crossings:
    lines = lines.withColumn("line", F.monotonically_increasing_id())
    end = F.min(F.when(F.col("quotes") % 2 == 1, F.col("line"))).alias("end")
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes"), end).orderBy("file", "part").collect()
    crossed, quotes = [], 0  # (part before, part, line that ends the record)
    for before, row in pairwise(parts):
        quotes = quotes + before["quotes"] if before["file"] == row["file"] else 0
        if quotes % 2:
            crossed.append((before["part"], row["file"], row["part"], row["end"]))
    if not crossed:
        return Crossings(frozenset(), {})
    starts = lines.sparkSession.createDataFrame(crossed, "before long, file string, part long, end long").drop("before")
    ordered = F.sort_array(F.collect_list(F.struct("line", "value")))
    texts = lines.join(F.broadcast(starts), ["file", "part"]).where("end IS NULL OR line <= end").groupBy("file", "part").agg(
        F.array_join(F.transform(ordered, lambda line: line["value"]), "\n").alias("text"))
    text_of = {(row["file"], row["part"]): row["text"] for row in texts.collect()}
    rest: dict[tuple[str, int], str] = {}
    for before, file, part, end in reversed(crossed):
        if end is not None:
            rest[file, before] = text_of[file, part]
        elif (file, part) in rest:  # the whole part lies within the record
            rest[file, before] = text_of[file, part] + "\n" + rest[file, part]
    return Crossings(frozenset((file, part) for _, file, part, _ in crossed), rest)


def _records(batches: Iterator[pd.DataFrame], crossings: Crossings) -> Iterator[str]:
    """The records that begin in the parts at hand, without the header of each file."""
    place, held, inside, skipped = None, [], False, False

    def completed() -> Iterator[str]:
        if held and not skipped:
            if place not in crossings.rest:
                raise ValueError(f"a quote in {place[0]} is never closed")
            yield "\n".join([*held, crossings.rest[place]])

    for batch in batches:
        for file, part, line, quotes in zip(batch["file"], batch["part"], batch["value"], batch["quotes"], strict=True):
            if (file, part) != place:
                yield from completed()
                place, held = (file, part), []
                inside = place in crossings.entered
                skipped = inside or part == 0  # the rest of an earlier part's record, or the header
            held.append(line)
            inside ^= bool(quotes % 2)
            if not inside:
                if not skipped:
                    yield "\n".join(held)
                held, skipped = [], False
    yield from completed()


def _fields(records: Iterator[str], sep: str, width: int) -> Iterator[list[str | None]]:
    """The values of each record: None for an empty field, '' for a quoted one. Blank lines are no records."""
    for record in records:
        record = record.removesuffix("\r")
        if not record:
            continue
        (fields,) = csv.reader([record], delimiter=sep, strict=True, quoting=csv.QUOTE_NOTNULL)
        if len(fields) != width:
            raise ValueError(f"a record has {len(fields)} fields instead of {width}: {record[:100]!r}")
        yield fields


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType = REVIEW_CSV_SCHEMA) -> DataFrame:
    return read_delimited(spark, path, schema, ",")


def read_tsv(spark: SparkSession, path: str, schema: str | T.StructType = REVIEW_CSV_SCHEMA) -> DataFrame:
    return read_delimited(spark, path, schema, "\t")


def infer_schema(spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0) -> T.StructType:
    """Infer column types from the header and values.

    Integer columns are widened to 64 bits: identifiers that fit in 32 bits
    in one file may not in the next, and a key column must not change type
    between loads.
    """
    inferred = (
        spark.read.options(**_inference_options(sep))
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
        .schema
    )
    fields = [
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                      else f.dataType, True)
        for f in inferred.fields
    ]
    return T.StructType(fields)


def read_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with inferred (and integer-widened) types."""
    return read_delimited(spark, path, infer_schema(spark, path, sep), sep)


def schema_report(schema: T.StructType, spark: SparkSession) -> DataFrame:
    """``(position, column_name, data_type)`` for each column of ``schema``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_first_available(
    spark: SparkSession,
    paths: list[str],
    schema: str | T.StructType | None = None,
    sep: str = ",",
) -> tuple[DataFrame, str]:
    """Read the first of ``paths`` that exists; any other failure is raised.

    Returns the DataFrame and the location it was read from. Without a
    schema the types are inferred.
    """
    for path in paths:
        try:
            if schema is None:
                df = read_inferred(spark, path, sep)
            else:
                df = read_delimited(spark, path, schema, sep)
        except AnalysisException as error:
            if is_missing_path(error):
                log.info("no input at %s, trying the next location", path)
                continue
            raise
        log.info("reading input from %s", path)
        return df, path
    raise FileNotFoundError(f"none of the input locations exists: {paths}")


def convert_csv_to_tsv(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: str | T.StructType = REVIEW_CSV_SCHEMA,
) -> None:
    """Rewrite a headered CSV as a headered TSV, with no index column.

    Values pass through unchanged; the TSV uses the same quoting rules with
    a tab separator, so tabs inside values are quoted, not altered.
    """
    write_tsv(read_csv(spark, src, schema), dst)

