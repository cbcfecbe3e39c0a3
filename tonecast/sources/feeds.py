"""Parsing raw delimited uploads of labelled reviews.

Each upload is one row holding the whole file. The parser is a small
per-file function run in an iterator pandas UDF; Spark spreads
the uploads over tasks and explodes the parsed records into rows.

Dialect: an optional leading byte-order mark; ',' separates fields in 'csv'
uploads and a tab in 'tsv' ones. Records end at LF or CRLF outside quotes.
A field that starts with a double quote runs to the next lone quote, inside
which a doubled quote is one quote and separators and line breaks are
literal; characters after the closing quote and before the next separator
are kept. The first record is the header (``review``, ``sentiment`` in any
case). Empty records are skipped and the rest are numbered from 1. A quote
that never closes turns the rest of the upload into one bad record.

A record is good when it has exactly two fields, its review is not blank
and its label, trimmed and lower-cased, is 'positive' or 'negative'.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BOM = "﻿"
_WS = " \t\n\r\x0b\x0c"
_LABELS = ("positive", "negative")

RECORD_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("record_no", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("good", T.BooleanType()),
    ])
)

# Parsed records take many times the memory of their upload, so a task holds those of few uploads.
PIECE_CHARACTERS = 1_000_000


# A quoted field up to its closing quote; doubled quotes belong to the field.
_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"(?!")')
# Where a field ends: at the separator or at the end of its line.
_FIELD_END = {sep: re.compile(f"{sep}|\r?\n") for sep in (",", "\t")}


def split_records(body: str, sep: str):
    """Yield ``(raw, fields, closed)`` per record; ``closed`` is False when a
    quote never closes (that record runs to the end of the body)."""
    place = 0
    while place < len(body):
        start, fields, mark = place, [], sep
        while mark == sep:
            value = ""
            if body.startswith('"', place):
                quoted = _QUOTED.match(body, place)
                if quoted is None:
                    yield body[start:], None, False
                    return
                value, place = quoted[1].replace('""', '"'), quoted.end()
            end = _FIELD_END[sep].search(body, place)
            stop, mark, after = (end.start(), end[0], end.end()) if end else (len(body), "", len(body))
            fields.append(value + body[place:stop])
            place = after
        yield body[start:stop], fields, True


def _blank(text: str) -> bool:
    return text.strip(_WS) == ""


def parse_upload(body: str | None, fmt: str | None) -> list[dict]:
    """Parsed records of one upload, header excluded, numbered from 1."""
    if body is None:
        return []
    sep = "\t" if (fmt or "").lower() == "tsv" else ","
    if body.startswith(_BOM):
        body = body[1:]
    out: list[dict] = []
    header_ok = None
    number = 0
    for raw, fields, closed in split_records(body, sep):
        if raw == "":
            continue
        if header_ok is None:
            header_ok = (
                closed and fields is not None and len(fields) == 2
                and [f.strip(_WS).lower() for f in fields] == ["review", "sentiment"]
            )
            if closed:
                continue
        number += 1
        review = sentiment = None
        good = False
        if closed and fields is not None and len(fields) == 2:
            review = fields[0]
            sentiment = fields[1].strip(_WS).lower()
            good = bool(header_ok) and not _blank(review) and sentiment in _LABELS
        out.append({"record_no": number, "raw": raw, "review": review,
                    "sentiment": sentiment, "good": good})
    return out


def parse_in_pieces(uploads: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Parsed records of each upload, handed on whenever the uploads at hand hold ``PIECE_CHARACTERS``."""
    for bodies, fmts in uploads:
        parsed, characters = [], 0
        for body, fmt in zip(bodies, fmts, strict=True):
            parsed.append(parse_upload(body, fmt))
            characters += len(body or "")
            if characters >= PIECE_CHARACTERS:
                yield pd.Series(parsed, dtype=object)
                parsed, characters = [], 0
        if parsed:
            yield pd.Series(parsed, dtype=object)


_parse_uploads = F.pandas_udf(parse_in_pieces, RECORD_TYPE)


def parse_records(body: Column, fmt: Column) -> Column:
    """Array of parsed records for each upload row."""
    return _parse_uploads(body, fmt)
