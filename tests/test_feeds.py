"""The upload parser on hand-written bodies (made up for the tests)."""

from __future__ import annotations

import pandas as pd

from tonecast.sources.feeds import parse_in_pieces, parse_upload


def good(records):
    return [(r["record_no"], r["review"], r["sentiment"]) for r in records if r["good"]]


def test_quoted_fields_hold_separators_quotes_and_line_breaks():
    body = 'review,sentiment\n"He said ""no, thanks"",\ntwice",Positive\nplain text, negative \n'
    recs = parse_upload(body, "csv")
    assert good(recs) == [(1, 'He said "no, thanks",\ntwice', "positive"), (2, "plain text", "negative")]


def test_crlf_bom_blank_lines_and_missing_final_newline():
    body = "﻿Review,SENTIMENT\r\n\r\nfine film,positive\r\n\r\nbad one,negative"
    assert good(parse_upload(body, "csv")) == [(1, "fine film", "positive"), (2, "bad one", "negative")]


def test_bad_records_are_numbered_and_kept():
    body = "review,sentiment\nonly one field\na,b,c\n   ,positive\nok,neutral\nfine,positive\n"
    recs = parse_upload(body, "csv")
    assert [r["record_no"] for r in recs] == [1, 2, 3, 4, 5]
    assert [r["good"] for r in recs] == [False, False, False, False, True]
    assert recs[0]["raw"] == "only one field"


def test_unclosed_quote_makes_the_rest_one_bad_record():
    body = 'review,sentiment\nfine,positive\n"never closed,negative\nmore,positive\n'
    recs = parse_upload(body, "csv")
    assert len(recs) == 2
    assert recs[1]["good"] is False
    assert recs[1]["raw"].startswith('"never closed')


def test_bad_header_makes_every_record_bad():
    recs = parse_upload("text,label\nfine,positive\n", "csv")
    assert len(recs) == 1 and not recs[0]["good"]


def test_tab_separated_uploads():
    body = 'review\tsentiment\n"tab\tinside"\tpositive\ncomma, fine\tNEGATIVE\n'
    assert good(parse_upload(body, "tsv")) == [(1, "tab\tinside", "positive"), (2, "comma, fine", "negative")]


def test_records_equal_good_plus_bad(spark, sf001):
    from tonecast.plans.ingest import feed_file_validation_report

    rows = feed_file_validation_report(spark, sf001).collect()
    assert rows
    assert all(r.records == r.good_records + r.bad_records for r in rows)


def test_parser_agrees_with_python_csv_on_the_uploads(sf001):
    import csv
    import io
    import os

    feeds = pd.read_parquet(os.path.join(sf001, "feed_files.parquet"))
    checked = 0
    for upload in feeds.itertuples():
        body = upload.body[1:] if upload.body.startswith("﻿") else upload.body
        mine = parse_upload(upload.body, upload.fmt)
        if any(r["review"] is None and r["raw"].count('"') % 2 for r in mine):
            continue  # an unclosed quote: Python's reader would raise
        sep = "\t" if upload.fmt == "tsv" else ","
        try:
            rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=sep, strict=True) if r]
        except csv.Error:
            continue
        header, records = rows[0], rows[1:]
        assert len(records) == len(mine)
        header_ok = [h.strip().lower() for h in header] == ["review", "sentiment"]
        for fields, rec in zip(records, mine):
            if len(fields) == 2:
                assert rec["review"] == fields[0]
                label = fields[1].strip(" \t\n\r\x0b\x0c").lower()
                assert rec["good"] == (header_ok and fields[0].strip(" \t\n\r\x0b\x0c") != ""
                                       and label in ("positive", "negative"))
            else:
                assert not rec["good"]
        checked += 1
    assert checked >= len(feeds) // 2


def test_records_of_large_uploads_are_handed_on_in_pieces():
    large = "review,sentiment\n" + "fine film,positive\n" * 40_000
    bodies, fmts = pd.Series([large, None, large, large, large, "review,sentiment\n"]), pd.Series(["csv"] * 6)
    pieces = list(parse_in_pieces(iter([(bodies, fmts), (bodies[:1], fmts[:1])])))
    assert [[len(records) for records in piece] for piece in pieces] == [[40_000, 0, 40_000], [40_000, 40_000], [0], [40_000]]
