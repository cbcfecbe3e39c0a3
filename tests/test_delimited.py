"""Delimited files round-trip every value; fallback reading fails loudly.

The awkward values below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tonecast.sources import delimited

AWKWARD = [
    (1, "plain", "positive"),
    (2, None, "negative"),
    (3, "", "x"),
    (4, "  outer  ", None),
    (5, 'He said "no, thanks", twice', "a\tb"),
    (6, "line1\nline2\r\nline3\rend", "q"),
    (7, "back\\slash\x0bvt", "é😀"),
    (8, "NA", "null"),
    (9, '"', "\\"),
    (10, " nbsp​", " , "),
    (11, "tab\tinside", ""),
    (12, "a\rb", "x\r"),
    (13, "\r", " lead\r"),
    (14, " sep ", "\x85nel"),
    (15, "\x00", "a\x00b"),
]


@pytest.fixture
def awkward(spark):
    return spark.createDataFrame(AWKWARD, delimited.REVIEW_CSV_SCHEMA)


def test_csv_round_trip(spark, awkward, tmp_path):
    path = str(tmp_path / "csv")
    delimited.write_csv(awkward, path)
    assert sorted(delimited.read_csv(spark, path).collect()) == sorted(awkward.collect())


def test_csv_to_tsv_conversion_keeps_every_value(spark, awkward, tmp_path):
    src, dst = str(tmp_path / "csv"), str(tmp_path / "tsv")
    delimited.write_csv(awkward, src)
    delimited.convert_csv_to_tsv(spark, src, dst)
    assert sorted(delimited.read_tsv(spark, dst).collect()) == sorted(awkward.collect())
    header = next(p for p in (tmp_path / "tsv").iterdir() if p.suffix == ".csv").read_text().splitlines()[0]
    assert header == "review_id\treview\tsentiment"


def test_inferred_types_widen_integers(spark, awkward, tmp_path):
    path = str(tmp_path / "csv")
    delimited.write_csv(awkward, path)
    schema = delimited.infer_schema(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("review_id", "bigint"), ("review", "string"), ("sentiment", "string")
    ]


def test_fallback_reads_the_first_existing_location(spark, awkward, tmp_path):
    second = str(tmp_path / "second")
    delimited.write_csv(awkward, second)
    df, used = delimited.read_first_available(spark, [str(tmp_path / "missing"), second],
                                              delimited.REVIEW_CSV_SCHEMA)
    assert used == second and df.count() == len(AWKWARD)


def test_fallback_does_not_hide_other_errors(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "x.csv").write_text('review_id,review,sentiment\nnot-a-number,"unclosed,positive\n')
    df, _ = delimited.read_first_available(spark, [str(bad), str(tmp_path / "never")], delimited.REVIEW_CSV_SCHEMA)
    with pytest.raises(Exception):
        df.collect()
    with pytest.raises(FileNotFoundError):
        delimited.read_first_available(spark, [str(tmp_path / "a"), str(tmp_path / "b")])


def test_missing_path_is_recognised(spark, tmp_path):
    with pytest.raises(AnalysisException) as info:
        delimited.read_csv(spark, str(tmp_path / "nothing"))
    assert delimited.is_missing_path(info.value)


@pytest.mark.parametrize("part_bytes", [40, 200, 5_000])
def test_one_large_file_is_read_in_parts(spark, awkward, tmp_path, part_bytes):
    long = spark.createDataFrame([(99, 'many\nlines, "quoted"\n' * 40, "x"), (100, "\n" * 300, None)], awkward.schema)
    delimited.write_csv(awkward.union(long).union(awkward).coalesce(1), str(tmp_path))
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = delimited.read_csv(spark, str(tmp_path))
        assert part_bytes > 1_000 or found.rdd.getNumPartitions() > 5
        rows = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(rows) == sorted([*awkward.collect() * 2, *long.collect()])
