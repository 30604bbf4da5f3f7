"""CSV round trips keep text exactly; raw exports read missing tokens as NULL."""

import datetime as dt

import pytest

from paxflow.sources.csv import read_csv, read_raw_export, write_csv, write_raw_export
from paxflow.sources.tables import LISTINGS

# Made-up listings with awkward text for the test.
ROWS = [
    (1, 'say "hi"', "a, b\nnext line", 1.5, 7, dt.datetime(2026, 1, 2, 3, 4, 5, 123456)),
    (2, " pad ", "", 0.1 + 0.2, None, dt.datetime(2026, 1, 2, 3, 4, 5, 1)),
    (3, "emoji ✨ ünï", None, None, 8, dt.datetime(2026, 1, 2)),
    (4, "NA", "N/A", 1e300, 9, dt.datetime(2026, 6, 30, 23, 59, 59, 999999)),
]


@pytest.mark.parametrize("single", [True, False])
def test_listings_round_trip_unchanged(spark, tmp_path, single):
    df = spark.createDataFrame(ROWS, LISTINGS)
    path = str(tmp_path / "listings")
    write_csv(df.repartition(3), path, single_file=single)
    back = read_csv(spark, path, LISTINGS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_export_reads_missing_tokens_as_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "NA", " x "), (2, "N/A", ""), (3, "ok", None)], "row_id long, a_b string, c string")
    path = str(tmp_path / "raw")
    write_raw_export(df, path)
    back = read_raw_export(spark, path, df.schema)
    got = {r["row_id"]: (r["a_b"], r["c"]) for r in back.collect()}
    assert got == {1: (None, " x "), 2: (None, None), 3: ("ok", None)}


def test_raw_export_rejects_other_headers(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "row_id long, other string")
    path = str(tmp_path / "raw")
    write_raw_export(df, path)
    with pytest.raises(Exception):
        read_raw_export(spark, path, spark.createDataFrame([], "row_id long, a_b string").schema).collect()


def test_ingest_keeps_rows_and_rejects_a_header_in_other_case(spark, tmp_path):
    from paxflow.sources.csv import HeaderMismatch, ingest_raw_export

    df = spark.createDataFrame([(1, "NA", " x "), (2, "Row Id", "")], "row_id long, a_b string, c string")
    good = str(tmp_path / "good")
    write_raw_export(df.repartition(2), good)
    back = ingest_raw_export(spark, good, df.schema, str(tmp_path / "out1"))
    assert sorted(back.collect()) == sorted([(1, None, " x "), (2, "Row Id", None)])
    bad = str(tmp_path / "bad")
    lower = df.select(*[df[c].alias(c.replace("_", " ")) for c in df.columns])
    lower.write.option("header", "true").csv(bad)
    with pytest.raises(HeaderMismatch):
        ingest_raw_export(spark, bad, df.schema, str(tmp_path / "out2"))


def test_ingest_surveys_the_files_once(spark, tmp_path, monkeypatch):
    from paxflow.sources import csv, records

    surveyed, survey = [], records.survey
    for module in (csv, records):
        monkeypatch.setattr(module, "survey", lambda *at: surveyed.append(at) or survey(*at))
    df = spark.createDataFrame([(1, "x"), (None, "two\nlines"), (1, "x")], "row_id long, a_b string")
    write_raw_export(df, str(tmp_path / "raw"))
    back = csv.ingest_raw_export(spark, str(tmp_path / "raw"), df.schema, str(tmp_path / "out"))
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    assert len(surveyed) == 1
