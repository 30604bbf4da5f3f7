"""Headered CSV files are split between tasks without changing a row, and their types inferred."""

import csv
import random

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from paxflow.sources import inference, records
from paxflow.sources.inference import FIELDS, fitting_types, infer_types, ingest_unknown, read_unknown
from paxflow.sources.records import HeaderMismatch, read_records, survey

TEXT = StructType([StructField(c, StringType()) for c in ("a", "b", "c")])


@pytest.fixture
def small_blocks(spark):
    """Blocks of 300 bytes, so that small files are cut in many places."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in old:
        spark.conf.set(k, "300")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def write_file(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, **dialect).writerows(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [True, False])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_blocks, ending, breaks):
    """Made-up fields with quotes, commas and, in some files, line breaks longer than a block."""
    rnd = random.Random(7)
    pieces = ['"', ",", "x", "é ", "'", '""', "word"] + ["\n", "\r\n", "\n\n"] * breaks
    rows = [[str(i), "".join(rnd.choice(pieces) for _ in range(rnd.randrange(20))), "end"] for i in range(300)]
    if breaks:
        rows[40][1] = "\nline" * 300
    write_file(tmp_path / "t.csv", [["a", "b", "c"], *rows], lineterminator=ending)
    got = read_records(spark, str(tmp_path / "t.csv"), TEXT, {**FIELDS, "nullValue": "\u0000"})
    assert got.rdd.getNumPartitions() > 10
    assert sorted([r.a, r.b or "", r.c] for r in got.collect()) == sorted(rows)


def test_another_header_in_one_file_is_refused(spark, tmp_path):
    write_file(tmp_path / "1.csv", [["a", "b", "c"], ["1", "2", "3"]])
    write_file(tmp_path / "2.csv", [["a", "c", "b"], ["1", "2", "3"]])
    with pytest.raises(HeaderMismatch):
        read_records(spark, str(tmp_path), TEXT, FIELDS)
    with pytest.raises(HeaderMismatch):
        read_unknown(spark, str(tmp_path))


@pytest.mark.parametrize("text", ["2", "two\nlines"])
def test_unknown_files_are_surveyed_once(spark, tmp_path, monkeypatch, text):
    surveyed = []
    for module in (inference, records):
        monkeypatch.setattr(module, "survey", lambda *at: surveyed.append(at) or survey(*at))
    write_file(tmp_path / "t.csv", [["a", "b"], ["1", text], ["", "NA"]])
    assert {tuple(r) for r in read_unknown(spark, str(tmp_path / "t.csv")).collect()} == {("1", text), (None, None)}
    assert len(surveyed) == 1


def test_a_survey_does_not_sort_the_lines(spark, tmp_path, monkeypatch):
    plans, stored = [], records.stored
    monkeypatch.setattr(records, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    for name, text in (("1", "x"), ("2", "two\nlines"), ("3", "")):
        write_file(tmp_path / f"{name}.csv", [["a", "b"], [name, text]])
    (tmp_path / "4.csv").touch()
    assert survey(spark, str(tmp_path)) == (True, [["a", "b"]], 3)
    assert survey(spark, str(tmp_path / "1.csv")) == (False, [["a", "b"]], 1)
    assert survey(spark, str(tmp_path / "4.csv")) == (False, [], 0)
    assert not any("Sort" in plan for plan in plans)


VALUES = {
    "bigint": ["1", "-9223372036854775808", "007", "NA", ""],
    "double": ["1", "9223372036854775808", "-1.5e-3", ".5", "NaN", "-Infinity", "N/A"],
    "timestamp": ["2026-01-02T03:04:05.123456Z", "2026-01-02T03:04:05+01:00", "2026-01-02T03:04", "NA"],
    "string": ["1", "2", " 3"],
    "string 2": ["2026-01-02T03:04:05Z", "7"],
    "string 3": ["", "NA", "N/A"],
    "string 4": ["2026-13-02T03:04:05Z"],
    "string 5": ["+5"],
    "string 6": ["1\n"],
}


def test_the_first_type_that_fits_all_values(spark):
    for kind, values in VALUES.items():
        fields = spark.createDataFrame([(None if v in ("", "NA", "N/A") else v,) for v in values], "x string")
        missing = sum(v in ("", "NA", "N/A") for v in values)
        assert infer_types(fields) == [(kind.split()[0], len(values), missing)]


def test_the_types_that_fit_a_text(spark):
    fitting = {
        "0": 3, "-7": 3, "9223372036854775808": 2, "-.5": 2, "1.": 2, "2e9": 2, "NaN": 2, "Infinity": 2, "-Infinity": 2,
        "2026-01-02T03:04:05Z": 4, "2026-01-02T03:04Z": 0, "2026-02-30T03:04Z": 0, "2026-01-02": 0, "International": 0, "N": 0, "-": 0, ".": 0,
        "": 0, " 1": 0, "1 ": 0, "+1": 0, "\n1": 0, "\u0661": 0, "text": 0, None: None,
    }
    texts = spark.createDataFrame([(text,) for text in fitting], "x string")
    assert {r.x: r.fits for r in texts.select("x", fitting_types(texts.x).alias("fits")).collect()} == fitting


def test_unnamed_and_repeated_columns_get_names(spark, tmp_path):
    write_file(tmp_path / "t.csv", [["x", "", "X"], ["1", "2", "3"]])
    fields = read_unknown(spark, str(tmp_path / "t.csv"))
    assert fields.columns == ["x", "_2", "X_3"] and [tuple(r) for r in fields.collect()] == [("1", "2", "3")]


def test_tables_are_stored_with_their_types(spark, tmp_path):
    rows = [["Id", "odd name, quoted", "when", "none"], ["1", " pad ", "2026-01-02T03:04:05Z", ""], ["NA", "two\nlines", "", "NA"]]
    write_file(tmp_path / "t.csv", rows)
    report = ingest_unknown(spark, {"t": str(tmp_path / "t.csv")}, str(tmp_path / "out"))
    assert [tuple(r) for r in report.collect()] == [
        ("t", 1, "Id", "bigint", 2, 1), ("t", 2, "odd name, quoted", "string", 2, 0),
        ("t", 3, "when", "timestamp", 2, 1), ("t", 4, "none", "string", 2, 2),
    ]
    stored = spark.read.parquet(str(tmp_path / "out/t"))
    assert [t for _, t in stored.dtypes] == ["bigint", "string", "timestamp", "string"]
    assert {(r[0], r[1]) for r in stored.collect()} == {(1, " pad "), (None, "two\nlines")}
