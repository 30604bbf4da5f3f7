"""Hand-sized cases for the table operators, including odd rows (NULLs, copies, ties)."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from paxflow.functions.columns import list_position
from paxflow.operators import relational
from paxflow.operators.encoding import decode, encode_fixed, encode_learned, extend_codebook, fit_codebook
from paxflow.operators.ids import append_records, assign_ids
from paxflow.operators.ordered import running_max_before
from paxflow.operators.quality import mismatch_counts, null_counts
from paxflow.operators.relational import dedupe, drop_columns, preview
from paxflow.operators.stats import correlation_matrix, group_extremes, group_stats


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_assign_ids_is_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    for parts in (1, 3, 17):
        out = assign_ids(df.repartition(parts), ["k"], id_col="seq", start=1, num_partitions=parts + 2)
        rows = sorted((r["k"], r["seq"]) for r in out.collect())
        assert [s for _, s in rows] == list(range(1, 5001))


def test_append_records_continues_after_largest_id(spark):
    schema = "user_id long, name string, t long"
    existing = _df(spark, [(3, "a", 1), (9, "b", 2)], schema)
    new = _df(spark, [(20, "c", 5), (10, "d", 4), (11, "e", 4)], schema)
    out = {r["user_id"]: r["assigned_id"] for r in append_records(existing, new, "user_id", ["t", "user_id"]).collect()}
    assert out == {3: 3, 9: 9, 10: 10, 11: 11, 20: 12}


def test_first_seen_codes_do_not_depend_on_partitioning(spark):
    schema = "row_id long, label string"
    df = _df(spark, [(4, "b"), (7, "a"), (9, "b"), (12, "c"), (15, None)], schema)
    for parts in (1, 4):
        book = fit_codebook(df.repartition(parts), "label", "row_id")
        assert {r["label"]: r["code"] for r in book.collect()} == {"b": 0, "a": 1, "c": 2, None: 3}


def test_extend_codebook_keeps_existing_codes(spark):
    schema = "row_id long, label string"
    first = fit_codebook(_df(spark, [(5, "x"), (6, "y")], schema), "label", "row_id")
    grown = extend_codebook(first, _df(spark, [(1, "z"), (8, "x"), (3, None)], schema), "label", "row_id")
    assert {r["label"]: r["code"] for r in grown.collect()} == {"x": 0, "y": 1, "z": 2, None: 3}


def test_learned_encoding_gives_null_for_unseen_labels_and_matches_null(spark):
    book = _df(spark, [("A", 0), (None, 1)], "label string, code long")
    df = _df(spark, [(1, "A"), (2, None), (3, "a ")], "row_id long, airline string")
    out = {r["row_id"]: r["code"] for r in encode_learned(df, "airline", book, "code").collect()}
    assert out == {1: 0, 2: 1, 3: None}
    back = decode(encode_learned(df, "airline", book, "code"), "code", book, "label")
    assert {r["row_id"]: r["label"] for r in back.collect()} == {1: "A", 2: None, 3: None}


@pytest.mark.parametrize("bad", ["domestic", None])
def test_strict_fixed_encoding_fails_naming_column_and_label(spark, bad):
    df = _df(spark, [(1, "Domestic"), (2, bad)], "row_id long, geo_summary string")
    with pytest.raises(Exception) as err:
        encode_fixed(df, "geo_summary", ["Domestic", "International"]).collect()
    assert "geo_summary" in str(err.value)
    assert ("'domestic'" if bad else "NULL") in str(err.value)


def test_lenient_fixed_encoding_gives_null(spark):
    df = _df(spark, [(1, "International"), (2, "Intl")], "row_id long, geo_summary string")
    out = encode_fixed(df, "geo_summary", ["Domestic", "International"], strict=False)
    assert {r["row_id"]: r["geo_summary"] for r in out.collect()} == {1: 1, 2: None}


def test_mismatch_counts_a_null_on_either_or_both_sides(spark):
    schema = StructType([StructField("a", DoubleType()), StructField("b", DoubleType())])
    df = _df(spark, [(1.0, 1.0), (1.0, 2.0), (None, 1.0), (None, None), (2.0, None)], schema)
    row = mismatch_counts(df, [("a", "b")]).first()
    assert (row["rows"], row["differing"], row["rate"]) == (5, 4, 0.8)


def test_null_counts_treat_empty_string_as_present(spark):
    df = _df(spark, [("", 1), (None, None), ("x", 2)], "s string, n long")
    out = {r["column_name"]: r["nulls"] for r in null_counts(df).collect()}
    assert out == {"s": 1, "n": 1}


def test_drop_columns_rejects_unknown_names(spark):
    df = _df(spark, [(1, 2)], "a long, b long")
    assert drop_columns(df, ["b"]).columns == ["a"]
    with pytest.raises(ValueError, match="B"):
        drop_columns(df, ["B"])


def test_preview_counts_copies_once(spark):
    rows = [(i, f"r{i}") for i in range(10)] + [(0, "r0"), (1, "r1"), (1, "r1")]
    df = _df(spark, rows, "row_id long, v string").repartition(3)
    assert [r["row_id"] for r in preview(df, 4).collect()] == [0, 1, 2, 3]


def test_sample_deviation_and_extremes(spark):
    df = _df(spark, [("A", 5), ("A", 5), ("B", 7), ("C", 1), ("C", 3)], "k string, v long")
    stats = group_stats(df, ["k"], "v")
    dev = {r["k"]: r["stddev"] for r in stats.collect()}
    assert dev["A"] == 0.0 and dev["B"] is None and math.isclose(dev["C"], math.sqrt(2))
    ext = {(r["statistic"], r["extreme"]): r["k"] for r in group_extremes(stats, "k", ["stddev"]).collect()}
    assert ext == {("stddev", "lowest"): "A", ("stddev", "highest"): "C"}


def test_tied_extremes_first_by_code_point_null_last_or_all(spark):
    df = _df(spark, [("b", 2), ("a", 2), (None, 2), ("c", 9)], "k string, v long")
    stats = group_stats(df, ["k"], "v")
    first = {(r["statistic"], r["extreme"]): r["k"] for r in group_extremes(stats, "k", ["mean"]).collect()}
    assert first[("mean", "lowest")] == "a" and first[("mean", "highest")] == "c"
    tied = group_extremes(stats, "k", ["mean"], ties="all").where("extreme = 'lowest'")
    assert sorted(r["k"] or "" for r in tied.collect()) == ["", "a", "b"]


def test_correlation_constant_column_is_null_and_nulls_are_pairwise(spark):
    schema = StructType([StructField(n, LongType()) for n in ("x", "y", "z")])
    df = _df(spark, [(1, 1, 1), (1, 2, 2), (1, 3, None), (1, 4, 9)], schema)
    got = {(r["col_x"], r["col_y"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got[("x", "y")] == (4, None) and got[("x", "x")] == (4, None)
    assert got[("y", "y")] == (4, 1.0)
    n, r = got[("y", "z")]
    assert n == 3 and got[("z", "y")] == (n, r)
    ys, zs = [1, 2, 4], [1, 2, 9]
    my, mz = sum(ys) / 3, sum(zs) / 3
    expected = sum((a - my) * (b - mz) for a, b in zip(ys, zs)) / math.sqrt(
        sum((a - my) ** 2 for a in ys) * sum((b - mz) ** 2 for b in zs)
    )
    assert math.isclose(r, expected, rel_tol=1e-12)


def test_correlation_matches_pairwise_definition_on_spread_values(spark):
    schema = StructType([StructField("p", LongType()), StructField("q", DoubleType())])
    rows = [(200500 + i, float((i * 37) % 11)) for i in range(50)] + [(None, 3.0)]
    got = {(r["col_x"], r["col_y"]): r["r"] for r in correlation_matrix(_df(spark, rows, schema), ["p", "q"]).collect()}
    ps = [200500 + i for i in range(50)]
    qs = [float((i * 37) % 11) for i in range(50)]
    mp, mq = sum(ps) / 50, sum(qs) / 50
    want = sum((a - mp) * (b - mq) for a, b in zip(ps, qs)) / math.sqrt(
        sum((a - mp) ** 2 for a in ps) * sum((b - mq) ** 2 for b in qs)
    )
    assert math.isclose(got[("p", "q")], want, rel_tol=1e-9)


def test_cast_strict_fails_on_missing_values(spark):
    from paxflow.operators.relational import cast_strict

    ok = _df(spark, [(1.0,), (2.0,)], "x double")
    assert [r["x"] for r in cast_strict(ok, ["x"]).collect()] == [1, 2]
    for bad in (None, float("nan")):
        df = _df(spark, [(1.0,), (bad,)], "x double")
        with pytest.raises(Exception, match="column x"):
            cast_strict(df, ["x"]).collect()


def test_running_max_before_matches_a_sequential_scan(spark):
    import random

    from paxflow.operators.ordered import running_max_before

    rng = random.Random(3)
    ids = rng.sample(range(100000), 3000)
    rows = [(i, rng.randint(0, 500)) for i in ids]
    df = _df(spark, rows, "k long, v long").repartition(7)
    got = {r["k"]: r["m"] for r in running_max_before(df, "k", "v", "m", num_ranges=9).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_count_where_mean_where_and_filter_by_label(spark):
    from paxflow.operators.relational import filter_equals
    from paxflow.operators.stats import count_where, mean_where

    df = _df(spark, [(1, "Air", 2), (2, "air", 4), (3, "Air", 6), (4, None, 8)], "row_id long, k string, v long")
    counts = {r["value"]: r["rows"] for r in count_where(df, "k", ["Air", "Nope", "Air"]).collect()}
    assert counts == {"Air": 2, "Nope": 0}
    row = mean_where(df, F.col("k") == "Air", "v").first()
    assert (row["rows"], row["mean"]) == (2, 4.0)
    assert mean_where(df, F.col("k") == "none", "v").first()["mean"] is None
    book = _df(spark, [("Air", 0), ("air", 1)], "label string, code long")
    coded = _df(spark, [(1, 0), (2, 1), (3, 0)], "row_id long, k long")
    assert sorted(r["row_id"] for r in filter_equals(coded, "k", "Air", book).collect()) == [1, 3]
    assert filter_equals(coded, "k", "AIR", book).count() == 0


def test_preview_with_many_copies_and_short_tables(spark):
    rows = [(0, "a")] * 50 + [(1, "b")] * 30 + [(i, f"r{i}") for i in range(2, 6)]
    df = _df(spark, rows, "row_id long, v string").repartition(4)
    assert [r["row_id"] for r in preview(df, 3).collect()] == [0, 1, 2]
    assert [r["row_id"] for r in preview(df, 100).collect()] == [0, 1, 2, 3, 4, 5]
    assert preview(df, 0).count() == 0


def test_preview_reads_few_keys_however_many_copies(spark):
    df = spark.range(100_000).selectExpr("1L as row_id", "'a' as x").unionByName(
        spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], "row_id bigint, x string")
    )
    assert [tuple(r) for r in preview(df, 3).collect()] == [(1, "a"), (2, "b"), (3, "c")]


def test_running_maximum_over_one_range_or_no_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 9)], "k bigint, v bigint")
    got = running_max_before(df, "k", "v", "m", num_ranges=1).collect()
    assert sorted((r["k"], r["m"]) for r in got) == [(1, None), (2, 5), (3, 5)]
    assert running_max_before(df.limit(0), "k", "v", "m").count() == 0


def test_rows_are_shuffled_before_copies_are_dropped(spark):
    """No task has to hold all rows of its part of a file in a hash table."""
    from paxflow.operators.relational import dedupe

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")], "`row.id` long, label string")
    records = dedupe(rows, ["row.id"], shuffle_first=True)
    plan = records._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted(map(str, records.collect())) == sorted(map(str, rows.distinct().collect())) and records.count() == 3


def test_tasks_that_dedupe_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).select((F.col("id") % 2000).alias("row_id"), (F.col("id") % 2).cast("string").alias("text"))
    records = dedupe(rows, ["row_id"], shuffle_first=True)
    sizes = records.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in sizes) == 2000
    assert max(r["count"] for r in sizes) < 150


def test_list_position_is_the_first_match_or_null(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("B",), (None,)], "x string")
    assert [r[0] for r in rows.select(list_position("x", ["a", "b", "a"])).collect()] == [0, 1, None, None]
