"""Properties over random inputs: ids are consecutive, decoding undoes encoding, correlations are symmetric."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paxflow.operators.encoding import decode, encode_learned, fit_codebook
from paxflow.operators.ids import assign_ids
from paxflow.operators.stats import correlation_matrix

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(keys=st.sets(st.integers(-10**12, 10**12), min_size=1, max_size=300), parts=st.integers(1, 9))
def test_ids_are_consecutive_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = [r["seq"] for r in assign_ids(df, ["k"], "seq", start=1, num_partitions=parts).orderBy("k").collect()]
    assert got == list(range(1, len(keys) + 1))


labels = st.one_of(st.none(), st.sampled_from(["Air", "air", "Air ", " Air", "Société", "X"]))


@SLOW
@given(values=st.lists(labels, min_size=1, max_size=60), parts=st.integers(1, 5))
def test_decoding_undoes_learned_encoding(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "row_id long, label string").repartition(parts)
    book = fit_codebook(df, "label", "row_id")
    codes = {r["label"]: r["code"] for r in book.collect()}
    assert sorted(codes.values()) == list(range(len(set(values))))
    back = decode(encode_learned(df, "label", book, "code"), "code", book, "decoded")
    assert sorted((r["row_id"], r["decoded"]) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


numbers = st.one_of(st.none(), st.integers(-50, 50))


@SLOW
@given(rows=st.lists(st.tuples(numbers, numbers, numbers), min_size=2, max_size=40))
def test_correlation_matrix_is_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = {(r["col_x"], r["col_y"]): (r["n"], r["r"]) for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    for (x, y), (n, r) in got.items():
        assert got[(y, x)] == (n, r)
        assert r is None or -1.0 <= r <= 1.0
        assert n == sum(1 for row in rows if row["abc".index(x)] is not None and row["abc".index(y)] is not None)
