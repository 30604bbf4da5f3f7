"""Approximate queries against exact answers computed by brute force on DuckDB."""

import os

import pytest

from oracle import run_sql
from paxflow.plans import traffic_analysis as ta
from paxflow.plans.traffic_sql import VALID_CTE


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_airlines_per_year_within_five_percent(spark, base):
    _, exact = run_sql("SELECT year, count(DISTINCT operating_airline) FROM air_traffic GROUP BY year", base)
    got = {r["year"]: r["airlines_estimate"] for r in ta.approx_distinct_airlines(spark, base).collect()}
    assert got.keys() == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n


def test_quantiles_are_group_values_within_rank_error(spark, base):
    _, rows = run_sql(f"WITH {VALID_CTE} SELECT operating_airline, passenger_count FROM valid", base)
    groups = {}
    for airline, pax in rows:
        groups.setdefault(airline, []).append(pax)
    got = ta.approx_passenger_quantiles(spark, base).collect()
    assert {r["operating_airline"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["operating_airline"]])
        n = len(values)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = r[col]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n


def test_top_airlines_contains_every_clear_leader(spark, base):
    _, rows = run_sql(f"WITH {VALID_CTE} SELECT operating_airline, count(*) FROM valid GROUP BY 1", base)
    exact = dict(rows)
    total = sum(exact.values())
    got = {r["operating_airline"]: r["records_estimate"] for r in ta.approx_top_airlines(spark, base).collect()}
    assert len(got) == min(10, len(exact))
    for airline, est in got.items():
        assert abs(est - exact[airline]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for airline, n in exact.items():
        if n > tenth + 0.002 * total:
            assert airline in got
    assert max(exact, key=exact.get) == max(got, key=got.get)
