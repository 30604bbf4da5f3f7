"""Physical plans: filters reach the scan, no Python UDF or single-partition window over the fact table."""

import pytest

from paxflow.operators.market import settle_purchases
from paxflow.plans import cleaning, traffic_analysis
from paxflow.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [traffic_analysis.airline_mean_passengers, traffic_analysis.monthly_airline_passengers, traffic_analysis.low_fare_share_by_airline],
)
def test_valid_rows_are_filtered_at_the_scan_and_deduplicated_by_hash(spark, small, query):
    plan = _plan(query(spark, small))
    assert "PushedFilters: [IsNotNull(passenger_count), In(geo_summary" in plan
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan


def test_clean_table_plan_has_no_python_and_broadcasts_the_codebook(spark, small):
    plan = _plan(cleaning.clean_table(read_table(spark, small, "air_traffic")))
    assert "EvalPython" not in plan and "BroadcastHashJoin" in plan


def test_settlement_has_no_window_over_requests(spark, small):
    plan = _plan(settle_purchases(read_table(spark, small, "purchase_requests"), read_table(spark, small, "listings")))
    assert "Window" not in plan and "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(traffic_analysis.terminal_area_passengers(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "operating_airline" not in scan and "adjusted_passenger_count" not in scan


def test_category_labels_are_counted_after_a_shuffle_of_the_records(spark, small):
    """Copies are not looked for among all the rows that one task reads."""
    plan = cleaning.distinct_category_values(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange") :]
