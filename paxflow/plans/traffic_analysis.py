"""Analyses of the valid traffic records: per-airline statistics, shares, totals and correlation.

Every query starts from :func:`paxflow.plans.cleaning.valid_traffic` (each
record once, only rows cleaning keeps) and groups airline labels exactly as
written, with NULL as a group of its own.  Grouped aggregations use partial
aggregation before the shuffle, so the hot carrier (about a tenth of all rows)
never lands whole on one task.  Results are one row per airline label, whose
number is fixed by the data set rather than by its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxflow.operators.stats import correlation_matrix, count_where, group_extremes, group_stats, stat_bounds
from paxflow.plans import traffic_sql as sql
from paxflow.plans.cleaning import CLEAN_COLUMNS, clean_table, valid_traffic
from paxflow.session import run_dir, stored
from paxflow.sources.tables import read_table

AIRLINE = "operating_airline"
PRICE_LABELS = ("Low Fare", "Other")


def _valid(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    return valid_traffic(read_table(spark, base_dir, "air_traffic"), columns)


def airline_passenger_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline label: ``rows``, ``mean`` and sample ``stddev`` of passenger_count."""
    return group_stats(_valid(spark, base_dir, [AIRLINE, "passenger_count"]), [AIRLINE], "passenger_count")


def airline_mean_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean passengers per record for each operating airline."""
    return airline_passenger_stats(spark, base_dir).select(AIRLINE, "rows", F.col("mean").alias("mean_passengers"))


AIRLINE_MEAN_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT operating_airline, CAST(count(*) AS BIGINT) AS rows, "
    "avg(passenger_count) AS mean_passengers FROM valid GROUP BY operating_airline"
)


def airline_stddev_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of passengers per record for each operating airline."""
    return airline_passenger_stats(spark, base_dir).select(AIRLINE, "rows", F.col("stddev").alias("stddev_passengers"))


AIRLINE_STDDEV_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT operating_airline, CAST(count(*) AS BIGINT) AS rows, "
    "stddev_samp(passenger_count) AS stddev_passengers FROM valid GROUP BY operating_airline"
)


def airline_stat_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest per-airline mean and deviation, one row."""
    bounds = stat_bounds(airline_passenger_stats(spark, base_dir), ["mean", "stddev"])
    return bounds.select("min_mean", "max_mean", "min_stddev", "max_stddev")


AIRLINE_STAT_BOUNDS_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT operating_airline, avg(passenger_count) AS m, "
    "stddev_samp(passenger_count) AS s FROM valid GROUP BY operating_airline) "
    "SELECT min(m) AS min_mean, max(m) AS max_mean, min(s) AS min_stddev, max(s) AS max_stddev FROM g"
)


def _extremes(spark: SparkSession, base_dir: str, ties: str) -> DataFrame:
    stats = airline_passenger_stats(spark, base_dir)
    out = group_extremes(stats, AIRLINE, ["mean", "stddev"], ties=ties)
    return out.select("statistic", "extreme", AIRLINE, "value")


def airline_passenger_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which airlines have the lowest and highest mean and sample deviation of passengers per record.

    Four rows ``(statistic, extreme, operating_airline, value)``; a tie goes to
    the label that sorts first by code point, NULL last.
    """
    return _extremes(spark, base_dir, "first")


_STATS_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT operating_airline, avg(passenger_count) AS mean, "
    "stddev_samp(passenger_count) AS stddev FROM valid GROUP BY operating_airline), "
    "u AS (SELECT 'mean' AS statistic, operating_airline, mean AS value FROM g "
    "UNION ALL SELECT 'stddev', operating_airline, stddev FROM g WHERE stddev IS NOT NULL) "
)

AIRLINE_PASSENGER_EXTREMES_SQL = (
    _STATS_SQL
    + "SELECT statistic, 'lowest' AS extreme, arg_min(operating_airline, (value, operating_airline IS NULL, operating_airline)) "
    "AS operating_airline, min(value) AS value FROM u GROUP BY statistic "
    "UNION ALL SELECT statistic, 'highest', arg_min(operating_airline, (-value, operating_airline IS NULL, operating_airline)), "
    "max(value) FROM u GROUP BY statistic"
)


def airline_extremes_all_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airline reaching the lowest or highest per-airline mean or deviation."""
    return _extremes(spark, base_dir, "all")


AIRLINE_EXTREMES_ALL_TIES_SQL = (
    _STATS_SQL
    + ", b AS (SELECT statistic, min(value) AS lo, max(value) AS hi FROM u GROUP BY statistic) "
    "SELECT u.statistic, 'lowest' AS extreme, u.operating_airline, u.value FROM u JOIN b USING (statistic) WHERE u.value = b.lo "
    "UNION ALL SELECT u.statistic, 'highest', u.operating_airline, u.value FROM u JOIN b USING (statistic) WHERE u.value = b.hi"
)

DEFAULT_COUNTED_AIRLINES = ("Coastal Meridian Airlines", "Société Volière Transatlantique", "No Such Air")


def airline_row_count(
    spark: SparkSession, base_dir: str, airlines: Sequence[str] = DEFAULT_COUNTED_AIRLINES
) -> DataFrame:
    """Valid records of each listed airline label (exact match); 0 when it has none."""
    raw = read_table(spark, base_dir, "air_traffic").where(F.col(AIRLINE).isin(list(airlines)))
    return count_where(valid_traffic(raw, [AIRLINE]), AIRLINE, airlines, out_col="airline")


AIRLINE_ROW_COUNT_SQL = (
    f"WITH {sql.VALID_CTE}, names(airline) AS (VALUES ('Coastal Meridian Airlines'), "
    "('Société Volière Transatlantique'), ('No Such Air')) "
    "SELECT n.airline, CAST(count(v.row_id) AS BIGINT) AS rows FROM names n "
    "LEFT JOIN valid v ON v.operating_airline = n.airline GROUP BY n.airline"
)


def _price_label(mean_col: str) -> F.Column:
    c = F.col(mean_col)
    return F.when(c == 0.0, F.lit(PRICE_LABELS[0])).when(c == 1.0, F.lit(PRICE_LABELS[1]))


def _price_code():
    from paxflow.functions.columns import list_position

    return list_position("price_category_code", PRICE_LABELS)


def airline_mean_price_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price-category code per airline, with its label when the mean is exactly a code."""
    valid = _valid(spark, base_dir, [AIRLINE, "price_category_code"])
    out = valid.groupBy(AIRLINE).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(_price_code()).alias("mean_price_code")
    )
    return out.withColumn("price_label", _price_label("mean_price_code"))


AIRLINE_MEAN_PRICE_CODE_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT operating_airline, CAST(count(*) AS BIGINT) AS rows, "
    "avg(CASE WHEN price_category_code = 'Low Fare' THEN 0 ELSE 1 END) AS mean_price_code "
    "FROM valid GROUP BY operating_airline) SELECT *, CASE WHEN mean_price_code = 0 THEN 'Low Fare' "
    "WHEN mean_price_code = 1 THEN 'Other' END AS price_label FROM g"
)


def airline_drilldown(
    spark: SparkSession, base_dir: str, airline: str = "Société Volière Transatlantique"
) -> DataFrame:
    """One row on one airline: records, passenger mean and deviation, mean price code and its label."""
    raw = read_table(spark, base_dir, "air_traffic").where(F.col(AIRLINE) == F.lit(airline))
    valid = valid_traffic(raw, [AIRLINE, "passenger_count", "price_category_code"])
    out = valid.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("passenger_count").alias("passenger_mean"),
        F.stddev_samp("passenger_count").alias("passenger_stddev"),
        F.avg(_price_code()).alias("mean_price_code"),
    )
    return out.select(
        F.lit(airline).alias("airline"), "rows", "passenger_mean", "passenger_stddev", "mean_price_code",
        _price_label("mean_price_code").alias("price_label"),
    )


AIRLINE_DRILLDOWN_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT CAST(count(*) AS BIGINT) AS rows, avg(passenger_count) AS passenger_mean, "
    "stddev_samp(passenger_count) AS passenger_stddev, "
    "avg(CASE WHEN price_category_code = 'Low Fare' THEN 0 ELSE 1 END) AS mean_price_code "
    "FROM valid WHERE operating_airline = 'Société Volière Transatlantique') "
    "SELECT 'Société Volière Transatlantique' AS airline, rows, passenger_mean, passenger_stddev, mean_price_code, "
    "CASE WHEN mean_price_code = 0 THEN 'Low Fare' WHEN mean_price_code = 1 THEN 'Other' END AS price_label FROM g"
)


def monthly_airline_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers and records per reporting month and airline; late rows count in their own month."""
    valid = _valid(spark, base_dir, ["activity_period", AIRLINE, "passenger_count"])
    return valid.groupBy("activity_period", AIRLINE).agg(
        F.count(F.lit(1)).alias("records"), F.sum("passenger_count").alias("passengers")
    )


MONTHLY_AIRLINE_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT activity_period, operating_airline, CAST(count(*) AS BIGINT) AS records, "
    "CAST(sum(passenger_count) AS BIGINT) AS passengers FROM valid GROUP BY activity_period, operating_airline"
)


def airline_load_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How full each airline's flights were per month, and how many passengers each flight carried.

    Flights, seats and passengers are summed over records whose capacity is
    known; ``records`` and ``covered_records`` tell how many those are.
    """
    valid = _valid(spark, base_dir, ["activity_period", AIRLINE, "passenger_count"])
    capacity = read_table(spark, base_dir, "flight_capacity").where("flights is not null and seats is not null").distinct()
    covered = F.col("seats").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(covered, F.col(c))), F.lit(0)).cast("bigint")
    sums = valid.join(capacity, "row_id", "left").groupBy("activity_period", AIRLINE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("seats").alias("covered_records"),
        total("flights").alias("flights"),
        total("seats").alias("seats"),
        total("passenger_count").alias("passengers"),
    )
    per = lambda c: F.when(F.col(c) != 0, F.col("passengers") / F.col(c))
    return sums.withColumns({"load_factor": per("seats"), "passengers_per_flight": per("flights")})


AIRLINE_LOAD_FACTORS_SQL = (
    f"WITH {sql.VALID_CTE}, capacity AS (SELECT DISTINCT * FROM flight_capacity), sums AS ("
    "SELECT activity_period, operating_airline, count(*) AS records, count(c.row_id) AS covered_records, "
    "CAST(coalesce(sum(c.flights), 0) AS BIGINT) AS flights, CAST(coalesce(sum(c.seats), 0) AS BIGINT) AS seats, "
    "CAST(coalesce(sum(CASE WHEN c.row_id IS NOT NULL THEN passenger_count END), 0) AS BIGINT) AS passengers "
    "FROM valid v LEFT JOIN capacity c ON v.row_id = c.row_id AND c.flights IS NOT NULL AND c.seats IS NOT NULL "
    "GROUP BY activity_period, operating_airline) "
    "SELECT *, passengers / nullif(seats, 0) AS load_factor, passengers / nullif(flights, 0) AS passengers_per_flight FROM sums"
)


def region_year_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per year, domestic/international summary and world region."""
    valid = _valid(spark, base_dir, ["year", "geo_summary", "geo_region", "passenger_count"])
    return valid.groupBy("year", "geo_summary", "geo_region").agg(
        F.count(F.lit(1)).alias("records"), F.sum("passenger_count").alias("passengers")
    )


REGION_YEAR_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT year, geo_summary, geo_region, CAST(count(*) AS BIGINT) AS records, "
    "CAST(sum(passenger_count) AS BIGINT) AS passengers FROM valid GROUP BY year, geo_summary, geo_region"
)


def terminal_area_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and passengers per terminal and boarding area."""
    valid = _valid(spark, base_dir, ["terminal", "boarding_area", "passenger_count"])
    return valid.groupBy("terminal", "boarding_area").agg(
        F.count(F.lit(1)).alias("records"), F.sum("passenger_count").alias("passengers")
    )


TERMINAL_AREA_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE} SELECT terminal, boarding_area, CAST(count(*) AS BIGINT) AS records, "
    "CAST(sum(passenger_count) AS BIGINT) AS passengers FROM valid GROUP BY terminal, boarding_area"
)


def passenger_share_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airline's share of all passengers, ranked (ties share a rank, the next rank skips).

    The ranking window runs over the per-airline totals, one row per label.
    """
    valid = _valid(spark, base_dir, [AIRLINE, "passenger_count"])
    totals = valid.groupBy(AIRLINE).agg(F.sum("passenger_count").alias("passengers"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("passengers").desc())
    return totals.select(
        AIRLINE,
        "passengers",
        (F.col("passengers") / F.sum("passengers").over(everything)).alias("share"),
        F.rank().over(ranked).cast("bigint").alias("passenger_rank"),
    )


PASSENGER_SHARE_BY_AIRLINE_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT operating_airline, CAST(sum(passenger_count) AS BIGINT) AS passengers "
    "FROM valid GROUP BY operating_airline) SELECT operating_airline, passengers, "
    "passengers / sum(passengers) OVER () AS share, "
    "CAST(rank() OVER (ORDER BY passengers DESC) AS BIGINT) AS passenger_rank FROM g"
)


def low_fare_share_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraction of each airline's records in the Low Fare price category."""
    valid = _valid(spark, base_dir, [AIRLINE, "price_category_code"])
    out = valid.groupBy(AIRLINE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("price_category_code") == F.lit(PRICE_LABELS[0])).alias("low_fare_records"),
    )
    return out.withColumn("low_fare_share", F.col("low_fare_records") / F.col("records"))


LOW_FARE_SHARE_BY_AIRLINE_SQL = (
    f"WITH {sql.VALID_CTE} SELECT operating_airline, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(*) FILTER (WHERE price_category_code = 'Low Fare') AS BIGINT) AS low_fare_records, "
    "count(*) FILTER (WHERE price_category_code = 'Low Fare') / count(*) AS low_fare_share "
    "FROM valid GROUP BY operating_airline"
)


def approx_distinct_airlines(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct airline labels per year (HyperLogLog++; copies change nothing, no shuffle of rows)."""
    raw = read_table(spark, base_dir, "air_traffic")
    return raw.groupBy("year").agg(
        F.approx_count_distinct(AIRLINE, rsd=rsd).cast("double").alias("airlines_estimate")
    )


def approx_passenger_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of passengers per record for each airline."""
    valid = _valid(spark, base_dir, [AIRLINE, "passenger_count"])
    out = valid.groupBy(AIRLINE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("passenger_count", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(AIRLINE, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_airlines(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airlines with the most valid records.

    Counts come from one partially aggregated pass (exact, so within any error
    bound); the top ``k`` is a take-ordered over the per-label counts.
    """
    valid = _valid(spark, base_dir, [AIRLINE])
    counts = valid.groupBy(AIRLINE).agg(F.count(F.lit(1)).alias("records_estimate"))
    return counts.orderBy(F.col("records_estimate").desc(), F.col(AIRLINE).asc_nulls_last()).limit(k)


CORRELATED_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c != "row_id")


def traffic_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of clean columns (codes as numbers); 100 rows."""
    out = run_dir(spark, "traffic_correlation_matrix")
    clean_table(read_table(spark, base_dir, "air_traffic")).write.parquet(out)
    return correlation_matrix(spark.read.parquet(out), CORRELATED_COLUMNS)


def _correlation_sql() -> str:
    pairs = []
    for x in CORRELATED_COLUMNS:
        for y in CORRELATED_COLUMNS:
            if x == y:
                r = f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
                     f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
            pairs.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, CAST(regr_count({y}, {x}) AS BIGINT) AS n, "
                f"CAST({r} AS DOUBLE) AS r FROM clean"
            )
    return f"WITH {sql.CLEAN_CTE} " + " UNION ALL ".join(pairs)


TRAFFIC_CORRELATION_MATRIX_SQL = _correlation_sql()


def passenger_outliers(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Valid records whose passenger count lies more than ``k`` sample deviations from their airline's mean.

    The per-airline statistics are one row per label and are joined back by
    broadcast once their size is checked.
    """
    from paxflow.operators.joins import broadcast_if_small

    valid = _valid(spark, base_dir, [AIRLINE, "passenger_count"])
    stats = group_stats(valid, [AIRLINE], "passenger_count").where(F.col("stddev") > 0)
    # One row per airline, stored once so the size check does not recompute the scan.
    stats = stored(stats.select(F.col(AIRLINE).alias("_airline"), "mean", "stddev"))
    stats = broadcast_if_small(stats)
    joined = valid.join(stats, valid[AIRLINE].eqNullSafe(stats["_airline"]))
    z = (F.col("passenger_count") - F.col("mean")) / F.col("stddev")
    return joined.where(F.abs(z) > F.lit(float(k))).select(
        "row_id", AIRLINE, "passenger_count", F.col("mean").alias("mean_passengers"),
        F.col("stddev").alias("stddev_passengers"), z.alias("z_score"),
    )


PASSENGER_OUTLIERS_SQL = (
    f"WITH {sql.VALID_CTE}, g AS (SELECT operating_airline, avg(passenger_count) AS m, stddev_samp(passenger_count) AS s "
    "FROM valid GROUP BY 1 HAVING stddev_samp(passenger_count) > 0) "
    "SELECT v.row_id, v.operating_airline, v.passenger_count, g.m AS mean_passengers, g.s AS stddev_passengers, "
    "(v.passenger_count - g.m) / g.s AS z_score FROM valid v JOIN g ON v.operating_airline IS NOT DISTINCT FROM g.operating_airline "
    "WHERE abs((v.passenger_count - g.m) / g.s) > 3"
)


def airline_period_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline, the reporting months between its first and last valid period that have no valid record.

    The month calendar is generated per airline from its first and last
    period (one row per airline and month, bounded by the fixed span of the
    data set) and anti-joined with the months that occur.
    """
    valid = _valid(spark, base_dir, [AIRLINE, "activity_period"])
    month = (F.col("activity_period") / 100).cast("bigint") * 12 + F.col("activity_period") % 100 - 1
    present = valid.select(AIRLINE, month.alias("_m")).distinct()
    spans = present.groupBy(AIRLINE).agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    calendar = spans.select(AIRLINE, F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    missing = calendar.join(present, calendar[AIRLINE].eqNullSafe(present[AIRLINE]) & (calendar["_m"] == present["_m"]), "left_anti")
    period = (F.floor(F.col("_m") / 12) * 100 + F.col("_m") % 12 + 1).cast("bigint")
    return missing.select(AIRLINE, period.alias("missing_period"))


AIRLINE_PERIOD_GAPS_SQL = (
    f"WITH {sql.VALID_CTE}, p AS (SELECT DISTINCT operating_airline, (activity_period // 100) * 12 + activity_period % 100 - 1 AS mi "
    "FROM valid), s AS (SELECT operating_airline, min(mi) AS lo, max(mi) AS hi FROM p GROUP BY 1), "
    "c AS (SELECT operating_airline, unnest(range(lo, hi + 1)) AS mi FROM s) "
    "SELECT c.operating_airline, CAST((c.mi // 12) * 100 + c.mi % 12 + 1 AS BIGINT) AS missing_period FROM c "
    "WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.operating_airline IS NOT DISTINCT FROM c.operating_airline AND p.mi = c.mi)"
)


def airline_yoy_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline and reporting month: passengers, the same month a year earlier, and the change.

    Monthly totals (one row per airline and month) are joined to themselves
    shifted by twelve months: an equi-join on (airline, period), no window.
    ``previous_passengers`` and ``change`` are NULL without a record a year earlier.
    """
    monthly = monthly_airline_passengers(spark, base_dir).select(AIRLINE, "activity_period", "passengers")
    earlier = monthly.select(
        F.col(AIRLINE).alias("_airline"),
        (F.col("activity_period") + 100).alias("_period"),
        F.col("passengers").alias("previous_passengers"),
    )
    joined = monthly.join(
        earlier,
        monthly[AIRLINE].eqNullSafe(earlier["_airline"]) & (monthly["activity_period"] == earlier["_period"]),
        "left",
    )
    return joined.select(
        AIRLINE, "activity_period", "passengers", "previous_passengers",
        (F.col("passengers") - F.col("previous_passengers")).alias("change"),
    )


AIRLINE_YOY_PASSENGERS_SQL = (
    f"WITH {sql.VALID_CTE}, m AS (SELECT operating_airline, activity_period, CAST(sum(passenger_count) AS BIGINT) AS p "
    "FROM valid GROUP BY 1, 2) SELECT a.operating_airline, a.activity_period, a.p AS passengers, "
    "b.p AS previous_passengers, a.p - b.p AS change FROM m a LEFT JOIN m b "
    "ON a.operating_airline IS NOT DISTINCT FROM b.operating_airline AND a.activity_period = b.activity_period + 100"
)
