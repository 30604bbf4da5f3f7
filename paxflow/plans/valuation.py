"""Quote and holding jobs: latest prices, holding values and low-value alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxflow.operators.joins import broadcast_if_small
from paxflow.operators.market import latest_quotes as _latest, threshold_alerts, value_holdings as _value
from paxflow.session import run_dir, stored
from paxflow.sources.tables import read_table

ALERT_THRESHOLD = 30000.0


def latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last known price of each trading pair."""
    return _latest(read_table(spark, base_dir, "ticks"))


_LATEST_SQL = (
    "q AS (SELECT symbol, ts, tick_id, last_price FROM (SELECT *, row_number() OVER "
    "(PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) AS k FROM ticks WHERE last_price IS NOT NULL) WHERE k = 1)"
)

LATEST_QUOTES_SQL = f"WITH {_LATEST_SQL} SELECT symbol, ts, tick_id, last_price FROM q"


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quotes, stored once (one row per symbol) so the size check and the join share them."""
    return stored(_latest(read_table(spark, base_dir, "ticks")))


def _valued(spark: SparkSession, base_dir: str) -> DataFrame:
    return _value(read_table(spark, base_dir, "holdings"), _quotes(spark, base_dir))


def value_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every holding valued at its symbol's latest quote."""
    return _valued(spark, base_dir)


_VALUED_SQL = (
    f"WITH {_LATEST_SQL}, v AS (SELECT h.holder_id, h.symbol, h.amount, q.last_price, h.amount * q.last_price AS value "
    "FROM holdings h LEFT JOIN q ON h.symbol = q.symbol) "
)

VALUE_HOLDINGS_SQL = _VALUED_SQL + "SELECT * FROM v"


def holdings_without_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdings whose symbol, as written, has no quote (NULL symbols included)."""
    holdings = read_table(spark, base_dir, "holdings")
    quoted = broadcast_if_small(_quotes(spark, base_dir).select("symbol"))
    return holdings.join(quoted, "symbol", "left_anti").select("holder_id", "symbol", "amount")


HOLDINGS_WITHOUT_QUOTE_SQL = _VALUED_SQL + "SELECT holder_id, symbol, amount FROM v WHERE last_price IS NULL"


def portfolio_value_by_symbol(spark: SparkSession, base_dir: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per quoted symbol: holdings, total units, total value and alerts below the threshold."""
    valued = _valued(spark, base_dir).where(F.col("last_price").isNotNull())
    return valued.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("amount").alias("total_amount"),
        F.sum("value").alias("total_value"),
        F.count_if(F.col("value") < F.lit(threshold)).alias("alerts"),
    )


PORTFOLIO_VALUE_BY_SYMBOL_SQL = (
    _VALUED_SQL + "SELECT symbol, CAST(count(*) AS BIGINT) AS holdings, sum(amount) AS total_amount, "
    "sum(value) AS total_value, CAST(count(*) FILTER (WHERE value < 30000) AS BIGINT) AS alerts "
    "FROM v WHERE last_price IS NOT NULL GROUP BY symbol"
)


def holding_value_alerts(spark: SparkSession, base_dir: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Write and return the holdings worth less than the threshold at their latest quote."""
    out = run_dir(spark, "holding_value_alerts")
    threshold_alerts(_valued(spark, base_dir), threshold).write.parquet(out)
    return spark.read.parquet(out)


HOLDING_VALUE_ALERTS_SQL = _VALUED_SQL + "SELECT * FROM v WHERE value < 30000"


def daily_price_moves(ticks: DataFrame) -> DataFrame:
    """``symbol, day, previous_price, price`` for every UTC day with quotes but a symbol's first.

    The price of a day is its last one; days without quotes keep the price
    before, so between the days listed nothing changes.
    """
    day = F.expr("date_add(date'1970-01-01', cast(floor(unix_seconds(ts) / 86400) as int))")
    quoted = ticks.where(F.col("last_price").isNotNull()).groupBy("symbol", day.alias("day"))
    closes = quoted.agg(F.max_by("last_price", F.struct("ts", "tick_id")).alias("price"))
    # One row per symbol and day reaches the window, however many ticks there are.
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("day"))
    return closes.withColumn("previous_price", before).where(F.col("previous_price").isNotNull())


def holding_fall_alerts(spark: SparkSession, base_dir: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Write and return every day on which a holding's value fell below the threshold."""
    out = run_dir(spark, "holding_fall_alerts")
    moves = broadcast_if_small(stored(daily_price_moves(read_table(spark, base_dir, "ticks"))))
    value, previous = F.col("amount") * F.col("price"), F.col("amount") * F.col("previous_price")
    fallen = read_table(spark, base_dir, "holdings").join(moves, "symbol").where((value < threshold) & (previous >= threshold))
    fallen.select("holder_id", "day", "symbol", previous.alias("previous_value"), value.alias("value")).write.parquet(out)
    return spark.read.parquet(out)


HOLDING_FALL_ALERTS_SQL = (
    "WITH d AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(last_price, (ts, tick_id)) AS price FROM ticks "
    "WHERE last_price IS NOT NULL GROUP BY 1, 2), "
    "m AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY day) AS before FROM d) "
    "SELECT holder_id, day, symbol, amount * before AS previous_value, amount * price AS value "
    "FROM holdings JOIN m USING (symbol) WHERE amount * price < 30000 AND amount * before >= 30000"
)
