"""Latest quotes and holding alerts maintained from a stream of ticks.

The latest quote per symbol is a streaming aggregation (maximum of
``(ts, tick_id, last_price)``) whose state holds one row per symbol, so late
ticks still count when their ``ts`` is greater and repeated ticks change
nothing.  In update mode each micro-batch emits only the symbols whose quote
changed; the sink merges them into the stored quote table and re-values only
the holdings of those symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from paxflow.operators.market import threshold_alerts, value_holdings
from paxflow.session import run_dir, stored
from paxflow.sources.tables import TICKS, read_table
from paxflow.streaming.sinks import BatchCommitLog, merge_by_key, run_available, stream_source

QUOTE_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("ts", TimestampType(), True),
        StructField("tick_id", LongType(), True),
        StructField("last_price", DoubleType(), True),
    ]
)
# What orders the quotes of a symbol, and the price.
QUOTE_ORDER = StructType(QUOTE_SCHEMA.fields[1:])
ALERT_SCHEMA = StructType(
    [
        StructField("holder_id", LongType(), True),
        StructField("symbol", StringType(), True),
        StructField("amount", DoubleType(), True),
        StructField("last_price", DoubleType(), True),
        StructField("value", DoubleType(), True),
    ]
)


def quote_updates(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming latest quote per symbol (emit changed symbols only, in update mode)."""
    reader = spark.readStream.schema(TICKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    ticks = reader.parquet(source).where(F.col("last_price").isNotNull())
    best = ticks.groupBy("symbol").agg(F.max(F.struct("ts", "tick_id", "last_price")).alias("q"))
    return best.select("symbol", "q.ts", "q.tick_id", "q.last_price")


class QuoteSink:
    """foreachBatch handler: merge changed quotes into the stored table, optionally re-valuing holdings."""

    def __init__(self, spark: SparkSession, out_dir: str, holdings: DataFrame | None = None, threshold: float = 30000.0):
        self.log = BatchCommitLog(spark, out_dir)
        self.holdings = holdings
        self.threshold = threshold

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        if batch_id in self.log.committed():
            return
        # A reliable checkpoint gives the micro-batch a lineage of its own, so it can sit on
        # several sides of the joins below.
        changed = stored(changed)
        quotes = merge_by_key(self.log.read_latest("quotes", QUOTE_SCHEMA, before=batch_id), changed, ["symbol"])
        tables = {"quotes": quotes}
        if self.holdings is not None:
            affected = self.holdings.join(changed.select("symbol"), "symbol", "left_semi")
            fresh = threshold_alerts(value_holdings(affected, changed), self.threshold)
            old = self.log.read_latest("alerts", ALERT_SCHEMA, before=batch_id)
            kept = old.join(changed.select("symbol"), "symbol", "left_anti")
            tables["alerts"] = kept.unionByName(fresh.select(*ALERT_SCHEMA.fieldNames()))
        self.log.commit(batch_id, tables)

    def quotes(self) -> DataFrame:
        return self.log.read_latest("quotes", QUOTE_SCHEMA)

    def alerts(self) -> DataFrame:
        return self.log.read_latest("alerts", ALERT_SCHEMA)


def run_quote_stream(
    spark: SparkSession, source: str, out_dir: str, holdings: DataFrame | None = None,
    files_per_batch: int | None = None, threshold: float = 30000.0,
) -> QuoteSink:
    """Process all ticks available under ``source``; resumable from ``<out_dir>/_checkpoint``."""
    sink = QuoteSink(spark, out_dir, holdings, threshold)
    updates = quote_updates(spark, source, files_per_batch)
    run_available(updates.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/_checkpoint")
    return sink


def stream_latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quote per symbol from the ticks table read as a stream."""
    return run_quote_stream(spark, stream_source(base_dir, "ticks"), run_dir(spark, "stream_latest_quotes")).quotes()


def stream_holding_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdings worth less than 30,000 at the latest streamed quote."""
    holdings = read_table(spark, base_dir, "holdings")
    sink = run_quote_stream(spark, stream_source(base_dir, "ticks"), run_dir(spark, "stream_holding_alerts"), holdings)
    return sink.alerts()


BAR_PARTS = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("hour_start", TimestampType(), True),
        StructField("first", QUOTE_ORDER, True),
        StructField("last", QUOTE_ORDER, True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("ticks", LongType(), True),
    ]
)


class BarSink:
    """foreachBatch handler that keeps each micro-batch's share of the hourly bars.

    Nothing written is read or changed by later batches; a late tick adds a share
    to its own hour.  :meth:`bars` puts the shares together.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.log = BatchCommitLog(spark, out_dir)

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
        quote = F.struct("ts", "tick_id", "last_price")
        shares = ticks.groupBy("symbol", hour.alias("hour_start")).agg(
            F.min(quote).alias("first"),
            F.max(quote).alias("last"),
            F.max("last_price").alias("high"),
            F.min("last_price").alias("low"),
            F.count("*").alias("ticks"),
        )
        self.log.commit(batch_id, {"bars": shares})

    def bars(self) -> DataFrame:
        """Opening, highest, lowest and closing price and number of ticks per symbol and UTC hour."""
        shares = self.log.read_all("bars", BAR_PARTS).groupBy("symbol", "hour_start")
        return shares.agg(
            F.min("first")["last_price"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last")["last_price"].alias("close"),
            F.sum("ticks").alias("ticks"),
        )


def run_bar_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> BarSink:
    """Add all ticks available under ``source`` to the hourly bars; resumable from ``<out_dir>/_checkpoint``.

    Each ``tick_id`` counts once, however late or often it arrives.
    """
    sink = BarSink(spark, out_dir)
    reader = spark.readStream.schema(TICKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    ticks = reader.parquet(source).where(F.col("last_price").isNotNull()).dropDuplicates(["tick_id"])
    run_available(ticks.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    return sink


def stream_quote_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the hourly price bars of the ticks table read as a stream."""
    out = run_dir(spark, "stream_quote_bars")
    run_bar_stream(spark, stream_source(base_dir, "ticks"), out).bars().write.parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


STREAM_QUOTE_BARS_SQL = (
    "SELECT symbol, date_trunc('hour', ts) AS hour_start, arg_min(last_price, (ts, tick_id)) AS open, max(last_price) AS high, "
    "min(last_price) AS low, arg_max(last_price, (ts, tick_id)) AS close, CAST(count(*) AS BIGINT) AS ticks "
    "FROM (SELECT DISTINCT * FROM ticks WHERE last_price IS NOT NULL) GROUP BY 1, 2"
)
