"""Fetching current prices for held symbols from an exchange client and appending them as ticks.

The client is any callable taking a list of symbols and returning a pandas
frame with columns ``symbol`` and ``last_price`` (symbols it cannot price are
left out).  Calls run inside Spark tasks, a batch of symbols per call, so a
large portfolio is fetched in parallel and nothing but the symbol list is
prepared on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paxflow.sources.growing import GrowingTable

Fetcher = Callable[[list[str]], pd.DataFrame]

FETCHED_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("last_price", DoubleType(), True),
    ]
)


def fetch_quotes(symbols: DataFrame, fetch: Fetcher, symbols_per_call: int = 50) -> DataFrame:
    """``(symbol, last_price)`` for the distinct symbols of ``symbols``, fetched inside tasks."""

    def calls(batches):
        for pdf in batches:
            names = [s for s in pdf["symbol"].tolist() if s is not None]
            for i in range(0, len(names), symbols_per_call):
                got = fetch(names[i : i + symbols_per_call])
                if got is not None and len(got):
                    yield got[["symbol", "last_price"]].astype({"last_price": "float64"})

    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return distinct.mapInPandas(calls, FETCHED_SCHEMA)


def ingest_live_quotes(holdings: DataFrame, ticks: GrowingTable, fetch: Fetcher) -> DataFrame:
    """Fetch prices for every held symbol, append them to the stored ``ticks``, stamped now, and return the table.

    Tick ids continue after the largest stored one.  Earlier ticks are not rewritten.
    """
    now = F.current_timestamp()
    fetched = fetch_quotes(holdings, fetch).where(F.col("last_price").isNotNull())
    ticks.append_numbered(fetched.select("symbol", now.alias("ts"), "last_price", now.alias("received_at")), "tick_id", ["symbol"])
    return ticks.rows()
