"""Streaming jobs read files in several micro-batches and survive a stop inside a batch."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paxflow.operators.market import latest_quotes, settle_purchases, threshold_alerts, value_holdings
from paxflow.plans.cleaning import clean_table
from paxflow.sources.tables import read_table
from paxflow.streaming.quotes import BarSink, run_bar_stream, run_quote_stream, stream_quote_bars
from paxflow.streaming.settlement import run_settlement_stream
from paxflow.streaming.sinks import BatchCommitLog


def _chunked(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, one write per file so files arrive in order."""
    ranked = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(os.path.join(folder, f"chunk{i:03d}"))
    return os.path.join(folder, "chunk*", "*.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def traffic(spark, small):
    return read_table(spark, small, "air_traffic")


class _StopAfterData(BatchCommitLog):
    """Writes a batch's tables, then dies before its commit marker, once."""

    stopped = False

    def commit(self, batch_id, tables):
        if batch_id == 1 and not _StopAfterData.stopped:
            _StopAfterData.stopped = True
            for name, df in tables.items():
                df.write.parquet(self._folder(name, batch_id, "interrupted"))
            raise RuntimeError("stopped inside the batch")
        super().commit(batch_id, tables)


def test_quote_stream_with_late_and_repeated_ticks(spark, small, tmp_path):
    ticks = read_table(spark, small, "ticks")
    holdings = read_table(spark, small, "holdings")
    source = _chunked(ticks, ["received_at", "tick_id"], 4, str(tmp_path / "src"))
    sink = run_quote_stream(spark, source, str(tmp_path / "out"), holdings, files_per_batch=1)
    assert _rows(sink.quotes()) == _rows(latest_quotes(ticks))
    expected = threshold_alerts(value_holdings(holdings, latest_quotes(ticks)))
    assert _rows(sink.alerts()) == _rows(expected)


def test_price_bars_with_late_ticks_and_a_stop_inside_a_batch(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(_StopAfterData, "stopped", False)
    ticks = read_table(spark, small, "ticks")
    source = _chunked(ticks.unionByName(ticks.where("tick_id % 3 = 0")), [F.hash("tick_id") % 50, F.rand(1)], 3, str(tmp_path / "src"))
    out = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr("paxflow.streaming.quotes.BatchCommitLog", _StopAfterData)
        with pytest.raises(Exception):
            run_bar_stream(spark, source, out, files_per_batch=1)
    sink = run_bar_stream(spark, source, out, files_per_batch=1)
    assert len(sink.log.committed()) == 3
    assert _rows(sink.bars()) == _rows(stream_quote_bars(spark, small))
    assert _rows(BarSink(spark, out).bars()) == _rows(sink.bars())


def test_settlement_stream_equals_batch_settlement(spark, small, tmp_path):
    requests = read_table(spark, small, "purchase_requests")
    listings = read_table(spark, small, "listings")
    source = _chunked(requests, ["request_id"], 4, str(tmp_path / "src"))
    sink = run_settlement_stream(spark, source, listings, str(tmp_path / "out"), files_per_batch=1)
    batch = settle_purchases(requests, listings).where("status <> 'invalid'")
    assert _rows(sink.outcomes()) == _rows(batch)
