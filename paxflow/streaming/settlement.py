"""Purchase settlement on a stream of requests arriving in request order.

Each request is decided once, when it arrives.  Sold listings are kept in a
table that grows with every batch's winners; a request for a listing already
sold is ``already_sold``.  Within a batch the batch rule applies: the smallest
eligible request on an unsold listing wins.  Repeated requests are dropped by
streaming de-duplication, so they keep their first outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from paxflow.operators.market import settle_purchases
from paxflow.session import run_dir
from paxflow.sources.tables import PURCHASE_REQUESTS, read_table
from paxflow.streaming.sinks import BatchCommitLog, run_available, stream_source

OUTCOME_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("listing_id", LongType(), True),
        StructField("buyer_id", LongType(), True),
        StructField("status", StringType(), True),
        StructField("accepted", BooleanType(), True),
    ]
)
SOLD_SCHEMA = StructType(
    [
        StructField("listing_id", LongType(), True),
        StructField("winner", LongType(), True),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("listing_id", LongType(), True),
        StructField("buyer_id", LongType(), True),
    ]
)


class SettlementSink:
    """foreachBatch handler committing outcomes, quarantined requests and new winners together."""

    def __init__(self, spark: SparkSession, out_dir: str, listings: DataFrame):
        self.log = BatchCommitLog(spark, out_dir)
        self.listings = listings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.log.committed():
            return
        sold = self.log.read_all("sold", SOLD_SCHEMA, before=batch_id)
        decided = settle_purchases(batch, self.listings, sold).persist()
        self.log.commit(
            batch_id,
            {
                "outcomes": decided.where(F.col("status") != "invalid"),
                "quarantine": decided.where(F.col("status") == "invalid").select(*QUARANTINE_SCHEMA.fieldNames()),
                "sold": decided.where(F.col("accepted")).select("listing_id", F.col("request_id").alias("winner")),
            },
        )
        decided.unpersist()

    def outcomes(self) -> DataFrame:
        return self.log.read_all("outcomes", OUTCOME_SCHEMA)


def run_settlement_stream(
    spark: SparkSession, source: str, listings: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> SettlementSink:
    """Settle every request available under ``source``; resumable from ``<out_dir>/_checkpoint``."""
    sink = SettlementSink(spark, out_dir, listings)
    reader = spark.readStream.schema(PURCHASE_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(source).dropDuplicates(["request_id"])
    run_available(requests.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint")
    return sink


def stream_purchase_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle the purchase requests read as a stream; return each request's committed outcome."""
    listings = read_table(spark, base_dir, "listings")
    out = run_dir(spark, "stream_purchase_settlement")
    return run_settlement_stream(spark, stream_source(base_dir, "purchase_requests"), listings, out).outcomes()
