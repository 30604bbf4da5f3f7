"""Marketplace jobs: id sequences, request lookup, settlement and its summaries.

Settlement applies the marketplace's purchase rule to a whole batch of
requests: each request is decided once, the earliest request on a listing
from anyone but its seller wins, and sold listings leave the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paxflow.functions.columns import normal_form
from paxflow.operators.ids import assign_ids
from paxflow.operators.market import (
    STATUSES,
    available_listings as _available,
    lookup_listings,
    settle_purchases,
    valid_outcomes,
)
from paxflow.operators.relational import dedupe
from paxflow.session import run_dir
from paxflow.sources.tables import read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_requests")


def run_settlement(spark: SparkSession, requests: DataFrame, listings: DataFrame, out_dir: str) -> dict[str, str]:
    """Settle ``requests`` and write ``outcomes``, ``quarantine`` and ``available`` under ``out_dir``."""
    paths = {k: f"{out_dir}/{k}" for k in ("decided", "outcomes", "quarantine", "available")}
    settle_purchases(requests, listings).write.parquet(paths["decided"])
    decided = spark.read.parquet(paths["decided"])
    valid_outcomes(decided).write.parquet(paths["outcomes"])
    decided.where(F.col("status") == "invalid").drop("status", "accepted").write.parquet(paths["quarantine"])
    _available(listings, decided).write.parquet(paths["available"])
    return paths


def marketplace_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle all purchase requests; return each valid request's outcome."""
    paths = run_settlement(
        spark, _requests(spark, base_dir), read_table(spark, base_dir, "listings"), run_dir(spark, "settlement")
    )
    return spark.read.parquet(paths["outcomes"])


_SETTLE_SQL = (
    "WITH r AS (SELECT DISTINCT request_id, listing_id, buyer_id FROM purchase_requests), "
    "j AS (SELECT r.*, l.seller_id, l.listing_id IS NOT NULL AS found FROM r LEFT JOIN listings l USING (listing_id)), "
    "t AS (SELECT *, buyer_id IS NULL OR (found AND seller_id IS NULL) AS invalid FROM j), "
    "w AS (SELECT listing_id, min(request_id) AS winner FROM t WHERE found AND NOT invalid AND buyer_id <> seller_id GROUP BY listing_id), "
    "s AS (SELECT t.request_id, t.listing_id, t.buyer_id, CASE WHEN t.invalid THEN 'invalid' WHEN NOT t.found THEN 'not_found' "
    "WHEN t.request_id = w.winner THEN 'accepted' WHEN t.request_id > w.winner THEN 'already_sold' ELSE 'own_listing' END AS status "
    "FROM t LEFT JOIN w USING (listing_id)) "
)

MARKETPLACE_SETTLEMENT_SQL = (
    _SETTLE_SQL + "SELECT request_id, listing_id, buyer_id, status, status = 'accepted' AS accepted FROM s WHERE status <> 'invalid'"
)


def available_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings still for sale after settling every purchase request."""
    listings = read_table(spark, base_dir, "listings")
    settled = settle_purchases(_requests(spark, base_dir), listings)
    return _available(listings, settled).select("listing_id", "title", "price", "seller_id", "created_at")


AVAILABLE_LISTINGS_SQL = (
    _SETTLE_SQL + "SELECT listing_id, title, price, seller_id, created_at FROM listings WHERE listing_id NOT IN (SELECT listing_id FROM s WHERE status = 'accepted')"
)


def listing_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per outcome, all five statuses present (quarantined inputs as 'invalid')."""
    settled = settle_purchases(_requests(spark, base_dir), read_table(spark, base_dir, "listings"))
    counts = settled.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    names = spark.createDataFrame([(s,) for s in STATUSES], StructType([StructField("status", StringType(), False)]))
    return names.coalesce(1).join(counts, "status", "left").select(
        "status", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests")
    )


LISTING_STATUS_COUNTS_SQL = (
    _SETTLE_SQL + ", names(status) AS (VALUES ('not_found'), ('accepted'), ('already_sold'), ('own_listing'), ('invalid')) "
    "SELECT n.status, CAST(count(s.request_id) AS BIGINT) AS requests FROM names n LEFT JOIN s USING (status) GROUP BY n.status"
)


def seller_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller: listings offered, listings sold and revenue at asking price."""
    listings = read_table(spark, base_dir, "listings")
    settled = settle_purchases(_requests(spark, base_dir), listings)
    sold = settled.where(F.col("accepted")).select("listing_id", F.lit(True).alias("_sold"))
    marked = listings.where(F.col("seller_id").isNotNull()).join(sold, "listing_id", "left")
    return marked.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_sold").isNotNull()).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("_sold").isNotNull(), F.col("price"))), F.lit(0.0)).alias("revenue"),
    )


SELLER_SALES_SUMMARY_SQL = (
    _SETTLE_SQL + ", sold AS (SELECT listing_id FROM s WHERE status = 'accepted') "
    "SELECT l.seller_id, CAST(count(*) AS BIGINT) AS listings, CAST(count(sold.listing_id) AS BIGINT) AS sold, "
    "coalesce(sum(CASE WHEN sold.listing_id IS NOT NULL THEN l.price END), 0.0) AS revenue "
    "FROM listings l LEFT JOIN sold USING (listing_id) WHERE l.seller_id IS NOT NULL GROUP BY l.seller_id"
)


def buyer_purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: settled requests, purchases won and amount spent at asking price."""
    listings = read_table(spark, base_dir, "listings")
    settled = valid_outcomes(settle_purchases(_requests(spark, base_dir), listings))
    prices = listings.select("listing_id", "price")
    priced = settled.join(prices, "listing_id", "left")
    return priced.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("accepted")).alias("won"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("price"))), F.lit(0.0)).alias("spent"),
    )


BUYER_PURCHASE_SUMMARY_SQL = (
    _SETTLE_SQL + "SELECT s.buyer_id, CAST(count(*) AS BIGINT) AS requests, "
    "CAST(count(*) FILTER (WHERE s.status = 'accepted') AS BIGINT) AS won, "
    "coalesce(sum(CASE WHEN s.status = 'accepted' THEN l.price END), 0.0) AS spent "
    "FROM s LEFT JOIN listings l USING (listing_id) WHERE s.status <> 'invalid' GROUP BY s.buyer_id"
)


def lookup_requested_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with the listing it names, or found = false."""
    reqs = dedupe(_requests(spark, base_dir).select("request_id", "listing_id"), ["request_id"])
    found = lookup_listings(reqs, read_table(spark, base_dir, "listings"))
    return found.select("request_id", "listing_id", "found", "title", "price", "seller_id")


LOOKUP_REQUESTED_LISTINGS_SQL = (
    "SELECT r.request_id, r.listing_id, l.listing_id IS NOT NULL AS found, l.title, l.price, l.seller_id "
    "FROM (SELECT DISTINCT request_id, listing_id FROM purchase_requests) r LEFT JOIN listings l USING (listing_id)"
)


def assign_arrival_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number requests 1, 2, 3... in arrival order (requested_at, then request_id), with no gaps."""
    reqs = dedupe(_requests(spark, base_dir).select("request_id", "requested_at"), ["request_id"])
    return assign_ids(reqs, ["requested_at", "request_id"], id_col="seq", start=1)


ASSIGN_ARRIVAL_IDS_SQL = (
    "SELECT request_id, requested_at, CAST(row_number() OVER (ORDER BY requested_at, request_id) AS BIGINT) AS seq "
    "FROM (SELECT DISTINCT request_id, requested_at FROM purchase_requests)"
)


def username_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usernames shared by several users once case and surrounding white space are ignored."""
    users = read_table(spark, base_dir, "market_users").where(F.col("username").isNotNull())
    grouped = users.groupBy(normal_form("username").alias("normal_name")).agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("username").alias("spellings")
    )
    return grouped.where(F.col("users") > 1)


USERNAME_COLLISIONS_SQL = (
    "SELECT lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS normal_name, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT username) AS BIGINT) AS spellings "
    "FROM market_users WHERE username IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) > 1"
)


def self_dealing_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase requests whose buyer is a different user with the seller's username (case and spaces ignored).

    Such a request passes the own-listing rule, which compares ids only.
    Each request once; users without a username are left out.
    """
    users = read_table(spark, base_dir, "market_users").where(F.col("username").isNotNull())
    names = users.select("user_id", normal_form("username").alias("normal_name"))
    reqs = dedupe(_requests(spark, base_dir).select("request_id", "listing_id", "buyer_id"), ["request_id"])
    sellers = read_table(spark, base_dir, "listings").select("listing_id", "seller_id")
    joined = (
        reqs.join(sellers, "listing_id")
        .where(F.col("buyer_id") != F.col("seller_id"))
        .join(names.select(F.col("user_id").alias("buyer_id"), F.col("normal_name").alias("buyer_name")), "buyer_id")
        .join(names.select(F.col("user_id").alias("seller_id"), F.col("normal_name").alias("seller_name")), "seller_id")
    )
    return joined.where(F.col("buyer_name") == F.col("seller_name")).select(
        "request_id", "listing_id", "buyer_id", "seller_id", F.col("buyer_name").alias("normal_name")
    )


SELF_DEALING_REQUESTS_SQL = (
    "WITH u AS (SELECT user_id, lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS n FROM market_users "
    "WHERE username IS NOT NULL), r AS (SELECT DISTINCT request_id, listing_id, buyer_id FROM purchase_requests) "
    "SELECT r.request_id, r.listing_id, r.buyer_id, l.seller_id, ub.n AS normal_name FROM r "
    "JOIN listings l USING (listing_id) JOIN u ub ON ub.user_id = r.buyer_id JOIN u us ON us.user_id = l.seller_id "
    "WHERE r.buyer_id <> l.seller_id AND ub.n = us.n"
)
