"""Running aggregates over a global order without a single-partition window.

The order key is cut into ranges at approximate quantiles (a few hundred
boundary values reach the driver); each range is one window partition, and
what came before a range is carried in as the prefix maximum of the earlier
ranges, computed over one row per range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, num_ranges: int | None = None
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows strictly earlier in ``order_col`` order.

    ``order_col`` must be numeric and unique per row; the first row gets NULL.
    """
    spark = df.sparkSession
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / parts for i in range(1, parts)]
    cuts = sorted(set(df.stat.approxQuantile(order_col, probs, 0.001))) if parts > 1 else []
    splits = [float("-inf"), *[float(c) for c in cuts], float("inf")]
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    if cuts:
        ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed).drop("_key")
    else:
        # One range, or no rows.
        ranged = keyed.withColumn("_range", F.lit(0.0)).drop("_key")
    range_max = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = range_max.select("_range", F.max("_range_max").over(earlier).alias("_prior"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the range count, safe to broadcast.
    out = ranged.join(F.broadcast(prior), "_range").withColumn(
        out_col, F.greatest(F.col("_prior"), F.max(value_col).over(within))
    )
    return out.drop("_range", "_prior")
