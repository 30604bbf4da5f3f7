"""Grouped statistics, their extremes, and Pearson correlation matrices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from paxflow.session import stored


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: ``rows`` (non-NULL values), ``mean`` and sample ``stddev`` (NULL for one row).

    One hash aggregation; partial aggregation before the shuffle keeps a hot
    group from landing whole on one task.
    """
    return df.groupBy(*keys).agg(
        F.count(value).alias("rows"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )


def count_where(df: DataFrame, column: str, values: Sequence[str], out_col: str = "value") -> DataFrame:
    """Rows equal to each listed value (exact match), 0 for a value with none; one row per distinct value.

    Rows are filtered to the listed values at the scan, counted with one
    partial aggregation, and joined onto the (small, literal) list.
    """
    spark = df.sparkSession
    wanted = list(dict.fromkeys(values))
    names = spark.createDataFrame([(v,) for v in wanted], StructType([StructField(out_col, StringType(), True)]))
    counts = df.where(F.col(column).isin(wanted)).groupBy(F.col(column).alias(out_col)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return names.coalesce(1).join(counts, out_col, "left").select(
        out_col, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def mean_where(df: DataFrame, predicate: Column, value: str | Column) -> DataFrame:
    """One row ``(rows, mean)`` over the rows matching ``predicate`` (mean NULL when there are none)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.where(predicate).agg(F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"))


def stat_bounds(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global minimum and maximum of each statistic column (NULLs skipped), one row."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return stats.agg(*aggs)


def _label_order(key: str) -> list[Column]:
    # NULL labels sort after every label; others by code point (UTF-8 byte order).
    return [F.col(key).isNull(), F.col(key)]


def group_extremes(stats: DataFrame, key: str, stat_cols: Sequence[str], ties: str = "first") -> DataFrame:
    """The group(s) holding the lowest and highest value of each statistic.

    Returns ``(statistic, extreme, <key>, value)``.  NULL statistics take no
    part.  With ``ties="first"`` one row per (statistic, extreme): the key that
    sorts first by code point, NULL last.  With ``ties="all"`` every tied key.
    Both forms aggregate the grouped statistics once; no per-row sort.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    if ties == "all":
        # Computed anew, a deviation may differ in its last digit and miss the bound found before.
        stats = stored(stats)
    parts = []
    for c in stat_cols:
        present = stats.where(F.col(c).isNotNull())
        if ties == "first":
            best = present.agg(
                F.min(F.struct(F.col(c), *_label_order(key))).alias("lo"),
                F.min(F.struct((-F.col(c)).alias("neg"), *_label_order(key))).alias("hi"),
            )
            lo = best.select(
                F.lit(c).alias("statistic"), F.lit("lowest").alias("extreme"),
                F.col(f"lo.{key}").alias(key), F.col(f"lo.{c}").cast("double").alias("value"),
            )
            hi = best.select(
                F.lit(c).alias("statistic"), F.lit("highest").alias("extreme"),
                F.col(f"hi.{key}").alias(key), (-F.col("hi.neg")).cast("double").alias("value"),
            )
            parts += [lo.where(F.col("value").isNotNull()), hi.where(F.col("value").isNotNull())]
        else:
            # Two numbers come back to the driver and go out again as literals.
            lo, hi = present.agg(F.min(c), F.max(c)).first()
            if lo is None:
                continue
            for extreme, bound in (("lowest", lo), ("highest", hi)):
                parts.append(
                    present.where(F.col(c) == F.lit(bound)).select(
                        F.lit(c).alias("statistic"), F.lit(extreme).alias("extreme"),
                        F.col(key), F.col(c).cast("double").alias("value"),
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _centred(c: str, mean: float) -> Column:
    return F.col(c).cast("double") - F.lit(mean)


def _guarded_moments(x: str, y: str, mx: float, my: float) -> list[Column]:
    """n, Σu, Σv, Σu², Σv², Σuv over rows where both values exist (u, v centred on the means)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    u, v = _centred(x, mx), _centred(y, my)
    return [
        F.count_if(both),
        F.sum(F.when(both, u)),
        F.sum(F.when(both, v)),
        F.sum(F.when(both, u * u)),
        F.sum(F.when(both, v * v)),
        F.sum(F.when(both, u * v)),
    ]


def _pearson_from_moments(n, su, sv, suu, svv, suv, diagonal: bool) -> float | None:
    if not n:
        return None
    sxx = suu - su * su / n
    syy = svv - sv * sv / n
    sxy = suv - su * sv / n
    # Centred sums: a constant column leaves only rounding noise relative to its own Σu².
    if sxx <= 1e-12 * suu or syy <= 1e-12 * svv:
        return None
    if diagonal:
        return 1.0
    return max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, the diagonal included.

    Rows with a NULL on either side of a pair are left out of that pair only.
    Two aggregations over the input: the first finds each column's mean and
    NULL count; the second sums centred first and second moments (centring
    keeps large values such as yyyyMM periods from cancelling).  Pairs of
    columns without NULLs share plain sums; only pairs touching a column with
    NULLs pay for per-row guards.  Only the moment sums (a few per pair) reach
    the driver.  r is NULL where either column is constant over the pair's
    rows.  Returns ``(col_x, col_y, n, r)``; the matrix is symmetric.
    """
    cols = list(cols)
    spark = df.sparkSession
    first = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)],
    ).first()
    means = [first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    has_nulls = [bool(first[f"z{i}"]) for i in range(len(cols))]
    # Columns without NULLs share per-column sums; a pair of them needs only Σuv.
    aggs = [F.count(F.lit(1))]
    for i, c in enumerate(cols):
        u = _centred(c, means[i])
        aggs += [F.sum(u), F.sum(u * u)]
    layout = {}
    for i, x in enumerate(cols):
        for j in range(i, len(cols)):
            y = cols[j]
            layout[(i, j)] = len(aggs)
            if has_nulls[i] or has_nulls[j]:
                aggs += _guarded_moments(x, y, means[i], means[j])
            else:
                aggs.append(F.sum(_centred(x, means[i]) * _centred(y, means[j])))
    sums = [0.0 if v is None else v for v in df.agg(*aggs).first()]
    result = {}
    for (i, j), at in layout.items():
        if has_nulls[i] or has_nulls[j]:
            n, su, sv, suu, svv, suv = sums[at : at + 6]
        else:
            n = sums[0]
            su, suu = sums[1 + 2 * i], sums[2 + 2 * i]
            sv, svv = sums[1 + 2 * j], sums[2 + 2 * j]
            suv = sums[at]
        n = int(n)
        result[(i, j)] = result[(j, i)] = (n, _pearson_from_moments(n, su, sv, suu, svv, suv, i == j))
    rows = [(x, y, *result[(i, j)]) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    return spark.createDataFrame(rows, CORRELATION_SCHEMA).coalesce(1)


CORRELATION_SCHEMA = StructType(
    [
        StructField("col_x", StringType(), False),
        StructField("col_y", StringType(), False),
        StructField("n", LongType(), False),
        StructField("r", DoubleType(), True),
    ]
)
