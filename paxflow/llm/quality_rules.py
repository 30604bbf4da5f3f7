"""Quality rules: fixed limits on word counts and repeats, and robust outlier detection.

Documents are compared with others of their language and source.  For each such
group the mean and covariance of five transformed text statistics are estimated
from the most typical three quarters of its documents (minimum covariance
determinant, by concentration steps), and a document far from that centre by
Mahalanobis distance is rejected.  All of it runs as grouped aggregates over a
stored table of statistics; texts are read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import SPACES, let, read_texts, words_of, written
from paxflow.operators.joins import broadcast_if_small

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DIMS = 5
# Documents that a group's own estimate takes: ten for each dimension.
LEAST_GROUP = 10 * DIMS
# Fewest documents for any estimate: the more typical half of them must still span all dimensions.
LEAST_DOCS = 2 * DIMS + 2
# Median of the chi-squared distribution with five degrees of freedom: makes distances comparable to it.
CHI2_MEDIAN = 4.3515
# Standard deviation below which no statistic is held to be more regular, in transformed units.
LEAST_SPREAD = 0.25


def _windows(words: Column) -> Column:
    """A hash for every window of three words; short texts have none."""
    at = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_places(windows: Column, repeated: Column) -> Column:
    """Where windows stand whose hash is among ``repeated``, ascending."""

    def by_sorting(ranked: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ranked, j)["h"] == x["h"], F.lit(False))
        hits = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(hits, lambda x: x["at"]))

    places = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    # Looking each window up in the list is quick while the list is short.
    looked_up = F.transform(F.filter(places, lambda x: F.array_contains(repeated, x["h"])), lambda x: x["at"])
    return (
        F.when(F.size(repeated) == 0, F.array().cast("array<int>"))
        .when(F.size(repeated) <= 32, looked_up)
        .otherwise(let(F.sort_array(places), by_sorting))
    )


def _covered_words(places: Column) -> Column:
    """Words under the three-word windows that start at ``places``."""
    steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def with_statistics(texts: DataFrame, text_col: str) -> DataFrame:
    """Adds the word, symbol and repeat counts in ``STATS``, all bigint, in place of the text.

    A NULL text counts as empty.  Windows and their repeats are columns of their
    own, so that each is computed once; the words themselves never are.
    """
    kept = [F.col(c) for c in texts.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counts = let(
        words_of(text),
        lambda ws: F.struct(
            F.size(ws).cast("bigint").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("bigint").alias("word_chars"),
            _windows(ws).alias("windows"),
        ),
    )
    return (
        texts.select(
            *kept,
            counts.alias("counts"),
            lines.alias("lines"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        )
        .withColumn("windows", F.col("counts.windows"))
        .withColumn("ranked", F.sort_array("windows"))
        .withColumn(
            "repeated", F.array_distinct(F.filter("ranked", lambda h, i: F.coalesce(F.get("ranked", i - 1) == h, F.lit(False))))
        )
        .withColumn("places", _repeated_places(F.col("windows"), F.col("repeated")))
        .select(
            *kept,
            "counts.n_words",
            "counts.word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            _covered_words(F.col("places")).cast("bigint").alias("n_repeat_words"),
        )
    )


def _vector() -> list[Column]:
    """The statistics as five roughly symmetric numbers that don't grow with the text, but for the first."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    share = lambda c, weight: F.log(1 + weight * F.col(c) / n)
    return [
        F.log(n),
        4 * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        share("n_symbols", 20),
        share("n_dup_lines", 100),
        share("n_repeat_words", 10),
    ]


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre ``m*`` under its Cholesky factor ``l*``."""

    def solve(done: list[Column], j: int) -> Column:
        if j == DIMS:
            return _sum([z * z for z in done])
        z = (F.col(f"x{j}") - F.col(f"m{j}") - _sum([F.col(f"l{j}{k}") * done[k] for k in range(j)])) / F.col(f"l{j}{j}")
        return let(z, lambda v: solve([*done, v], j + 1))

    return solve([], 0)


def _estimates(vectors: DataFrame) -> DataFrame:
    """Mean ``m*`` and Cholesky factor ``l*`` of the covariance, per group."""
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(DIMS)]
    covs = [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(DIMS) for j in range(i + 1)]
    out = vectors.groupBy("stratum").agg(*means, *covs)
    for j in range(DIMS):
        left = F.col(f"c{j}{j}") + LEAST_SPREAD**2 - _sum([F.col(f"l{j}{k}") ** 2 for k in range(j)])
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(left, F.lit(1e-6))))
        for i in range(j + 1, DIMS):
            rest = F.col(f"c{i}{j}") - _sum([F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)])
            out = out.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in range(DIMS) for j in range(i + 1)])


def _start(vectors: DataFrame) -> DataFrame:
    """First estimates: medians, and quartile ranges as if the statistics were independent."""
    cuts = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = vectors.groupBy("stratum").agg(*[F.percentile_approx(f"x{i}", cuts, 1000).alias(f"q{i}") for i in range(DIMS)])
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD))
    return q.select(
        "stratum",
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(DIMS)],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(DIMS) for j in range(i + 1)],
    )


def robust_centres(stats: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Per stratum: centre, Cholesky factor and scale of the most regular ``share`` of its documents.

    Each step keeps the documents nearest to the last centre and estimates anew
    from them, which never raises the determinant of the covariance.
    """
    found = written(_start(stats), "centres")
    for _ in range(steps):
        near = stats.join(broadcast_if_small(found), "stratum").withColumn("d2", _distance())
        limits = written(near.groupBy("stratum").agg(F.percentile_approx("d2", F.lit(share), 1000).alias("most")), "limits")
        found = written(
            _estimates(near.join(broadcast_if_small(limits), "stratum").where(F.col("d2") <= F.col("most"))), "centres"
        )
    near = stats.join(broadcast_if_small(found), "stratum").withColumn("d2", _distance())
    scales = near.groupBy("stratum").agg(
        F.greatest(F.percentile_approx("d2", F.lit(0.5), 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale")
    )
    return written(found.join(scales, "stratum"), "centres")


def judged_documents(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    limit: float = 80.0,
    least_group: int = LEAST_GROUP,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``doc``, the five statistics, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A text of under 50 words, or with more than half its words in repeated
    three-word windows, fails the fixed rules.  Any other is rejected when its
    squared distance exceeds ``limit``.  Only documents that pass the fixed
    rules shape the estimates.  Groups of language and source with fewer than
    ``least_group`` of them are judged together as one group; where even that is
    smaller, they are judged by an estimate over all documents.  Only a table with
    fewer than ``LEAST_DOCS`` such documents allows no estimate: the distance is
    NULL and the fixed rules decide.  NULL texts count as empty, NULL languages and sources as groups of their own.  ``doc`` holds
    the row as it was, whatever its columns are called, or only its columns
    ``carry``; the text need not be carried to be judged.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    texts = docs.select(
        F.struct(*(carry or ["*"])).alias("doc"),
        F.concat(key(lang_col), F.lit("\n"), key(source_col)).alias("cell"),
        F.col(text_col).alias("text"),
    )
    rows = written(with_statistics(texts, "text").withColumn("base_failed", failed), "text-statistics")
    sizes = written(
        rows.groupBy("cell").agg(F.count("*").alias("n"), F.count_if(~F.col("base_failed")).alias("passed")), "group-sizes"
    )
    large = F.col("passed") >= least_group
    strata = broadcast_if_small(sizes.where(large).select("cell", F.col("cell").alias("stratum")))
    rows = rows.join(strata, "cell", "left").withColumn("stratum", F.coalesce("stratum", F.lit("other")))
    vectors = rows.withColumns({f"x{i}": x for i, x in enumerate(_vector())})
    typical = vectors.where(~F.col("base_failed")).select("stratum", *[f"x{i}" for i in range(DIMS)])
    left, pooled, passed = sizes.agg(
        F.sum(F.when(~large, F.col("n"))), F.sum(F.when(~large, F.col("passed"))), F.sum("passed")
    ).first()
    if left and pooled < least_group:
        # Too few are left over to be compared with each other only.
        typical = typical.where("stratum <> 'other'").unionByName(typical.withColumn("stratum", F.lit("other")))
    centres = robust_centres(typical.where(F.lit((passed or 0) >= LEAST_DOCS)))
    return (
        vectors.join(broadcast_if_small(centres), "stratum", "left")
        .withColumn("distance", F.when(F.col("scale").isNotNull(), _distance() / F.col("scale")))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))
        .select("doc", *STATS, "base_failed", "distance", "kept")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its text statistics, the fixed rules' verdict and the final one."""
    docs = read_texts(spark, base_dir, "documents")
    return judged_documents(docs, carry=["doc_id"]).select("doc.doc_id", *STATS, "base_failed", "kept", "distance")
