"""Find credentials in texts: by patterns, and by how random a string looks.

Two Markov chains over characters, one of random strings and one of ordinary
words and identifiers, are compared by their log-likelihood ratio.  A string
that the first explains much better is reported even where no pattern names it.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import let, read_texts, running_starts

# Kinds in the order in which spans of one place are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    # kind: pattern, group whose length counts, least length
    "assign": (ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*PATTERNS, "random")
# Runs of characters that credentials are made of, long enough to judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# What credentials are drawn from: hexadecimal digits, letters of one or both cases with digits, base64.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
KEY_ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + UPPER,
    DIGITS + LOWER,
    DIGITS + UPPER + LOWER,
    DIGITS + UPPER + LOWER + "+/",
    DIGITS + UPPER + LOWER + "-_",
)
# What identifiers, paths and ruled headings are made of.
NAME_WORDS = """
    add all and by count for from get has id in is key name new no of on set size time to type with
    account address archive backup balance buffer business category client company configuration content country
    customer database default description development directory document download education environment example
    experience function government group header history image index information international language library
    management message number office order package page password payment picture position private process product
    profile program project public quality question reader record report request research resource response schedule
    section security server service session software standard station status storage summary support system table
    template terminal total traffic university update upload user value version video website window
""".split()
SEPARATORS = ("", "", "_", "-", "/", "=", "-----", "_____", "=====")
# Strings made for each label.
SAMPLES = 3000
# Parts that are all letters or all digits, between separators.
ORDINARY = r"^[+/_=-]*([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$"
# Printable ASCII, by which the chains' tables are indexed.
FIRST, ALPHABET = 32, 96
# Weight of a character's overall share against the pairs counted.
BACKOFF = 10.0

SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def _spans(text: Column, kind: str, pattern: str, keep: Column) -> Column:
    """Start and end, in characters, of the pattern's matches; ``keep`` has a boolean for each."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    rank = F.lit(KINDS.index(kind))

    def placed(found: Column, between: Column) -> Column:
        starts = running_starts(F.transform(found, lambda m, i: F.length(m) + F.length(F.get(between, i))))
        return let(
            starts,
            lambda ss: F.transform(
                found,
                lambda m, i: let(
                    F.get(ss, i) + F.length(F.get(between, i)),
                    lambda at: F.struct(at.alias("start"), rank.alias("rank"), (at + F.length(m)).alias("end")),
                ),
            ),
        )

    spans = let(matches, lambda found: let(gaps, lambda between: placed(found, between)))
    return let(keep, lambda ks: F.filter(spans, lambda _, i: F.get(ks, i))).cast(SPAN)


def pattern_spans(text: Column, kind: str) -> Column:
    """Matches of one of ``PATTERNS``, leftmost and non-overlapping, less those that are too short."""
    pattern, group, least = PATTERNS[kind]
    valued = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    keep = F.transform(valued, lambda v: F.length(v) >= least)
    none = F.array().cast(SPAN)
    return let(keep, lambda ks: F.when(F.exists(ks, lambda k: k), _spans(text, kind, pattern, ks)).otherwise(none))


def _codes(token: Column) -> Column:
    """The characters of an ASCII string as table positions."""
    return F.transform(F.split(token, ""), lambda c: F.greatest(F.ascii(c) - FIRST, F.lit(0)))


def _pairs(token: Column) -> Column:
    """Each character with its successor, as one table position."""
    return let(
        _codes(token),
        lambda cs: F.transform(F.slice(cs, F.lit(2), F.size(cs)), lambda c, i: F.get(cs, i) * ALPHABET + c),
    )


def _pair_counts(samples: DataFrame) -> dict[tuple[bool, int], float]:
    """How often each character pair occurs under each label; all samples are counted by Spark."""
    pairs = samples.where("token is not null and is_secret is not null").select(
        "is_secret", F.explode(_pairs(F.col("token"))).alias("pair")
    )
    return {(r["is_secret"], r["pair"]): r["n"] for r in pairs.groupBy("is_secret", "pair").agg(F.count("*").alias("n")).collect()}


def fit_ratios(samples: DataFrame, corpus: DataFrame | None = None) -> list[float]:
    """Log-likelihood ratio of each character pair, from samples ``token, is_secret``.

    ``corpus`` has more samples, which count at most as much as the first ones
    together, so that the ratios do not drift as a corpus grows.  One number for
    each pair and label reaches the driver.  Rare pairs lean on how common their
    second character is; without samples every ratio is 0.
    """
    counts = _pair_counts(samples)
    if corpus is not None:
        more = _pair_counts(corpus)
        weight = min(1.0, sum(counts.values()) / max(1, sum(more.values())))
        for key, n in more.items():
            counts[key] = counts.get(key, 0) + weight * n
    chains = {}
    for secret in (True, False):
        rows = [[counts.get((secret, a * ALPHABET + b), 0) for b in range(ALPHABET)] for a in range(ALPHABET)]
        total = sum(map(sum, rows)) + 0.5 * ALPHABET
        common = [(sum(column) + 0.5) / total for column in zip(*rows)]
        chains[secret] = [
            math.log((n + BACKOFF * share) / (sum(row) + BACKOFF)) for row in rows for n, share in zip(row, common)
        ]
    return [round(a - b, 4) for a, b in zip(chains[True], chains[False])]


def labelled_samples(spark: SparkSession) -> DataFrame:
    """A fixed table ``token, is_secret`` of made strings for :func:`fit_ratios`.

    Secrets are 32 random characters of one of ``KEY_ALPHABETS``.  The others are
    four words or numbers in lower, upper or title case, each after a separator.
    Every choice is a hash of the row's number, so the table is always the same.
    """
    hashed = lambda count, *seed: F.pmod(F.xxhash64("id", *seed), F.lit(count)).cast("int")
    among = lambda values, *seed: F.get(F.array(*map(F.lit, values)), hashed(len(values), *seed))
    places = lambda count: F.sequence(F.lit(1), F.lit(count))
    letters = among(KEY_ALPHABETS, F.lit("alphabet"))
    key = F.transform(places(32), lambda i: F.substr(letters, hashed(F.length(letters), i) + 1, F.lit(1)))
    case = hashed(6, F.lit("case"))

    def part(i: Column) -> Column:
        word = among(NAME_WORDS, F.lit("word"), i)
        word = F.when(case == 0, F.upper(word)).when(case < 4, F.initcap(word)).otherwise(word)
        number = hashed(10_000, F.lit("number"), i).cast("string")
        return F.concat(among(SEPARATORS, F.lit("separator")), F.when(hashed(5, F.lit("kind"), i) == 0, number).otherwise(word))

    made = lambda pieces, secret: spark.range(SAMPLES).select(F.array_join(pieces, "").alias("token"), F.lit(secret).alias("is_secret"))
    return made(key, True).unionByName(made(F.transform(places(4), part), False))


def ordinary_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for :func:`fit_ratios` out of a corpus: its long strings of plain words and numbers.

    They teach the corpus's languages.  Strings that a pattern names, and those
    that mix letters and digits, are left out.
    """
    found = docs.select(
        F.explode(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(CANDIDATE), F.lit(0))).alias("token")
    )
    named = F.col("token").rlike(f"^({PATTERNS['access'][0]}|{PATTERNS['hex'][0]})$")
    return found.where(F.col("token").rlike(ORDINARY) & ~named).select("token", F.lit(False).alias("is_secret"))


def corpus_ratios(docs: DataFrame, text_col: str = "text") -> list[float]:
    """The ratios for scanning a corpus: from the made samples and the corpus's own ordinary strings."""
    return fit_ratios(labelled_samples(docs.sparkSession), ordinary_strings(docs, text_col))


def random_spans(text: Column, ratios: list[float], limit: float) -> Column:
    """Strings whose mean log-likelihood ratio per character pair exceeds ``limit``.

    Strings without letters are numbers, not secrets.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    mean = lambda token: let(
        _pairs(token),
        lambda ps: F.aggregate(ps, F.lit(0.0), lambda s, p: s + F.coalesce(F.get(table, p), F.lit(0.0))) / F.size(ps),
    )
    tokens = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    keep = F.transform(tokens, lambda t: t.rlike("[A-Za-z]") & (mean(t) > limit))
    none = F.array().cast(SPAN)
    return let(
        keep, lambda ks: F.when(F.exists(ks, lambda k: k), _spans(text, "random", CANDIDATE, ks)).otherwise(none)
    )


def secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", limit: float = 1.0) -> DataFrame:
    """``doc`` and its spans: ``assign``, ``access``, ``hex`` and ``random``, arrays of start, rank and end.

    A random-looking string that overlaps a pattern's match is not reported
    again.  A NULL text counts as empty.  ``doc`` holds the row as it was,
    whatever its columns are called.
    """
    text = F.col("text")
    base = F.concat(*PATTERNS)
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return (
        docs.select(F.struct("*").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
        .select(
            "doc", *[pattern_spans(text, k).alias(k) for k in PATTERNS], random_spans(text, ratios, limit).alias("random")
        )
        .withColumn("random", F.filter("random", apart))
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    show = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), show), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many credentials each pattern finds, and where all of them stand."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    found = secrets(docs, corpus_ratios(docs))
    return found.select(
        "doc.doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(_listed(F.concat(*PATTERNS)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(*KINDS)).alias("spans"),
    )
