"""Join documents whose word n-grams overlap by a given share, exactly and without comparing all pairs.

N-grams are ordered from rare to frequent.  Two similar sets share an n-gram
among the first few of that order, so only these prefixes are joined; lengths,
positions in the prefix and a digest of the whole sets rule out most pairs before
the rest are verified, each once.

Large groups of near copies are joined in rounds.  In each, the sets that share an
n-gram are compared with one of them, the pivot, and linked sets become one group.
Rounds go on while they find many links.  Then only sets that are still apart are
paired, so that a group costs about as many comparisons as it has members.

Texts are hashed whole, one at a time; a very long one takes memory in proportion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts, written
from paxflow.llm.components import components
from paxflow.operators.joins import broadcast_if_small

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Counters by which n-grams are ordered: n-grams of many documents stand out in theirs.
COUNTER_BITS = 18
# A set's digest has two to this power bits: whether each part of the set, by hash, is odd in size.
DIGEST_BITS = 10
# Rounds of pivots end when one adds less than this share of the links found before it.
LEAST_GAIN = 0.05
# Distinct words whose hashes a worker remembers.
REMEMBERED = 300_000


class _Hashes(dict):
    """Hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = _Hashes()


def word_ngrams(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct n-grams of words, sorted; a shorter text has one, a text without words none."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for shift in range(n):
        grams *= FACTOR
        grams += hashes[shift : shift + len(grams)]
    # Mixed, so that the leading bits are as good as random.
    grams ^= grams >> np.uint64(32)
    grams *= FACTOR
    return np.unique(grams)


def _counters(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """How many sets hold the n-grams of each hash range; every document counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, word_ngrams(text.as_py(), n) >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["counter", "n"])

    counts = docs.select(text_col).mapInArrow(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    # One row per counter, however many documents there are.
    rows = counts.toPandas()
    out = np.zeros(1 << COUNTER_BITS, np.int64)
    out[rows["counter"].to_numpy(int)] = rows["n"].to_numpy(int)
    return out


def _sets(text: Column, n: int, percent: int, counters: np.ndarray) -> Column:
    """Size, identity, digest and rare-first prefix of a text's n-gram set."""

    @F.arrow_udf("struct<n:int,set_id:binary,digest:array<bigint>,prefix:array<bigint>>")
    def sets(texts: pa.Array) -> pa.Array:
        sizes, ids, digests, prefixes = [], [], [], []
        for text in texts:
            grams = word_ngrams(text.as_py(), n)
            size = len(grams)
            length = size - (percent * size + 99) // 100 + 1 if size else 0
            order = np.argsort(counters[grams >> np.uint64(64 - COUNTER_BITS)], kind="stable")
            sizes.append(size)
            ids.append(xxhash.xxh3_128_digest(grams.tobytes()))
            counts = np.bincount((grams >> np.uint64(64 - DIGEST_BITS)).astype(int), minlength=1 << DIGEST_BITS)
            digests.append(np.packbits(counts & 1).view(np.int64))
            prefixes.append(grams[order[:length]].view(np.int64))
        fields = [
            pa.array(sizes, pa.int32()),
            pa.array(ids, pa.binary()),
            pa.array(digests, pa.list_(pa.int64())),
            pa.array(prefixes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n", "set_id", "digest", "prefix"])

    return sets.asNondeterministic()(text)


def _grams(text: Column, n: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([word_ngrams(text.as_py(), n).view(np.int64) for text in texts], pa.list_(pa.int64()))

    return grams.asNondeterministic()(text)


class _Join:
    """The steps of one join over a table ``doc_id, text``."""

    def __init__(self, docs: DataFrame, n: int, percent: int):
        self.docs, self.n, self.percent = docs, n, percent
        counters = _counters(docs, "text", n)
        sets = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _sets(F.col("text"), n, percent, counters).alias("s"))
        self.found = written(sets.select("row", "doc_id", "s.*"), "sets")
        # Equal sets go on as one, under their smallest document.  Only their identities are
        # shuffled: the rows that repeat a set are left out where the sets are read.
        sets = self.found.where("n > 0 and doc_id is not null")
        first = F.min(F.struct("doc_id", "row"))
        self.firsts = written(
            sets.groupBy("set_id").agg(first.alias("first"), F.count("*").alias("copies"))
            .select("set_id", F.col("first.doc_id").alias("node"), F.col("first.row").alias("first_row"), "copies"),
            "distinct-sets",
        )
        copied = broadcast_if_small(self.firsts.where("copies > 1").select("set_id", "first_row"))
        again = written(sets.select("set_id", "row").join(copied, "set_id").where("row <> first_row").select("row"), "repeated-sets")
        self.classes = sets.join(broadcast_if_small(again), "row", "left_anti").withColumnRenamed("doc_id", "node")

    def enough(self, overlap: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with this overlap are linked."""
        return (100 + self.percent) * overlap >= self.percent * (a + b)

    def candidates(self, pairs: DataFrame, a: str, b: str) -> DataFrame:
        """``a, b``: the pairs of members of an n-gram that are in different groups and may be linked."""
        x, y = F.col(a), F.col(b)
        # Positional filter: the n-gram is the first that the two prefixes share.
        rest = F.least(x["n"] - x["pos"], y["n"] - y["pos"])
        # Suffix filter: parts of which one is odd and one even in size differ in an n-gram at least.
        differ = sum(F.bit_count(x["digest"][i].bitwiseXOR(y["digest"][i])) for i in range((1 << DIGEST_BITS) // 64))
        bounds = [rest, (x["n"] + y["n"] - differ) / 2]
        near = [self.enough(bound, x["n"], y["n"]) for bound in bounds]
        pairs = pairs.where((x["own"] != y["own"]) & near[0] & near[1])
        return pairs.select(F.least(x["node"], y["node"]).alias("a"), F.greatest(x["node"], y["node"]).alias("b")).distinct()

    def members(self) -> DataFrame:
        """The sets of each prefix n-gram that several share: ``gram, node, n, pos, digest``."""
        grams = self.classes.select("row", "node", "n", F.posexplode("prefix").alias("pos", "gram"))
        holders = [F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y")]
        lists = grams.groupBy("gram").agg(F.count("*").alias("sets"), F.min("pos").alias("pos"), *holders)
        # The n-grams of a passage are mostly held by the same sets.  The rarest, which comes first
        # in all their prefixes, stands for the others.
        common = lists.where("sets > 1").groupBy("sets", "x", "y").agg(F.min_by("gram", "pos").alias("gram"))
        common = broadcast_if_small(written(common.select("gram"), "common-grams"))
        shared = written(grams.join(common, "gram"), "shared-grams")
        return written(shared.join(self.classes.select("row", "digest"), "row").drop("row"), "members")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that are linked, by their whole sets."""

        def side(c: str) -> DataFrame:
            nodes = written(pairs.select(F.col(c).alias("doc_id")).distinct(), f"nodes-{c}")
            docs = self.docs.join(broadcast_if_small(nodes), "doc_id", "left_semi")
            return docs.select(F.col("doc_id").alias(c), _grams(F.col("text"), self.n).alias(f"g{c}"))

        # Sets are sent once: those of ``a`` to where those of ``b`` go.
        linked = self.enough(F.size(F.array_intersect("ga", "gb")), F.size("ga"), F.size("gb"))
        sent = side("a").join(broadcast_if_small(pairs), "a")
        return written(sent.join(side("b"), "b").where(linked).select("a", "b"), "links")

    def groups(self) -> DataFrame:
        """``node, component`` for every set that is linked with another."""
        members = self.members()
        member = F.struct("pos", "n", "node", "digest", "own").alias("m")
        placed = members.withColumn("own", F.col("node"))
        groups, compared, found, turn = None, None, 0, 0
        while True:
            # The first pivot is the least peculiar set, later ones are taken by chance.
            order = F.xxhash64("node", F.lit(turn)) if turn else F.struct("pos", "n", "node")
            pivots = placed.groupBy("gram").agg(
                F.min_by(member, order).alias("pivot"), (F.min("own") != F.max("own")).alias("open")
            )
            # N-grams whose sets are all in one group have nothing left to compare.
            left = written(placed.select("gram", member).join(pivots.where("open").drop("open"), "gram"), "left-to-pair")
            pairs = self.candidates(left, "m", "pivot")
            pairs = written(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
            compared = pairs if compared is None else compared.unionByName(pairs)
            links = self.verified(pairs)
            gain = links.count()
            found += gain
            if gain <= LEAST_GAIN * found:
                break
            turn += 1
            groups = self.merged(groups, links)
            own = broadcast_if_small(groups.withColumnRenamed("component", "own"))
            placed = left.select("gram", "m.*").drop("own").join(own, "node", "left").withColumn("own", F.coalesce("own", "node"))
        # Sets outside their pivot's group, with all others of the n-gram.
        strays = left.where("m.own <> pivot.own").select("gram", F.col("m").alias("x"))
        others = left.select("gram", F.col("m").alias("y"), F.col("pivot.own").alias("lead"))
        once = F.expr("y.own = lead or x.node < y.node")
        pairs = self.candidates(strays.join(others, "gram").where(once), "x", "y").join(compared, ["a", "b"], "left_anti")
        return self.merged(groups, links.unionByName(self.verified(written(pairs, "pairs"))))

    def merged(self, groups: DataFrame | None, links: DataFrame) -> DataFrame:
        """The groups ``node, component`` after joining those that ``links`` connect."""
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return written(components(links), "near-groups")


def linked_documents(docs: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Texts are compared as sets of ``n`` words in a row, with A-Z lower-cased.  Two
    are linked when their intersection is at least ``percent`` hundredths of their
    union.  ``component_id`` is the smallest ``doc_id`` reachable by links, itself
    included.  Groups are returned, not links: two texts of one group need not be
    linked themselves.  A text of fewer words is one n-gram; one without words is linked
    with nothing.  Rows that share a ``doc_id`` count as one document; a NULL
    ``doc_id`` is linked with nothing and has a NULL component.
    """
    join = _Join(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), n, percent)
    label = join.groups()
    nodes = join.firsts.select("set_id", "node").join(label, "node", "left")
    placed = broadcast_if_small(written(nodes.select("set_id", F.coalesce("component", "node").alias("component_id")), "placed-sets"))
    return join.found.join(placed, "set_id", "left").select(
        "doc_id",
        F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the size of its set of four-word n-grams and the group of near copies it belongs to."""
    return linked_documents(read_texts(spark, base_dir, "documents"))


def one_per_group(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group, one for each.

    Rows with a NULL ``doc_id`` belong to no group and stay.
    """
    groups = linked_documents(docs, n, percent).groupBy("doc_id", "component_id").agg(F.count("*").alias("rows"))
    groups = written(groups.where("doc_id is not null"), "groups")
    gone = broadcast_if_small(written(groups.where("doc_id <> component_id").select("doc_id"), "gone"))
    repeated = broadcast_if_small(written(groups.where("rows > 1").select("doc_id"), "repeated"))
    left = docs.join(gone, "doc_id", "left_anti")
    # Few rows share an id, so only their texts are shuffled.
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
