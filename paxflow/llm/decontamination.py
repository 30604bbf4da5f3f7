"""Find benchmark items inside documents, also where they were slightly edited.

By the q-gram lemma, a passage within e edits of an item of m characters shares
at least m + 1 - q(e + 1) of its q-grams, all of them near one diagonal of the
alignment of document and item.  Shared q-grams are counted in overlapping bands
of diagonals; only regions that reach that bound are aligned, within their band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts, written

Q = 10
EDIT_RATE = 0.08
# Characters of benchmark text that one index holds; a longer benchmark gets several.
INDEX_CHARS = 4_000_000
LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


def _codes(text: str) -> np.ndarray:
    """Code points with A-Z lower-cased and white space as spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[codes < 33] = 32
    return codes


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q characters from each position on."""
    count = len(codes) - q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for shift in range(q):
        hashes *= FACTOR
        hashes += codes[shift : shift + count]
    return hashes


def align(item: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    ``text`` is little longer than the item, so that all starts form one band of
    diagonals.  ``anchored``: the part starts where the text does, or within the
    band after it at the cost of the characters left out.
    """
    width = max(1, len(text) - len(item) + 1)
    # A band on both sides, for parts that end up shorter or longer than the item.
    side = max(4, int(EDIT_RATE * len(item)) + 1)
    steps = np.arange(width + 2 * side)
    first = steps - side
    padded = np.concatenate([np.zeros(side, np.uint32), text, np.zeros(len(item) + width + 2 * side, np.uint32)])
    costs = np.where((first >= 0) & (first <= len(text)), first if anchored else 0, len(item) + len(text))
    for i, code in enumerate(item):
        kept = costs + (padded[i : i + len(steps)] != code)
        kept[:-1] = np.minimum(kept[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(kept - steps) + steps
    ends = first + len(item)
    costs = np.where((ends >= 0) & (ends <= len(text)), costs, len(item) + len(text))
    best = int(costs.argmin())
    return int(costs[best]), int(ends[best])


def _one_character(codes: np.ndarray, q: int) -> np.ndarray:
    """Which of the q-grams repeat a single character."""
    changes = np.concatenate([[0], np.cumsum(codes[1:] != codes[:-1])])
    return changes[q - 1 :] == changes[: len(codes) - q + 1]


class _GramIndex:
    """The q-grams of items that are all searched with the same q.

    Runs of one character, such as indentation, are alike everywhere and say little.
    They are not counted, unless an item has hardly anything else.
    """

    def __init__(self, numbers: np.ndarray, codes: Sequence[np.ndarray], edits: np.ndarray, q: int):
        self.q, self.edits = q, edits
        self.least = np.zeros(len(edits), int)
        self.band = int(edits[numbers].max()) + 1
        grams, places = [], []
        for i in numbers:
            keys, dull = _grams(codes[i], q), _one_character(codes[i], q)
            dull &= (~dull).sum() > q * edits[i]
            self.least[i] = (~dull).sum() - q * edits[i]
            grams.append(keys[~dull])
            places.append(np.flatnonzero(~dull))
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.items = np.repeat(numbers, [len(g) for g in grams])[order]
        self.places = np.concatenate(places)[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items, and the first diagonal and number of diagonals of bands that share enough q-grams with them."""
        grams = _grams(codes, self.q)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        counts = high - low
        if not counts.any():
            return
        entries = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        items = self.items[entries]
        diagonals = np.repeat(at, counts) - self.places[entries]
        bands, inside = np.divmod(diagonals, self.band)
        also = inside < self.edits[items]
        pairs = np.stack([np.concatenate([items, items[also]]), np.concatenate([bands, bands[also] - 1])])
        found, shared = np.unique(pairs, axis=1, return_counts=True)
        for item, band in found[:, shared >= self.least[found[0]]].T:
            yield int(item), int(band) * self.band, self.band


class ItemIndex:
    """Benchmark items with their edit budgets, searched by q-grams.

    One edit spoils at most q of an item's q-grams.  Each item gets the largest q that
    leaves one however its edits fall; for short items this is less than for others.
    """

    def __init__(self, items: Sequence[tuple[int, str]], q: int, edit_rate: float):
        self.ids = [item_id for item_id, _ in items]
        self.codes = [_codes(text) for _, text in items]
        lengths = np.array([len(c) for c in self.codes], int)
        self.edits = (edit_rate * lengths).astype(int)
        sizes = np.array([self._gram_size(c, int(e), q) for c, e in zip(self.codes, self.edits)], int)
        self.parts = [_GramIndex(np.flatnonzero(sizes == size), self.codes, self.edits, int(size)) for size in np.unique(sizes[sizes > 0])]

    @staticmethod
    def _gram_size(codes: np.ndarray, edits: int, q: int) -> int:
        most = min(q, len(codes) // (edits + 1))
        telling = (size for size in range(most, 1, -1) if (~_one_character(codes, size)).sum() > size * edits)
        return next(telling, most)

    def leaks(self, text: str) -> list[dict]:
        """Each place where an item stands within its edit budget, by item and place."""
        codes, found = _codes(text), {}
        for item, first, band in (region for part in self.parts for region in part.regions(codes)):
            wanted, budget = self.codes[item], int(self.edits[item])
            start = max(0, first - budget)
            region = codes[start : max(0, first + band + 2 * budget) + len(wanted)]
            exact = region.tobytes().find(wanted.tobytes())
            if exact >= 0 and exact % 4 == 0:
                edits, size, end = 0, len(wanted), exact // 4 + len(wanted)
            else:
                edits, end = align(wanted, region)
                if edits > budget:
                    continue
                back = region[max(0, end - len(wanted) - budget) : end][::-1]
                size = align(wanted[::-1], back, anchored=True)[1]
            # Bands overlap, so one may cut off the start of what another holds whole.
            leak = {"item_id": self.ids[item], "start": start + end - size, "end": start + end, "edits": edits}
            found[item, start + end] = min(found.get((item, start + end), leak), leak, key=lambda x: x["edits"])
        return [found[key] for key in sorted(found)]


@lru_cache(maxsize=4)
def _index(items: tuple[tuple[int, str], ...], q: int, edit_rate: float) -> ItemIndex:
    return ItemIndex(items, q, edit_rate)


def _leaks(text: Column, items: tuple[tuple[int, str], ...], q: int, edit_rate: float) -> Column:
    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        index = _index(items, q, edit_rate)
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
        return pa.array([index.leaks(text.as_py() or "") for text in texts], pa.list_(kind))

    return find.asNondeterministic()(text)


def _blocks(benchmark: DataFrame, least_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") >= least_chars).toLocalIterator():
        if block and size + len(row["text"]) > INDEX_CHARS:
            yield tuple(block)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield tuple(block)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    q: int = Q,
    edit_rate: float = EDIT_RATE,
    carry: Sequence[str] | None = None,
    least_chars: int = Q,
) -> DataFrame:
    """``doc`` and its ``leaks``, an array of item_id, start, end and edits, for every row of ``docs``.

    ``benchmark`` has ``item_id, text``.  An item counts as leaked where at most
    ``edit_rate`` of its characters were changed, with A-Z in either case and any
    white space as a space.  Items under ``least_chars`` characters are too short to
    tell a leak from chance and are left out, as are NULL and empty ones; with a
    bound of 1 all others are searched.  A NULL text has no leaks, and long texts are
    searched whole.  ``doc`` holds the row as it was, whatever its columns are called, or
    only its columns ``carry``.
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("doc"), F.col(text_col).alias("text"))
    none = F.array().cast(LEAKS)
    blocks = _blocks(benchmark, max(least_chars, 1))
    block, following = next(blocks, None), next(blocks, None)
    if following is None:
        return rows.select("doc", (_leaks(F.col("text"), block, q, edit_rate) if block else none).alias("leaks"))
    # One pass for each block, so that no more than two are in memory however long the benchmark is.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    passes = []
    while block:
        leaks = rows.select("row", F.lit(len(passes)).alias("block"), _leaks(F.col("text"), block, q, edit_rate).alias("leaks"))
        passes.append(written(leaks.where(F.size("leaks") > 0), "block-leaks"))
        block, following = following, next(blocks, None)
    found = reduce(DataFrame.unionByName, passes).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("block", "leaks"))).alias("found")
    )
    return rows.join(found, "row", "left").select("doc", F.coalesce(F.flatten("found.leaks"), none).alias("leaks"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document: where it stands and how many characters differ."""
    docs, benchmark = read_texts(spark, base_dir, "documents"), read_texts(spark, base_dir, "benchmark")
    found = leaked_items(docs, benchmark, carry=["doc_id"])
    return found.select("doc.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
