"""Remove passages of text that stand elsewhere in the corpus too, byte for byte.

A suffix array of all texts would bring equal passages together, and this module
sorts suffixes the way such arrays are built when they exceed memory: by
induction.  Some positions are chosen by content, so that equal passages choose
the same ones.  Their suffixes are sorted first, with the length of the prefix
that neighbours share.  Each sorted list then yields the next: one byte further
to the left, sorting by that byte and keeping the order within it sorts the longer
suffixes, and the shared prefixes follow from those before.  A passage is
repeated where a suffix shares :data:`LENGTH` bytes with its neighbour.

Spark's sorts and aggregations are the queues on disk.  Only stretches whose
chosen position has an equal elsewhere take part, equal stretches only once, and
tasks sort them in batches.  Where very many different stretches share a chosen
position, they are cut into shorter ones with longer parts in common, which the
same procedure then sorts apart, so that no task gets a large group.

Texts of any length are cut into parts of bounded size that overlap, so nothing
is lost between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paxflow.llm.columns import read_texts, written

# Bytes that must be equal, and those of them that choose a position.
LENGTH, CORE = 400, 128
# Bytes that are searched at once.
PART = 1 << 22
# Different stretches with a common position that one task may get, and how far apart
# the passages of a shorter stretch may start.
CROWD, STEP = 250, 16
# Stretches that are sorted together.
BATCH = 20_000

# What tells texts apart: an id and a hash of the text.
OWNER = ("id", "text_id")
# A stretch: where it starts in its text, how many passages follow the first, how far the
# chosen position is from the start, and hashes of the bytes there and of the whole stretch.
PIECE = ("start", "more", "before", "name", "whole")
REPEATED = "name bigint, whole bigint, first bigint, last bigint"


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring keys."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(keys) - width + 1], ahead[width - 1 : len(keys)])


class _Chooser:
    """Chooses positions in texts by a hash of the bytes that follow them."""

    def __init__(self):
        factor = 0x9E3779B97F4A7C15
        self.codes = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = np.cumprod(np.full(PART, factor, np.uint64))
        self.inverses = np.cumprod(np.full(PART, pow(factor, -1, 1 << 64), np.uint64))

    def stretches(self, data: bytes, ends: np.ndarray) -> list[np.ndarray]:
        """Runs of passages that choose the same position: text, first start, last start, position, hash there.

        ``data`` holds several texts end to end; passages do not cross their ``ends``.
        """
        n = len(data)
        if n < LENGTH:
            return [np.zeros(0, np.int64)] * 5
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[np.frombuffer(data, np.uint8)] * self.powers[:n], out=sums[1:])
        names = (sums[CORE:] - sums[:-CORE]) * self.inverses[: n - CORE + 1]
        names = (names ^ (names >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        # The leftmost of the positions with the least hash: the low bits hold the place.
        low = np.uint64(PART - 1)
        chosen = (_least((names & ~low) | np.arange(len(names), dtype=np.uint64), LENGTH - CORE + 1) & low).astype(np.int64)
        starts = np.arange(len(chosen))
        text = np.searchsorted(ends, starts, side="right")
        within = starts + LENGTH <= ends[text]
        starts, text, chosen = starts[within], text[within], chosen[within]
        new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(text, prepend=-1))
        last = np.append(new[1:], len(starts))[: len(new)] - 1
        return [text[new], starts[new], starts[last], chosen[new], names[chosen[new]].view(np.int64)]


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chooser = _Chooser()

    def searched(parts: list[tuple[int, int, bytes]], owners: list[pa.Array]) -> pa.RecordBatch:
        data = b"".join(part for _, _, part in parts)
        ends = np.cumsum([len(part) for _, _, part in parts])
        text, first, last, chosen, names = chooser.stretches(data, ends)
        hashes = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())]
        row, offset = (np.array([part[i] for part in parts], np.int64) for i in (0, 1))
        begins = ends - [len(part) for _, _, part in parts]
        columns = [first - begins[text] + offset[text], last - first, chosen - first, names, np.array(hashes, np.uint64).view(np.int64)]
        owner = [column.take(pa.array(row[text])) for column in owners]
        return pa.RecordBatch.from_arrays([*owner, *map(pa.array, columns)], names=[*OWNER, *PIECE])

    for batch in batches:
        owners, parts, size = [batch.column(name) for name in OWNER], [], 0
        for row, text in enumerate(batch.column("bytes")):
            whole = text.as_buffer()
            for at in range(0, max(len(whole) - LENGTH + 1, 0), PART - LENGTH):
                part = whole[at : at + PART - 1].to_pybytes()
                if size + len(part) >= PART:
                    yield searched(parts, owners)
                    parts, size = [], 0
                parts.append((row, at, part))
                size += len(part)
        if parts:
            yield searched(parts, owners)


def repeated_starts(texts: list[bytes], before: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last passage of each stretch that another stretch holds too; -1 if there is none.

    A stretch holds the passages that start at its bytes 0 to ``more``, and its chosen
    position at byte ``before``.  Equal passages start equally far before it.
    """
    n, reach = len(texts), int(before.max())
    # No UTF-8 text holds the byte 255, so what is missing differs from all text.
    after = np.full((n, LENGTH), 255, np.uint8)
    ahead = np.zeros((n, reach), np.uint8)
    for i, (text, b) in enumerate(zip(texts, before.tolist())):
        right = np.frombuffer(text, np.uint8)[b : b + LENGTH]
        after[i, : len(right)] = right
        ahead[i, :b] = np.frombuffer(text, np.uint8)[:b][::-1]
    order = np.argsort(after.view(f"S{LENGTH}").ravel(), kind="stable")
    differ = after[order[1:]] != after[order[:-1]]
    shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH))
    first, last = np.full(n, -1), np.full(n, -1)
    for distance in range(reach + 1):
        if distance:
            byte = ahead[order, distance - 1]
            place = np.flatnonzero(before[order] >= distance)
            place = place[np.argsort(byte[place], kind="stable")]
            # Neighbours with the same new byte share one byte more than all between them did.
            pairs = np.column_stack([place[:-1], place[1:]]) + 1
            least = np.minimum.reduceat(np.append(shared, 0), pairs.ravel())[::2] if len(pairs) else shared[:0]
            shared = np.append(0, np.where(byte[place[1:]] == byte[place[:-1]], least + 1, 0))[: len(place)]
            order = order[place]
        same = np.flatnonzero(shared >= LENGTH)
        found = order[np.union1d(same, same - 1)]
        found = found[before[found] - distance <= more[found]]
        first[found] = before[found] - distance
        last[found] = np.maximum(last[found], before[found] - distance)
    return first, last


def _sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts stretches in batches that end where the name changes; rows come sorted by name."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        before, more = rows["before"].to_numpy(), rows["more"].to_numpy()
        first, last = repeated_starts(rows["bytes"].to_pylist(), before, more)
        hit = np.flatnonzero(first >= 0)
        columns = [rows["name"].to_numpy()[hit], rows["whole"].to_numpy()[hit], first[hit], last[hit]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["name", "whole", "first", "last"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        if len(waiting) >= BATCH:
            names = waiting["name"].to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            if cut:
                yield found(waiting[:cut])
                waiting = waiting[cut:]
    if waiting is not None and len(waiting):
        yield found(waiting)


def _passage_bytes(text: Column, start: Column, more: Column) -> Column:
    return F.substr(text, (start + 1).cast("int"), (more + LENGTH).cast("int"))


def _shorter(stretches: DataFrame, step: int) -> DataFrame:
    """Cuts stretches into runs of at most ``step`` passages, named by the bytes that all of a run's passages share."""
    band = F.col("band")
    least, most = F.greatest(F.col("before") - F.col("more"), band * step), F.least("before", band * step + step - 1)
    common = F.substr("bytes", (F.col("before") - band * step + 1).cast("int"), F.lit(LENGTH - step + 1))
    bands = F.sequence(F.floor((F.col("before") - F.col("more")) / step), F.floor(F.col("before") / step))
    cut = _passage_bytes(F.col("bytes"), F.col("start"), F.col("more"))
    return (
        stretches.select("id", "text_id", "bytes", "before", "more", "name", F.explode(bands).alias("band"))
        .select("*", (F.col("before") - most).alias("start"), (most - least).alias("fewer"), most.alias("ahead"), common.alias("common"))
        .select(*OWNER, "start", F.col("fewer").alias("more"), F.col("ahead").alias("before"), F.xxhash64("name", "band", "common").alias("name"), "bytes")
        .select(*OWNER, *PIECE[:4], F.xxhash64(cut).alias("whole"))
    )


def _same_owner(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["text_id"] == right["text_id"])


def _repeated(pieces: DataFrame, texts: DataFrame, step: int) -> DataFrame:
    """``id, text_id, first, last``: passages of ``pieces`` that stand elsewhere too start from ``first`` to ``last``.

    Between the two the passages overlap at the chosen position, so all bytes are
    repeated.  Tables are written between a join and an aggregation by name, so that
    Spark can split the rows of a common name.
    """
    pieces = written(pieces, "stretches")
    names = written(pieces.groupBy("name").count().where("count > 1"), "shared-names")
    sharing = written(pieces.join(names, "name", "left_semi"), "sharing-stretches")
    place = F.struct(*OWNER, "start").alias("place")
    different = written(
        sharing.groupBy("name", "whole", "more", "before").agg(F.count("*").alias("copies"), F.min(place).alias("place")),
        "different-stretches",
    )
    crowds = written(different.groupBy("name").agg(F.count("*").alias("crowd")).where("crowd > 1"), "crowds")
    sources = different.join(crowds, "name").select("name", "whole", "more", "before", "crowd", "place.*")
    cut = _passage_bytes(F.col("bytes"), F.col("start"), F.col("more"))
    open_ones = written(
        texts.join(sources, _same_owner(texts, sources)).select("name", "whole", "more", "before", "crowd", cut.alias("bytes")), "open-stretches"
    )

    copied = different.where("copies > 1").select("name", "whole", F.lit(0).cast("bigint").alias("first"), F.col("more").alias("last"))
    few = open_ones.where(F.col("crowd") <= CROWD).drop("crowd")
    found = copied.unionByName(few.repartition("name").sortWithinPartitions("name").mapInArrow(_sort_stretches, REPEATED))
    crowded = open_ones.where(F.col("crowd") > CROWD).withColumns({"id": F.col("name"), "text_id": F.col("whole")})
    if not crowded.isEmpty():
        shorter = _repeated(_shorter(crowded, step), crowded.select(*OWNER, "bytes"), 1)
        found = found.unionByName(shorter.toDF("name", "whole", "first", "last"))
    verdicts = found.groupBy("name", "whole").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return sharing.join(written(verdicts, "repeated-stretches"), ["name", "whole"]).select(
        *OWNER, (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )


def _runs(firsts: pd.Series) -> pd.Series:
    """The removed runs of each text, overlapping and touching ones joined: start and length."""

    def joined(spans) -> list[dict]:
        runs = []
        for start, end in sorted((int(s["first"]), int(s["last"]) + LENGTH) for s in spans):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
        return [{"start": a, "end": b} for a, b in runs]

    return firsts.map(joined)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, n_bytes, runs, kept`` for every row of ``docs``: its text without repeated passages.

    Texts are compared as UTF-8 bytes; NULL counts as empty.  Every byte goes that
    lies in a string of :data:`LENGTH` bytes which also starts anywhere else, in the
    same text or another, so no copy stays.  ``runs`` lists the removed runs (``start``,
    ``end``), and ``kept`` holds the remaining bytes, which may begin or end inside a
    character.  ``doc`` holds the row as it was.  Repeated rows are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_id"), text.cast("binary").alias("bytes")
    )
    texts = rows.drop("doc").where(F.length("bytes") >= LENGTH)
    schema = StructType([texts.schema["id"], *[StructField(name, LongType()) for name in ("text_id", *PIECE)]])
    spans = _repeated(texts.mapInArrow(_choose, schema), texts, STEP)
    runs = F.pandas_udf(_runs, "array<struct<start: bigint, end: bigint>>")
    marked = written(
        spans.groupBy(*OWNER).agg(F.collect_set(F.struct("first", "last")).alias("spans")).select(*OWNER, runs("spans").alias("runs")), "removed-runs"
    )
    data = F.col("bytes")
    # The bytes between the runs; read as Latin-1, any bytes can be joined as text.
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.col("runs.end"))
    ends = F.concat(F.col("runs.start"), F.array(F.length(data).cast("bigint")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.decode(F.substr(data, (a + 1).cast("int"), (b - a).cast("int")), "ISO-8859-1"))
    kept = F.when(F.size("runs") == 0, data).otherwise(F.encode(F.array_join(pieces, ""), "ISO-8859-1"))
    return (
        rows.join(marked, _same_owner(rows, marked), "left")
        .withColumn("runs", F.coalesce("runs", F.array().cast("array<struct<start: bigint, end: bigint>>")))
        .select("doc", F.length(data).cast("bigint").alias("n_bytes"), "runs", kept.alias("kept"))
    )


def passage_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them are repeated elsewhere, in how many runs, and a digest of the rest."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return drop_repeated_passages(docs).select(
        "doc.doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
