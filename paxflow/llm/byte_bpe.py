"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks whose pre-tokens are found apart from
each other.  The split pattern never looks back, so where the pre-tokens of two
neighbouring chunks end at the same place they agree from there on: the text is
stitched at that place, and the pieces are encoded by many tasks.  Texts of one
chunk are encoded where they are.  A very long run of white space is one pre-token,
found without the pattern, which would exhaust its stack on it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters per chunk, and how far before a chunk's start its neighbour begins to read.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# Rows, and about how many bytes of text, that are encoded before their ids are packed.
SLICE_ROWS, SLICE_BYTES = 1000, 1 << 22
# White space that the split pattern is spared.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


class Codec:
    """Encodes and decodes by a vocabulary file of base64 tokens with their ranks.

    Only what is used is built: a worker that encodes holds no table for decoding.
    """

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.split = regex.compile(pattern)

    def _table(self) -> Iterator[tuple[bytes, int]]:
        return ((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, self.ranks.splitlines()))

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._table()}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=self.pattern, mergeable_ranks=dict(self._table()), special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The token ids as int32."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of the run belongs to what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            ids += [self._split_and_encode(text[at : run.start()]), np.array(self.encoding._encode_single_piece(text[run.start() : end]), np.int32)]
            at = end
        last = self._split_and_encode(text[at:])
        return np.concatenate([*ids, last]) if ids else last

    def _split_and_encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _ends(self, text: str, start: int) -> Iterator[int]:
        yield start
        for match in self.split.finditer(text, start):
            yield match.end()

    def stitches(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
        """Where a text can be cut, about every ``chunk`` characters, with 0 and its length."""
        places = [0]
        for cut in range(chunk, len(text), chunk):
            if cut <= places[-1]:
                continue
            # No pre-token runs from a character into the white space after it: a safe start for the left chunk.
            window = max(places[-1], cut - overlap)
            safe = regex.search(r"(?r)(?<=\S)(?=\s)", text, pos=window, endpos=cut)
            left, right = self._ends(text, safe.start() if safe else places[-1]), self._ends(text, cut)
            a, b = next(left), next(right)
            # White space before a word is split otherwise when the word is cut off.
            while a != b or (a < len(text) and text[a - 1].isspace() and not text[a].isspace()):
                if a <= b:
                    a = next(left)
                else:
                    b = next(right)
            if a == len(text):
                break
            if places[-1] < a:
                places.append(a)
        return [*places, len(text)]


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> Codec:
    return Codec(ranks, pattern)


def vocabulary(path: str) -> bytes:
    """The content of a rank file, which travels with the tasks: executors need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(text: Column, ranks: bytes, pattern: str) -> Column:
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        lists, at = [], 0
        while at < len(texts):
            # Slices of bounded size, so that a batch of long texts is never held in several forms at once.
            size = texts.slice(at, SLICE_ROWS).nbytes
            rows = max(1, min(SLICE_ROWS, SLICE_ROWS * SLICE_BYTES // max(size, 1)))
            parts = [codec.encode(text.as_py() or "") for text in texts.slice(at, rows)]
            offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts))))
            at += rows
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    # Without this Spark encodes anew for every expression that uses the ids.
    return encode.asNondeterministic()(text)


def _pieces(text: Column, ranks: bytes, pattern: str, chunk: int) -> Column:
    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        out = []
        for text in texts.to_pylist():
            places = codec.stitches(text, chunk)
            out.append([text[a:b] for a, b in zip(places, places[1:])])
        return pa.array(out, pa.list_(pa.string()))

    return pieces.asNondeterministic()(text)


def encoded(
    docs: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    pattern: str = PATTERN,
    chunk: int = CHUNK,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``doc`` and its token ``ids`` (``array<int>``) for every row of ``docs``.

    ``ranks`` is the :func:`vocabulary`.  A NULL or empty text has no tokens;
    strings that look like special tokens are ordinary text.  ``doc`` holds the
    row as it was, whatever its columns are called, or only its columns ``carry``.
    """
    rows = docs.select(F.struct(*(carry or ["*"])).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).select("doc", _encoded(F.col("text"), ranks, pattern).alias("ids"))
    pieces = (
        rows.where(F.length("text") > chunk)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("pieces", _pieces(F.col("text"), ranks, pattern, chunk))
        .select("row", "doc", F.posexplode("pieces").alias("at", "piece"))
        .withColumn("doc", F.when(F.col("at") == 0, F.col("doc")))
        .repartition("row", "at")
    )
    long = (
        pieces.select("row", "doc", "at", _encoded(F.col("piece"), ranks, pattern).alias("ids"))
        .groupBy("row")
        .agg(F.first("doc", True).alias("doc"), F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
        .select("doc", F.flatten("parts.ids").alias("ids"))
    )
    return short.unionByName(long)


def decoded(ids: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """The bytes that token ids stand for; NULL stays NULL."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        ids, places = lists.values.to_numpy(), lists.offsets.to_numpy()
        absent = lists.is_null().to_pylist()
        packed = []
        for at in range(0, len(lists), SLICE_ROWS):
            edges = places[at : at + SLICE_ROWS + 1]
            texts = [None if gone else codec.decode(ids[a:b]) for gone, a, b in zip(absent[at:], edges, edges[1:])]
            packed.append(pa.array(texts, pa.binary()))
        return pa.concat_arrays(packed) if packed else pa.array([], pa.binary())

    return decode(ids)


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and a digest of what they decode to."""
    ranks = vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encoded(read_texts(spark, base_dir, "documents"), ranks, carry=["doc_id"])
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
