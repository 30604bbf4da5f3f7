"""Remove lines that many documents share, keeping each in one document.

Long lines become (hash, document, position) rows, dealt out by ranges of hash
and document, so a line found in a third of all documents spreads over many
tasks.  Within its range each line's first occurrence per document is kept and
counted before anything is combined by line.  The result is a compressed bitmap
of dropped line numbers for each document that loses lines; texts are touched
only when the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import SPACES, let, read_texts, written
from paxflow.operators.joins import broadcast_if_small

BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _fold_case(line: Column) -> Column:
    """Lower-cases A-Z and keeps different texts different.

    The UTF-8 bytes are read as Latin-1, one character each.  Lower-casing then
    also moves some lead bytes, but to values that announce another number of
    continuation bytes, so no two valid texts meet.
    """
    return F.lower(F.decode(line.cast("binary"), "ISO-8859-1"))


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def dropped_line_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which lines each document loses: ``doc_id, text_id, dropped``.

    Lines are compared without surrounding white space and with A-Z lower-cased.
    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the largest ``doc_id`` that holds it, with all its
    repeats there.  ``dropped`` maps a word number to 64 bits: bit b of word w
    stands for line 64 * w + b.  Documents that lose nothing have no row.  Rows
    that share a ``doc_id`` count as one document; a NULL ``doc_id`` counts as
    none and loses lines that others hold.
    """
    lines = written(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("doc_id", _text_id(F.col("text")).alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .withColumn("line", F.btrim("line", F.lit(SPACES)))
        .where(F.length("line") >= min_chars)
        .withColumn("line", _fold_case(F.col("line")))
        # Two hashes with different seeds: 128 bits keep apart the lines of any corpus.
        .select("doc_id", "text_id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")),
        "long-lines",
    )
    firsts = (
        lines.select("h1", "h2", "doc_id", "pos")
        .repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "pos")
        .groupBy("h1", "h2", "doc_id")
        .agg(F.min("pos").alias("pos"))
    )
    repeated = written(
        firsts.groupBy("h1", "h2")
        .agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs"),
        "repeated-lines",
    )
    words = (
        lines.join(broadcast_if_small(repeated), ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_id", F.floor(F.col("pos") / BITS).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, pos % {BITS}))").alias("bits"))
    )
    return words.groupBy("doc_id", "text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc, n_lines, n_dropped, kept_text`` for every row of ``docs``.

    ``doc`` holds the row as it was, whatever its columns are called.  A NULL or
    empty text is one empty line and stays so.  See :func:`dropped_line_bitmaps`
    for which lines go.
    """
    bitmaps = written(dropped_line_bitmaps(docs, min_chars, min_docs, id_col, text_col), "dropped-lines")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("doc_id"),
        _text_id(F.col(text_col)).alias("text_id"),
    ).alias("rows")
    marks = broadcast_if_small(bitmaps).alias("marks")
    same = F.col("rows.doc_id").eqNullSafe(F.col("marks.doc_id")) & (F.col("rows.text_id") == F.col("marks.text_id"))
    text = F.col("doc").getField(text_col)

    def kept(lines: Column, dropped: Column) -> Column:
        def bit(i: Column) -> Column:
            word = F.coalesce(F.element_at(dropped, F.floor(i / BITS).cast("int")), F.lit(0).cast("bigint"))
            return F.getbit(word, i % BITS)

        return F.filter(lines, lambda _, i: bit(i) == 0)

    both = let(
        _lines(text),
        lambda lines: F.when(F.col("dropped").isNull(), F.struct(F.size(lines).alias("n"), F.lit(0).alias("gone"), F.array_join(lines, "\n").alias("kept")))
        .otherwise(
            let(
                kept(lines, F.col("dropped")),
                lambda left: F.struct(
                    F.size(lines).alias("n"), (F.size(lines) - F.size(left)).alias("gone"), F.array_join(left, "\n").alias("kept")
                ),
            )
        ),
    )
    return (
        rows.join(marks, same, "left")
        .select("doc", both.alias("r"))
        .select(
            "doc",
            F.col("r.n").cast("bigint").alias("n_lines"),
            F.col("r.gone").cast("bigint").alias("n_dropped"),
            F.col("r.kept").alias("kept_text"),
        )
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many it loses to other documents, and a digest of the rest."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
