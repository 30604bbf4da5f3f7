"""Find personal data in texts: by patterns with checks, and by a tagger that learnt from them.

One pass over the texts finds what patterns name, and cuts out the surroundings
of every word with a digit or an at sign.  A conditional random field is trained
on a small labelled table of such surroundings and then tags all of them, which
adds personal data written in ways that no pattern foresees.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts, written
from paxflow.llm.crf import Tagger

KINDS = ("email", "ip", "card", "phone")
# Possessive runs that start where digits start: linear time on long runs, same matches.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKED = re.compile(r"[0-9@]")
CLOSE = re.compile(r"[\x20\x09-\x0D]")

# Words of context on either side of a marked word, and the characters they are sought in.
CONTEXT, REACH = 3, 120

SPANS = "array<struct<kind:int,start:int,end:int>>"
FOUND = f"struct<spans:{SPANS},windows:array<struct<start:int,text:string>>>"


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a string can be personal data of a kind, whatever found it."""
    if KINDS[kind] == "email":
        return "@" in text
    if KINDS[kind] == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    digits = _digits(text)
    if KINDS[kind] == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int, int]]:
    """Addresses sought from their at signs, so that long runs of letters cost nothing."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            done = domain.end()
            found.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each match that passes its kind's check, by kind and start."""
    if not MARKED.search(text):
        return []
    found = _emails(text)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def _windows(text: str) -> list[tuple[int, str]]:
    """Where marked words with their neighbours stand, overlapping ones as one."""
    cuts: list[list[int]] = []
    mark = MARKED.search(text)
    while mark:
        start = mark.start()
        floor = cuts[-1][2] if cuts else 0
        while start > floor and not CLOSE.match(text, start - 1):
            start -= 1
        space = CLOSE.search(text, mark.end())
        end = space.start() if space else len(text)
        before = [m.start() for m in WORD.finditer(text, max(0, start - REACH), start)][-CONTEXT:]
        after = [m.end() for m in WORD.finditer(text, end, min(len(text), end + REACH))][:CONTEXT]
        first, last = min([start, *before]), max([end, *after])
        if cuts and first <= cuts[-1][1]:
            cuts[-1][1:] = [last, end]
        else:
            cuts.append([first, last, end])
        mark = MARKED.search(text, end)
    return [(a, text[a:b]) for a, b, _ in cuts]


def _scan(text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            t = value.as_py() or ""
            spans = [{"kind": k, "start": a, "end": b} for k, a, b in pattern_spans(t)]
            rows.append({"spans": spans, "windows": [{"start": a, "text": w} for a, w in _windows(t)]})
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        window = pa.struct([("start", pa.int32()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("windows", pa.list_(window))]))

    return scan.asNondeterministic()(text)


def labelled_windows(found: DataFrame, rows: int = 2000) -> DataFrame:
    """A small labelled table, ``text, spans``: surroundings of marked words and what patterns name in them.

    At most ``rows`` windows, picked by hash; only the tagger's training depends on the bound.
    """
    windows = found.select("spans", F.explode("windows").alias("w"))
    inside = F.filter("spans", lambda s: (s["start"] >= F.col("w.start")) & (s["end"] <= F.col("w.start") + F.length("w.text")))
    moved = lambda s: F.struct(
        s["kind"].alias("kind"), (s["start"] - F.col("w.start")).alias("start"), (s["end"] - F.col("w.start")).alias("end")
    )
    return windows.select("w.text", F.transform(inside, moved).alias("spans")).orderBy(F.xxhash64("text"), "text").limit(rows)


def fit_tagger(labelled: Sequence) -> Tagger:
    """A tagger from rows with ``text`` and ``spans`` of kind, start and end; rows without text are left out."""
    sentences, labels = [], []
    for row in labelled:
        words = list(WORD.finditer(row["text"] or ""))[:200]
        kinds = [next((s["kind"] + 1 for s in row["spans"] or [] if s["start"] < m.end() and m.start() < s["end"]), 0) for m in words]
        sentences.append([m[0] for m in words])
        labels.append(kinds)
    return Tagger(len(KINDS) + 1).fit(sentences, labels)


def tagged_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
    """Runs of words with the same label, without surrounding punctuation, that pass their kind's check."""
    words = [list(WORD.finditer(text)) for text in texts]
    out = []
    for text, found, tags in zip(texts, words, tagger.tag([[m[0] for m in ms] for ms in words])):
        spans, i = [], 0
        while i < len(found):
            j = i + 1
            while j < len(found) and tags[j] == tags[i]:
                j += 1
            if tags[i]:
                a, b = found[i].start(), found[j - 1].end()
                a += len(text[a:b]) - len(text[a:b].lstrip(".,;:!?\"'<>[]"))
                b -= len(text[a:b]) - len(text[a:b].rstrip(".,;:!?\"'<>[]"))
                if valid(int(tags[i]) - 1, text[a:b]):
                    spans.append((int(tags[i]) - 1, a, b))
            i = j
        out.append(spans)
    return out


def _tagged(windows: Column, tagger: Tagger) -> Column:
    @F.arrow_udf(SPANS)
    def tag(lists: pa.Array) -> pa.Array:
        rows = [row or [] for row in lists.to_pylist()]
        spans = iter(tagged_spans(tagger, [w["text"] for row in rows for w in row]))
        moved = [
            [{"kind": k, "start": w["start"] + a, "end": w["start"] + b} for w in row for k, a, b in next(spans)] for row in rows
        ]
        return pa.array(moved, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))

    return tag(windows)


def personal_data(
    docs: DataFrame, labelled: DataFrame | None = None, text_col: str = "text", carry: Sequence[str] | None = None
) -> DataFrame:
    """``doc``, ``spans`` by patterns and ``added`` by the tagger, each an array of kind, start and end.

    ``labelled`` is a small table ``text, spans`` for the tagger, which the driver
    reads whole; without one it is :func:`labelled_windows` of the documents.  What
    overlaps a pattern's span isn't added.  A NULL text counts as empty.  ``doc``
    holds the row as it was, whatever its columns are called, or only its columns
    ``carry``.
    """
    found = written(
        docs.select(F.struct(*(carry or ["*"])).alias("doc"), _scan(F.col(text_col)).alias("f")).select("doc", "f.*"),
        "personal-data",
    )
    tagger = fit_tagger((labelled or labelled_windows(found)).collect())
    apart = lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return (
        found.withColumn("added", _tagged(F.col("windows"), tagger))
        .withColumn("added", F.filter("added", apart))
        .select("doc", "spans", "added")
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    show = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), show), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much personal data patterns find, and where all of it stands."""
    found = personal_data(read_texts(spark, base_dir, "documents"), carry=["doc_id"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc.doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("spans", "added")).alias("spans"),
    )
