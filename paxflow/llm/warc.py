"""Write web captures as WARC archives, read them back, and merge their indexes.

Spark's text writer makes the archives: a record ends with two line breaks, as a
line does with one, so archives can lie in any store Spark writes to and a lost
task leaves nothing half-written.  Reading an archive gives its index, a run of
captures sorted by URL key and time.  Runs are merged by ranges of that order,
each range by a loser tree over its runs, into one globally ordered history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts, written
from paxflow.operators.joins import broadcast_if_small
from paxflow.session import run_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("page_id", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
INDEX_DDL = (
    "url_key string, captured string, page_id bigint, archive string, offset bigint, length bigint, "
    "record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
)


def _record(url: Column, html: Column) -> Column:
    """One WARC record without its closing line breaks."""
    one_line = F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, html)).otherwise(http)
    field = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.concat(field("WARC-Profile", F.lit(PROFILE)), field("WARC-Refers-To", urn(F.col("refers_to"))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(F.col("refers_to").isNull(), F.lit("response")).otherwise(F.lit("revisit"))),
        field("WARC-Record-ID", urn(F.col("page_id"))),
        field("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", one_line),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(F.col("refers_to").isNull(), F.lit("")).otherwise(revisit),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )


def write_archives(pages: DataFrame, path: str, captured: Column, least_bytes: int = 100, records: int = 4000) -> None:
    """Writes one record per page to WARC files of up to ``records`` records under ``path``.

    ``pages`` has ``page_id, url, html``; ``captured`` gives each page's time.  Of
    pages with equal payloads of at least ``least_bytes`` bytes, those with the
    smallest ``page_id`` are written in full and the others as revisits of it.
    NULL html is an empty payload, a NULL url an empty one.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        F.coalesce(captured, F.timestamp_seconds(F.lit(0))).alias("captured"),
        F.octet_length(html).cast("bigint").alias("payload_bytes"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    repeated = written(
        captures.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
        .where("n > 1 and first is not null")
        .drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records_of = captures.join(broadcast_if_small(repeated), "digest", "left").withColumn("refers_to", refers_to)
    (
        records_of.select(_record(F.col("url"), F.col("html")).alias("value"))
        .write.option("lineSep", END)
        .option("maxRecordsPerFile", records)
        .text(path)
    )


def _url_key(url: str) -> str:
    """The URL with its host's parts in reverse, so that a site's captures lie together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_archive(name: str, content: bytes) -> list[dict]:
    """The index entries of an archive, sorted by URL key and time.

    Stored payloads are checked against their digests; a mismatch raises ValueError.
    """
    found, at = [], 0
    while at < len(content):
        head = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:head].decode().split("\r\n")[1:])
        block, size = head + 4, int(fields["Content-Length"])
        http = content.index(b"\r\n\r\n", block)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(memoryview(content)[http + 4 : block + size]).hexdigest() != digest:
            raise ValueError(f"damaged record at {at} in {name}")
        found.append(
            {
                "url_key": _url_key(fields["WARC-Target-URI"]),
                "captured": fields["WARC-Date"],
                "page_id": _page(fields["WARC-Record-ID"]),
                "archive": name,
                "offset": at,
                "length": block + size - at,
                "record_type": fields["WARC-Type"],
                "payload_bytes": int(content[block:http].rpartition(b": ")[2]) if revisit else block + size - http - 4,
                "payload_digest": digest,
                "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
            }
        )
        at = block + size + 4
    return sorted(found, key=_order)


def _order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured"], entry["page_id"] is not None, entry["page_id"] or 0


class LoserTree:
    """Merges sorted runs; each step replays one path from a leaf to the root."""

    def __init__(self, runs: list[list[dict]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.size = max(1, len(runs))
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes before run ``b``; ended runs and missing leaves go last."""
        x = self.heads[a] if a < len(self.heads) else None
        y = self.heads[b] if b < len(self.heads) else None
        if x is None or y is None:
            return y is None and (x is not None or a < b)
        return (_order(x), a) < (_order(y), b)

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._build(2 * node), self._build(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[dict]:
        while self.winner < len(self.heads) and (entry := self.heads[self.winner]) is not None:
            yield entry
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + self.size) // 2
            while node:
                if self._beats(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["path"], batch["content"]):
            yield pa.RecordBatch.from_pylist(parse_archive(name.as_py(), content.as_py()), INDEX)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[dict]] = {}
    for batch in batches:
        for entry in batch.to_pylist():
            runs.setdefault(entry["archive"], []).append(entry)
    # A shuffle may deliver the parts of a run in any order.
    merged, ready = LoserTree([sorted(run, key=_order) for run in runs.values()]), []
    for entry in merged:
        ready.append(entry)
        if len(ready) == 10_000:
            yield pa.RecordBatch.from_pylist(ready, INDEX)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, INDEX)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives under ``path``, globally ordered by URL key, time and page.

    Ranges are cut by all three, so captures of one much-visited URL spread over
    many ranges.  A task holds the index entries of one range, never payloads.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    index = written(archives.mapInArrow(_runs, INDEX_DDL), "capture-runs")
    return index.repartitionByRange("url_key", "captured", "page_id").mapInArrow(_merge, INDEX_DDL)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: size and digest of its payload, and how its capture was archived.

    The table has no capture times; pages are numbered as they were fetched, and
    a page's number stands for the second of its capture.
    """
    path = run_dir(spark, "archives")
    write_archives(read_texts(spark, base_dir, "pages"), path, F.timestamp_seconds("page_id"))
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset"
    )
