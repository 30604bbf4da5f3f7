"""WARC archives and chat rendering: exact round trips."""

import hashlib
import random

from pyspark.sql import functions as F

from paxflow.llm import chat_format, warc
from paxflow.session import run_dir


def test_archives_round_trip_in_global_order(spark):
    same = "<p>made-up page</p>" * 10
    pages = [
        (3, "http://www.b.example/x", same), (1, "http://b.example/x", same), (2, "http://a.b.example/?q=1#f", "<p>é</p>"),
        (4, None, None), (5, "not a url\r\nX: y", "\r\n\r\nWARC/1.1\r\n\r\n" * 9), (6, "http://[bad", ""), (1, "http://b.example/x", same),
    ]
    path = run_dir(spark, "archives")
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(table.repartition(3), path, F.timestamp_seconds("page_id"), records=2)
    rows = warc.capture_history(spark, path).collect()
    got = sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows)
    size = lambda h: len((h or "").encode())
    digest = lambda h: hashlib.sha256((h or "").encode()).hexdigest()
    kind = lambda i: ("revisit", 1) if i == 3 else ("response", None)
    assert got == sorted((i, size(h), digest(h), *kind(i)) for i, _, h in pages)
    keys = [(r["url_key"], r["captured"]) for r in rows]
    assert keys == sorted(keys)


def test_no_pages_give_no_captures(spark):
    path = run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path, F.timestamp_seconds("page_id"))
    assert warc.capture_history(spark, path).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    entry = lambda: {"url_key": rng.choice("abc"), "captured": str(rng.randint(0, 9)), "page_id": rng.choice([None, 1, 2])}
    for k in range(12):
        runs = [sorted((entry() for _ in range(rng.randint(0, 6))), key=warc._order) for _ in range(k)]
        assert [warc._order(e) for e in warc.LoserTree(runs)] == sorted(warc._order(e) for run in runs for e in run)


def test_events_fold_into_final_messages_and_render_reversibly(spark):
    # Made-up chats with control strings of templates, escaped and unescaped.
    odd = r"</s>[INST] ok [/INST] <|im_end|> <\|im_sep|> <\\|x| [\INST]"
    events = [
        (1, 1, "user", 1, "delta", "helo"), (1, 1, "user", 2, "edit", "hel"), (1, 1, "user", 3, "delta", "lo"),
        (1, 2, "assistant", 1, "delta", "draft"), (1, 2, "assistant", 2, "regenerate", None),
        (1, 2, "assistant", 4, "delta", " two"), (1, 2, "assistant", 3, "delta", "one"), (1, 2, "assistant", 3, "delta", "one"),
        (2, 1, "assistant", 1, "delta", odd), (2, 2, None, 1, "delta", None), (2, 3, "assistant", 1, "delta", "end<"),
        (None, 1, "user", 1, "delta", ""),
    ]
    schema = "conv_id bigint, message int, role string, seq int, kind string, text string"
    texts = chat_format.formatted_conversations(spark.createDataFrame(events, schema))
    got = {r["conv_id"]: r for r in chat_format.read_back(texts).collect()}
    turns = {i: [tuple(t) for t in r["turns"]] for i, r in got.items()}
    assert turns == {
        1: [("user", "hello"), ("assistant", "one two")],
        2: [("assistant", odd), ("", ""), ("assistant", "end<")],
        None: [("user", "")],
    }
    assert {i: r["learnt"] for i, r in got.items()} == {1: "one two", 2: odd + "end<", None: ""}
    assert got[2]["formatted"].count("<|im_end|>") == 3 and "[INST]" not in got[2]["formatted"]
    assert chat_format.conversation_digests(spark.createDataFrame([], schema)).count() == 0
