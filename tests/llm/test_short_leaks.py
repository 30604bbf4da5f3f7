import random
import time

from paxflow.llm.decontamination import Q, ItemIndex, leaked_items

LETTERS = "abcdefghijklmnopqrstuvwxyz "


def edited(rnd, text, edits):
    """``text`` with characters replaced, lost or added at ``edits`` places apart from each other."""
    places = sorted(rnd.sample(range(1, len(text) - 1), edits), reverse=True)
    for at in places:
        text = text[:at] + rnd.choice(["", "#", "#" + text[at]]) + text[at + 1 :]
    return text


def test_items_of_every_length_have_their_full_budget():
    rnd = random.Random(8)
    for length in range(5, 61):
        items = [(i, "".join(rnd.choice(LETTERS) for _ in range(length - 2)).join("qz")) for i in range(12)]
        index = ItemIndex(items, Q, 0.08)
        for i, item in items:
            text = "".join(rnd.choice("0123456789") for _ in range(80))
            passage = text[:37] + edited(rnd, item, int(0.08 * length)) + text[37:]
            assert i in {leak["item_id"] for leak in index.leaks(passage)}, (length, item, passage)


def test_runs_of_one_character_cost_little():
    """Made-up indented code against long runs of spaces."""
    rnd = random.Random(9)
    code = [(i, "\n".join(" " * rnd.choice([12, 16, 24]) + f"value_{i}_{j} = step({j})" for j in range(8))) for i in range(160)]
    index = ItemIndex(code, Q, 0.08)
    began = time.process_time()
    assert index.leaks(" " * 50 + "x") == [] and index.leaks(" " * 100_000) == []
    assert time.process_time() - began < 1
    assert (7, 0) in {(leak["item_id"], leak["edits"]) for leak in index.leaks(" " * 500 + code[7][1] + "\n")}
    assert ItemIndex([(1, "-" * 40)], Q, 0.08).leaks("see " + "-" * 39 + " here")[0]["item_id"] == 1


def test_very_short_items_on_request(spark):
    docs = spark.createDataFrame([(1, "the answer is b7 here"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "B7"), (6, ""), (7, None)], "item_id bigint, text string")
    find = lambda **bound: {r.doc.doc_id: [x.item_id for x in r.leaks] for r in leaked_items(docs, items, **bound).collect()}
    assert find() == {1: [], 2: []} and find(least_chars=1) == {1: [5], 2: []}
