import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paxflow.llm import repeated_passages
from paxflow.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id bigint, text string, owner string, bytes int, kept string"


def made_up_texts():
    """Passages around the least length, shared whole and in part, runs of one letter, copies, odd characters."""
    rnd = random.Random(5)
    own = lambda n: "".join(rnd.choice("abcdefgh ü\n") for _ in range(n))
    passage, other = own(900), own(500)
    texts = [None, "", "short", own(2000), own(399), passage, passage, passage[:380] + own(50)]
    texts += [own(300) + passage[i * 40 : i * 40 + 370 + 5 * i] + own(200) for i in range(14)]
    texts += [own(i * 7) + other + own(60) for i in range(40)]
    texts += ["x" * 5000, own(10) + "x" * 450 + own(10), "ab\0" * 300, own(100) + "\0" * 410, "\0" * 405 + own(3)]
    return texts + [own(700) * 2, own(500) + "é" * 199, "é" * 199 + "z" + own(500)]


def by_counting_all(texts):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if starts[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3])
def test_equals_counting_all_passages(spark, monkeypatch, crowd):
    """Whether or not stretches are cut shorter; one row is repeated, and one has no id."""
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = made_up_texts()
    texts.append(texts[3])
    ids = [None if i == 5 else i for i in range(len(texts) - 1)] + [3]
    rows = [(i, t, "x", 1, None) for i, t in zip(ids, texts)]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    got = Counter((r.doc.doc_id, r.n_bytes, sum(x.end - x.start for x in r.runs), len(r.runs), bytes(r.kept)) for r in found)
    assert got == Counter((i, *row) for i, row in zip(ids, by_counting_all(texts)))


def test_parts_of_long_texts_cover_every_passage(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", 1 << 11)
    rnd = random.Random(2)
    texts = [rnd.randbytes(n) for n in (9000, 400, 399, 2047, 2048, 1700, 0, 1000)]
    ids = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts, pa.binary())], names=["id", "text_id", "bytes"])
    starts = Counter()
    for out in repeated_passages._choose(iter([batch])):
        for row in out.to_pylist():
            starts.update((row["id"], row["start"] + i) for i in range(row["more"] + 1))
    assert starts == Counter((i, s) for i, t in enumerate(texts) for s in range(len(t) - 399))


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
