import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxflow.llm import hard_negatives
from paxflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score int"


def made_up_vectors():
    """Clusters of directions, copies, zero vectors, ragged lengths and unusable rows."""
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rnd.gauss(0, 0.2) for c in centres[i % 5]], rnd.randrange(3)) for i in range(400)]
    rows += [(i, [0.5, -0.25, 0.125, 0.0, 1.0, 1.0], i % 3) for i in range(400, 480)]
    rows += [(480, [0.0] * 6, 1), (490, [], 0), (491, [], 1), (492, [], 0), (500, [1.0, 2.0], 0), (501, [1.0, 2.1], 0), (502, [1.0, 1.9], 1)]
    rows += [(510, None, 1), (520, [1.0] * 6, None), (530, [float("nan")] + [1.0] * 5, 1), (540, [float("inf")] + [1.0] * 5, 1), (550, [None] + [1.0] * 5, 1)]
    return rows + [rows[0], rows[0], (None, [1.0] * 6, 1)]


def by_looking_at_all(rows):
    usable = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for a, (v, label) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in usable.items() if i != a and len(w) == len(v))
        for p_score, p in [(-s, i) for s, i in scores if usable[i][1] == label][:5]:
            fit = [(-s, i) for s, i in scores if usable[i][1] != label and 80 * p_score <= -100 * s <= 100 * p_score]
            out |= {(a, p, rank, n, p_score, score) for rank, (score, n) in enumerate(fit[:5], 1)}
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*row, "x", 1) for row in made_up_vectors()], SCHEMA)


@pytest.mark.parametrize("rows", [hard_negatives.ROWS, 7])
def test_equals_looking_at_all_pairs(vectors, monkeypatch, rows):
    """Whatever the size of the cells; components are read back as floats first."""
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    stored = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    found = [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == by_looking_at_all(stored)


def test_members_stop_before_the_end_of_the_list(monkeypatch):
    """Where directions differ, the bound ends the walk early: the rest of the list points nowhere here."""
    rnd = np.random.default_rng(1)
    v = np.floor(256 * np.repeat(np.eye(8), 2000, axis=0) + rnd.normal(0, 5, (16_000, 8)))
    rows = {"id": np.arange(16_000), "label": np.zeros(16_000, int), "v": v}
    asked = {name: column[::800] for name, column in rows.items()}
    full_list = hard_negatives._shared_list

    def short_list(*args):
        order, bounds = full_list(*args)
        return np.where(np.arange(16_000) < 9000, order, 10**9), bounds

    monkeypatch.setattr(hard_negatives, "_shared_list", short_list)
    n = len(asked["id"])
    low, high = np.full(n, hard_negatives.LOWEST), np.full(n, hard_negatives.HIGHEST)
    found = list(hard_negatives._walk(asked, rows, low, high, np.arange(n), True, 5))
    assert sum(len(scores) for _, _, scores in found) == 5 * n


def test_empty_table(vectors):
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
