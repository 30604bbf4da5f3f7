"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors that point the same way share one list of candidates, sorted once by the
highest score that any member of the cluster can reach with them: the product of
the norms and the cosine of the least possible angle.  Every member walks this
list and stops where that bound certifies that nothing better follows, so results
are exact however the clusters fall.

The work is dealt out in cells of at most :data:`ROWS` candidates and as many
anchors.  A cell reports the best few rows for each request, and these are ranked
across cells.  A first walk finds each anchor's positives, whose scores then tell
the second walk where to look for negatives.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxflow.llm.columns import written

# Most candidates, and most anchors, of a cell on average.
ROWS = 1 << 16
# Members of a cluster that walk together, and the candidates that they look at first.
MEMBERS, FIRST_LOOK, LONGEST_LOOK = 128, 64, 4096

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor_id bigint, request bigint, other_id bigint, score bigint"


def _matrix(table: pa.Table, width: int, scale: int) -> np.ndarray:
    flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.astype(np.float64)).reshape(table.num_rows, width)


def _one_per_id(table: pa.Table, vectors: np.ndarray) -> np.ndarray:
    """Row numbers that keep one row of each id, the one with the least label and vector."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    return order[np.unique(ids[order], return_index=True)[1]]


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _clusters(unit: np.ndarray) -> np.ndarray:
    """A cluster number for each direction, from a few rounds of spherical k-means."""
    centres = unit[:: MEMBERS // 2]
    for _ in range(4):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = _unit(sums)[0]
    return nearest


def _shared_list(members: np.ndarray, candidates: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates in falling order of the bound on their score with a member of norm 1, and the bounds."""
    centre = _unit(members.sum(axis=0)[None])[0][0]
    spread = np.arccos(np.clip(members @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre, -1, 1))
    bounds = norms * np.cos(np.maximum(angles - spread, 0))
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


def _walk(anchors: dict, candidates: dict, low: np.ndarray, high: np.ndarray, owner: np.ndarray, same: bool, most: int):
    """The best ``most`` candidates of each request (``owner``, ``low`` to ``high``): request, id, score."""
    unit, norms = _unit(anchors["v"])
    other_unit, other_norms = _unit(candidates["v"])
    cluster = _clusters(unit)
    for number in np.unique(cluster):
        everyone = np.flatnonzero(cluster == number)
        order, bounds = _shared_list(unit[everyone], other_unit, other_norms)
        for at in range(0, len(everyone), MEMBERS):
            asked = np.flatnonzero(np.isin(owner, everyone[at : at + MEMBERS]))
            scores = np.full((len(asked), most), LOWEST)
            ids = np.full((len(asked), most), HIGHEST)
            start, look = 0, FIRST_LOOK
            while start < len(order):
                # The margin covers rounding in the bound; scores themselves are exact.
                reach = norms[owner[asked]] * bounds[start]
                still = np.flatnonzero(reach + 1e-6 * np.abs(reach) + 1 >= np.maximum(low[asked], scores[:, -1]).astype(np.float64))
                if not len(still):
                    break
                seen = order[start : start + look]
                start, look = start + look, min(2 * look, LONGEST_LOOK)
                live, row = np.unique(owner[asked[still]], return_inverse=True)
                new = (anchors["v"][live] @ candidates["v"][seen].T).astype(np.int64)[row]
                who, last, last_id = owner[asked[still]], scores[still, -1:], ids[still, -1:]
                fits = (anchors["label"][who][:, None] == candidates["label"][seen]) == same
                fits &= anchors["id"][who][:, None] != candidates["id"][seen]
                fits &= (new >= low[asked[still]][:, None]) & (new <= high[asked[still]][:, None])
                fits &= (new > last) | ((new == last) & (candidates["id"][seen] < last_id))
                r, c = np.nonzero(fits)
                all_r = np.concatenate([np.repeat(np.arange(len(still)), most), r])
                all_s = np.concatenate([scores[still].ravel(), new[r, c]])
                all_i = np.concatenate([ids[still].ravel(), candidates["id"][seen[c]]])
                best = np.lexsort((all_i, -1 - all_s, all_r))
                firsts = np.searchsorted(all_r[best], np.arange(len(still)))
                keep = best[firsts[:, None] + np.arange(most)]
                scores[still], ids[still] = all_s[keep], all_i[keep]
            r, c = np.nonzero(scores > LOWEST)
            yield asked[r], ids[r, c], scores[r, c]


def _search(candidates: DataFrame, requests: DataFrame, cells: tuple[int, int], same: bool, most: int, scale: int, percent: tuple[int, int]) -> DataFrame:
    """The best ``most`` rows for every request: ``anchor_id, request, other_id, score, rank``.

    A request asks for scores between two percentages of ``score``, or for any if that is NULL.
    """
    across, down = cells

    def cell(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        width = key[1].as_py()
        found = []
        if rows.num_rows and asked.num_rows:
            sides = []
            for table in (rows, asked):
                vectors = _matrix(table, width, scale)
                one = _one_per_id(table, vectors)
                sides.append({"id": table["id"].to_numpy()[one], "label": table["label"].to_numpy()[one], "v": vectors[one]})
            wanted = asked["wanted"].combine_chunks().take(pa.array(one))
            owner = np.repeat(np.arange(len(one)), wanted.value_lengths().to_numpy())
            request, score = (wanted.flatten().field(name) for name in ("request", "score"))
            request, any_score = request.to_numpy(), score.is_null().to_numpy(zero_copy_only=False)
            score = score.fill_null(0).to_numpy()
            low = np.where(any_score, LOWEST, -(-percent[0] * score // 100))
            high = np.where(any_score, HIGHEST, percent[1] * score // 100)
            for r, ids, scores in _walk(sides[1], sides[0], low, high, owner, same, most):
                found.append(pa.table([sides[1]["id"][owner[r]], request[r], ids, scores], names=["anchor_id", "request", "other_id", "score"]))
        return pa.concat_tables(found) if found else pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "request", "other_id", "score")})

    place = F.pmod(F.xxhash64("id"), F.lit(across))
    group = F.pmod(F.xxhash64("id"), F.lit(down))
    width = F.size("v").alias("width")
    left = candidates.select("*", width, F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("g")).withColumn("cell", place * down + F.col("g"))
    # Columns of their own, as both sides may stem from the same table.
    right = requests.toDF(*requests.columns).select("*", width, F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("p")).withColumn("cell", F.col("p") * down + group)
    best = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "other_id")
    return (
        left.drop("g").groupBy("cell", "width").cogroup(right.drop("p").groupBy("cell", "width"))
        .applyInArrow(cell, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every anchor and positive, the best rows of another label with a score close below the positive's.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down; higher scores come first, ties by smaller id.  An
    anchor's positives are its best ``positives`` other rows of its label.  A
    negative's score lies between the two percentages of the positive's.

    Rows with a NULL id, label or vector or with a component that is NULL or not
    finite take no part.  Rows that repeat an id count as one, the one with the least
    label and vector.  Only vectors of equal length are compared.  Scores are exact
    while the norms of two scaled vectors multiply to less than 2**53.  Anchors with
    no positive or no fitting negative have no row; an empty table gives none.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    valid = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"), is_anchor.alias("is_anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", bad))
    rows, asking = vectors.select(F.count("*"), F.count_if(is_anchor)).first()
    at_least = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = max(ceil(rows / ROWS), at_least), max(ceil(asking / ROWS), 1)
    candidates, anchors = valid.drop("is_anchor"), valid.where("is_anchor").drop("is_anchor")

    anything = F.array(F.struct(F.lit(0).cast("bigint").alias("request"), F.lit(None).cast("bigint").alias("score")))
    alike = written(_search(candidates, anchors.withColumn("wanted", anything), cells, True, positives, scale, percent), "positives")
    wanted = alike.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("request"), "score")).alias("wanted")
    )
    unlike = _search(candidates, anchors.join(wanted, "id"), cells, False, negatives, scale, percent)
    return unlike.join(
        alike.select("anchor_id", F.col("other_id").alias("request"), F.col("score").alias("positive_score")), ["anchor_id", "request"]
    ).select(
        "anchor_id",
        F.col("request").alias("positive_id"),
        "rank",
        F.col("other_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
