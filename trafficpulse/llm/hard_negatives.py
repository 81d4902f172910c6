"""Hard negatives: for an anchor and one of its positives, close rows of another label.

Anchors are joined by a minimum spanning tree.  A candidate's score at an anchor differs from that
at the anchor's parent by at most the edge's length times the candidate's norm, so the scores at
the parent bound those at the child, and only candidates whose bounds reach into the window that
is searched are scored again.

Anchors and candidates meet block by block: each task holds one block of either, and keeps only
the few best per anchor.  Every anchor is compared with every row, so the work grows with the
number of anchors times that of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.llm.storage import cut_lineage
from trafficpulse.llm.vectors import as_matrix

_NEGATIVES = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
              "positive_score bigint, negative_score bigint")
Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of each point in a minimum spanning tree (-1: the root, point 0), and its distance."""
    count = len(points)
    parent, length = np.full(count, -1), np.full(count, np.inf)
    squares, open_ = (points ** 2).sum(axis=1), np.ones(count, dtype=bool)
    at = 0
    for _ in range(count - 1):
        open_[at] = False
        gap = np.sqrt(np.maximum(0, squares + squares[at] - 2 * (points @ points[at])))
        closer = open_ & (gap < length)
        parent[closer], length[closer] = at, gap[closer]
        at = int(np.where(open_, length, np.inf).argmin())
    # Squares of close points cancel out, so measure the edges themselves anew.
    length[1:] = np.linalg.norm(points[1:] - points[parent[1:]], axis=1)
    return parent, length


def _heavy_last(parent: np.ndarray) -> Iterator[int]:
    """Every point after its parent, the largest subtree last, so few parents wait for a child."""
    children: list[list[int]] = [[] for _ in parent]
    for child, above in enumerate(parent):
        if above >= 0:
            children[above].append(child)
    order = [0]
    for at in order:
        order += children[at]
    size = np.ones(len(parent), dtype=np.int64)
    for at in reversed(order[1:]):
        size[parent[at]] += size[at]
    stack = [0]
    while stack:
        at = stack.pop()
        yield at
        stack += sorted(children[at], key=lambda c: -size[c])


def scores_along_tree(anchors: np.ndarray, rows: np.ndarray, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates whose score matters, and their exact scores.

    ``wanted(anchor, low, high)`` says which candidates to score, from bounds of their scores.
    """
    parent, length = spanning_tree(anchors)
    norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
    waiting = np.bincount(parent[parent >= 0], minlength=len(anchors))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at in _heavy_last(parent):
        above = int(parent[at])
        if above < 0:
            low = high = rows @ anchors[at]
            chosen = np.flatnonzero(wanted(at, low, high))
        else:
            low, high = bounds[above]
            waiting[above] -= 1
            if not waiting[above]:
                del bounds[above]
            reach = length[at] * norms
            low, high = low - reach, high + reach
            chosen = np.flatnonzero(wanted(at, low, high))
            if 4 * len(chosen) > len(rows):            # copying so many rows costs more than scoring all
                low = high = rows @ anchors[at]
            else:
                low[chosen] = high[chosen] = rows[chosen] @ anchors[at]
        if waiting[at]:
            bounds[at] = low, high
        yield at, chosen, low[chosen]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(scores) > 4 * count:                        # sort only what can be among them
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _split(frame: pd.DataFrame, scale: int):
    """Anchors and candidates of a group; their vectors as whole numbers."""
    asking, rows = frame[frame["is_anchor"]], frame[~frame["is_anchor"]]
    if not len(asking) or not len(rows):
        return None
    return (asking, np.floor(as_matrix(asking["vec"]) * scale), rows["label"].to_numpy(), rows["id"].to_numpy(),
            np.floor(as_matrix(rows["vec"]) * scale))


def _find_positives(count: int, scale: int):
    """Group function: the best ``count`` rows for each anchor; all rows have the same label."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "id": [], "score": []}, dtype="int64")]
        if (parts := _split(frame, scale)) is not None:
            asking, anchors, _, ids, rows = parts
            own = asking["id"].to_numpy()

            def may_be_best(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                if len(low) <= count + 1:              # one of them may be the anchor itself
                    return np.ones(len(low), dtype=bool)
                return high >= np.partition(low, len(low) - count - 1)[len(low) - count - 1]

            for at, chosen, scores in scores_along_tree(anchors, rows, may_be_best):
                others = ids[chosen] != own[at]
                chosen, scores = chosen[others], scores[others]
                best = _best(scores, ids[chosen], count)
                found.append(pd.DataFrame({"anchor_id": own[at], "id": ids[chosen[best]], "score": scores[best].astype(np.int64)}))
        return pd.concat(found, ignore_index=True)

    return run


def _find_negatives(count: int, scale: int, low_percent: int, high_percent: int):
    """Group function: for each anchor and positive, the best ``count`` rows in its window."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": [], "id": [], "score": []}, dtype="int64")]
        if (parts := _split(frame, scale)) is not None:
            asking, anchors, labels, ids, rows = parts
            own, own_labels = asking["id"].to_numpy(), asking["label"].to_numpy()
            goals = [np.array([g["score"] for g in goal], dtype=np.float64) for goal in asking["goals"]]
            positives = [[g["id"] for g in goal] for goal in asking["goals"]]

            def in_a_window(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                reach = np.zeros(len(low), dtype=bool)
                for goal in np.unique(goals[at]):
                    reach |= (100 * high >= low_percent * goal) & (100 * low <= high_percent * goal)
                return reach & (labels != own_labels[at])

            for at, chosen, scores in scores_along_tree(anchors, rows, in_a_window):
                for goal, positive in zip(goals[at], positives[at]):
                    inside = np.flatnonzero((100 * scores >= low_percent * goal) & (100 * scores <= high_percent * goal))
                    best = inside[_best(scores[inside], ids[chosen[inside]], count)]
                    found.append(pd.DataFrame({
                        "anchor_id": own[at], "positive_id": positive, "positive_score": int(goal),
                        "id": ids[chosen[best]], "score": scores[best].astype(np.int64)}))
        return pd.concat([f for f in found if len(f)] or found[:1], ignore_index=True)

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], anchor_rows: int, block_rows: int) -> DataFrame:
    """Anchors and candidates that share ``keys``, dealt so that each pair of blocks is a group."""
    blocks = lambda n, size: F.greatest(F.ceil(n / size), F.lit(1)).cast("int")
    asked = anchors.groupBy(*keys).agg(blocks(F.count("*"), anchor_rows).alias("ask_blocks"))
    filled = rows.groupBy(*keys).agg(blocks(F.count("*"), block_rows).alias("own_blocks"))
    sizes = cut_lineage(asked.join(filled, keys), "block-counts")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = [(anchors, True, every("own_blocks").alias("own"), place("ask_blocks").alias("ask")),
             (rows.withColumn("goals", F.lit(None).cast(anchors.schema["goals"].dataType)), False,
              place("own_blocks").alias("own"), every("ask_blocks").alias("ask"))]
    columns = dict.fromkeys([*keys, "id", "label", "vec", "goals"])
    asking, stored = (side.join(sizes, keys).select(*columns, F.lit(is_anchor).alias("is_anchor"), own, ask)
                      for side, is_anchor, own, ask in sides)
    return asking.unionByName(stored)


def mine_hard_negatives(table: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, low_percent: int = 50,
                        high_percent: int = 95, scale: int = 256, anchor_rows: int = 1024, block_rows: int = 8192) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels in a window.

    ``is_anchor`` is an SQL condition on ``id``.  Components are multiplied by ``scale`` and rounded
    down, so that scores (inner products) are whole numbers and ties are exact.  The positives are
    the ``positives`` other rows of the anchor's label with the highest scores; negatives have
    another label and ``low_percent`` to ``high_percent`` of the positive's score.  Higher scores come
    first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score;
    fewer rows where there are fewer.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part; of rows that share an id, one does: that with the smallest
    label and vector.  Vectors meet those of their own length.  Scores are exact below 2**53.
    """
    whole = cut_lineage(
        table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                     F.col(vector_col).cast("array<double>").alias("vec"))
        .where("id is not null and label is not null and vec is not null")
        .where(F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) <= float(np.finfo(np.float64).max) / scale)))
        .groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row"))
        .select("id", "row.label", "row.vec", F.size("row.vec").alias("length")), "vectors")
    goals = "array<struct<id: bigint, score: bigint>>"
    anchors = whole.where(is_anchor)
    highest = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    close = (_in_blocks(anchors.withColumn("goals", F.lit(None).cast(goals)), whole, ["label", "length"], anchor_rows, block_rows)
             .groupBy("label", "length", "own", "ask")
             .applyInPandas(_find_positives(positives, scale), "anchor_id bigint, id bigint, score bigint")
             .withColumn("rank", F.row_number().over(highest("anchor_id"))).where(F.col("rank") <= positives))
    asked = cut_lineage(
        anchors.join(close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("goals")), "id"),
        "positives")
    far = (_in_blocks(asked, whole, ["length"], anchor_rows, block_rows)
           .groupBy("length", "own", "ask")
           .applyInPandas(_find_negatives(negatives, scale, low_percent, high_percent),
                          "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
           .withColumn("rank", F.row_number().over(highest("anchor_id", "positive_id"))).where(F.col("rank") <= negatives))
    return far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).select(*[c.split()[0] for c in _NEGATIVES.split(", ")])
