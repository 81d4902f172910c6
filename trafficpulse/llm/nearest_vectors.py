"""Approximate nearest neighbours by few random projections and kd-trees.

Each vector is projected to a few dimensions with normally distributed weights.  A projected
squared distance is the true one times a chi-square variable, so neighbours can be taken in the
order of their projected distance and checked exactly, until the chi-square law says that a
closer one is unlikely to come.  The projections are split into cells by the top of a kd-tree; a
query searches its own cell first, and then the cells that its best finds don't yet rule out.
Inside a cell the search goes on with a kd-tree of small leaves.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficpulse.llm.storage import cut_lineage
from trafficpulse.llm.vectors import as_matrix, count_by_length, sample_matrix, usable_vectors

LEAF_ROWS = 512
LEAVES_AT_ONCE = 4
QUERY_ROWS = 1024


class Cells(NamedTuple):
    """Projection weights, the longest vector's length, and the lower and upper corners of cells."""

    weights: np.ndarray
    longest: float
    low: np.ndarray
    high: np.ndarray


def chi_square(x: np.ndarray, dims: int) -> np.ndarray:
    """Chance that a chi-square variable with an even number ``dims`` of degrees is at most x."""
    half = np.minimum(np.asarray(x, dtype=np.float64) / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, dims // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def split_points(points: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves of a kd-tree: lower and upper corners, and the leaf of every point.

    Corners on the outside are infinite, so the leaves cover all of space.  Equal points stay
    together.
    """
    low, high, leaf = [], [], np.zeros(len(points), dtype=np.int64)
    work = [(np.arange(len(points)), np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while work:
        rows, lo, hi = work.pop()
        own = points[rows]
        axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
        cut = np.median(own[:, axis]) if len(own) else 0.0
        left = own[:, axis] < cut if len(own) else np.zeros(0, bool)
        if len(rows) <= leaf_rows or not left.any():
            leaf[rows] = len(low)
            low.append(lo)
            high.append(hi)
            continue
        upper, lower = hi.copy(), lo.copy()
        upper[axis] = lower[axis] = cut
        work += [(rows[~left], lower, hi), (rows[left], lo, upper)]
    return np.array(low), np.array(high), leaf


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box, 0 inside."""
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d:d + 1]
        out += np.maximum(0, np.maximum(low[:, d] - x, x - high[:, d])) ** 2
    return out


def _project(vectors: np.ndarray, cells: Cells, query: bool) -> np.ndarray:
    """Projections of vectors with one more dimension that makes the largest inner product the
    smallest distance: it fills every stored vector up to the same length, and is 0 in a query."""
    fill = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, cells.longest ** 2 - (vectors ** 2).sum(axis=1)))
    return np.c_[vectors, fill] @ cells.weights


def _place(cells: Cells, query: bool):
    """Task function: add the cell of each vector's projection."""

    def run(frames):
        for frame in frames:
            if len(frame):
                points = _project(as_matrix(frame["vec"]), cells, query)
                cell = np.concatenate([box_distance(points[i:i + 4096], cells.low, cells.high).argmin(axis=1)
                                       for i in range(0, len(points), 4096)])
                yield frame.assign(cell=cell.astype(np.int32))

    return run


def _other_cells(cells: Cells, enough: float):
    """Task function: the cells in which a query may still find something better."""

    def run(frames):
        dims = cells.weights.shape[1]
        for frame in frames:
            if not len(frame):
                continue
            vectors = as_matrix(frame["vec"])
            gap = box_distance(_project(vectors, cells, True), cells.low, cells.high)
            far = (vectors ** 2).sum(axis=1) + cells.longest ** 2 - 2 * frame["worst"].to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                ruled_out = chi_square(np.where(gap > 0, gap / np.maximum(far, 1e-300)[:, None], 0), dims) >= enough
            ruled_out[np.arange(len(frame)), frame["cell"].to_numpy()] = True        # searched before
            row, cell = np.nonzero(~ruled_out)
            yield frame.iloc[row].assign(cell=cell.astype(np.int32))

    return run


def _search(cells: Cells, k: int, enough: float):
    """Group function: the best ``k`` of a block of stored vectors for each query there."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asking, stored = frame[frame["role"] == 0], frame[frame["role"] == 1]
        if not len(asking) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        queries, vectors, ids = as_matrix(asking["vec"]), as_matrix(stored["vec"]), stored["id"].to_numpy()
        low, high, leaf = split_points(_project(vectors, cells, False), LEAF_ROWS)
        order = np.argsort(leaf, kind="stable")                    # a leaf's vectors lie side by side
        vectors, ids = vectors[order], ids[order]
        ends = np.r_[0, np.cumsum(np.bincount(leaf, minlength=len(low)))]
        gaps = box_distance(_project(queries, cells, True), low, high)
        dims, out = cells.weights.shape[1], []
        for q, own_id, gap, worst in zip(queries, asking["id"].tolist(), gaps, asking["worst"].tolist()):
            base = q @ q + cells.longest ** 2
            scores, found = np.zeros(0), np.zeros(0, dtype=np.int64)
            nearest = np.argsort(gap, kind="stable")
            for lo in range(0, len(nearest), LEAVES_AT_ONCE):
                far = max(base - 2 * worst, 1e-300)                # squared distance to the k-th best
                if worst > -np.inf and gap[nearest[lo]] > 0 and chi_square(gap[nearest[lo]] / far, dims) >= enough:
                    break
                leaves = [slice(ends[i], ends[i + 1]) for i in nearest[lo:lo + LEAVES_AT_ONCE]]
                new, new_ids = np.concatenate([vectors[at] @ q for at in leaves]), np.concatenate([ids[at] for at in leaves])
                least = max(worst, np.partition(new, -k - 1)[-k - 1]) if len(new) > k + 1 else worst     # one may be the query
                near = (new >= least) & (new_ids != own_id)
                scores, found = np.r_[scores, new[near]], np.r_[found, new_ids[near]]
                if len(scores) > k:
                    best = np.lexsort((found, -scores))[:k]
                    scores, found = scores[best], found[best]
                if len(scores) == k:
                    worst = max(worst, scores.min())
            out.append(pd.DataFrame({"query_id": own_id, "vec_id": found, "score": scores}))
        return pd.concat(out, ignore_index=True)

    return run


def _nearest_of_length(vectors: DataFrame, length: int, count: int, is_query: str, k: int, dims: int,
                       enough: float, sample_rows: int, cell_rows: int) -> DataFrame:
    """The neighbours among ``count`` vectors that all have ``length`` numbers."""
    longest = vectors.agg(F.max(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    sample = sample_matrix(vectors, sample_rows)
    result = "query_id bigint, vec_id bigint, score double"
    weights = np.random.default_rng(1).standard_normal((length + 1, dims))
    cells = Cells(weights, math.sqrt(longest), np.full((1, dims), -np.inf), np.full((1, dims), np.inf))
    parts = max(1, -(-count // cell_rows))
    low, high, _ = split_points(_project(sample, cells, False), max(8, -(-len(sample) // parts)))
    cells = cells._replace(low=low, high=high)

    stored = cut_lineage(vectors.mapInPandas(_place(cells, False), "id bigint, vec array<double>, cell int"), "cells")
    queries = cut_lineage(vectors.where(is_query).mapInPandas(_place(cells, True), "id bigint, vec array<double>, cell int"), "queries")

    def search(asking: DataFrame) -> DataFrame:
        """Pair up blocks of a cell's queries with blocks of its vectors, so no cell has to fit
        into one task."""
        asked = asking.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("ask_blocks"))
        filled = stored.groupBy("cell").agg(F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias("own_blocks"))
        sizes = asked.join(filled, "cell")
        block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        rows = (stored.join(sizes, "cell")
                .select("cell", F.lit(1).alias("role"), "id", "vec", F.lit(None).cast("double").alias("worst"),
                        block("own_blocks").alias("own"), every("ask_blocks").alias("ask"))
                .unionByName(asking.join(sizes, "cell").select(
                    "cell", F.lit(0).alias("role"), "id", "vec", "worst",
                    every("own_blocks").alias("own"), block("ask_blocks").alias("ask"))))
        return rows.groupBy("cell", "own", "ask").applyInPandas(_search(cells, k, enough), result)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    nothing = F.lit(float("-inf"))
    home = cut_lineage(best(search(queries.withColumn("worst", nothing))), "first-finds")
    reached = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
    onward = (queries.join(reached, queries["id"] == reached["query_id"], "left")
              .select("id", "vec", "cell", F.coalesce("worst", nothing).alias("worst"))
              .mapInPandas(_other_cells(cells, enough), "id bigint, vec array<double>, cell int, worst double"))
    more = search(cut_lineage(onward, "open-searches"))
    return best(home.select("query_id", "vec_id", "score").unionByName(more)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(table: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, dims: int = 16, enough: float = 0.9, sample_rows: int = 20_000,
                    cell_rows: int = 8192) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product that are found.

    ``is_query`` is an SQL condition on ``id``.  Returns query_id, rank (from 1), vec_id and score
    (the inner product in double precision), ties to the smaller id, and fewer rows where there
    are fewer others.  Vectors that are null, empty, zero or hold null or non-finite numbers take
    no part; of rows that share an id, one does.  A query finds vectors of its own length.
    ``enough`` is the certainty at which a search stops.  The cells are fitted on at most
    ``sample_rows`` vectors of each length; every vector is stored in one.
    """
    vectors = cut_lineage(usable_vectors(table, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    sizes = count_by_length(vectors)
    if not sizes:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return reduce(DataFrame.unionByName, [
        _nearest_of_length(vectors.where(F.size("vec") == length), length, count, is_query, k, dims, enough, sample_rows, cell_rows)
        for length, count in sizes.items()])
