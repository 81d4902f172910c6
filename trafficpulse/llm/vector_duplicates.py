"""Near-duplicate embeddings by product quantisation, with an exact check of every link.

Vectors are scaled to length one and filed in inverted lists by their nearest coarse centre; the
rest to the centre is coded by subspace.  The distances of two vectors to the border between their
lists add up to at most their own distance, so one of them is within half the linking distance of
it.  A vector looks into every list whose border is that near, and a link counts for both ends.
There, table look-ups give its distance to each coded vector, and since each code's error is known,
a pair is set aside only when it can't be close enough.  The cosine of what is left is computed
exactly.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.components import connected_components
from trafficpulse.llm.storage import cut_lineage
from trafficpulse.llm.vectors import as_matrix, count_by_length, sample_matrix, usable_vectors

BLOCK_ROWS = 2048
_FILE_ROWS = 1024
_SLACK = 1e-9


class Codebooks(NamedTuple):
    """Coarse centres, and for each subspace (a run of dimensions) the centres of the rests."""

    lists: np.ndarray
    spaces: list[np.ndarray]
    codes: list[np.ndarray]


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centres of the points; the same points give the same centres."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def train(sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Codebooks:
    """Codebooks from a sample of vectors of length one."""
    coarse = k_means(sample, lists)
    rest = sample - coarse[_nearest(sample, coarse)]
    spaces = [s for s in np.array_split(np.arange(sample.shape[1]), subspaces) if len(s)]
    return Codebooks(coarse, spaces, [k_means(rest[:, s], codes) for s in spaces])


def _file(books: Codebooks, depth: float):
    """Task function: a row for each list the vector looks into: its own, and those whose border
    is at most ``depth`` away.  ``home`` is its own list; the row filed there names all in ``looks``."""

    def run(frames):
        gaps = np.sqrt(((books.lists[:, None] - books.lists[None]) ** 2).sum(axis=2))
        for frame in (f.iloc[i:i + _FILE_ROWS] for f in frames for i in range(0, len(f), _FILE_ROWS)):
            unit = as_matrix(frame["vec"])
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
            square = (unit ** 2).sum(axis=1)[:, None] + (books.lists ** 2).sum(axis=1) - 2 * unit @ books.lists.T
            own = square.argmin(axis=1)
            # Distance from the vector to the border between its own list and each other one, times
            # twice the distance of their centres.
            border = square - square[np.arange(len(own)), own][:, None]
            row, probe = np.nonzero(border <= 2 * gaps[own] * depth + _SLACK)
            probe = probe.astype(np.int32)
            every = np.split(probe, np.flatnonzero(np.diff(row)) + 1)
            yield pd.DataFrame({"id": frame["id"].to_numpy()[row], "copies": frame["copies"].to_numpy()[row],
                                "label": frame["label"].to_numpy()[row], "list": probe,
                                "home": own[row].astype(np.int32), "vec": list(unit[row]),
                                "looks": [every[r] if p == own[r] else None for r, p in zip(row, probe)]})

    return run


def _within(books: Codebooks, least: float, reach: float):
    """Group function: links between the filed vectors and those that look into the list."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        stored, asking = frame[frame["role"] == 1], frame[frame["role"] == 0]
        if not len(stored) or not len(asking):
            return pd.DataFrame({"id": [], "n_links": [], "other": []})
        centre = books.lists[frame["list"].iloc[0]]
        vectors, queries = as_matrix(stored["vec"]), as_matrix(asking["vec"])
        ids, asked, copies = (x.to_numpy() for x in (stored["id"], asking["id"], stored["copies"]))
        rest, coded, near = vectors - centre, np.zeros_like(vectors), np.zeros((len(queries), len(vectors)))
        for space, codes in zip(books.spaces, books.codes):
            code = _nearest(rest[:, space], codes)
            coded[:, space] = codes[code]
            part = (queries - centre)[:, space]
            table = (part ** 2).sum(axis=1)[:, None] + (codes ** 2).sum(axis=1) - 2 * part @ codes.T
            near += table[:, code]
        error = np.sqrt(((rest - coded) ** 2).sum(axis=1))
        row, col = np.nonzero(np.sqrt(np.maximum(near, 0)) <= reach + error + 1e-6)
        linked = np.zeros(len(row), dtype=bool)
        for lo in range(0, len(row), 1 << 16):
            r, c = row[lo:lo + (1 << 16)], col[lo:lo + (1 << 16)]
            linked[lo:lo + (1 << 16)] = np.einsum("ij,ij->i", queries[r], vectors[c]) >= least
        linked &= asked[row] != ids[col]
        row, col = row[linked], col[linked]
        count = np.bincount(row, weights=copies[col], minlength=len(asked)).astype(np.int64)
        # The other end counts the link itself if it looks into this one's list, and here if not.
        home, looks = asking["home"].to_numpy(dtype=np.int64), stored["looks"].to_numpy()
        seen = np.repeat(np.arange(len(looks)), [len(x) for x in looks]) * len(books.lists) + np.concatenate(looks)
        alone = ~np.isin(col * len(books.lists) + home[row], seen)
        back = np.bincount(col[alone], weights=asking["copies"].to_numpy()[row[alone]], minlength=len(ids)).astype(np.int64)
        # Each vector is joined to the first it links to, and these to each other where a vector
        # links to several: the same groups as all links, in at most two edges a link's end.
        first = np.full(len(asked), -1)
        first[row[::-1]] = col[::-1]
        pairs = np.unique(first[row] * len(ids) + col)
        edges = np.stack([ids[pairs // len(ids)], ids[pairs % len(ids)]], axis=1)
        top: dict[int, int] = {}

        def root(x: int) -> int:
            while top.setdefault(x, x) != x:
                top[x] = x = top[top[x]]
            return x

        joined = []
        for a, b in [*edges.tolist(), *((int(asked[i]), int(ids[j])) for i, j in enumerate(first) if j >= 0)]:
            if root(a) != root(b):
                top[root(a)] = root(b)
                joined.append((a, b))
        hit, hit_back = np.flatnonzero(count), np.flatnonzero(back)
        return pd.DataFrame({"id": np.r_[asked[hit], ids[hit_back], np.array([a for a, _ in joined], dtype=np.int64)],
                             "n_links": np.r_[count[hit], back[hit_back], np.zeros(len(joined), dtype=np.int64)],
                             "other": pd.array([None] * (len(hit) + len(hit_back)) + [b for _, b in joined], dtype="Int64")})

    return run


def _links(groups: DataFrame, count: int, least_cosine: float, sample_rows: int, rows_per_list: int) -> DataFrame:
    """Links among ``count`` distinct vectors of one length: id with n_links, or id with other."""
    sample = sample_matrix(groups, sample_rows)
    sample /= np.sqrt((sample ** 2).sum(axis=1, keepdims=True))
    books = train(sample, int(np.clip(count // rows_per_list, 1, 1024)))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    label_type = dict(groups.dtypes)["label"]
    filed = cut_lineage(groups.mapInPandas(
        _file(books, reach / 2), f"id bigint, copies bigint, label {label_type}, list int, home int, vec array<double>, "
        "looks array<int>"), "inverted-lists")
    # A long list is cut into blocks, and so are the vectors that look into it; each pair of
    # blocks is a task's work, so no list has to fit into one task.
    sizes = filed.groupBy("label", "list").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("ask_blocks"),
        F.ceil(F.count_if(F.col("list") == F.col("home")) / BLOCK_ROWS).cast("int").alias("own_blocks")).where("own_blocks > 0")
    placed = filed.join(sizes, ["label", "list"])
    block = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "id"), F.col(n)).cast("int")
    stored = placed.where("list = home").select("*", F.lit(1).alias("role"), block("own", "own_blocks").alias("own"),
                                          F.explode(F.sequence(F.lit(0), F.col("ask_blocks") - 1)).alias("ask"))
    asking = placed.withColumn("looks", F.lit(None).cast("array<int>")).select(
        "*", F.lit(0).alias("role"), F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1)).alias("own"),
        block("ask", "ask_blocks").alias("ask"))
    columns = ["label", "list", "own", "ask", "role", "id", "copies", "home", "looks", "vec"]
    return cut_lineage(
        stored.select(columns).unionByName(asking.select(columns)).groupBy("label", "list", "own", "ask")
        .applyInPandas(_within(books, least_cosine, reach), "id bigint, n_links bigint, other bigint"), "links")


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.98,
                           sample_rows: int = 8192, rows_per_list: int = 2048) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``, and group them.

    Returns one row per input row: id, n_links (other vectors linked directly), component_id
    (the smallest id reachable over links, itself included) and kept (whether that is its own).
    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, nor
    do those without a label.  Vectors of different lengths don't link; each length is searched by
    itself.  Rows that share an id count as one vector (that of any such row).

    No link is missed, whatever the vectors' length and spread.  The codebooks are fitted on at most
    ``sample_rows`` vectors; all vectors are filed and searched.
    """
    everything = table.select(F.col(id_col).cast("bigint").alias("id"))
    usable = usable_vectors(table, id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
    # Equal vectors are searched once, under the smallest id.
    members = cut_lineage(usable.dropDuplicates(["id"]), "vectors")
    groups = cut_lineage(members.groupBy("label", "vec").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = count_by_length(groups)
    if not sizes:
        return everything.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                                 F.col("id").isNotNull().alias("kept"))
    found = reduce(DataFrame.unionByName, [
        _links(groups.where(F.size("vec") == length), count, least_cosine, sample_rows, rows_per_list)
        for length, count in sizes.items()])
    links = found.groupBy("id").agg(F.sum("n_links").alias("found"))
    roots = connected_components(found.where("other is not null"), "id", "other").withColumnRenamed("node", "id")
    grouped = groups.join(links, "id", "left").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    lowest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    answers = grouped.join(lowest, "root").select(
        "label", "vec", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    per_id = members.join(answers, ["label", "vec"]).select("id", "n_links", "component_id")
    return (everything.join(per_id, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))))
