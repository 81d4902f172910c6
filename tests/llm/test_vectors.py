"""Near-duplicate vectors and nearest neighbours against all pairs."""

import numpy as np
import pytest

from trafficpulse.llm import vector_duplicates
from trafficpulse.llm.nearest_vectors import chi_square, nearest_vectors
from trafficpulse.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vec int"


def invented_vectors():
    """Vectors made up for the test: clusters, chains, exact copies and unusable rows."""
    rnd = np.random.default_rng(6)
    centres = rnd.standard_normal((12, 16))
    rows = [(i, centres[i % 12] + rnd.standard_normal(16) * rnd.choice([.02, .1, .2, 1]), i % 3) for i in range(700)]
    rows += [(1000 + i, rows[5][1] * (1 + i % 2), 2) for i in range(40)]
    rows = [(i, [float(x) for x in np.float32(v)], y) for i, v, y in rows]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] + [1.0] * 15, 1),
             (2004, rows[5][1], None), (2005, [1.0] * 5, 1), (2006, [], 1), (2020, [float("inf")] * 16, 1), rows[7], rows[7]]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def usable(rows):
    return {i: (np.array(v, dtype=float), y) for i, v, y in rows if v and len(v) == 16 and None not in v
            and np.isfinite(v).all() and any(v)}


@pytest.mark.parametrize("block", [2048, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
    rows = invented_vectors()
    good = {i: (v / np.linalg.norm(v), y) for i, (v, y) in usable(rows).items() if y is not None}
    ids = sorted(good)
    cosine = np.array([good[i][0] for i in ids]) @ np.array([good[i][0] for i in ids]).T
    label = np.array([good[i][1] for i in ids])
    linked = (cosine >= .98) & (label[:, None] == label) & ~np.eye(len(ids), dtype=bool)
    lowest = np.arange(len(ids))
    while True:
        new = np.minimum(lowest, np.where(linked, lowest, len(ids)).min(axis=1))
        if (new == lowest).all():
            break
        lowest = new
    expected = {i: (int(linked[n].sum()), ids[lowest[n]]) for n, i in enumerate(ids)}
    got = near_duplicate_vectors(frame(spark, rows), rows_per_list=40).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id) == expected.get(r.id, (0, r.id))
        assert r.kept == (r.id == r.component_id)


def test_links_straight_across_a_border(spark):
    """Vectors made up for the test: pairs that differ in one of 256 dimensions only, that in which the lists differ."""
    angles = np.random.default_rng(3).uniform(0, np.pi / 2, 300)
    unit = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows = [(i, [*map(float, np.float32(v))] + [0.0] * 254, 1) for i, v in enumerate(unit)]
    exact = np.array([v[:2] for _, v, _ in rows])
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    expected = (exact @ exact.T >= .98).sum(axis=1) - 1
    got = near_duplicate_vectors(frame(spark, rows), rows_per_list=30).collect()
    assert {r.id: r.n_links for r in got} == dict(enumerate(expected))


def test_neighbours_are_nearly_all_found(spark):
    rows = invented_vectors()
    good = usable(rows)
    ids = np.array(sorted(good))
    matrix = np.array([good[i][0] for i in ids])
    got = {}
    for r in nearest_vectors(frame(spark, rows), "id % 20 = 0", cell_rows=150).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        score = matrix @ good[q][0]
        score[ids == q] = -np.inf
        best = np.lexsort((ids, -np.round(score, 9)))[:20]
        hits += len({v for _, v, _ in found} & set(ids[best]))
        found.sort()
        assert [n for n, _, _ in found] == list(range(1, 21)) and q not in {v for _, v, _ in found}
        assert [s for _, _, s in found] == sorted((s for _, _, s in found), reverse=True)
        assert all(abs(s - good[q][0] @ good[v][0]) < 1e-9 for _, v, s in found)
    assert hits >= .9 * 20 * len(got)


def test_every_length_is_searched(spark):
    """Vectors made up for the test, as of two models: five of three numbers, and three of two."""
    rows = [(i, [1.0, i / 100, 0.0], 1) for i in range(5)] + [(20, [1.0, 0.0], 1), (21, [1.0, 0.1], 1), (40, [0.0, 1.0], 1)]
    got = {r.id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame(spark, rows)).collect()}
    assert got == {i: (4, 0) for i in range(5)} | {20: (1, 20), 21: (1, 20), 40: (0, 40)}
    found = sorted((r.query_id, r.rank, r.vec_id) for r in nearest_vectors(frame(spark, rows), "id % 20 = 0").collect())
    assert found == [(0, n, n) for n in range(1, 5)] + [(20, 1, 21), (20, 2, 40), (40, 1, 21), (40, 2, 20)]


def test_few_or_no_vectors(spark):
    few = [(20, [1.0, 0.0], 1), (21, [1.0, 0.1], 1), (40, [0.5, 0.5], 1)]
    got = nearest_vectors(frame(spark, few), "id % 20 = 0").collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(20, 1, 21), (20, 2, 40), (40, 1, 21), (40, 2, 20)]
    assert nearest_vectors(frame(spark, []), "id % 20 = 0").collect() == []
    assert near_duplicate_vectors(frame(spark, [])).collect() == []
    assert near_duplicate_vectors(frame(spark, [(1, None, 1)])).first().kept


def test_chi_square_law():
    draws = (np.random.default_rng(2).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    assert abs(chi_square(np.array([7.0]), 8)[0] - (draws <= 7).mean()) < .01
