"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest

from trafficpulse.llm.hard_negatives import mine_hard_negatives, scores_along_tree, spanning_tree

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score string"


def compared(rows, is_anchor, scale=256):
    rows = [(i, np.floor(scale * np.float32(v).astype(float)), l) for i, v, l, *_ in rows]
    out = []
    for a, v, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), i, l) for i, w, l in rows if len(w) == len(v))
        for ps, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1024, 8192), (7, 30)])
def test_equals_comparison_of_all(spark, blocks):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 6))
    rows = []
    for i in range(400):
        v = centres[rng.integers(12)] + rng.standard_normal(6) * rng.choice([0, 0.05, 0.5])      # with exact copies
        rows.append((i, [float(x) for x in np.float32(v / 4)], int(rng.integers(4)), "x", "y"))
    rows += [(400, [0.0] * 6, 1, "x", "y"), (450, [1.0, 2.0], 1, "x", "y"), (451, [1.0, 2.0], 1, "x", "y"), (452, [0.5, 1.5], 2, "x", "y")]
    odd = [(None, [1.0] * 6, 1, "x", "y"), (500, None, 1, "x", "y"), (550, [1.0] * 5 + [None], 1, "x", "y"),
           (600, [float("nan")] * 6, 1, "x", "y"), (650, [1.0] * 6, None, "x", "y"), (700, [float("inf")] + [1.0] * 5, 1, "x", "y"), rows[0]]
    out = mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), "id % 10 = 0", anchor_rows=blocks[0], block_rows=blocks[1])
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = compared(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(map(tuple, out.collect())) == expected


def test_tree_and_its_bounds():
    rng = np.random.default_rng(2)
    anchors = rng.integers(-9, 9, (60, 3)).astype(float)
    anchors[5] = anchors[9] = anchors[0]
    rows = rng.integers(-9, 9, (300, 3)).astype(float)
    parent, length = spanning_tree(anchors)
    gaps = np.linalg.norm(anchors[:, None] - anchors[None], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < 60:                      # the least edge out of what is joined, again and again
        rest = [i for i in range(60) if i not in joined]
        near = gaps[np.ix_(sorted(joined), rest)]
        total += near.min()
        joined.add(rest[near.min(axis=0).argmin()])
    assert length[1:].sum() == pytest.approx(total)
    exact, seen = anchors @ rows.T, set()

    def above_fifty(at, low, high):
        assert (low <= exact[at] + 1e-6).all() and (high >= exact[at] - 1e-6).all()
        return high >= 50

    for at, chosen, scores in scores_along_tree(anchors, rows, above_fifty):
        seen.add(at)
        assert set(np.flatnonzero(exact[at] >= 50)) <= set(chosen) and (scores == exact[at][chosen]).all()
    assert len(seen) == 60


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").collect() == []
