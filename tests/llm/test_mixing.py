"""Mixture budgets against a plain recursive split, and the prefix rule per leaf."""

import random
from collections import defaultdict

import pytest

from trafficpulse.llm.mixing import mix_sources, plan_mixture

LEVELS = ["domain", "lang", "source"]
WEIGHTS = {"domain": {"news": 3, "web": 1}, "lang": {"en": 2, "xx": 0}, "source": {"s1": 5}}


def split(tree, budget, depth=0):
    """tree: name to subtree or room.  Raise the common level until the budget is spent."""
    weight = lambda k, at=depth: WEIGHTS[LEVELS[at]].get(k, 1)
    room = lambda t, at=depth + 1: t if not isinstance(t, dict) else sum(room(u, at + 1) for k, u in t.items() if weight(k, at))
    open_, given, left = {k for k in tree if weight(k)}, {k: 0 for k in tree}, budget
    while open_:
        share = left / sum(map(weight, open_))
        full = {k for k in open_ if room(tree[k]) <= share * weight(k) + 1e-9}
        for k in full or open_:
            given[k] = room(tree[k]) if full else share * weight(k)
        if not full:
            break
        left -= sum(given[k] for k in full)
        open_ -= full
    out = {}
    for k, t in tree.items():
        if isinstance(t, dict):
            out |= {(k, *rest): b for rest, b in split(t, given[k], depth + 1).items()}
        else:
            out[k,] = given[k]
    return out


@pytest.mark.parametrize("total", [None, 500, 20_000, 10**9])
def test_budgets_and_prefixes(spark, total):
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        leaf = (rnd.choice(["news", "web", None]), rnd.choice(["en", "en", "en", "de", "xx"]), rnd.choice(["s1", "s2", "s2"]))
        rows.append((i, *leaf, " ".join(["w"] * rnd.randrange(30)), "x"))
    rows += [(None, "news", "en", "s1", None, "x"), (3, *rows[3][1:]), (9999, "empty", "en", "s1", " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, domain string, lang string, source string, text string, budget string")
    tokens, tree = defaultdict(int), {}
    for _, d, l, s, text, _ in rows:
        tokens[d, l, s] += len((text or "").split())
    for (d, l, s), n in tokens.items():
        tree.setdefault(d, {}).setdefault(l, {})[s] = n * 3
    expected = split(tree, sum(tokens.values()) if total is None else total)
    leaves, _ = plan_mixture(docs, LEVELS, WEIGHTS, total, max_epochs=3)
    budgets = {(r.domain, r.lang, r.source): r.budget for r in leaves.collect()}
    assert budgets == {k: pytest.approx(v, abs=1.001) for k, v in expected.items()}
    out = mix_sources(docs, LEVELS, WEIGHTS, total, max_epochs=3).collect()
    assert len(out) == len(rows)
    spent, copies = defaultdict(int), defaultdict(set)
    for r in out:
        spent[r.domain, r.lang, r.source] += r.copies * r.n_tokens
        copies[r.domain, r.lang, r.source].add(r.copies)
    for leaf, budget in budgets.items():
        assert budget - 60 < spent[leaf] <= budget
        assert max(copies[leaf]) - min(copies[leaf]) <= 1


def test_text_of_weight_zero_is_no_room(spark):
    """Nine tenths of ``a`` may not be taken, so ``b`` gets what ``a`` can't use."""
    rows = [(i, "a", "no" if i < 900 else "yes", "w") for i in range(1000)] + [(i, "b", "yes", "w") for i in range(1000, 2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, domain string, lang string, text string")
    leaves, _ = plan_mixture(docs, ["domain", "lang"], {"domain": {"a": 1, "b": 1}, "lang": {"no": 0, "yes": 1}}, 1000, max_epochs=1)
    assert {(r.domain, r.lang): r.budget for r in leaves.collect()} == {("a", "no"): 0, ("a", "yes"): 100, ("b", "yes"): 900}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, domain string, lang string, source string, text string")
    assert mix_sources(empty, LEVELS).collect() == []
