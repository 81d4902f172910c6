"""SimHash groups against all pairs, and the fingerprint against a bit-by-bit count."""

import random

import xxhash

from trafficpulse.llm import simhash
from trafficpulse.llm.bktree import BKTree, linked_pairs
from trafficpulse.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, fp string, root int"


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def smallest_reachable(nodes, linked):
    """nodes: id to value; the smallest id reachable over linked values."""
    label = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for i in nodes:
            for j in nodes:
                if label[j] < label[i] and linked(nodes[i], nodes[j]):
                    label[i], changed = label[j], True
    return label


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    base = [[f"w{rnd.randrange(900)}" for _ in range(rnd.choice([1, 2, 40, 300]))] for _ in range(40)]
    rows = []
    for i in range(160):                  # texts made up for the test, many of them near copies
        words = list(rnd.choice(base))
        if rnd.random() < .7:
            words[rnd.randrange(len(words))] = "Changed"
        rows.append((i * 11 % 160 + 5, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n "), (903, "É " * 70000), (904, rows[0][1].upper())]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {i: r.fp % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_full_shards_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 4)
    rnd = random.Random(8)
    values = {rnd.getrandbits(64) for _ in range(30)} | {1 << rnd.randrange(64) | 1 << rnd.randrange(64) for _ in range(60)}
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp bigint")
    lists = [[x % 2**64 for x in r.fps] for r in simhash._sharded(df, 2).collect()]
    together = {frozenset((a, b)) for fps in lists for a in fps for b in fps if a != b}
    near = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 2}
    assert near <= together


def test_tree_finds_everything_within_the_radius():
    rnd = random.Random(1)
    values = [rnd.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert sorted(tree.within(q, 2)) == sorted(v for v in set(values) if (v ^ q).bit_count() <= 2)
    assert len(linked_pairs([0, 1, 3, 7, 7 << 40], 1)) == 3


def test_components_of_long_chains_hubs_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, i) for i in range(1001, 1100)]
    odd = [(5, 5), (None, 3), (7, None), (1, 0), (1, 0)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + hub + odd, "a bigint, b bigint")).collect()}
    assert len({got[i] for i in range(61)}) == 1 and len({got[i] for i in range(1000, 1100)}) == 1
    assert got[0] != got[1000] and len(got) == 161


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []
