"""Double arrays and the prefix trie on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from cardlake.llm import prefixes

TURNS = "conv_id long, turn int, role string, text string, depth int"


def test_double_array_holds_exactly_the_given_sequences():
    pick = random.Random(2)
    sequences = [[pick.randrange(12) for _ in range(pick.randrange(9))] for _ in range(400)] + [[k] for k in range(200)]
    starts = np.cumsum([0, *map(len, sequences)])
    trie = prefixes.pack(np.array([t for s in sequences for t in s]), starts)
    known = {tuple(s[:d]) for s in sequences for d in range(len(s) + 1)}
    assert (trie.check >= 0).sum() == len(known)
    for path in [*known, *((*p, t) for p in list(known)[:300] for t in range(12))]:
        node = np.array([0])
        for turn in path:
            node = trie.step(node, np.array([turn])) if node[0] >= 0 else node
        assert (node[0] >= 0) == (path in known)


def test_nodes_and_members(spark):
    rows = [(1, 0, "user", "hello"), (1, 1, "bot", "hi"), (2, 0, "user", "hello"), (3, None, None, None), (3, 1, "user", "hello"), (4, 0, "user", "hello"), (4, 0, "user", "hello"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], TURNS)
    nodes, members = prefixes.prefix_trie(turns, spark.createDataFrame([(1,), (5,), (5,)], "conv_id long"))
    found = sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())
    assert found == [(0, 1, None, 5, 2, 3, 10), (1, 1, 1, 3, 2, 2, 10), (1, 3, 1, 1, 1, 1, 0), (2, 1, 1, 1, 0, 1, 0), (2, 3, 3, 1, 0, 1, 0), (2, 4, 1, 1, 0, 1, 0)]
    digests = {r.conv_id: r.sha256 for r in members.join(prefixes.member_digests(members), "ends").collect()}
    assert digests == {k: hashlib.sha256(str(k).encode()).hexdigest() for k in range(1, 6)}


def test_many_equal_conversations_over_many_shards(spark):
    rows = [(k, t, "user", f"{t}" if k % 2 else f"{t * k}") for k in range(3000) for t in range(3)]
    nodes, members = prefixes.prefix_trie(spark.createDataFrame([(*r, 0) for r in rows], TURNS).repartition(5))
    (top,) = nodes.where("depth = 0").collect()
    assert (top.n_convs, top.n_children, top.conv_id) == (3000, 1, 0)
    assert top.n_leaves == nodes.where("n_children = 0").count() == 1501
    (largest,) = prefixes.member_digests(members).join(members.groupBy("ends").count().orderBy("count", ascending=False).limit(1), "ends").collect()
    assert largest.sha256 == hashlib.sha256(",".join(str(k) for k in range(1, 3000, 2)).encode()).hexdigest()


def test_no_conversations(spark):
    nodes, members = prefixes.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == members.count() == prefixes.member_digests(members).count() == 0
