"""The trie of conversation prefixes against one built from whole prefixes. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from usagemart.llm.prefix_trie import SlotTable, prefix_nodes

TURNS = "conv_id bigint, turn bigint, role string, text string"


def trie(turns, extra=()):
    """The nodes' rows, from every prefix of every conversation."""
    talks = defaultdict(list, {c: [] for c in extra})
    for c, turn, role, text in turns:
        talks[c].append(((turn is not None, turn or 0), (role or "", text or "")))
    talks = {c: tuple(x for _, x in sorted(v)) for c, v in talks.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in members if node}
    return sorted(((m[0], len(node), members[node[:-1]][0] if node else None, len(m), sum(len(x) == len(node) + 1 for x in below[node]),
                    sum(x not in parents for x in below[node]), sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below[node] if x),
                    sha256(",".join(str(c) for c in m if talks[c] == node).encode()).hexdigest()) for node, m in members.items()), key=str)


def test_equals_trie_of_whole_prefixes(spark):
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant"]) if t % 3 else "user", rng.choice(["hello there", "a b c", "why", ""]) if t else "good morning")
             for c in range(-5, 120) for t in range(rng.choice([1, 2, 3, 4, 6]))]
    turns += [(500 + c, t, "user", f"turn {t}") for c in range(40) for t in range(30)]  # long copies
    turns += [(700, None, None, None), (700, 0, "user", "x"), (701, 1, "", ""), (701, 1, "", ""), (702, 5, "user", "good morning")]
    df = spark.createDataFrame(turns, TURNS).selectExpr("*", "1 as depth", "'x' as words", "'y' as node_a")
    empty = spark.createDataFrame([(900,), (901,)], "conv_id bigint")
    for shard_rows in (1_000_000, 50):
        got = prefix_nodes(df, empty, shard_rows=shard_rows)
        assert sorted(map(tuple, got.collect()), key=str) == trie(turns, (900, 901))
    assert prefix_nodes(df.where("false")).collect() == []


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-2 ** 62, 2 ** 62, (2, 5000))
    b[:2500] = 7
    table = SlotTable(a, b)
    assert sorted(table.find(a, b)) == list(range(5000))
    assert (table.find(a + 1, b) == -1).all()
    assert len(SlotTable(a[:0], b[:0]).find(a[:0], b[:0])) == 0
