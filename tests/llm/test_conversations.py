"""The prefix trie against one that holds every prefix, on conversations made up for the test."""

import random
from hashlib import sha256

import pytest

from sparkrec.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plainly(conversations):
    """``conversations``: turns (role, text) by id."""
    members, children = {}, {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[x] for x in below)
    return sorted((m[0], len(n), m[0] if not n else members[n[:-1]][0], len(m), len(children.get(n, [])), leaves[n], saved[n],
                   sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


@pytest.mark.parametrize("length", [1, 4])
def test_trie_equals_one_of_all_prefixes(spark, length):
    draw = random.Random(length)
    conversations = {c: [(draw.choice(["user", "bot"]), draw.choice(["", "é", "hello"])) for _ in range(draw.randint(0, 6))]
                     for c in range(250)}
    conversations |= {c: [("user", "same")] * 30 for c in range(1000, 1100)} | {2000: [("user", "same")] * 90}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, length).collect()
    assert sorted((r[0], r[1], r[0] if r[2] is None else r[2], *r[3:]) for r in found) == plainly(conversations)
    assert [r.depth for r in found if r.parent_conv_id is None] == [0]


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 5, "user", None), (2, 0, "", "first"), (2, 1, "user", ""), (None, 0, "user", "lost"),
            (3, 0, "", "first"), (3, 1, "user", ""), (3, 1, "user", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found) == [(0, 3, 10), (1, 3, 10), (2, 3, 0), (3, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
