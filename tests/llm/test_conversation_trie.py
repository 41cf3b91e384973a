"""The prefix tree against sets of prefixes. The chat turns are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import conversation_trie as trie
from ledgerlens.llm.range_minimum import RangeMinimum

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_nodes(conversations):
    """Per prefix: smallest member, that of the parent, depth, members, children, leaves and saved characters."""
    members, children = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, own in members.items():
        for k in range(len(prefix) + 1):
            leaves[prefix[:k]] += not children[prefix]
            saved[prefix[:k]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted((min(own), min(members[p[:-1]]) if p else -1, len(p), len(own), children[p], leaves[p], saved[p]) for p, own in members.items())


def nodes(spark, conversations, shard=trie.SHARD):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_nodes(trie.conversation_paths(spark.createDataFrame(rows, TURNS), every), shard).collect()
    assert len({bytes(r.node) for r in found}) == len(found)
    return sorted((r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in found)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("shard", [1, 12, trie.SHARD])
def test_nodes_of_any_shards(spark, small_batches, shard):
    rng = random.Random(shard)
    said = [("user", "Hi"), ("user", "Hi é"), ("assistant", ""), ("", "Hi"), ("assistant", "Good day \U0001f600")]
    some = {c: tuple(rng.choices(said, weights=[9, 2, 2, 1, 1], k=rng.randrange(7))) for c in range(120)}
    some |= {c: some[3] for c in range(200, 230)} | {500: tuple(said[0] for _ in range(60))}
    assert nodes(spark, some, shard) == plain_nodes(some)


def test_one_conversation_and_none(spark):
    for some in ({7: ()}, {7: (("user", "a"),)}, {}):
        assert nodes(spark, some) == plain_nodes(some)


def test_odd_turns(spark):
    """NULLs, repeated turn numbers and rows without a conversation."""
    rows = [(1, None, "user", "first", "x"), (1, 5, None, None, "x"), (1, 2, "user", "b", "x"), (2, 0, "user", "first", "x"), (2, 1, "user", "b", "x"),
            (2, 9, "", "", "x"), (None, 0, "user", "first", "x"), (3, 1, "a", "x", "x"), (3, 1, "a", "y", "x"), (4, 1, "a", "y", "x"), (4, 1, "a", "x", "x")]
    found = trie.prefix_nodes(trie.conversation_paths(spark.createDataFrame(rows, TURNS))).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, 0, 4), (1, 1, 2), (1, 2, 2), (1, 3, 2), (3, 1, 2), (3, 2, 2)]


def test_partners_of_parentheses():
    rng = random.Random(3)
    for size in (1, 5, 40, 700):
        left, depth, signs = size, 0, []
        while left or depth:
            opens = left and (not depth or rng.random() < 0.55)
            signs.append(1 if opens else -1)
            left, depth = left - bool(opens), depth + signs[-1]
        stack, partner = [], {}
        for i, s in enumerate(signs):
            if s == 1:
                stack.append(i)
            else:
                partner[stack.pop()] = i
        opened = np.flatnonzero(np.array(signs) == 1)
        assert trie.closing(np.cumsum(signs), opened, 4).tolist() == [partner[i] for i in opened.tolist()]


def test_range_minimum():
    values = np.random.default_rng(4).integers(0, 99, 70)
    start, end = np.triu_indices(71, 1)
    assert RangeMinimum(values)(start, end).tolist() == [values[a:b].min() for a, b in zip(start, end)]
