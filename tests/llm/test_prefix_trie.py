"""The prefix trie against a plain dictionary of prefixes. All chat turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwright.llm.prefix_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """``conversations``: turns by id."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def ordered(df):
    return sorted(tuple(row) for row in df.collect())


def made_up(rng, conversations, turns, words):
    made = {}
    for conv_id in range(conversations):
        start = made[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        start = start[: rng.randint(0, len(start))] if rng.random() < 0.7 else start
        more = [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randint(0, turns))]
        made[conv_id] = start + more
    return made


@pytest.mark.parametrize("shard_turns, segment_turns", [(100_000, 128), (1, 128), (7, 3), (40, 1), (100_000, 2)])
def test_same_as_plain_trie(spark, shard_turns, segment_turns):
    rng = random.Random(segment_turns * 1000 + shard_turns)
    made = made_up(rng, 150, 5, ["", "a", "b", "é🙂", "long " * 20])
    made |= {1000 + i: [("user", "hello")] * 3 for i in range(60)} | {2000: [("user", "x")] * 40, 2001: [("user", "x")] * 37 + [("user", "y")] * 9}
    rows = [(c, i, *turn, "x") for c, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert ordered(prefix_trie(table, ids, segment_turns, shard_turns)) == plain_trie(made)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first", "x"), (1, 0, None, None, "x"), (1, 5, "user", "again", "x"), (1, 5, "user", "again", "x"),
        (2, None, "user", "first", "x"), (2, 3, "", "", "x"), (None, 1, "user", "nobody's", "x"), (-3, None, None, None, None),
    ]
    made = {1: [("user", "first"), ("", ""), ("user", "again"), ("user", "again")], 2: [("user", "first"), ("", "")], -3: [("", "")]}
    assert ordered(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(made)
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    silent = spark.createDataFrame([(4,), (11,), (11,), (None,)], "conv_id long")
    assert ordered(prefix_trie(nothing, silent)) == plain_trie({4: [], 11: []})


def test_turns_are_numbered_within_conversations(spark):
    rows = [(c, t, "r", str(t), "x") for c in (3, 1, 2) for t in (9, None, 4)]
    got = number_turns(spark.createDataFrame(rows, SCHEMA), ["turn"]).collect()
    assert {(r["conv_id"], r["turn"]): r["position"] for r in got} == {(c, t): p for c in (1, 2, 3) for p, t in enumerate((None, 4, 9), 1)}
