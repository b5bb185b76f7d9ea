"""The trie against one built in memory, in shards and with queues small enough to spill."""

import hashlib
import random
from collections import defaultdict

import pytest

from dxlens.llm import tries

TURNS = "conv_id long, turn int, role string, text string, depth string"


def trie_of(conversations):
    """Made in memory from ``{conv_id: [(role, text), ...]}``."""
    nodes, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        path = tuple(conversations[c])
        for d in range(len(path) + 1):
            nodes[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
        ends[path].append(c)
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + (len(nodes[path]) - 1) * len(path[-1][1] if path else "")
    return sorted(
        (members[0], len(path), nodes[path[:-1]][0] if path else None, len(members), len(children[path]), leaves[path],
         saved[path], hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, members in nodes.items())


@pytest.mark.parametrize("limit", [1, 7, 200_000])
def test_trie(spark, limit):
    rng = random.Random(limit)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "hi", "é₂", "ok"])) for _ in range(rng.randrange(1, 7))]
                     for c in range(300)}
    # Copies, and one long conversation.
    conversations |= {c: [("user", "same"), ("assistant", "reply")] for c in range(300, 500)}
    conversations[500] = [("user", str(i)) for i in range(3000)]
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    silent = [(7,), (1000,), (1001,), (1001,), (None,)]
    conversations |= {1000: [], 1001: []}
    found = tries.conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS),
                                    spark.createDataFrame(silent, "conv_id long"), limit)
    assert sorted(map(tuple, found.collect())) == trie_of(conversations)


def test_no_conversations(spark):
    assert tries.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_returns_items_in_order():
    queue, rng = tries.SpillingQueue(5), random.Random(2)
    items = [(rng.randrange(20), i) for i in range(2500)]
    for item in items:
        queue.push(item)
    assert [x for k in range(20) for x in sorted(queue.pop_equal((k,)))] == sorted(items)
