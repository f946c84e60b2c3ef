"""The conversation trie against one built turn by turn, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from newsfacets.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """One row per prefix, by walking all conversations."""
    members = defaultdict(list)
    for i in sorted(conversations):
        for d in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:d])].append(i)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
    ends = {p: ",".join(str(i) for i in m if len(conversations[i]) == len(p)) for p, m in members.items()}
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items()]


def _conversations():
    rng = random.Random(5)
    turns = {}
    for i in range(60):
        start = turns[rng.randrange(i)] if i and rng.random() < 0.8 else []
        turns[i] = start[:rng.randrange(len(start) + 1)] + [(rng.choice("ua"), rng.choice(["", "hé", "yes", "no"]))
                                                            for _ in range(rng.randrange(5))]
    turns |= {100 + i: list(turns[7]) for i in range(30)}
    turns[200] = [("u", "again")] * 150
    return turns


@pytest.mark.parametrize("task_arcs", [1 << 20, 150, 4])
def test_trie_equals_a_plain_walk(spark, task_arcs):
    turns = _conversations()
    rows = [(i, k if k else None, r or None, t or None, "x", 1) for i, of in turns.items() for k, (r, t) in enumerate(of)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "u", "of no conversation", None, None))
    ids = spark.createDataFrame([(i,) for i in turns], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, task_arcs=task_arcs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(turns), key=str)


def test_ties_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    assert [r.n_convs for r in prefix_trie(none, spark.createDataFrame([(3,), (4,), (3,)], "conv_id long")).collect()] == [2]
    rows = [(i, 1, r, t, None, None) for i in (1, 2) for r, t in (("u", "b"), ("a", "c"), ("u", "a"), ("u", "a"))][::-1]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    same = [("a", "c"), ("u", "a"), ("u", "a"), ("u", "b")]
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie({1: same, 2: same}), key=str)
