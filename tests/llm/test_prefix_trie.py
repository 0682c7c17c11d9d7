"""The trie of openings against one that lists every opening of every conversation; all turns are made up."""

import hashlib
import random
from collections import defaultdict

from fitcast.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, digest string"


def expected(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members, children, saved, leaves = defaultdict(list), defaultdict(list), {}, {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below = children[node]
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[n] for n in below)
        leaves[node] = sum(leaves[n] for n in below) or 1
    ends = {n: ",".join(str(c) for c in sorted(m) if len(paths[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found(turns, others=None):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.shared_openings(turns, others).collect())


def test_equals_all_openings(spark):
    draw = random.Random(4)
    rows = []
    for conv_id in range(300):
        for turn in range(draw.choice([1, 2, 3, 5, 9, 40])):
            rows.append((conv_id - 20, turn, draw.choice(["user", None]), draw.choice(["a", "a", "bb", None]), 1, "x"))
    others = [-500, 3, 900]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    assert found(turns, spark.createDataFrame([(c,) for c in others], "conv_id long")) == expected(rows, others)


def test_odd_tables(spark):
    rows = [(1, None, None, None, None, None)] * 2 + [(None, 1, "user", "x", 1, "x"), (2, 3, "u", "é😀" * 9000, 1, "x"),
                                                      (2, 3, "u", "b", 1, "x"), (2, None, "", "", 1, "x"), (3, 0, "", None, 1, "")]
    assert found(spark.createDataFrame(rows, TURNS).repartition(1)) == [r for r in found(spark.createDataFrame(rows, TURNS))]
    sizes = [r[:2] + r[3:6] for r in found(spark.createDataFrame(rows, TURNS))]
    assert sizes == [(1, 0, 3, 1, 2), (1, 1, 3, 2, 2), (1, 2, 1, 0, 1), (2, 2, 1, 1, 1), (2, 3, 1, 0, 1)]
    assert found(spark.createDataFrame([], TURNS)) == []


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            assert prefix_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_search_finds_the_last_node_on_a_path():
    draw = random.Random(6)
    trie, seen = prefix_trie.PrefixTrie(), set()
    for conv_id in range(2000):
        path = [draw.choice("aaab") for _ in range(draw.randint(0, 30))]
        digests = ["".join(path[:i + 1]).encode() for i in range(len(path))]
        node = trie.last_node_on(digests)
        assert node.high <= len(digests) and node.path[0][:node.high] == digests[:node.high]
        deeper = [n for n in trie.handles.values() if node.high < n.high <= len(digests)
                  and n.path[0][n.high - 1] == digests[n.high - 1]]
        assert not deeper
        trie.insert([(conv_id, digests, [1] * len(path), (1, 0, 0))])
        seen |= {*digests}
    rows = list(trie.expand())
    assert len(rows) == len(seen) + 1 and rows[-1][5] == 2000
