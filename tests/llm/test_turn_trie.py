"""The conversation trie against one that rebuilds every conversation and compares all turns."""

import hashlib
import random
import zlib

from vigil.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, place string"


def slow_trie(rows):
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    own = {}
    for r in sorted(rows, key=order):
        own.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    members = {}
    whole = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole[c] = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        for d in range(len(whole[c]) + 1):
            members.setdefault(whole[c][:d], []).append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if whole[c] == node)))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_conversations():
    # Chat turns made up for the test; few different texts, so that many conversations share their beginnings.
    rng = random.Random(5)
    rows = []
    for conv in [*range(100), 1000, 1001, 1234567]:
        if conv in (20, 21, 60):
            continue
        rows += [(conv, t, ("user", "assistant")[t % 2], rng.choice(["yes", "no no", "a b\tc", ""]), "own", "own")
                 for t in range(rng.randrange(1, 7))]
    rows += [(7, None, None, None, "", ""), (7, None, "user", None, "", ""), (8, 0, "user", "tie", "", ""), (8, 0, "user", "tie", "", "")]
    return rows + [(5000 + i, 0, "user", "  same  ", "", "") for i in range(40)]


def test_nodes_equal_a_plain_trie(spark):
    rows = made_conversations()
    got = turn_trie.turn_trie(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(slow_trie(rows), key=str)


def test_equal_fingerprints_of_different_turns_are_noticed(spark):
    rows = [(c, 0, "user", f"text {c % 2}", "", "") for c in (100, 200, 300)]
    turns = turn_trie.placed_turns(spark.createDataFrame([*rows, (101, 0, "user", "other", "", "")], SCHEMA))
    prefixes = turn_trie.rebuilt_prefixes(turns)
    assert not turn_trie._differing(prefixes, turns)
    same = turn_trie.rebuilt_prefixes(turns.selectExpr("conv_id", "place", "role", "text", "words", "1L as a", "1L as b"))
    assert turn_trie._differing(same, turns)


def test_no_conversations(spark):
    assert turn_trie.turn_trie(spark.createDataFrame([(None, 1, "user", "x", "", "")], SCHEMA)).count() == 0
