from collections import defaultdict
import random

from voltframe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def plain(rows, more=()):
    """Every prefix of every conversation, listed one by one."""
    turns = defaultdict(list, {i: [] for i in more})
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            turns[conversation].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {i: tuple(t[1:] for t in sorted(v)) for i, v in turns.items()}
    members = defaultdict(set)
    for i, v in whole.items():
        for depth in range(len(v) + 1):
            members[v[:depth]].add(i)
    children = defaultdict(set)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in below[p]),
             sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q)) for p, m in members.items()}, whole


def found(trie):
    return {tuple(r) for r in trie.nodes.select("first_id", "depth", "parent_first_id", "n_conversations", "n_children", "n_leaves", "saved_bytes").collect()}


def test_equals_plain_listing(spark):
    # Invented chat turns.
    rng = random.Random(1)
    rows = [(i, t if t else None, rng.choice(["user", None]), rng.choice(["a", "é", None, ""]), 1) for i in range(60) for t in range(rng.choice([1, 2, 3, 5, 9]))]
    rows += [(100 + i, t, "user", f"turn {t}" if t < 17 + i else f"own {i}", 1) for i in range(3) for t in range(21)]
    rows += [(200, 1, "a", "same", 1), (200, 1, "a", "same", 1), (None, 1, "user", "no id", 1)]
    more = spark.createDataFrame([(7,), (300,), (None,)], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), more)
    expected, whole = plain(rows, [300])
    assert found(trie) == expected
    assert {(r.conv_id, r.depth) for r in trie.ends.join(trie.nodes, "node").collect()} == {(i, len(v)) for i, v in whole.items()}


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 1, "ab", "c", 0), (2, 1, "a", "bc", 0)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain(rows)[0]


def test_empty_table(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0
