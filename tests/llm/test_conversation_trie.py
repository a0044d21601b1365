"""The prefix tree of conversations against a plain dictionary of all openings."""

import hashlib
from collections import defaultdict

import pytest

from martlake.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, path int"
ASK, ANSWER, THANKS = ("user", "Où est le chat ?"), ("assistant", "On the mat."), ("user", "")
# Made-up chats: copies, shared openings, one without turns, nulls and a very long one.
CHATS = [(7, [ASK, ANSWER]), (3, [ASK, ANSWER]), (12, [ASK, ANSWER, THANKS]), (4, [ASK]), (5, []),
         (6, None), (8, [("user", None), ANSWER]), (9, [THANKS, ANSWER, ASK]), (10, [None]),
         (11, [("use", "rx")]), (13, [("user", "x")]), (20, [ASK, ANSWER] * 150), (21, [ASK, ANSWER] * 149),
         (22, [ASK, ("assistant", "x" * 100_000)])]


def _tree(chats):
    """Rows of the tree from every opening of every conversation."""
    plain = [(i, tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or []))
             for i, turns in chats]
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in plain:
        ends[turns].append(i)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ids = ",".join(map(str, sorted(ends[node])))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                  len(members[node]), len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(ids.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("task_turns", [20_000, 310])
def test_tree_equals_all_openings(spark, task_turns):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in CHATS], SCHEMA)
    got = [tuple(r) for r in prefix_tree(frame, task_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == _tree(CHATS)


def test_many_copies_repeated_rows_and_no_rows(spark):
    # Made-up: one chat 10,000 times, more than are listed at once, and another row twice.
    chats = [(i, [ASK]) for i in range(10_000)] + [(20_000, [ANSWER])] * 2
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in chats], SCHEMA)
    assert {tuple(r) for r in prefix_tree(frame).collect()} == _tree(chats)
    assert prefix_tree(frame.limit(0)).collect() == []


def test_rows_without_id_are_members_without_name(spark):
    frame = spark.createDataFrame([(None, [ASK], "x", 1), (5, [ASK], "x", 1)], SCHEMA)
    top = prefix_tree(frame).where("depth = 1").first()
    assert (top.conv_id, top.n_convs, top.ends_sha256) == (5, 2, hashlib.sha256(b"5").hexdigest())
