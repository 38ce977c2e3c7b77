"""The trie of shared conversation beginnings, against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicflow.llm import conversation_trie as trie
from civicflow.llm.queries import shared_beginnings

TURNS = "conv_id long, turn long, role string, text string, node string"


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.binary(max_size=5), st.integers(), max_size=300))
def test_the_tree_holds_every_key(rows):
    root = trie.Node(b"")
    for key, value in rows.items():
        trie.insert(root, key, value)
    found, todo = {}, [(root, b"")]
    for node, path in todo:
        path += node.path
        if node.value is not None:
            found[path] = node.value
        kids = [k for k in node.kids if k]
        assert node is root or node.value is not None or len(kids) > 1  # paths are packed
        assert all(node.child(k.path[0]) is k for k in kids)
        todo.extend((k, path) for k in kids)
    assert found == rows


def nodes_by_hand(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for path, cs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = ",".join(str(c) for c in cs if len(convs[c]) == len(path))
        rows.append((
            cs[0], len(path), members[path[:-1]][0] if path else None, len(cs),
            sum(len(p) == len(path) + 1 for p in below), len(childless),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("tree_bytes", [30, trie.TREE_BYTES])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, tree_bytes):
    """Made-up turns with many copies, in one tree per range and in many."""
    monkeypatch.setattr(trie, "TREE_BYTES", tree_bytes)
    rng = random.Random(3)
    convs = {}
    for c in range(250):
        turns = [(rng.choice("ua"), rng.choice(["hi", "go on", "", "one two three"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
        convs[c * 7 % 251] = list(rng.choice(list(convs.values())))[:3] + turns if convs and rng.random() < 0.6 else turns
    convs |= {300 + i: [("u", f"word {i}"), ("a", "x " * i)] for i in range(70)}  # more branches than a small node holds
    rows = [(c, i, r or None, t or None, "own") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    assert sorted(map(tuple, shared_beginnings(turns, ids).collect()), key=str) == nodes_by_hand(convs)


def test_odd_turns_and_no_turns(spark):
    long = [(9, i, "u", "w", None) for i in range(3000)]
    rows = [(1, None, None, None, None), (1, 1, "u", "b", None), (2, 0, "", "", None), (2, 5, "u", "b", None), (None, 1, "u", "lost", None), *long]
    expected = nodes_by_hand({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")]})
    got = shared_beginnings(spark.createDataFrame(rows, TURNS)).collect()
    assert len(got) == 3003 and max(r["depth"] for r in got) == 3000
    assert {tuple(r) for r in expected if r[1]} <= {tuple(r) for r in got}
    assert shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0
