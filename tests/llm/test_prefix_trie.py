"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from limnos.llm.prefix_trie import conversation_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = sorted(members[node])
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(number) for number in own if len(conversations[number]) == len(node))
        rows.append((own[0], len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("most_cells", [1 << 20, 1])
def test_nodes_equal_those_built_in_memory(spark, monkeypatch, most_cells):
    if most_cells == 1:  # a sketch so small that it proves little
        monkeypatch.setattr("limnos.llm.prefix_trie.LEAST_CELLS", 8)
        monkeypatch.setattr("limnos.llm.prefix_trie.SLICE", 8)
    draw = random.Random(2)
    # made-up turns; some conversations have none, some are equal, and ids can be negative
    conversations = {number: [(draw.choice(["user", "assistant", ""]), draw.choice(["hi", "yes", ""])) for _ in range(draw.randrange(5))]
                     for number in range(-3, 60)}
    rows = [(number, None if k == 0 else k, role or None, text or None, 1.0)
            for number, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1.0)], "conv_id long, turn long, role string, text string, depth double")
    known = spark.createDataFrame([(number,) for number in [*conversations, 5, None]], "conv_id long")
    found = conversation_trie(turns, known, most_cells).fillna({"parent_conv_id": -1}).collect()
    parents = {(row["depth"], row["parent_conv_id"]) for row in found if row["depth"] == 0}
    assert sorted(map(tuple, found)) == expected(conversations) and parents == {(0, -1)}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turns, turns.select("conv_id")).count() == 0
