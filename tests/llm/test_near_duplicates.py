"""The near-duplicate join against all pairs, and the parts that it is made of."""

from __future__ import annotations

import random

import numpy as np

from limnos.llm import near_duplicates
from limnos.llm.components import connected_components
from limnos.llm.metric_join import link_within
from limnos.llm.near_duplicates import link_near_duplicates


def components(count: int, linked) -> list[int]:
    """Smallest member that links lead to, from all pairs."""
    first = list(range(count))
    for _ in range(count):
        for a in range(count):
            for b in range(a):
                if linked(a, b):
                    first[a] = first[b] = min(first[a], first[b])
    return first


def test_links_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(400)}" for _ in range(size)] for size in (11, 12, 60, 60, 200)]
    texts = [None, "", "a", "A", "a b", "a b c", " ".join(base[0]), " ".join(base[0][:-1])]
    for words in base:
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 40)):
                copy[draw.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))

    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    linked = lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, anchors string")
    rows = sorted(tuple(row) for row in link_near_duplicates(documents).collect())
    assert rows == [(k, len(sets[k]), first) for k, first in enumerate(components(len(texts), linked))]
    assert link_near_duplicates(documents.limit(0)).count() == 0


def test_large_regions_are_joined_in_parts(spark, monkeypatch):
    # a chain of made-up copies: each has one word changed, and every six the common text changes by one
    texts, base = [], [f"w{k}" for k in range(200)]
    for k in range(60):
        if k % 6 == 0:
            base[k * 3] = f"new{k}"
        texts.append(" ".join(base[: k * 3 + 9] + [f"edit{k}"] + base[k * 3 + 10 :]))
    sets = [{tuple(words[k : k + 3]) for k in range(len(words) - 2)} for words in map(str.split, texts)]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    assert not linked(0, 59)

    join_sets, largest = near_duplicates._join_sets, []

    def measured(close, size, radius):
        counts = close.groupBy("region", "part", "turn").count().collect()
        largest.append(max((row["count"] for row in counts), default=0))
        return join_sets(close, size, radius)

    monkeypatch.setattr(near_duplicates, "_join_sets", measured)
    monkeypatch.setattr(near_duplicates, "SHARED_PIVOTS", 2)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(link_near_duplicates(documents, region_rows=12).collect())
    assert [row["component_id"] for row in rows] == components(len(texts), linked)
    assert 12 < max(largest) <= 45, largest


def test_repeated_and_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(5, text), (5, text), (3, text), (None, text), (None, None)]
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"] or 0) for row in found) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]


def test_pivots_and_windows_lose_no_link():
    points = np.random.default_rng(1).random((120, 2))
    distance = lambda one, others: np.abs(points[one] - points[others]).sum(axis=-1)
    found = link_within(len(points), distance, 0.09)
    assert found == components(len(points), lambda a, b: distance(a, b) <= 0.09)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)]
    found = {row["node"]: row["component"] for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_long_documents_are_told_apart_before_their_sets_are_compared(spark, monkeypatch):
    draw = random.Random(9)
    monkeypatch.setattr(near_duplicates, "FINE_BYTES", 0)
    # made up: long texts that share one passage, each with a near copy
    passage, texts = [f"p{k}" for k in range(60)], []
    for _ in range(6):
        words = passage + [f"w{draw.randrange(10**6)}" for _ in range(4000)]
        texts += [" ".join(words), " ".join(words[:2000] + ["edit"] + words[2000:])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for region_rows in (2000, 5):  # in one task, and in a region that is too large for one
        found = sorted(link_near_duplicates(documents, shingle_words=5, similarity=80, region_rows=region_rows).collect())
        assert [row["component_id"] for row in found] == [k // 2 * 2 for k in range(12)]


def test_long_texts_and_their_beginnings_are_linked(spark):
    # made up: 28,000 words and the first 26,040 of them are 93 percent similar, also among many excerpts
    draw = random.Random(1)
    words = [f"w{draw.randrange(10**6)}" for _ in range(28_000)]
    texts = [" ".join(words), " ".join(words[:26_040])] + [" ".join(words[k * 500 : k * 500 + 4000]) for k in range(48)]
    found = {row["doc_id"]: row["component_id"] for row in link_near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[1] == 0 and found[2] == 2
