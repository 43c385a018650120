"""Benchmark items in documents, held against alignments of every document with every item."""

from __future__ import annotations

import random

from limnos.llm import decontamination

DOCUMENTS = "doc_id long, text string"


def whole_alignment(item: list[str], text: list[str]) -> float:
    """Smith-Waterman over a whole text, cell by cell."""
    before, best = [0.0] * (len(text) + 1), 0.0
    for word in item:
        row = [0.0]
        for k, other in enumerate(text):
            row.append(max(0.0, before[k] + (1 if word == other else -0.5), before[k + 1] - 0.5, row[k] - 0.5))
        before, best = row, max(best, *row)
    return best / len(item)


def edited(words: list[str], chance: random.Random, share: float) -> list[str]:
    """Made-up edits: words changed, taken out or followed by a new one."""
    out = []
    for word in words:
        edit = chance.choice(["change", "drop", "add"]) if chance.random() < share else ""
        out += {"change": [f"new{chance.random()}"], "drop": [], "add": [word, "more"], "": [word]}[edit]
    return out


def test_matches_equal_alignments_of_all_pairs(spark):
    chance = random.Random(5)
    common = [f"c{k}" for k in range(12)]  # so that every document holds many seeds of every item
    words = lambda n: [chance.choice(common) if chance.random() < 0.5 else f"w{chance.randrange(400)}" for _ in range(n)]
    items = {k: words(chance.choice([4, 9, 10, 15, 40])) for k in range(40)}
    texts = {}
    for k in range(120):
        item = items[k % 40]
        half = item[: len(item) // 2 + 2] if k % 5 == 0 else item
        texts[k] = words(60) + edited(half, chance, 0.0 if k % 5 == 0 else 0.12) + words(60) + edited(item, chance, 0.2)
    expected = {(d, i): score for d, text in texts.items() for i, item in items.items()
                if (score := whole_alignment(item, text)) >= 0.5 and len(item) >= decontamination.LEAST_TRIPLE_WORDS}
    documents = spark.createDataFrame([(k, " ".join(text)) for k, text in texts.items()], DOCUMENTS)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    for at_once in (decontamination.ITEMS_AT_ONCE, 15):
        rows = decontamination.find_contamination(documents, benchmark, items_at_once=at_once).collect()
        found = {(row["doc_id"], row["item_id"]): row["score"] for row in rows}
        long = {pair: score for pair, score in found.items() if len(items[pair[1]]) >= decontamination.LEAST_TRIPLE_WORDS}
        assert len(rows) == len(found) and len(expected) > 50
        assert {k: round(v, 4) for k, v in long.items()} == {k: round(v, 4) for k, v in expected.items()}
