"""Removal of repeated passages against all strings of each text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from limnos.llm import repeated_passages
from limnos.llm.repeated_passages import LENGTH, find_repeats, repeat_digests


def expected(texts: list[str | None]) -> list[tuple]:
    raw = [(text or "").encode() for text in texts]
    held = Counter(text[k : k + LENGTH] for text in raw for k in range(len(text) - LENGTH + 1))
    rows = []
    for text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - LENGTH + 1):
            if held[text[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        rows.append((len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize(("bucket_rows", "stretch"), [(20_000, 1 << 20), (2, 500)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, bucket_rows, stretch):
    monkeypatch.setattr(repeated_passages, "STRETCH", stretch)
    draw = random.Random(3)
    prose = lambda size: "".join(draw.choice("abcdé ") for _ in range(size))
    common, copied = prose(260), prose(700)
    texts = [None, "", "short", "x" * 199, "x" * 200, "y" * 450, "ab" * 300, copied, copied, copied[:199], "Ü" + copied[3:640]]
    texts += [prose(draw.randrange(300)) + common[draw.randrange(40) :] + prose(150) for _ in range(9)]
    texts += [prose(90) + common + prose(50) + common[20:] + prose(30), prose(1900) + copied[100:420] + prose(10)]
    documents = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, n_bytes long")
    found = repeat_digests(find_repeats(documents, bucket_rows=bucket_rows)).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == expected(texts)


def test_repeated_rows_are_copies(spark):
    text = " ".join(f"w{k}" for k in range(80))
    documents = spark.createDataFrame([(None, text), (4, text), (4, text), (5, None)], "doc_id long, text string")
    rows = repeat_digests(find_repeats(documents)).collect()
    assert sorted(row["n_removed"] for row in rows) == [0, len(text), len(text), len(text)]
    assert find_repeats(documents.limit(0)).count() == 0
