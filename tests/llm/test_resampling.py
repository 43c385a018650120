"""Importance resampling against features counted one by one."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from limnos.llm.resampling import BUCKETS, resample

ODD_TEXTS = [None, "", "\n \n", "Été-DÉJÀ 2Go\r\nvu", "a\n\nb\n", "-" * 9, "w" * 70 + " " + "w" * 64 + " x\n" + "w" * 63, "one\ttwo\nthree"]


def features(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(feature.encode()) % BUCKETS for feature in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_weights_and_ranks_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(50)]
    line = lambda: " ".join(draw.choices(words, k=draw.randrange(12)))
    shared = [line() for _ in range(6)]
    texts = ODD_TEXTS + ["\n".join(draw.choice([line(), draw.choice(shared)]) for _ in range(draw.randrange(9))) for _ in range(60)]
    target = ["w1 w2 w3", "w1 W2\nw3", None]

    source = Counter(bucket for text in texts for bucket in features(text))
    wanted = Counter(bucket for text in target for bucket in features(text))
    ratio = (source.total() + BUCKETS) / (wanted.total() + BUCKETS)
    gain = [math.floor(1000 * math.log(ratio * (wanted[k] + 1) / (source[k] + 1))) for k in range(BUCKETS)]
    expected = {}
    for k, text in enumerate(texts):
        own = features(text)
        weight = sum(gain[bucket] for bucket in own) // len(own) if own else 0
        chance = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[k] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))
    long_enough = sorted((k for k in expected if expected[k][0] >= 39), key=lambda k: (-expected[k][2], k))
    ranks = {k: rank for rank, k in enumerate(long_enough[: len(long_enough) // 4], 1)}

    documents = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, rank int")
    found = resample(documents, spark.createDataFrame([(text,) for text in target], "text string")).collect()
    assert {row["doc_id"]: (row["n_features"], row["weight"], row["score"], row["rank"]) for row in found} == {
        k: (*row, ranks.get(k)) for k, row in expected.items()}


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    rows = resample(spark.createDataFrame([(None, "a b " * 20), (1, None), (1, None)], empty.schema), empty).collect()
    assert sorted(row["n_features"] for row in rows) == [0, 0, 79]
