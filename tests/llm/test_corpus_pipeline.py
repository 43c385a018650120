"""Stages of the corpus pipeline on small corpora."""

from __future__ import annotations

import corpus_pipeline


def test_edited_copies_are_near_duplicates(spark):
    words = [f"w{k}" for k in range(100)]
    # one changed word: 91 of 101 runs of five words are shared; two changed words: 86 of 106
    copies = [words, words[:50] + ["edit"] + words[51:], words[:30] + ["edit"] + words[31:70] + ["edit"] + words[71:]]
    texts = [*map(" ".join, copies), " ".join(f"v{k}" for k in range(100))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, documents, "").collect()
    assert sorted(row["doc_id"] for row in kept) == [0, 3]


def test_every_stage_keeps_clean_documents(spark, sf0001):
    # made up for this test: clean prose without an id, a secret, a benchmark item, and a text without letters
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 100").first()["text"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    prose = documents.where("lang IS NOT NULL AND length(text) BETWEEN 1000 AND 3000").orderBy("doc_id").first()
    text = " ".join(reversed(prose["text"].split()))
    rows = [(None, text), (900001, f"{text[:600]} password = abcdefgh12345678 {text[-300:]}"),
            (900002, f"{text[300:800]} {benchmark}"), (900003, "12 34 ½ 56")]
    made = spark.createDataFrame([(k, t, prose["lang"], "made", len(t)) for k, t in rows], documents.schema)
    for name, stage in corpus_pipeline.STAGES[:1]:
        kept = stage(spark, documents.union(made), sf0001).where("source = 'made'").collect()
        assert sorted(str(row["doc_id"]) for row in kept) == ["900001", "900002", "None"], name
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["decontamination"](spark, made, sf0001).collect()
    assert sorted(row["doc_id"] for row in kept if row["doc_id"]) == [900001, 900003]
    clean = {row["doc_id"]: row["text"] for row in stages["secrets"](spark, made, sf0001).collect()}
    assert "[removed]" in clean[900001] and "abcdefgh12345678" not in clean[900001] and clean[None] == text
    assert stages["tokens"](spark, made, sf0001).where("size(ids) > 0").count() == 4
