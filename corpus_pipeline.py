"""Cleaning of a document corpus, stage by stage, up to token ids.

Each stage takes ``(spark, documents, tables_dir)``.  ``run`` writes what a stage returns as Parquet
in the shared checkpoint folder and gives it to the next one, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm import bpe, decontamination, language, near_duplicates, secrets
from limnos.operators.joins import without_keys
from limnos.session import checkpoint_dir
from limnos.sources.tables import read_table

#: Documents whose language is less sure go.
LEAST_LANGUAGE_SCORE = 0.5
#: Documents are near duplicates where they share so many percent of their runs of so many words.
DUPLICATE_WORDS = 5
DUPLICATE_SIMILARITY = 80


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or with no clear language."""
    model = language.train_languages(documents.where(~language.is_held_out("doc_id")).select("doc_id", "text", "lang"))
    return language.keep_sure(documents, model, LEAST_LANGUAGE_SCORE)


def one_of_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat this id are the same document and all stay, as do rows without an id.
    """
    groups = near_duplicates.link_near_duplicates(documents, shingle_words=DUPLICATE_WORDS, similarity=DUPLICATE_SIMILARITY)
    others = groups.where("doc_id <> component_id").select("doc_id").checkpoint()
    return without_keys(documents, others, "doc_id")


def without_benchmarks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    checkpoint_dir(spark)  # sets one where the session has none
    found = decontamination.find_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    return without_keys(documents, found.select("doc_id").checkpoint(), "doc_id")


def without_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take secrets out of the texts."""
    ratios = secrets.train_markov(secrets.labelled_strings(documents))
    return secrets.redact_secrets(documents, ratios).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    return bpe.decode_ids(bpe.encode_texts(documents, bpe.vocabulary_path()), bpe.vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
