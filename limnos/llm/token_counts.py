"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are encoded once and counted by length.  Suffix sums over the histogram then say,
for any context limit, how many documents are longer, what a corpus truncated there holds,
and which share of documents fits, without another pass over the texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches
from limnos.llm.bpe import WordBpe, vocabulary_path
from limnos.session import checkpoint_dir
from limnos.sources.tables import read_table

#: Lengths that one task sums together; the sums of whole blocks are few.
BLOCK = 4096


def token_lengths(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``length`` in tokens of each row of ``documents``; 0 for a null or empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(WordBpe.from_file(vocabulary_file))

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        ids = shared.value.encode([text or "" for text in batch.column("text").to_pylist()])
        return {"length": pa.array(map(len, ids), pa.int64())}

    return map_batches(documents.select("text"), count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``length`` and ``n_docs`` of every length that occurs."""
    return (lengths.where(F.col("length").isNotNull())
            .groupBy("length").agg(F.count(F.lit(1)).alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit holds; one row for every length that occurs.

    * ``context_limit``: the length; ``n_docs``, ``n_tokens``: documents of just that length
      and their tokens
    * ``longer_docs``, ``longer_tokens``: documents above the limit and their tokens
    * ``truncated_tokens``: tokens of the whole corpus with each document cut at the limit
    * ``total_docs``, ``total_tokens``: the whole corpus
    * ``fits``: share of documents that the limit leaves whole (the limit is that quantile)

    Limits between two rows follow from the next higher row: with ``longer`` documents of
    that length and above, each step down takes as many tokens away.  An empty histogram
    gives no rows.
    """
    # read twice below: written once, so that texts are encoded once
    checkpoint_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()
    tokens = F.col("length") * F.col("n_docs")
    rows = histogram.select(F.floor(F.col("length") / BLOCK).alias("block"), "length", "n_docs",
                            tokens.alias("n_tokens"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("n_tokens").alias("tokens"))
    # one row a block of lengths: so few that one task can add them up
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)
    sums = blocks.select(
        "block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(whole).alias("total_docs"), F.sum("tokens").over(whole).alias("total_tokens"))
    inside = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    suffix = lambda own, rest: F.coalesce(F.sum(own).over(inside), F.lit(0)) + F.col(rest)
    return (rows.join(sums, "block")
            .withColumn("longer_docs", suffix("n_docs", "docs_above"))
            .withColumn("longer_tokens", suffix("n_tokens", "tokens_above"))
            .select(F.col("length").alias("context_limit"), "n_docs", "n_tokens", "longer_docs",
                    "longer_tokens",
                    (F.col("total_tokens") - F.col("longer_tokens")
                     + F.col("longer_docs") * F.col("length")).alias("truncated_tokens"),
                    "total_docs", "total_tokens",
                    (1 - F.col("longer_docs") / F.col("total_docs")).alias("fits")))


def run_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    documents = read_table(spark, tables_dir, "documents")
    return context_limits(length_histogram(token_lengths(documents, vocabulary_path())))
