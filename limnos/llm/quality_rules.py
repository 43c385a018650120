"""Quality rules for documents, in the order that rejects most for the least work.

The rules stop at the first that rejects a document.  Each rule's cost and the share of documents
that it rejects are measured on a sample; the one that rejects most for its cost comes first.  The
order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.samples import sample_rows
from limnos.sources.tables import read_table

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in a row that make a repeated passage.
WINDOW = 8
#: Fewer words, or a larger share of repeated ones in percent, fail a document at once.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Documents that the cost and selectivity of the rules are measured on.
SAMPLE_DOCUMENTS = 2000
SAMPLE_PARTS = 4
#: How often a rule is repeated on a document to measure its cost, at first and at most.
FEWEST_COPIES, MOST_COPIES = 8, 64

#: Conditions that reject a document, over its text and the columns of ``measure_texts``.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated lines": "n_dup_lines > 0.3 * (1 + length(text) - length(replace(text, '\n', '')))",
    "capitals": r"regexp_count(text, '\\p{Lu}') > 0.5 * word_chars",
    "letters": r"regexp_count(text, '\\p{L}') < 0.5 * word_chars",
}


def passage_hashes(words: Column) -> Column:
    """A hash for each passage of ``WINDOW`` words, by its first word."""
    return F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
        lambda at: F.xxhash64(F.slice(words, at, WINDOW)))).otherwise(F.array().cast("array<bigint>"))


def repeated_starts(placed: Column) -> Column:
    """First words, in order, of the passages that occur twice or more.

    ``placed`` is a column with the hash and first word of each passage, in order of hash.
    """
    same = lambda row, at: F.coalesce(F.get(placed, at)["hash"] == row["hash"], F.lit(False))
    again = F.filter(placed, lambda row, k: same(row, k - 1) | same(row, k + 1))
    return F.array_sort(F.transform(again, lambda row: row["at"]))


def measure_texts(documents: DataFrame) -> DataFrame:
    """``documents`` with counts over the whole of each ``text``.

    * ``n_words``: runs of characters other than white space; ``word_chars``: code points in them
    * ``n_symbols``: characters that prose seldom has; ``n_dup_lines``: lines with a word that equal
      an earlier line
    * ``n_repeat_words``: words in passages of ``WINDOW`` words that the text holds twice or more

    A null text counts as empty.
    """
    words = F.filter(F.split("_text", WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    frame = (documents.withColumn("_text", F.coalesce("text", F.lit("")))
             .withColumns({"_words": words, "_lines": lines})
             .withColumn("_windows", passage_hashes(F.col("_words")))
             # most texts repeat no passage: sorting the passages is left to those that do
             .withColumn("_placed", F.when(
                 F.size(F.array_distinct("_windows")) < F.size("_windows"),
                 F.array_sort(F.transform("_windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))))
             .withColumn("_starts", repeated_starts(F.col("_placed"))))
    covered = F.aggregate(
        F.transform("_starts", lambda start, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - start, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("bigint"), lambda total, w: total + F.length(w)),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("bigint")),
    }).drop("_text", "_words", "_lines", "_windows", "_placed", "_starts")


def _seconds(sample: DataFrame, condition: str, copies: int) -> float:
    """Time to test ``condition`` ``copies`` times on each row; the better of two runs."""
    many = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    times = []
    for _ in range(2):
        began = time.perf_counter()
        # counted over the copies, as a filter would be applied before they are made
        many.agg(F.count_if(F.expr(condition))).first()
        times.append(time.perf_counter() - began)
    return min(times)


def order_rules(sample: DataFrame, rules: dict[str, str] = RULES) -> list[str]:
    """Names of ``rules``, most rejected for their cost on ``sample`` first.

    ``sample`` has the columns of ``measure_texts``.  Most of a short job's time goes into starting
    it, so the time of a job without a rule is taken off, and a rule is repeated on each row until its
    own time shows, ``MOST_COPIES`` times at most.
    """
    # a sample keeps the partitions of its table, nearly all of them empty
    sample = sample.repartition(SAMPLE_PARTS).cache()
    total = max(1, sample.count())
    rejected = sample.agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())).first()
    idle: dict[int, float] = {}
    worth = {}
    for name, rule in rules.items():
        copies = FEWEST_COPIES
        while True:
            if copies not in idle:
                idle[copies] = _seconds(sample, "text IS NULL", copies)
            cost = _seconds(sample, rule, copies) - idle[copies]
            if cost > idle[copies] / 2 or copies >= MOST_COPIES:
                break
            copies *= 8
        worth[name] = (rejected[name] + 0.5) / total / max(cost / copies, 1e-6)
    sample.unpersist()
    return sorted(rules, key=worth.__getitem__, reverse=True)


def judge_documents(documents: DataFrame, rules: dict[str, str] = RULES,
                    sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, the counts of ``measure_texts``, ``base_failed``, ``kept`` and ``rejected_by``.

    A document fails at once with fewer than ``LEAST_WORDS`` words or more than ``MOST_REPEATED``
    percent repeated ones.  The others meet ``rules``, ordered on a sample of
    ``sample_documents``; ``rejected_by`` names the first that rejects, and its order can differ
    between runs where several would.  Null and empty texts fail; repeated rows are kept.
    """
    texts = documents.select("doc_id", "text")
    names = order_rules(measure_texts(sample_rows(texts, sample_documents)), rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    cascade = reduce(lambda when, name: when.when(F.expr(rules[name]), F.lit(name)), names,
                     F.when(F.col("base_failed"), F.lit("base")))
    return (measure_texts(texts).withColumn("base_failed", failed).withColumn("rejected_by", cascade)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.isnull("rejected_by").alias("kept"), "rejected_by"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
