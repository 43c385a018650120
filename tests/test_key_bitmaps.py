"""Large tables are reduced to the keys that can matter before they are shuffled."""

from pyspark.sql import functions as F

from limnos.operators.joins import likely_matches, without_keys


def test_all_matches_and_few_others_are_left(spark):
    large = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("text").alias("t"))
    few = spark.range(100, 150).select(F.col("id").alias("k"))
    kept = {row["k"] for row in likely_matches(large, few, ["k"]).collect()}
    assert kept >= set(range(100, 150)) and len(kept) < 60
    left = without_keys(large, few, "k")
    assert left.columns == ["k", "t"]
    assert sorted(row["k"] or 0 for row in left.collect()) == [k for k in range(20_000) if not 100 <= k < 150]


def test_no_keys_leave_every_row(spark):
    none = spark.range(0).select(F.col("id").alias("k"))
    rows = spark.range(5).select(F.col("id").alias("k"))
    assert without_keys(rows, none, "k").count() == 5 and likely_matches(rows, none, ["k"]).count() == 0


def test_few_keys_get_a_small_bitmap(spark):
    large, few = spark.range(100_000).withColumnRenamed("id", "k"), spark.range(0, 100_000, 1000).withColumnRenamed("id", "k")
    kept = {row["k"] for row in likely_matches(large, few, ["k"], few.count()).collect()}
    assert kept >= {*range(0, 100_000, 1000)} and 100 < len(kept) < 10_000
