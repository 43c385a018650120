"""Ranks taken by many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from limnos.operators.ranks import with_rank


def test_ranks_run_on_across_partitions(spark):
    rows = [((k * 37) % 500 // 2, k) for k in range(500)] + [(None, -1)]
    frame = spark.createDataFrame(rows, "value int, id int").repartition(7)
    found = sorted((row["rank"], row["value"], row["id"]) for row in with_rank(frame, "rank", F.desc("value"), "id").collect())
    expected = sorted(rows, key=lambda row: (-1 if row[0] is None else row[0]) * -1000 + row[1] if row[0] is not None else 10**9)
    assert found == [(rank, *row) for rank, row in enumerate(expected, 1)]
    assert with_rank(frame.limit(0), "rank", "id").count() == 0
