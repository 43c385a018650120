"""Replay of monthly lab deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from limnos.plans import lab, loads


def test_first_delivery_of_an_analysis_adds_it(spark, sf0001, scratch_dir):
    row = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet")).where("result IS NOT NULL").limit(1)
    made = lambda received, sample, result, code="s": (
        row.withColumn("received_at", F.lit(received).cast("timestamp")).withColumn("sample_date", F.lit(sample).cast("date"))
        .withColumn("result", F.lit(result).cast("double")).withColumn("sample_code", F.lit(code).cast("string")))
    rows = [made("2020-03-31 23:59:59", "2020-03-01", 1), made("2020-03-02 00:00:00", "2020-03-01", 1),  # twice in a month
            made("2020-04-01 00:00:00", "2020-03-01", 1), made("2020-04-05 00:00:00", "2019-01-01", 2, None),  # one known, one new
            made("2020-06-01 00:00:00", "2019-01-01", 2, None), made("2020-06-01 00:00:00", "2024-01-01", None),
            made("2020-01-01 00:00:00", "2020-01-01", None)]
    whole = rows[0]
    for other in rows[1:]:
        whole = whole.union(other)
    tables, home = f"{scratch_dir}/tables", f"{scratch_dir}/warehouse"
    whole.write.parquet(f"{tables}/lab_results.parquet")
    log = lambda: [tuple(x) for x in loads.replay_lab_deliveries(spark, tables, home).orderBy("delivery_month").collect()]
    march = dt.date(2020, 3, 1)
    assert log() == [("2020-01", 1, 1, 0, 0, 0, None), ("2020-03", 2, 0, 1, 1, 1, march),
                     ("2020-04", 2, 0, 1, 1, 2, march), ("2020-06", 2, 1, 0, 1, 2, march)]
    assert log() == [("2020-01", 1, 1, 0, 0, 2, march), ("2020-03", 2, 0, 0, 2, 2, march),
                     ("2020-04", 2, 0, 0, 2, 2, march), ("2020-06", 2, 1, 0, 1, 2, march)]


def test_history_ends_with_the_standardised_rows(spark, sf0001):
    results = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    rows = loads.replay_lab_deliveries(spark, sf0001).orderBy("delivery_month").collect()
    assert all(row["n_delivered"] == row["n_empty"] + row["n_inserted"] + row["n_repeated"] for row in rows)
    assert rows[-1]["n_stored"] == lab.standardize(results).count() and sum(row["n_delivered"] for row in rows) == results.count()
