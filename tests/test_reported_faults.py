"""Inputs that once gave wrong results: empty seasons, odd numbers, small groups, late deliveries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from limnos.functions.scalars import parse_number
from limnos.plans import algae, lab


def test_text_that_only_looks_like_a_number(spark):
    texts = {"5 d": None, "NaN": None, "1e3": 1000.0, "1 234,5": 1234.5, "-.5": -0.5, "<3": None, "Infinity": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n")).collect()
    assert {row["t"]: row["n"] for row in rows} == texts


def test_distinct_samples_are_exact_for_small_groups(spark):
    rows = [(f"n{g}" if g else None, dt.date(2020, 1, 1), f"s{g}-{k}") for g in range(60) for k in range(90)]
    counted = lab.distinct_samples_approx(
        spark.createDataFrame(rows, "network_code string, sample_date date, sample_code string")).collect()
    assert len(counted) == 60 and all(row["n_samples_approx"] == 90 for row in counted)


def test_season_without_any_measured_month(spark, sf0001, tmp_path):
    sheet = spark.read.parquet(os.path.join(sf0001, "algae_monthly.parquet"))
    months = [c for c in sheet.columns if c.startswith("sf_")]
    sheet.withColumns({c: F.lit(-999.0) for c in months}).write.parquet(str(tmp_path / "algae_monthly.parquet"))
    series = algae.run_indicator_series(spark, str(tmp_path)).collect()
    assert series and all(row["result"] == 0 for row in series)
