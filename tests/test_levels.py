"""Groundwater level reports and load against their reference SQL."""

import pytest

from limnos.plans import levels
from oracle_check import assert_matches_sql

CASES = [
    (levels.run_recent_vs_normals, levels.RECENT_VS_NORMALS_SQL),
    (levels.run_latest_month_report, levels.LATEST_MONTH_REPORT_SQL),
    (levels.run_monthly_means, levels.MONTHLY_MEANS_SQL),
    (levels.run_level_load, levels.LEVEL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_rerun_with_new_mark_appends_nothing(spark, sf001):
    first = levels.run_level_load(spark, sf001)
    mark = first.agg({"measured_on": "max"}).collect()[0][0]
    again = levels.run_level_load(spark, sf001, stored_through=str(mark))
    assert again.count() == 0


def test_empty_target_starts_before_first_date(spark, sf001):
    everything = levels.run_level_load(spark, sf001, stored_through=None)
    distinct = spark.read.parquet(f"{sf001}/level_readings.parquet").distinct().count()
    assert everything.count() == distinct


def test_repeated_loads_keep_the_register_off_the_driver(spark, sf0001):
    readings, stations = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("level_readings", "stations"))
    often = levels.conform_readings(readings, stations, "2025-01-15", often=True)
    once = levels.conform_readings(readings, stations, "2025-01-15")
    assert sorted(map(str, often.collect())) == sorted(map(str, once.collect()))
    assert "Broadcast" not in often._jdf.queryExecution().executedPlan().toString()
