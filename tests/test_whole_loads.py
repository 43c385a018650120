"""Whole loads: what they store equals the jobs' results, and a second run adds nothing."""

import pytest
from pyspark.sql import functions as F

from limnos.plans import algae, bathing, fish, hydrobiology, invertebrates, lab, levels, loads, nitrate
from limnos.sinks.exports import export_delimited
from limnos.sinks.stored import read_all, read_latest, read_latest_years, store

# Load, the job that states its rows, and whether a second run finds nothing new.
CASES = [
    (loads.load_levels, levels.run_level_load, True),
    (loads.load_lab_results, lab.run_standardize, False),
    (loads.load_bathing_water, bathing.run_water_load, True),
    (loads.load_hydrobiology, hydrobiology.run_hydrobiology_load, True),
    (loads.load_file_results, hydrobiology.run_append_new, True),
    (loads.register_hydrobiology_sites, hydrobiology.run_site_registration, True),
    (loads.export_hydrobiology_series, hydrobiology.run_series_export, False),
    (loads.load_invertebrate_index, invertebrates.run_index_load, True),
    (loads.export_invertebrates, invertebrates.run_wide_export, False),
    (loads.load_nitrate, nitrate.run_nitrate_load, False),
    (loads.register_nitrate_sites, nitrate.run_new_sites, True),
    (loads.load_green_algae, algae.run_indicator_series, False),
    (loads.update_algae_sites, algae.run_site_flags, False),
    (loads.export_algae_year, algae.run_year_extract, False),
    (loads.prepare_fish_surveys, fish.run_survey_prepare, False),
    (loads.load_fish_indicators, fish.run_indicator_load, False),
]


def _rows(frame):
    """Rows as sorted text, sums rounded since their order of adding is free."""
    doubles = {name: F.round(name, 6) for name, kind in frame.dtypes if kind == "double"}
    return sorted(map(str, (frame.withColumns(doubles) if doubles else frame).collect()))


@pytest.mark.parametrize("load,job,adds_once", CASES, ids=[case[0].__name__ for case in CASES])
def test_load_stores_the_rows_of_its_job(spark, sf0001, tmp_path, load, job, adds_once):
    first, expected = load(spark, sf0001, str(tmp_path)), job(spark, sf0001)
    assert first.columns == expected.columns and _rows(first) == _rows(expected)
    again = load(spark, sf0001, str(tmp_path))
    assert _rows(again) == ([] if adds_once else _rows(expected))


def test_load_log_counts_each_run(spark, sf0001, tmp_path):
    added = loads.load_bathing_water(spark, sf0001, str(tmp_path)).count()
    loads.load_bathing_water(spark, sf0001, str(tmp_path))
    assert sorted(row["n_rows"] for row in read_all(spark, f"{tmp_path}/load_log").collect()) == sorted([0, added])


def test_years_are_replaced_one_by_one_and_broken_loads_ignored(spark, tmp_path):
    table = str(tmp_path / "facts")
    schema = "year string, value int"
    assert read_latest(spark, table) is None
    store(spark.createDataFrame([("2019", 1), ("2020", 2), (None, 3)], schema), table, by=["year"])
    second = store(spark.createDataFrame([("2020", 5), ("2021", 6)], schema), table, by=["year"])
    store(spark.createDataFrame([("2019", 9)], schema), table, by=["year"])
    # As if the third load had been interrupted before its marker was written.
    (tmp_path / "facts" / "load=000000003" / "_SUCCESS").unlink()
    current = {tuple(row) for row in read_latest_years(spark, table, second.schema).collect()}
    assert current == {("2019", 1), ("2020", 5), ("2021", 6), (None, 3)}
    assert {tuple(row) for row in read_latest(spark, table).select("value").collect()} == {(5,), (6,)}


def test_export_writes_decimal_commas_and_empty_nulls(spark, tmp_path):
    rows = spark.createDataFrame([("étang", 1.5, None), ("baie", None, 2)], "site string, area double, n int")
    export_delimited(rows.coalesce(1), str(tmp_path / "map"), decimal_comma=True)
    lines = [file.read_text("utf-8").splitlines() for file in (tmp_path / "map").glob("part-*.csv")]
    assert lines == [["site;area;n", "étang;1,5;", "baie;;2"]]
