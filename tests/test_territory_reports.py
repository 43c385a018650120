"""Volumes and states of water by territory, on small made-up rows, and what the trend and fish loads store."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from limnos.functions.projection import with_lambert93
from limnos.plans import deliveries, lab, loads, territory_status
from limnos.sinks.stored import read_latest

TERRITORIES = ("territory_id long, territory_type string, territory_code string, "
               "polygons array<array<array<struct<x: double, y: double>>>>")
#: Lambert-93 metres of 3 degrees east and 46.5 north.
CENTER = (700_000.0, 6_600_000.0)


@pytest.fixture(scope="module")
def territories(spark):
    """A departement around the center and a basin that holds it and more."""
    x, y = CENTER
    square = lambda r: [[[(x - r, y - r), (x + r, y - r), (x + r, y + r), (x - r, y + r), (x - r, y - r)]]]
    return spark.createDataFrame([(1, "departement", "03", square(5_000.0)), (2, "basin", "B", square(50_000.0))], TERRITORIES)


def test_volumes_add_up_by_territory(spark, territories):
    work = lambda code, longitude, latitude=46.5: {"code_ouvrage": code, "longitude": longitude, "latitude": latitude}
    volume = lambda code, amount, use="AEP": {"code_ouvrage": code, "annee": 2020, "code_usage": use, "volume": amount}
    bodies = {"works": [work("in", 3.0), work("in", 9.0), work("near", 3.3), work("far", 9.0), work("nowhere", None)],
              "volumes": [volume("in", 5.0), volume("in", 5.0), volume("in", 2.0), volume("near", None), volume("far", 1.0),
                          volume("nowhere", 10.0), volume("unlisted", None), volume("near", None, "IRR")]}
    pages = spark.createDataFrame(
        [(k, service, "r", 1, 9, datetime.datetime(2025, 1, 1 + k), json.dumps({"count": len(data), "data": data}))
         for k, (service, data) in enumerate([*bodies.items(), *bodies.items()])],
        "page_id long, service string, request string, page int, size int, fetched_at timestamp, body string")
    found = {(r["territory_code"], r["use_code"]): (r["volume_m3"], r["n_works"])
             for r in deliveries.territory_volumes(pages, territories).collect()}
    assert found == {("03", "AEP"): (7.0, 1), ("B", "AEP"): (7.0, 2), ("B", "IRR"): (None, 1), (None, "AEP"): (11.0, 3)}


def test_sites_count_in_each_territory_around_their_oldest_point(spark, territories):
    x, y = CENTER
    stations = spark.createDataFrame(
        [(1, "a", x, y, 2154), (2, "a", x + 1e6, y, 2154), (3, "b", x + 20_000, y, 2154), (4, "c", None, y, 2154)],
        "station_id long, station_code string, coord_x double, coord_y double, srid int")
    assessed = spark.createDataFrame(
        [("a", 2020, "biology", True), ("b", 2020, "biology", False), ("c", 2020, "biology", True), ("d", 2020, "fish", True)],
        "station_code string, year int, topic string, good boolean")
    found = territory_status.territory_counts(assessed, stations, territories).drop("territory_id", "territory_type").collect()
    assert sorted(map(tuple, found)) == [("03", 2020, "biology", 1, 1, 1.0), ("B", 2020, "biology", 2, 1, 0.5)]


def test_good_states_of_all_topics(spark, sf0001):
    rows = territory_status.run_status_report(spark, sf0001).collect()
    assert {row["topic"] for row in rows} == {"biology", "nitrates", "fish"}
    assert all(0 <= row["n_good"] <= row["n_assessed"] and row["n_assessed"] > 0 for row in rows)


def test_revised_and_new_analyses_make_a_year_outdated(spark, sf0001):
    row = spark.read.parquet(f"{sf0001}/lab_results.parquet").where("result IS NOT NULL").limit(1)

    def made(received, sample, loq, result=1.0, remark=10):
        return row.withColumns({"received_at": F.lit(received).cast("timestamp"), "sample_date": F.lit(sample).cast("date"),
                                "loq": F.lit(loq).cast("double"), "result": F.lit(result).cast("double"),
                                "remark_code": F.lit(remark).cast(row.schema["remark_code"].dataType)})

    rows = [made("2020-12-31 23:59:59", "2018-01-01", 0.1), made("2021-02-01", "2018-01-01", 0.1),  # unchanged
            made("2020-01-01", "2018-01-02", None), made("2021-02-01", "2018-01-02", 1.0),  # filled with the same limit
            made("2020-01-01", "2019-01-01", 0.1), made("2021-02-01", "2019-01-01", 0.2), made("2021-02-01", "2019-01-01", 0.3),
            made("2021-01-01", "2019-01-02", 0.1), made("2020-01-01", "2017-01-01", 0.1, None)]
    whole = rows[0]
    for other in rows[1:]:
        whole = whole.union(other)
    assert sorted(map(tuple, lab.store_comparison(whole.union(whole)).collect())) == [
        (2018, 2, 2, 2, 0, 0, True), (2019, 1, 2, 0, 1, 1, False)]


def test_fish_operations_are_stored_with_both_points(spark, sf0001, tmp_path):
    loads.prepare_fish_surveys(spark, sf0001, str(tmp_path))
    rows = read_latest(spark, f"{tmp_path}/fish_operations")
    assert rows.count() > 0 == rows.where("longitude IS NULL OR latitude IS NULL").count()
    back = with_lambert93(rows.withColumn("srid", F.lit(4326)), "longitude", "latitude", "srid", "x_back", "y_back")
    assert back.where("abs(x_back - x_l93) + abs(y_back - y_l93) < 0.001").count() == rows.count()
