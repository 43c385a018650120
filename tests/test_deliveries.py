"""Landed pages, layer files, bulletins and inventory sheets on small made-up rows."""

import datetime
import json

import pytest

from limnos.plans import deliveries
from limnos.sources.geojson import read_layers
from limnos.sources.service_pages import missing_pages, page_rows

DAY = datetime.date


def landed(spark, *rows):
    """Pages of made-up requests: service, request, page, hour of fetching, and body."""
    return spark.createDataFrame(
        [(k, service, request, page, 2, datetime.datetime(2025, 1, 1, hour), body if isinstance(body, str) else json.dumps(body))
         for k, (service, request, page, hour, body) in enumerate(rows)],
        "page_id long, service string, request string, page int, size int, fetched_at timestamp, body string")


def test_pages_are_read_once_and_gaps_reported(spark):
    row = lambda code, value: {"code_bss": code, "resultat": value}
    pages = landed(
        spark, ("nitrates", "a", 1, 1, {"count": 5, "data": [row("x", 1.0), row("x", 1.0)]}),
        ("nitrates", "a", 1, 2, {"count": 5, "data": [row("x", 2.0), row("y", None)]}),
        ("nitrates", "a", 1, 3, "503 unavailable"), ("nitrates", "a", 3, 1, {"count": 5, "data": [row("z", 4)]}),
        ("nitrates", "b", 1, 1, {"count": 1, "data": [row("z", 4)]}), ("levels", "c", 1, 1, "error"))
    values = lambda frame: sorted((r["code_bss"], r["resultat"] or 0) for r in frame.collect())
    assert values(page_rows(pages, "nitrates")) == [("x", 2), ("y", 0), ("z", 4), ("z", 4)]
    assert values(page_rows(pages, "nitrates", distinct=True)) == [("x", 2), ("y", 0), ("z", 4)]
    assert [tuple(r) for r in missing_pages(pages, "nitrates").collect()] == [("a", 2)]
    assert page_rows(pages, "levels").count() == 0


def test_withdrawals_of_a_department_and_span(spark):
    work = lambda code, department: {"code_ouvrage": code, "code_departement": department}
    volume = lambda code, year: {"code_ouvrage": code, "annee": year, "volume": 5.0}
    pages = landed(spark, ("works", "w", 1, 1, {"count": 3, "data": [work("a", "22"), work("b", "22"), work("c", "29")]}),
                   ("volumes", "v", 1, 1, {"count": 3, "data": [volume("a", 2016), volume("a", 2018), volume("b", 2015)]}))
    found = deliveries.withdrawals(pages, ["22"], 2016, 2017).select("code_ouvrage", "annee", "volume").collect()
    assert sorted(map(tuple, found)) == [("a", 2016, 5.0), ("b", None, None)]


def test_layers_keep_holes_and_drop_heights_and_repeats(spark):
    ring = [[0, 0, 9], [4, 0, 9], [4, 4, 9], [0, 0, 9]]
    feature = lambda code, kind, at: {"properties": {"code": code}, "geometry": kind and {"type": kind, "coordinates": at}}
    features = [feature("p", "Polygon", [ring, ring]), feature("p", "Polygon", [ring, ring]),
                feature("m", "MultiPolygon", [[ring], [ring]]), feature("o", "Point", [1, 2]), feature("n", None, None)]
    plain = {"name": "plain", "features": features}
    local = {"name": "local", "features": features[:1], "crs": {"properties": {"name": "urn:ogc:def:crs:EPSG::2154"}}}
    files = spark.createDataFrame([("a.geojson", json.dumps(plain).encode()), ("b.geojson", json.dumps(local).encode()),
                                   ("c.xlsx", b"PK")], "file_name string, content binary")
    found = {(r["layer"], r["code"]): r for r in read_layers(files).collect()}
    assert {key: (r["srid"], [len(p) for p in r["polygons"]]) for key, r in found.items()} == {
        ("plain", "p"): (4326, [2]), ("plain", "m"): (4326, [1, 1]), ("local", "p"): (2154, [2])}
    assert [tuple(v) for v in found["plain", "p"]["polygons"][0][0]] == [(0, 0), (4, 0), (4, 4), (0, 0)]


def test_bulletin_goes_before_history(spark):
    bulletins = spark.createDataFrame(
        [("01000X0001", DAY(2020, 2, 3), "Bas", "Stable", True), ("01000-X-0001", DAY(2020, 2, 20), "Haut", None, False),
         ("01000-X-0001", DAY(2020, 2, 20), None, None, False), ("09999X0001", DAY(2020, 3, 1), None, "Hausse", True)],
        "num_bss string, periode date, niveau string, evolution string, historique boolean")
    stations = spark.createDataFrame([("01000X0001/F", "piezometer")] * 2, "station_code string, station_kind string")
    assert sorted(map(tuple, deliveries.bulletin_ratings(bulletins, stations).collect())) == [
        ("01000X0001", "01000X0001/F", DAY(2020, 2, 29), "Haut", None, False),
        ("09999X0001", None, DAY(2020, 3, 31), None, "Hausse", True)]


def test_inventories_by_year(spark):
    names = "CUMUL_3INV_2017 double, CUMUL_4INV_2017 double, MAX_3INV_2017 double, Moyenne_max_2008_2020 double"
    sheets = spark.createDataFrame([("Anse ", "G1", "sableux", 6.0, 8.0, None, None), ("Baie", None, "vase", None, None, -999.0, 3.0)],
                                   "nom_site string, num_geo string, nature_site string, " + names)
    found = deliveries.inventory_years(sheets).drop("num_geo", "nature_site").collect()
    assert sorted(map(tuple, found)) == [
        ("Anse", 2017, 3, 6.0, None, 2.0), ("Anse", 2017, 4, 8.0, None, 2.0), ("Baie", 2017, 3, None, None, None)]


@pytest.mark.parametrize("job", [
    deliveries.run_level_pages, deliveries.run_nitrate_batches, deliveries.run_withdrawals, deliveries.run_layers,
    deliveries.run_bulletin_ratings, deliveries.run_inventory_years], ids=lambda job: job.__name__)
def test_delivered_tables_give_rows(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0
